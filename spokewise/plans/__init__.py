"""End-to-end jobs and reports. Public jobs take (spark, root): `root` is the
folder holding the raw tables as `<name>.parquet`."""
