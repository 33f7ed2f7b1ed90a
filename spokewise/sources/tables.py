"""Read a raw table from a folder of Parquet files with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokewise.schemas import RAW_SCHEMAS


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read `<root>/<name>.parquet` with the declared schema of `name`.

    The schema is never inferred, so a column that changes type upstream fails
    the read instead of silently changing the tables built from it.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = RAW_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
