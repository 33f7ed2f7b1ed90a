"""Trip ingest rules and the idempotent month-partitioned upsert."""

import datetime as dt

from spokewise.plans import ingest, trip_reports
from spokewise.schemas import TRIP_ROW_SCHEMA, TRIP_TABLE_SCHEMA
from spokewise import tables


def _row(archive, entry, ride, ended_h, start_id="S1", end_id="S2", member="member", kind="classic_bike"):
    vals = {f.name: None for f in TRIP_ROW_SCHEMA.fields}
    vals.update(archive=archive, entry=entry, ride_id=ride, rideable_type=kind,
                started_at=dt.datetime(2025, 1, 31, 23, 0), ended_at=dt.datetime(2025, 2, 1, ended_h, 0),
                start_station_id=start_id, end_station_id=end_id, member_casual=member,
                start_lat=40.7, start_lng=-74.0)
    return tuple(vals[f.name] for f in TRIP_ROW_SCHEMA.fields)


def _rows(spark, rows):
    return spark.createDataFrame(rows, TRIP_ROW_SCHEMA)


# Made-up archive rows: repeats, a later re-publication, a second-system entry,
# a blank station id and a missing required value.
ROWS = [
    ("202501-tripdata.zip", "202501-tripdata_1.csv", "r1", 0),
    ("202501-tripdata.zip", "202501-tripdata_1.csv", "r1", 0),
    ("202502-tripdata.zip", "202502-tripdata_1.csv", "r1", 1),
    ("202501-tripdata.zip", "202501-tripdata_1.csv", "r2", 2),
    ("202501-tripdata.zip", "202501-tripdata_2.csv", "r2", 1),
    ("JC-202501-tripdata.zip", "JC-202501-tripdata.csv", "r3", 0),
]


def test_current_trips_rules(spark):
    rows = [_row(*r) for r in ROWS]
    rows.append(_row("202501-tripdata.zip", "202501-tripdata_1.csv", "r4", 0, end_id=""))
    rows.append(_row("202501-tripdata.zip", "202501-tripdata_1.csv", "r5", 0, member=None))
    out = {r["ride_id"]: r for r in ingest.current_trips(_rows(spark, rows), keep_source=True).collect()}
    assert set(out) == {"r1", "r2"}
    assert out["r1"]["ended_at"].hour == 1 and out["r1"]["source_archive"].startswith("202502")
    # Same archive month: the later end wins over the greater entry name.
    assert out["r2"]["ended_at"].hour == 2
    assert out["r1"]["month_label"] == "2025-01"


def test_load_trips_is_idempotent_and_keeps_newer_versions(spark, scratch_dir):
    path = f"{scratch_dir}/trips"
    newer = _rows(spark, [_row(*ROWS[2]), _row(*ROWS[3])])
    older = _rows(spark, [_row(*ROWS[0]), _row(*ROWS[4])])
    ingest.load_trips(spark, newer, path)
    first = sorted(tuple(r) for r in tables.read_table(spark, path, TRIP_TABLE_SCHEMA).collect())
    ingest.load_trips(spark, newer, path)
    ingest.load_trips(spark, older, path)
    again = sorted(tuple(r) for r in tables.read_table(spark, path, TRIP_TABLE_SCHEMA).collect())
    assert first == again
    assert len(again) == 2


def test_reports_read_a_stored_trip_table(spark, scratch_dir):
    rows = [_row(*r) for r in ROWS] + [_row("202503-tripdata.zip", "202503-tripdata_1.csv", "r6", 3, member=None)]
    _rows(spark, rows).write.parquet(f"{scratch_dir}/trip_rows.parquet")
    from_raw = sorted(trip_reports.daily_station_flow(spark, scratch_dir).collect())
    path = f"{scratch_dir}/trips"
    ingest.ingest_trips(spark, scratch_dir, path, "2025-01", "2025-01")
    ingest.ingest_trips(spark, scratch_dir, path, "2025-02", "2025-04")  # 2025-04 isn't published
    assert sorted(trip_reports.daily_station_flow(spark, scratch_dir).collect()) == from_raw
    rejected = spark.read.option("recursiveFileLookup", True).parquet(f"{path}_rejected").collect()
    assert [(r["ride_id"], r["reason"]) for r in rejected] == [("r6", "null member_casual")]
    plan = ingest.trips(spark, scratch_dir).where("month_label = '2025-01'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month_label" in plan
