"""Streaming ingest ends with the same tables as the batch jobs."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokewise.plans import ingest
from spokewise.schemas import RAW_SCHEMAS
from spokewise.streaming import jobs


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_trip_ingest_equals_batch(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    streamed = jobs.stream_trip_ingest(spark, root)
    batch = ingest.ingest_trips(spark, root)
    assert streamed.columns == batch.columns
    assert _same(streamed, batch)
    assert streamed.groupBy("ride_id").count().where("count > 1").count() == 0


def test_stream_station_upsert_equals_batch(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    assert _same(jobs.stream_station_upsert(spark, root), ingest.ingest_stations(spark, root))


def test_stream_goes_on_from_its_checkpoint(spark, data_dir, scratch_dir):
    rows = pq.read_table(os.path.join(data_dir, "odd", "trip_rows.parquet"))
    root, home, half = f"{scratch_dir}/raw", f"{scratch_dir}/home", len(rows) // 2
    os.mkdir(root)
    pq.write_table(rows.slice(0, half), f"{root}/trip_rows_1.parquet")
    jobs.stream_trip_ingest(spark, root, home)
    os.rename(f"{root}/trip_rows_1.parquet", f"{root}/read_before")  # a second reading would fail to find it
    pq.write_table(rows.slice(half), f"{root}/trip_rows_2.parquet")
    assert _same(jobs.stream_trip_ingest(spark, root, home), ingest.ingest_trips(spark, os.path.join(data_dir, "odd")))


@pytest.mark.parametrize("job", [jobs.stream_trip_ingest, jobs.stream_hourly_departures])
def test_files_that_arrived_together_are_merged_once(spark, scratch_dir, monkeypatch, job):
    """The table is rewritten once for all files, not once for each; a ride that moved to another month counts there alone."""
    def ride(name, archive, day):
        at = dt.datetime.fromisoformat(day)
        return (name, f"{archive}-tripdata.zip", f"{archive}-tripdata.csv", "classic_bike", "member", "A1", "B2", at, at + dt.timedelta(minutes=9), 40.7, -74.0)

    names = ("ride_id", "archive", "entry", "rideable_type", "member_casual", "start_station_id", "end_station_id", "started_at", "ended_at", "start_lat", "start_lng")
    kinds = {f.name: f.dataType for f in RAW_SCHEMAS["trip_rows"].fields}
    files = ([ride("a", "202501", "2025-01-31T08:10"), ride("b", "202501", "2025-01-31T08:20")], [ride("a", "202502", "2025-02-01T08:10")], [ride("c", "202503", "2025-02-01T08:50")])
    for rows in files:
        typed = spark.createDataFrame(rows, T.StructType([T.StructField(n, kinds[n]) for n in names]))
        full = typed.select(*((F.col(n) if n in names else F.lit(None).cast(kind)).alias(n) for n, kind in kinds.items()))
        full.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/trip_rows.parquet")
    merges, load = [], ingest.load_trips
    monkeypatch.setattr(ingest, "load_trips", lambda *args: merges.append(args) or load(*args))
    result = job(spark, scratch_dir)
    found = result.groupBy(F.date_format("start_hour" if "start_hour" in result.columns else "started_at", "yyyy-MM-dd").alias("day")).agg(
        F.sum("departures" if "departures" in result.columns else F.lit(1)).alias("n")).collect()
    assert {r["day"]: r["n"] for r in found} == {"2025-01-31": 1, "2025-02-01": 2}
    assert len(merges) == 1
