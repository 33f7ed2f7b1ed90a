"""Durations, gaps and the tuning split, with expected values worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spokewise.functions.time import duration_seconds
from spokewise.operators.sampling import stratified_sample
from spokewise.plans.weather_reports import weather_gaps


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_durations_over_the_hour_that_clocks_skip(spark, zone):
    day = dt.datetime(2025, 3, 9)
    at = [day.replace(hour=h, minute=m, microsecond=us) for h, m, us in ((1, 30, 0), (2, 30, 0), (2, 50, 0), (3, 10, 250_000))]
    df = spark.createDataFrame([(at[0], at[1]), (at[2], at[3]), (at[3], at[2]), (at[0], None)], "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(duration_seconds("a", "b")).collect()] == [3600, 1200.25, -1200.25, None]


def test_no_gap_where_clocks_change(spark, zone):
    hours = [dt.datetime(2025, 3, 9) + dt.timedelta(hours=h) for h in range(8) if h != 5]
    gaps = weather_gaps(spark.createDataFrame([("central", h) for h in hours], "location string, datetime timestamp_ntz")).collect()
    assert [(g["gap_start"], g["gap_end"], g["missing_hours"]) for g in gaps] == [(dt.datetime(2025, 3, 9, 5), dt.datetime(2025, 3, 9, 5), 1)]


def test_tuning_holds_out_a_fifth_of_the_sample(spark):
    from spokewise.plans.model import held_out_for_tuning
    rides = spark.range(20_000).select(F.upper(F.substring(F.sha2(F.col("id").cast("string"), 256), 1, 16)).alias("ride_id"), F.lit(1).alias("stratum"))
    sample = stratified_sample(rides, ["stratum"], "ride_id")
    assert 0.16 < sample.agg(F.avg(held_out_for_tuning(0.2).cast("int"))).first()[0] < 0.24
