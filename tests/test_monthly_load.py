"""The monthly load: every archive row has one fate, a repeat changes nothing, gaps leave a month without features."""

import os
import shutil

import pytest

from spokewise import tables
from spokewise.functions.time import month_label
from spokewise.plans import ingest
from spokewise.plans.feature_exports import read_feature_exports
from spokewise.plans.features import build_features
from spokewise.plans.monthly_load import FATES, monthly_load
from spokewise.schemas import TRIP_TABLE_SCHEMA


@pytest.fixture(scope="module")
def loaded(spark, data_dir, tmp_path_factory):
    root, home = os.path.join(data_dir, "sf0.001"), str(tmp_path_factory.mktemp("load"))
    return root, home, sorted(monthly_load(spark, root, home).collect())


def contents(spark, home):
    return {name: sorted(map(str, spark.read.parquet(f"{home}/{name}").collect()))
            for name in ("trips", "stations", "weather", "holidays", "features", "rejected_trips", "rejected_stations", "missing_inputs")}


def test_every_row_has_one_fate(spark, loaded):
    root, home, account = loaded
    rows = spark.read.parquet(f"{root}/trip_rows.parquet")
    read = {r["month"]: r["count"] for r in rows.groupBy(month_label("started_at").alias("month")).count().collect()}
    assert {r["month_label"]: r["rows_read"] for r in account} == read
    # Rows are dealt with one by one here, in the order of the fates.
    want = {m: dict.fromkeys(FATES, 0) for m in read}
    kept = {r["ride_id"]: r for r in ingest.ingest_trips(spark, root).collect()}
    loaded_rides = set()
    for r in rows.withColumn("month", month_label("started_at")).collect():
        if r["entry"].lower().startswith("jc-"):
            fate = "rows_other_system"
        elif not r["start_station_id"] or not r["end_station_id"]:
            fate = "rows_without_station"
        elif None in (r["rideable_type"], r["ended_at"], r["member_casual"]):
            fate = "rows_quarantined"
        elif r["ride_id"] not in loaded_rides and all(r[c] == kept[r["ride_id"]][c] for c in kept[r["ride_id"]].asDict() if c != "month_label"):
            fate = "rides_loaded"
            loaded_rides.add(r["ride_id"])
        else:
            fate = "rows_superseded"
        want[r["month"]][fate] += 1
    assert {r["month_label"]: {f: r[f] for f in FATES} for r in account} == want


def test_features_and_gaps(spark, loaded):
    root, home, account = loaded
    feats = build_features(spark, root).withColumn("month_label", month_label("started_at"))
    gaps = {r["month_label"] for r in tables.read_table(spark, f"{home}/missing_inputs", spark.read.parquet(f"{home}/missing_inputs").schema).collect()}
    want = {r["month_label"]: r["count"] for r in feats.groupBy("month_label").count().collect() if r["month_label"] not in gaps}
    assert {r["month_label"]: r["feature_rows"] for r in account if r["feature_rows"]} == want
    assert read_feature_exports(spark, f"{home}/feature_exports").count() == sum(want.values())
    one = os.listdir(f"{home}/feature_exports/month_label={min(want)}")
    assert len([f for f in one if f.endswith(".csv")]) == 1


def test_repeat_changes_nothing(spark, loaded):
    root, home, account = loaded
    before = contents(spark, home)
    assert sorted(monthly_load(spark, root, home).collect()) == account
    assert contents(spark, home) == before


def test_archive_that_is_not_published(spark, loaded):
    root, home, _ = loaded
    before = contents(spark, home)
    assert monthly_load(spark, root, home, first="2031-01").count() == 0
    assert contents(spark, home) == before


def test_trips_keep_the_table_schema(spark, loaded):
    _, home, _ = loaded
    assert tables.read_table(spark, f"{home}/trips", TRIP_TABLE_SCHEMA).where("ride_id is null").count() == 0
