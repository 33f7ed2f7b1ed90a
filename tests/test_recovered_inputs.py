"""Nearest stations, filled weather, collinearity and error summaries against plain Python."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from spokewise import tables
from spokewise.plans import features, ingest
from spokewise.plans.collinearity import COLUMNS, collinearity
from spokewise.plans.error_summaries import SUMMARY_SCHEMA, errors_by_period, summarise_errors
from spokewise.plans.forecasts import complete_weather, forecast_hours
from spokewise.plans.lost_rides import REACH_M, nearest, recover_lost_rides, recover_rides
from spokewise.plans.score_reports import scored_test_rows


def metres(lat1, lon1, lat2, lon2):
    a = math.sin(math.radians(lat2 - lat1) / 2) ** 2 + math.cos(math.radians(lat1)) * math.cos(math.radians(lat2)) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6_371_000.0 * math.asin(math.sqrt(a))


@pytest.mark.parametrize("lat0", [40.7, -0.001, 69.0])
def test_nearest_equals_a_search_of_all_stations(spark, lat0):
    rng = np.random.default_rng(3)
    stations = [(f"s{i:03}", lat0 + float(a), -74 + float(b)) for i, (a, b) in enumerate(rng.uniform(-0.01, 0.01, (60, 2)))]
    stations.append(("s000b", *stations[0][1:]))
    points = [(lat0 + float(a), -74 + float(b)) for a, b in rng.uniform(-0.012, 0.012, (400, 2))] + [(stations[0][1], stations[0][2]), (None, 1.0), (float("nan"), 1.0)]
    found = {(r["lat"], r["lon"]): (r["short_name"], round(r["distance_m"], 6)) for r in nearest(
        spark.createDataFrame(points, "lat double, lon double"), spark.createDataFrame(stations, "short_name string, lat double, lon double")).collect()}
    want = {}
    for p in points[:-2]:
        distance, name = min((metres(*p, *s[1:]), s[0]) for s in stations)
        if distance <= REACH_M:
            want[p] = (name, round(distance, 6))
    assert found == want and found[points[400]] == ("s000", 0)


def test_known_stations_stay(spark):
    stations = spark.createDataFrame([("1.1", 40.7, -74.0), ("2.2", 40.71, -74.0)], "short_name string, lat double, lon double")
    rides = [("known", "1.1", "2.2", 0.0, 0.0, 0.0, 0.0), ("end", "1.1", "9.9", 40.71, -74.0, 40.7101, -74.0), ("far", None, "2.2", 41.0, -74.0, 40.7, -74.0),
             ("no place", "2.2", "", 40.7, -74.0, None, None)]
    schema = "ride_id string, start_station_id string, end_station_id string, start_lat double, start_lng double, end_lat double, end_lng double"
    found = {r["ride_id"]: tuple(r)[1:3] + (r["start_distance_m"], r["recovered"]) for r in recover_rides(spark.createDataFrame(rides, schema), stations).collect()}
    assert found == {"end": ("1.1", "2.2", None, True), "far": (None, "2.2", None, False), "no place": ("2.2", None, None, False)}


def test_lost_rides_of_the_archive(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    found = recover_lost_rides(spark, root)
    known = {r["short_name"] for r in ingest.stations(spark, root).collect()}
    trips = ingest.ingest_trips(spark, root)
    lost = {r["ride_id"] for r in trips.collect() if not {r["start_station_id"], r["end_station_id"]} <= known}
    ids = [r["ride_id"] for r in found.collect()]
    assert len(ids) == len(set(ids)) and lost <= set(ids)
    assert found.join(trips, "ride_id").count() == len(lost)


def test_weather_is_complete(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    got = complete_weather(spark, root).toPandas().sort_values(["location", "datetime"])
    read = ingest.weather(spark, root).toPandas().set_index(["location", "datetime"])
    hours = forecast_hours(spark.read.parquet(f"{root}/weather_forecasts.parquet")).toPandas().sort_values(["issued_at", "forecast_id"])
    for location, rows in got.groupby("location"):
        last = max(read.loc[location].index.max(), hours[hours["location"] == location]["datetime"].max())
        assert list(rows["datetime"]) == list(pd.date_range(read.loc[location].index.min(), last, freq="h"))
    measures = ["temperature_2m", "precipitation_mm", "windspeed", "snowfall", "snow_depth"]
    newest = hours.groupby(["location", "datetime"])[measures].last()  # the last value that isn't null
    index = pd.MultiIndex.from_frame(got[["location", "datetime"]])
    readings, forecasts = read[measures].reindex(index), newest.reindex(index)
    pd.testing.assert_frame_equal(got[measures].set_index(index), readings.fillna(forecasts))
    assert (got["filled_values"].to_numpy() == (readings.isna() & forecasts.notna()).sum(axis=1).to_numpy()).all() and got["filled_values"].sum() > 0
    assert list(got.columns) == ["datetime", "location", *measures, "filled_values", "is_rainy", "precip_last_3h", "mins_since_rain"]


def test_collinearity_equals_least_squares(spark):
    rng = np.random.default_rng(4)
    x = pd.DataFrame(rng.normal(size=(500, 3)), columns=["a", "b", "c"])
    x["d"], x["e"], x["same"] = x["a"] + 0.5 * rng.normal(size=500), 1e6 + 3 * x["b"] - x["c"] + rng.normal(size=500), 7.0
    x["twice"] = 2 * x["d"]
    rows = spark.createDataFrame(x).union(spark.createDataFrame([(None, *[9.0] * 6)], ", ".join(f"{c} double" for c in x)))
    found = {r["predictor"]: r for r in collinearity(rows, list(x)).collect()}
    assert tuple(found["same"])[1:] == (None, None, None) and found["d"]["vif"] is None and found["d"]["closest_predictor"] == "twice"
    for name in "bce":
        others = np.column_stack([np.ones(500), x[[c for c in "abcde" if c != name]]])
        rest = x[name] - others @ np.linalg.lstsq(others, x[name], rcond=None)[0]
        assert np.isclose(found[name]["vif"], x[name].var(ddof=0) / np.mean(rest ** 2), rtol=1e-6)
    assert found["b"]["closest_predictor"] == "e" and np.isclose(found["b"]["correlation"], x["b"].corr(x["e"]))
    assert [tuple(r)[1:] for r in collinearity(rows.limit(0), ["a", "b"]).collect()] == [(None, None, None)] * 2
    assert len(COLUMNS) == 18


def test_errors_of_periods_come_from_summaries(spark, data_dir, scratch_dir):
    root, path = os.path.join(data_dir, "sf0.001"), f"{scratch_dir}/summaries"
    table, scores = features.features_from_root(spark, root), spark.read.parquet(f"{root}/trip_scores.parquet")
    assert summarise_errors(table.where("started_at < '2026-02-01'"), scores, path) == ["2026-01"]
    # A month that was summarised isn't read again.
    later = summarise_errors(table.where("started_at >= '2026-02-01'"), scores, path)
    assert later and "2026-01" not in later and summarise_errors(table, scores, path) == []
    found = errors_by_period(tables.read_table(spark, path, SUMMARY_SCHEMA)).collect()
    rows = scored_test_rows(table, scores).join(table.select("ride_id", F.date_format("started_at", "yyyy-MM").alias("month")), "ride_id").toPandas()
    months = sorted(rows["month"].unique())
    assert len(found) == 2 * len(months) * (len(months) + 1) // 2
    for r in found:
        own = rows[(rows["model_name"] == r["model_name"]) & rows["month"].between(r["first_month"], r["last_month"])]
        errors = np.sort(np.abs(own["p"] - own["y"]))
        assert r["n_rows"] == len(errors)
        for value, q in ((r["median_absolute_error"], 0.5), (r["p90_absolute_error"], 0.9)):
            low, high = np.searchsorted(errors, value, "left") + 1, np.searchsorted(errors, value, "right")
            wanted, off = math.ceil(q * len(errors)), 0.01 * len(errors) + 1
            assert low <= high and low - off <= wanted <= high + off
