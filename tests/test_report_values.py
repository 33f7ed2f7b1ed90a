"""The feature table and the reports over it, recomputed with pandas from the same inputs."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from spokewise import tables
from spokewise.functions.time import duration_bucket_from_minutes, hour_bucket
from spokewise.plans import feature_reports, features, ingest, model, published, requests, score_reports, tuning_reports
from spokewise.session import stored

HOLDOUT = pd.Timestamp(2026, 1, 1)
BUCKETS = ["under 5 min", "5–10 min", "10–20 min", "20–40 min", "over 40 min"]


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def table(spark, root):
    return stored(features.features_from_root(spark, root), "report-values")


@pytest.fixture(scope="module")
def rides(table):
    rows = table.toPandas()
    rows["minutes"] = np.exp(rows["log_duration"]) / 60
    rows["bucket"] = pd.cut(rows["minutes"], [-1, 5, 10, 20, 40, np.inf], right=False, labels=BUCKETS).astype(str)
    rows["month_label"] = rows["started_at"].dt.strftime("%Y-%m")
    return rows


@pytest.fixture
def built_once(monkeypatch, table):
    """Reports take the stored feature table instead of building it each time."""
    monkeypatch.setattr(features, "features_from_root", lambda spark, root: table)


@pytest.fixture(scope="module")
def scored(rides, root):
    """Hold-out rides with the latest score of each model, y and p."""
    scores = pd.read_parquet(f"{root}/trip_scores.parquet").sort_values(["scored_at", "predicted_log_duration"], na_position="first")
    latest = scores.groupby(["model_name", "ride_id"]).tail(1).dropna(subset="predicted_log_duration")
    both = latest.merge(rides[rides["started_at"] >= HOLDOUT], on="ride_id")
    return both.assign(y=both["log_duration"], p=both["predicted_log_duration"])


def by_key(df, keys):
    """{key: remaining values} of a Spark result."""
    return {tuple(r[k] for k in keys): [r[c] for c in df.columns if c not in keys] for r in df.collect()}


def same(df, keys, want, atol=1e-9):
    got = by_key(df, keys)
    assert got.keys() == want.keys() and got
    for key, values in want.items():
        assert np.allclose(got[key], values, rtol=1e-9, atol=atol), (key, got[key], values)


def test_features_join_every_ride_to_its_stations_weather_and_holiday(spark, root, rides):
    trips, stations = ingest.trips(spark, root).toPandas(), ingest.stations(spark, root).toPandas().dropna(subset=["lat", "lon"])
    weather = ingest.weather(spark, root).toPandas()
    measures = ["temperature_2m", "apparent_temp", "precipitation_mm", "windspeed", "snowfall", "snow_depth", "precip_last_3h", "mins_since_rain"]
    city = weather.groupby("datetime")[measures].mean().dropna(subset="temperature_2m")
    days = set(pd.to_datetime(ingest.holidays(spark, root).toPandas()["date"]))
    known = set(stations["short_name"])
    hour = trips["started_at"].dt.floor("h")
    kept = trips[trips["start_station_id"].isin(known) & trips["end_station_id"].isin(known) & hour.isin(city.index)].set_index("ride_id").sort_index()
    got = rides.set_index("ride_id").sort_index()
    assert list(got.index) == list(kept.index) and len(kept) < len(trips)
    start = kept["started_at"]
    assert (got["is_member"] == (kept["member_casual"] == "member")).all()
    assert (got["is_ebike"] == (kept["rideable_type"] == "electric_bike")).all()
    assert (got["is_holiday"] == start.dt.normalize().isin(days)).all() and got["is_holiday"].any()
    assert (got["is_weekend"] == (start.dt.dayofweek >= 5)).all()
    assert (got["hour"] == start.dt.hour).all() and (got["month"] == start.dt.month).all()
    seconds = (kept["ended_at"] - start).dt.total_seconds()
    assert np.allclose(got["log_duration"], np.log(seconds.clip(lower=1)))
    at = city.loc[start.dt.floor("h")]
    for name in measures:
        assert np.allclose(got["actual_temp" if name == "temperature_2m" else name].astype(float), at[name], equal_nan=True), name
    assert (got["is_raining"].to_numpy() == (at["precipitation_mm"].round(6) > 0.1).to_numpy()).all()


def test_join_attrition_counts_what_each_join_keeps(spark, root, rides):
    trips, stations = ingest.trips(spark, root).toPandas(), ingest.stations(spark, root).toPandas().dropna(subset=["lat", "lon"])
    joined = trips["start_station_id"].isin(stations["short_name"]) & trips["end_station_id"].isin(stations["short_name"])
    month, kept = trips["started_at"].dt.strftime("%Y-%m"), rides["month_label"].value_counts()
    same(feature_reports.join_attrition(spark, root), ["month_label"],
         {(m,): [(month == m).sum(), joined[month == m].sum(), kept.get(m, 0), (month == m).sum() - kept.get(m, 0)] for m in set(month)})


def test_reports_over_the_feature_table(spark, root, rides, built_once):
    kind = np.where(rides["is_holiday"], "holiday", np.where(rides["is_weekend"], "weekend", "weekday"))
    same(feature_reports.holiday_ridership(spark, root), ["day_type"], {
        (k,): [len(g), n := g["started_at"].dt.date.nunique(), len(g) / n, g["minutes"].mean()] for k, g in rides.groupby(kind)})
    same(features.duration_by_rush_and_rain(spark, root), ["is_rush_hour", "is_raining"], {
        k: [len(g), g["minutes"].mean(), g["euclidean_dist_m"].mean()] for k, g in rides.groupby(["is_rush_hour", "is_raining"])})
    same(feature_reports.cell_demand_r8(spark, root), ["origin_h3_r8"], {
        (k,): [len(g), g["dest_h3_r8"].nunique(), g["minutes"].mean()] for k, g in rides.groupby("origin_h3_r8")})
    months = rides["month_label"].value_counts()
    same(feature_reports.duration_bucket_distribution(spark, root), ["month_label", "trip_length_bucket"], {
        k: [len(g), 100 * len(g) / months[k[0]]] for k, g in rides.groupby(["month_label", "bucket"])}, atol=6e-5)
    pairs = [("actual_temp", "apparent_temp"), ("snowfall", "snow_depth"), ("euclidean_dist_m", "manhattan_dist_m")]
    assert np.allclose(list(feature_reports.feature_correlations(spark, root).first()), [rides[a].corr(rides[b]) for a, b in pairs])


def test_correlation_of_constant_or_too_few_values_is_null(spark):
    rows = spark.createDataFrame([(1.0, 2.0, None), (1.0, 3.0, 5.0), (1.0, None, 6.0)], "a double, b double, c double")
    found = feature_reports.correlations(rows, [("constant", "a", "b"), ("one_pair", "b", "c")]).first()
    assert found["constant"] is None and found["one_pair"] is None


def test_score_reports(spark, root, scored, built_once):
    models = {(m,): g for m, g in scored.groupby("model_name")}
    same(score_reports.duration_metrics(spark, root), ["model_name"], {
        m: [np.sqrt(((g.p - g.y) ** 2).mean()), (g.p - g.y).abs().mean(), 100 * ((np.exp(g.p) - np.exp(g.y)).abs() / np.exp(g.y)).mean(),
            1 - (g.p - g.y).var() / g.y.var()] for m, g in models.items()})
    same(score_reports.error_by_duration(spark, root), ["model_name", "trip_length_bucket"], {
        k: [len(g), g.minutes.mean(), (np.exp(g.p) / 60).mean(), (np.exp(g.p) / 60 - g.minutes).mean()] for k, g in scored.groupby(["model_name", "bucket"])}, atol=6e-3)
    drift = {k: (len(g), (g.p - g.y).abs().mean()) for k, g in scored.groupby(["model_name", "month_label"])}
    first = {m: drift[min(k for k in drift if k[0] == m)][1] for m, in models}
    same(score_reports.model_drift_by_month(spark, root), ["model_name", "month_label"], {k: [n, e, e - first[k[0]]] for k, (n, e) in drift.items()})
    sample = score_reports.prediction_sample(spark, root)
    few = pd.concat(g.nsmallest(40, "ride_id") if g["ride_id"].dtype != object else g.sort_values("ride_id").head(40) for g in models.values())
    same(sample.select("model_name", "ride_id", "actual_log", "predicted_log", "actual_minutes", "error_minutes"), ["model_name", "ride_id"], {
        (r.model_name, r.ride_id): [r.y, r.p, r.minutes, np.exp(r.p) / 60 - r.minutes] for r in few.itertuples()}, atol=6e-3)


def test_score_coverage(spark, root, rides, built_once):
    scores, tested = pd.read_parquet(f"{root}/trip_scores.parquet"), set(rides[rides["started_at"] >= HOLDOUT]["ride_id"])
    want = {}
    for name, g in scores.groupby("model_name"):
        mine = {ride: s.drop_duplicates() for ride, s in g.groupby("ride_id")}
        seen = [s for ride, s in mine.items() if ride in tested]
        want[name,] = [len(tested), len(seen), sum(len(s) > 1 for s in seen),
                       sum(s[s["scored_at"] == s["scored_at"].max()]["predicted_log_duration"].isna().all() for s in seen), len(mine) - len(seen)]
    same(score_reports.score_coverage_report(spark, root), ["model_name"], want)


def test_published_views_hold_their_reports(spark, root, built_once):
    rows = {r["view_name"]: r["row_count"] for r in published.publish_model_reports(spark, root).collect()}
    assert rows.keys() == published.REPORT_VIEWS.keys()
    for view, n in rows.items():
        assert spark.table(view).count() == n > 0
    assert spark.table("hpt_results").exceptAll(tuning_reports.best_trials(spark, root)).isEmpty()


def test_trial_reports(spark, root):
    trials = pd.read_parquet(f"{root}/tuning_trials.parquet").drop_duplicates(["study_id", "trial_id"])
    trials["mae"] = [m and m["mean_absolute_error"] for m in trials["hparam_tuning_evaluation_metrics"]]
    trials["mae"] = trials["mae"].astype(float)
    best, summary = {}, {}
    for study, g in trials.groupby("study_id"):
        good = g.dropna(subset="mae").sort_values(["mae", "trial_id"])
        for i, t in enumerate(good.head(5).itertuples(), 1):
            best[study, t.trial_id] = [*(t.hyperparameters[k] for k in ("learn_rate", "max_tree_depth", "l1_reg", "l2_reg")), t.mae, i]
        summary[study,] = [len(g), (g["status"] == "FAILED").sum(), good["mae"].iloc[0], good["trial_id"].iloc[0], good["mae"].mean(),
                           (g["end_time"].max() - g["start_time"].min()).total_seconds()]
    same(tuning_reports.best_trials(spark, root), ["study_id", "trial_id"], best)
    same(tuning_reports.trial_study_summary(spark, root), ["study_id"], summary)


def test_holidays_are_typed_by_date_and_kept_once(spark):
    d = dt.date
    entries = [("US", d(2025, 7, 4), "Independence Day", 2025), ("US-NY", d(2025, 7, 4), "Fourth of July", 2025), ("US-NY", d(2025, 2, 12), "Lincoln's Birthday", 2026),
               ("US-NY", d(2025, 2, 12), "Lincoln's Birthday", 2025), ("US", d(2025, 11, 11), "Veterans Day", 2025), ("US-NJ", d(2025, 4, 18), "Good Friday", 2025)]
    found = ingest.holiday_table(spark.createDataFrame(entries, "calendar string, holiday_date date, name string, year long"))
    assert {tuple(r) for r in found.collect()} == {(d(2025, 7, 4), "Fourth of July", 2025, "federal"), (d(2025, 2, 12), "Lincoln's Birthday", 2025, "state")}


def test_request_stations_match_by_trimmed_name(spark):
    stations = spark.createDataFrame([("1", "Pier ", 1.0, 2.0), ("2", "pier", 3.0, 4.0), ("3", "Park", 5.0, 6.0), ("4", "Depot", None, 7.0)],
                                     "short_name string, name string, lat double, lon double")
    asked = [("\tPIER", "park "), ("Park", "Depot"), (None, "nowhere"), ("Pier", " pier")]
    found = requests.resolve_stations(spark.createDataFrame([(i, *a) for i, a in enumerate(asked)], "request_id long, start_station string, end_station string"), stations)
    none = (None,) * 6
    assert sorted(map(tuple, found.collect())) == [(0, "ok", "2", 3.0, 4.0, "3", 5.0, 6.0), (1, "unknown_station", *none), (2, "missing_name", *none), (3, "same_station", *none)]


def test_split_and_sample_of_the_training_year(table, rides):
    train, test = model.split_by_time(table)
    assert {r[0] for r in test.select("ride_id").collect()} == set(rides[rides["started_at"] >= HOLDOUT]["ride_id"])
    old = rides[(rides["started_at"] < HOLDOUT) & (rides["started_at"] >= pd.Timestamp(2025, 1, 1))]
    assert train.count() == len(old)
    assert model.model_input(train).columns == ["log_duration", *model.PREDICTORS]
    parts = pd.cut(old["hour"], [-1, 5, 10, 15, 23], labels=["night", "morning", "midday", "evening"]).astype(str)
    sizes = np.ceil(old.groupby(["month", "is_weekend", parts, "is_ebike", "is_member"]).size() / 10)
    same(model.sample_strata(model.tuning_sample(train)), model.STRATA, {k: [n, 100 * n / sizes.sum()] for k, n in sizes.items()}, atol=6e-5)


def test_bucket_bounds(spark):
    hours = spark.range(24).select(hour_bucket("id")).collect()
    assert [r[0] for r in hours] == ["night"] * 6 + ["morning"] * 5 + ["midday"] * 5 + ["evening"] * 8
    minutes = spark.createDataFrame([(m,) for m in (0.0, 4.99, 5.0, 10.0, 19.9, 20.0, 40.0)], "m double").select(duration_bucket_from_minutes("m")).collect()
    assert [r[0] for r in minutes] == [BUCKETS[i] for i in (0, 0, 1, 2, 2, 3, 4)]


def test_tables_are_created_once_and_replaced_by_partition(spark, scratch_dir):
    path, rows = f"{scratch_dir}/t", spark.createDataFrame([(1, "a"), (2, "b"), (3, "b")], "id long, part string")

    def read():
        return sorted(map(tuple, tables.read_table(spark, path, rows.schema).collect()))

    tables.ensure_table(spark, path, rows.schema, ["part"])
    assert read() == []
    tables.overwrite_table(rows, path, ["part"])
    tables.ensure_table(spark, path, rows.schema, ["part"])
    assert read() == [(1, "a"), (2, "b"), (3, "b")]
    tables.replace_partitions(spark.createDataFrame([(9, "b")], rows.schema), path, "part", ["b", "c"])
    assert read() == [(1, "a"), (9, "b")]
    tables.replace_partitions(rows.where(F.lit(False)), path, "part", ["a"])
    assert read() == [(9, "b")]
    tables.overwrite_table(rows.where("id = 1"), path, ["part"])
    assert read() == [(1, "a")]
