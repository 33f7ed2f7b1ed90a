"""Explained predictions, ranges around them, skew of served predictors and stock needs, against plain Python."""

import datetime as dt
import math
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokewise.functions.time import duration_bucket_from_minutes
from spokewise.plans import features, ingest, model, trip_reports
from spokewise.plans.explanations import explain
from spokewise.plans.fleet_plans import station_stock_needs, stock_needs
from spokewise.plans.prediction_ranges import ranges
from spokewise.plans.serving_skew import COMPARED, skew
from spokewise.schemas import PREDICTORS


def test_effects_add_up_to_the_prediction(spark, data_dir, scratch_dir):
    table = features.build_features(spark, os.path.join(data_dir, "sf0.001")).orderBy("ride_id").limit(600).persist()
    fitted = model.duration_pipeline(0.3, 4, 5).fit(model.prepared(model.model_input(table)))
    fitted.save(f"{scratch_dir}/model")
    got = explain(spark, f"{scratch_dir}/model", table.select("ride_id", *PREDICTORS)).toPandas().set_index("ride_id")
    effects = got[[f"{p}_effect" for p in PREDICTORS]]
    assert len(got) == 600 and got["base_value"].nunique() == 1
    assert np.allclose(got["base_value"] + effects.sum(axis=1), got["predicted_log_duration"], atol=1e-9)
    used = {r["feature"] for r in model.tree_importance(spark, f"{scratch_dir}/model").where("importance_weight > 0").collect()}
    assert {p for p in PREDICTORS if (effects[f"{p}_effect"] != 0).any()} == used

    # The mean output over the training rides that reach a node, found by following all of them.
    inputs = fitted.transform(model.prepared(table)).select("ride_id", "features").toPandas()
    vectors, want = np.stack([v.toArray() for v in inputs["features"]]), np.zeros((600, len(PREDICTORS)))
    column = {r["idx"]: PREDICTORS.index(r["feature"]) for r in model.vector_slots(spark, fitted).collect()}
    nodes = defaultdict(dict)
    for n in model.saved_nodes(spark, f"{scratch_dir}/model").collect():
        nodes[n["treeID"]][n["id"]] = n

    def follow(tree, node, rows):
        """Outputs of the rides in `rows` below a node, adding the changes of the mean to `want`."""
        n = nodes[tree][node]
        if n["leftChild"] < 0:
            return np.full(len(rows), n["prediction"])
        split, values = n["split"], vectors[rows, n["split"]["featureIndex"]]
        side = np.isin(values, split["leftCategoriesOrThreshold"]) if split["numCategories"] >= 0 else values <= split["leftCategoriesOrThreshold"][0]
        out = np.empty(len(rows))
        for child, mask in ((n["leftChild"], side), (n["rightChild"], ~side)):
            out[mask] = follow(tree, child, rows[mask])
        for mask in (side, ~side):
            want[rows[mask], column[split["featureIndex"]]] += fitted.stages[-1].treeWeights[tree] * (out[mask].mean() - out.mean())
        return out

    for tree in nodes:
        follow(tree, 0, np.arange(600))
    assert np.allclose(effects.loc[inputs["ride_id"]].to_numpy(), want, atol=1e-6)
    table.unpersist()


def test_ranges_hold_nine_of_ten_past_trips(spark):
    rng = np.random.default_rng(5)
    rows = [("m", month, float(y), float(y + round(e, 2))) for month, n in (("2026-01", 9), ("2026-02", 60), ("2026-03", 40))
            for y, e in zip(rng.choice([5.5, 6.5], n), rng.normal(0, 0.3, n))]
    rows += [("few", "2026-01", 6.0, 6.1)] * 8 + [("few", "2026-02", 6.0, 6.2)]
    want = defaultdict(list)
    bucket = {p: b for b, p in spark.createDataFrame([(r[3],) for r in rows], "p double").select(
        duration_bucket_from_minutes(F.exp("p") / 60.0), "p").collect()}
    for name, month, y, p in rows:
        want[name, bucket[p], month].append(abs(p - y))
    found = ranges(spark.createDataFrame(rows, "model_name string, month_label string, y double, p double")).collect()
    assert {tuple(r)[:3] for r in found} == set(want)
    for r in found:
        past = sorted(e for (name, b, month), errors in want.items() if (name, b) == tuple(r)[:2] and month < r["month_label"] for e in errors)
        own, k = want[tuple(r)[:3]], math.ceil(9 * (len(past) + 1) / 10)
        assert (r["n_rows"], r["n_past"]) == (len(own), len(past))
        if k > len(past):
            assert r["range_factor"] is None and r["coverage"] is None
        else:
            assert r["range_factor"] == pytest.approx(math.exp(past[k - 1])) and r["coverage"] == pytest.approx(np.mean([e <= past[k - 1] for e in own]))


def test_served_predictors_are_compared_with_trained_ones(spark):
    at = dt.datetime(2025, 7, 4, 9)
    measures = ["temperature_2m", "apparent_temp", "precipitation_mm", "windspeed", "snowfall", "snow_depth", "precip_last_3h", "mins_since_rain"]
    weather = spark.createDataFrame([("a", at, 20.0, *[1.0] * 7), ("b", at, 22.0, *[1.0] * 7), ("a", at + dt.timedelta(hours=1), None, *[1.0] * 7)],
                                    "location string, datetime timestamp_ntz, " + ", ".join(f"{m} double" for m in measures))
    holidays = spark.createDataFrame([(at.date(), "state"), (at.date(), "federal")], "date date, holiday_type string")
    times = spark.createDataFrame([(1, at + dt.timedelta(minutes=5)), (2, at), (3, at + dt.timedelta(hours=1)), (4, at + dt.timedelta(days=3))], "request_id long, selected_time timestamp_ntz")
    served = spark.createDataFrame([(i, i != 1, 20.0, 1.0, None, 1.0, 1.0, 1.0, 1.0) for i in (1, 2, 3, 4)], "request_id long, is_holiday boolean, " + ", ".join(f"{c} double" for c in COMPARED[1:]))
    found = {r["predictor"]: tuple(r)[1:] for r in skew(served, times, weather, holidays).collect()}
    assert found == {c: (2, 0, 0.0, 0.0) for c in COMPARED} | {"is_holiday": (2, 1, -0.5, 0.5), "actual_temp": (2, 2, -1.0, 1.0), "windspeed": (0, 0, None, None)}
    assert skew(served.limit(0), times, weather, holidays).count() == 8


def test_stock_needs(spark, data_dir):
    day = dt.datetime(2025, 3, 1)
    hours = [(8, 20, "a", "x"), (9, 21, "a", "y"), (7, 10, "z", "a"), (7, 11, "z", "a"), (7, 12, "z", "a")]
    rides = spark.createDataFrame([(s, e, day + dt.timedelta(hours=b), day + dt.timedelta(hours=f)) for b, f, s, e in hours],
                                  "start_station_id string, end_station_id string, started_at timestamp_ntz, ended_at timestamp_ntz")
    found = {r["station_id"]: tuple(r)[2:] for r in stock_needs(rides).collect()}
    assert found == {"a": (2, 1), "x": (0, 1), "y": (0, 1), "z": (3, 0)}

    root = os.path.join(data_dir, "odd")
    moves = defaultdict(lambda: defaultdict(int))
    for r in ingest.trips(spark, root).collect():
        moves[r["start_station_id"], r["started_at"].date()][r["started_at"]] -= 1
        moves[r["end_station_id"], r["ended_at"].date()][r["ended_at"]] += 1
    balances = {key: np.cumsum([steps[t] for t in sorted(steps)]) for key, steps in moves.items()}
    got = {(r["station_id"], r["date"]): (r["bikes_needed"], r["docks_needed"]) for r in station_stock_needs(spark, root).collect()}
    assert got == {key: (max(0, -b.min()), max(0, b.max())) for key, b in balances.items()}
    assert all(-got[r["station_id"], r["date"]][0] <= r["net_flow"] <= got[r["station_id"], r["date"]][1] for r in trip_reports.daily_station_flow(spark, root).collect())
