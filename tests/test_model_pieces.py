"""Sampling and evaluation pieces of the model job, against brute-force answers."""

import hashlib
import math

import numpy as np
import pytest

from spokewise.operators.sampling import stratified_sample
from spokewise.plans.score_reports import regression_report


def test_stratified_sample_is_exact_and_deterministic(spark):
    # A hot stratum with most rows, a stratum of one and a mid-sized one.
    rows = [("hot", f"r{i}") for i in range(30_000)] + [("one", "only")] + \
        [("mid", f"m{i}") for i in range(57)]
    df = spark.createDataFrame(rows, "s string, id string")
    got = stratified_sample(df, ["s"], "id", 0.1)
    picked = {}
    for r in got.collect():
        picked.setdefault(r["s"], set()).add(r["id"])
    for s in ("hot", "one", "mid"):
        ids = [i for k, i in rows if k == s]
        k = math.ceil(len(ids) * 0.1)
        want = set(sorted(ids, key=lambda i: (hashlib.md5(i.encode()).hexdigest(), i))[:k])
        assert picked[s] == want
    again = {tuple(r) for r in stratified_sample(df.repartition(7), ["s"], "id", 0.1).collect()}
    assert again == {tuple(r) for r in got.collect()}


def test_regression_report_matches_numpy(spark):
    rng = np.random.default_rng(3)
    y = rng.normal(6.5, 0.8, 2001)
    p = y + rng.normal(0, 0.3, y.size)
    df = spark.createDataFrame([("m", float(a), float(b)) for a, b in zip(y, p)], "model_name string, y double, p double")
    r = regression_report(df).collect()[0]
    err = p - y
    assert r["n_rows"] == y.size
    assert r["mean_absolute_error"] == pytest.approx(np.mean(np.abs(err)))
    assert r["mean_squared_error"] == pytest.approx(np.mean(err ** 2))
    assert r["mean_squared_log_error"] == pytest.approx(np.mean((np.log1p(p) - np.log1p(y)) ** 2))
    assert r["median_absolute_error"] == pytest.approx(np.median(np.abs(err)))
    assert r["r2_score"] == pytest.approx(1 - np.mean(err ** 2) / np.var(y))
    assert r["explained_variance"] == pytest.approx(1 - np.var(err) / np.var(y))
