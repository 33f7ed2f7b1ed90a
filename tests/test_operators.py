"""Operators checked against brute-force answers on small hand-built rows."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokewise.operators.graph import label_propagation, pagerank
from spokewise.operators.versions import latest_per_key
from spokewise.session import stored


def test_latest_per_key_picks_greatest_and_breaks_ties_by_values(spark):
    df = spark.createDataFrame([
        ("a", 1, "x"), ("a", 3, "y"), ("a", 3, "z"), ("a", 2, "w"),
        ("b", None, "p"), ("b", 0, "q"),
    ], "k string, o int, v string")
    out = {r["k"]: (r["o"], r["v"]) for r in latest_per_key(df, ["k"], ["o"]).collect()}
    assert out == {"a": (3, "z"), "b": (0, "q")}


def test_stored_sides_are_broadcast_by_their_size(spark):
    def plan(side):
        return spark.range(10**9).join(side, "id")._jdf.queryExecution().sparkPlan().toString()

    assert "BroadcastHashJoin" in plan(stored(spark.range(10), "small"))
    large = stored(spark.range(3_000_000).withColumn("x", F.rand(1)), "large")
    assert "BroadcastHashJoin" not in plan(large)


def _numpy_pagerank(nodes, edges, d=0.85, iters=500):
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, t, w in edges:
        m[idx[t], idx[s]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(iters):
        nxt = np.zeros(n)
        for j in range(n):
            if out[j] > 0:
                nxt += m[:, j] / out[j] * r[j]
            else:
                nxt += r[j] / n
        r = (1 - d) / n + d * nxt
    return {nd: r[idx[nd]] for nd in nodes}


def test_pagerank_matches_power_iteration(spark):
    nodes = ["a", "b", "c", "d", "e"]
    # "e" has no out-edges: its mass is spread over every node.
    edges = [("a", "b", 3.0), ("b", "c", 1.0), ("c", "a", 2.0), ("a", "c", 1.0), ("d", "e", 1.0),
             ("b", "e", 1.0)]
    got = {r["node"]: r["rank"] for r in pagerank(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "src string, dst string, w double")).collect()}
    want = _numpy_pagerank(nodes, edges)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for n in nodes:
        assert got[n] == pytest.approx(want[n], abs=1e-8)


def test_label_propagation_separates_two_cliques(spark):
    left = ["a1", "a2", "a3", "a4"]
    right = ["b1", "b2", "b3", "b4"]
    edges = [(x, y, 5.0) for grp in (left, right) for i, x in enumerate(grp) for y in grp[i + 1:]]
    edges.append(("a1", "b1", 1.0))  # one weak bridge
    nodes = spark.createDataFrame([(n,) for n in left + right + ["lone"]], "node string")
    out = {r["node"]: r["label"] for r in label_propagation(
        nodes, spark.createDataFrame(edges, "a string, b string, w double")).collect()}
    assert len({out[n] for n in left}) == 1
    assert len({out[n] for n in right}) == 1
    assert out["a1"] != out["b1"]
    assert out["lone"] == "lone"
