"""Column functions: distances, grid cells, hashing and time helpers."""

import datetime as dt
import hashlib
import math

import pytest
from pyspark.sql import functions as F

from spokewise.functions.geo import dist_ratio, haversine_m, hex_cell, manhattan_m
from spokewise.functions.hashing import md5_mod, od_pair
from spokewise.functions.time import duration_seconds, hour_floor, log_duration, month_label


def _haversine(lat1, lon1, lat2, lon2, r=6_371_000.0):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp, dl = p2 - p1, math.radians(lon2 - lon1)
    a = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * r * math.asin(math.sqrt(min(a, 1.0)))


def test_distances(spark):
    pts = [(40.7128, -74.0060, 40.7306, -73.9352), (40.0, -74.0, 40.0, -74.0), (0.0, 0.0, 0.0, 180.0)]
    df = spark.createDataFrame(pts, "a double, b double, c double, d double")
    rows = df.select(haversine_m("a", "b", "c", "d").alias("h"), manhattan_m("a", "b", "c", "d").alias("m")) \
        .withColumn("ratio", dist_ratio("h", "m")).collect()
    for (a, b, c, d), r in zip(pts, rows):
        assert r["h"] == pytest.approx(_haversine(a, b, c, d), rel=1e-12, abs=1e-6)
        assert r["m"] == pytest.approx(_haversine(a, b, c, b) + _haversine(a, b, a, d), rel=1e-12, abs=1e-6)
    assert rows[1]["ratio"] == 1.0


def test_hex_cells_are_stable_and_nest_by_distance(spark):
    df = spark.createDataFrame([(40.75, -73.98), (40.75, -73.98), (40.7501, -73.9801), (40.80, -73.90)],
                               "lat double, lon double")
    cells = [r[0] for r in df.select(hex_cell("lat", "lon", 8)).collect()]
    assert cells[0] == cells[1]
    assert cells[0] == cells[2]
    assert cells[0] != cells[3]
    assert cells[0].startswith("8:")


def test_md5_mod_equals_python(spark):
    texts = ["HB101_HB102", "", "über_straße", "x" * 500]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(md5_mod("t", 1000)).collect()]
    want = [float(int(hashlib.md5(t.encode()).hexdigest(), 16) % 1000) for t in texts]
    assert got == want
    assert df.select(od_pair(F.lit("a"), F.lit("b"))).first()[0] == "a_b"


def test_time_helpers(spark):
    s = dt.datetime(2025, 3, 9, 1, 59, 30)
    e = dt.datetime(2025, 3, 9, 3, 0, 0)
    df = spark.createDataFrame([(s, e), (e, s), (s, s)], "s timestamp_ntz, e timestamp_ntz")
    rows = df.select(hour_floor("s").alias("h"), month_label("s").alias("m"),
                     duration_seconds("s", "e").alias("d"), log_duration("s", "e").alias("l")).collect()
    assert rows[0]["h"] == dt.datetime(2025, 3, 9, 1)
    assert rows[0]["m"] == "2025-03"
    assert rows[0]["d"] == 3630.0
    assert rows[1]["d"] == -3630.0
    assert rows[0]["l"] == pytest.approx(math.log(3630.0))
    assert rows[1]["l"] == 0.0 and rows[2]["l"] == 0.0
