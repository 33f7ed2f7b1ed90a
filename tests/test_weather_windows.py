"""Rain history and the as-of weather lookup, against row-by-row brute force."""

import datetime as dt

import pytest

from spokewise.operators.windows import add_rain_history
from spokewise.plans.requests import weather_as_of

BASE = dt.datetime(2025, 6, 1, 0, 0)
# Hourly precipitation for two locations; None is a missing reading, and hour 7
# of "b" is absent from the series (a gap).
SERIES = {
    "a": [0.0, 0.3, None, 0.0, 0.05, 1.2, 0.0, 0.0, 0.11, 0.0],
    "b": [0.2, 0.0, 0.0, 0.0, None, 0.0, 0.4, "gap", 0.0, 0.0],
}


def _weather_rows():
    rows = []
    for loc, vals in SERIES.items():
        for h, v in enumerate(vals):
            if v == "gap":
                continue
            rows.append((loc, BASE + dt.timedelta(hours=h), 20.0 + h, v, 3.0, 0.0, 0.0))
    return rows


def _weather(spark):
    return spark.createDataFrame(_weather_rows(), "location string, datetime timestamp_ntz, temperature_2m double, "
                                 "precipitation_mm double, windspeed double, snowfall double, snow_depth double")


def test_rain_history_matches_brute_force(spark):
    got = {(r["location"], r["datetime"]): r for r in add_rain_history(_weather(spark)).collect()}
    for loc in SERIES:
        rows = sorted([r for r in _weather_rows() if r[0] == loc], key=lambda r: r[1])
        last_rain = None
        for i, r in enumerate(rows):
            prev = [x[3] for x in rows[max(0, i - 3):i] if x[3] is not None]
            rainy = r[3] is not None and r[3] > 0.1
            if rainy:
                last_rain = i
            g = got[(loc, r[1])]
            assert g["is_rainy"] == rainy
            assert g["precip_last_3h"] == pytest.approx(round(sum(prev), 2))
            assert g["mins_since_rain"] == (0.0 if last_rain is None else 60.0 * (i - last_rain))


def test_rain_history_carries_over_blocks(spark):
    """Series over several months, with months of one or two readings and one without rain."""
    at = [dt.datetime(2025, 1, 31, 22), dt.datetime(2025, 1, 31, 23), dt.datetime(2025, 2, 1), dt.datetime(2025, 3, 31, 23),
          dt.datetime(2025, 4, 1), dt.datetime(2025, 4, 1, 1), dt.datetime(2025, 4, 1, 2), dt.datetime(2025, 4, 1, 3), dt.datetime(2026, 1, 1)]
    readings = {"a": [0.5, 0.1, 0.2, None, 0.0, 0.07, 0.0, 0.0, 0.3], None: [0.0, 0.05, 0.0, 0.0, None, 2.0, 0.0, 0.0, 0.0]}
    rows = [(place, t, mm, f"{place}{t}") for place, series in readings.items() for t, mm in zip(at, series)]
    table = spark.createDataFrame(rows, "location string, datetime timestamp_ntz, precipitation_mm double, note string")
    out = add_rain_history(table)
    assert out.columns == [*table.columns, "is_rainy", "precip_last_3h", "mins_since_rain"]
    got = {(r["location"], r["datetime"]): (r["is_rainy"], r["precip_last_3h"], r["mins_since_rain"]) for r in out.collect()}
    want = {}
    for place, series in readings.items():
        for i, mm in enumerate(series):
            rained = [j for j in range(i + 1) if (series[j] or 0.0) > 0.1]
            want[place, at[i]] = ((mm or 0.0) > 0.1, round(sum(x or 0.0 for x in series[max(0, i - 3):i]), 2), 60.0 * (i - rained[-1]) if rained else 0.0)
    assert got == want


def test_weather_as_of_matches_brute_force(spark):
    reqs = [("r1", "a", BASE + dt.timedelta(hours=9, minutes=40)),
            ("r2", "b", BASE + dt.timedelta(hours=7, minutes=5)),   # its own hour is the gap
            ("r3", "a", BASE - dt.timedelta(hours=2)),                # nothing in the window
            ("r4", "b", BASE + dt.timedelta(hours=40)),               # window past the series end
            ("r5", "a", BASE + dt.timedelta(hours=2))]
    requests = spark.createDataFrame(reqs, "request_id string, location string, selected_time timestamp_ntz")
    got = {r["request_id"]: r for r in weather_as_of(requests, _weather(spark)).collect()}
    rows = _weather_rows()
    for rid, loc, ts in reqs:
        t = ts.replace(minute=0, second=0, microsecond=0)
        window = sorted([r for r in rows if r[0] == loc and t - dt.timedelta(hours=24) < r[1] <= t],
                        key=lambda r: r[1], reverse=True)
        if not window:
            assert rid not in got
            continue
        g = got[rid]
        assert g["weather_time"] == window[0][1]
        assert g["actual_temp"] == window[0][2]
        assert g["precip_last_3h"] == pytest.approx(sum(r[3] for r in window[1:4] if r[3] is not None))
        rainy = [i for i, r in enumerate(window) if r[3] is not None and r[3] > 0.1]
        assert g["mins_since_rain"] == (60.0 * rainy[0] if rainy else 0.0)
