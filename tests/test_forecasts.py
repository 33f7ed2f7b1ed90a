"""Weather forecasts and predictor drift against plain Python."""

import datetime as dt

import pytest

from spokewise.plans.feature_reports import predictor_drift
from spokewise.plans.forecasts import current_forecasts, forecast_hours, lead_errors
from spokewise.plans.requests import as_of_series
from spokewise.schemas import WEATHER_FORECAST_SCHEMA

DAY = dt.datetime(2025, 6, 1)


def _forecast(number, issued, temperatures, place="harbor"):
    times = [(issued.replace(minute=0) + dt.timedelta(hours=h)).strftime("%Y-%m-%dT%H:%M") for h in range(len(temperatures))]
    other = [0.0] * len(times)
    return number, issued, (place, 40.0, -74.0), (times, temperatures, other, [None] * len(times), other, other)


@pytest.fixture(scope="module")
def forecasts(spark):
    at5, next5 = DAY.replace(hour=5, minute=20), DAY.replace(day=2, hour=5, minute=40)
    rows = [_forecast(1, at5, [1.0, 2.0, float("nan"), 4.0]), _forecast(2, at5, [5.0, 6.0, 7.0, 8.0]),
            _forecast(2, at5, [5.0, 6.0, 7.0, 8.0]), _forecast(3, next5, [9.0, 10.0])]
    return spark.createDataFrame(rows, WEATHER_FORECAST_SCHEMA)


def test_errors_by_lead(spark, forecasts):
    weather = spark.createDataFrame([("harbor", DAY.replace(hour=h), 0.0, 0.5, 1.0, None, 0.0) for h in (5, 6, 7)],
                                    "location string, datetime timestamp_ntz, temperature_2m double, precipitation_mm double, windspeed double, snowfall double, snow_depth double")
    got = {r["lead_hours"]: r for r in lead_errors(forecasts, weather).collect()}
    assert sorted(got) == [1, 2]
    assert (got[1]["n_hours"], got[1]["temperature_mae"], got[1]["precipitation_mae"]) == (2, 4.0, 0.5)
    assert (got[2]["n_hours"], got[2]["temperature_mae"]) == (2, 7.0)
    assert got[1]["windspeed_mae"] is None and got[1]["snowfall_mae"] is None


def test_requests_see_only_forecasts_issued_before(spark, forecasts):
    rows = [(1, DAY.replace(hour=7, minute=30), "harbor", DAY.replace(hour=5, minute=20)),
            (2, DAY.replace(hour=7), "harbor", DAY.replace(hour=5, minute=19)),
            (3, DAY.replace(day=2, hour=6), "harbor", DAY.replace(day=2, hour=5, minute=39)),
            (4, DAY.replace(day=2, hour=9), "harbor", DAY.replace(day=8)),
            (5, DAY.replace(hour=7), "uptown", DAY.replace(day=8)), (6, DAY.replace(hour=7), None, DAY.replace(day=8))]
    requests = spark.createDataFrame(rows, "request_id bigint, selected_time timestamp_ntz, location string, submitted_at timestamp_ntz")
    current = current_forecasts(requests, forecasts)
    assert {r["request_id"]: r["forecast_id"] for r in current.collect()} == {1: 2, 3: 2, 4: 3}
    got = {r["request_id"]: r for r in as_of_series(current, forecast_hours(forecasts), "forecast_id").collect()}
    assert {k: (r["forecast_id"], r["weather_time"].hour, r["actual_temp"]) for k, r in got.items()} == {1: (2, 7, 7.0), 3: (2, 8, 8.0), 4: (3, 6, 10.0)}


def test_drift_is_the_greatest_gap_of_shares(spark):
    train, month = [0.0, 0.0, 1.0, 1.0, None], [0.0, 1.0, 1.0, 1.0]
    rows = [(dt.datetime(2025, 5, 1), x, float(i), None) for i, x in enumerate(train)]
    rows += [(dt.datetime(2026, 1, 9), x, 100.0 + i, 1.0) for i, x in enumerate(month)]
    rows += [(dt.datetime(2026, 2, 9), 0.5, 2.0, None)]
    table = spark.createDataFrame(rows, "started_at timestamp_ntz, flag double, far double, absent double")
    got = {(r["predictor"], r["month_label"]): tuple(r)[2:] for r in predictor_drift(table, ["flag", "far", "absent"]).collect()}
    assert got == {("flag", "2026-01"): (4, 4, 0.25), ("flag", "2026-02"): (4, 1, 0.5), ("far", "2026-01"): (5, 4, 1.0),
                   ("far", "2026-02"): (5, 1, pytest.approx(0.4)), ("absent", "2026-01"): (0, 4, None), ("absent", "2026-02"): (0, 0, None)}
