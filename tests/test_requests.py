"""Planned trips that get no prediction, on a few made-up requests."""

import datetime as dt

from spokewise.plans.requests import request_features

T = dt.datetime(2025, 6, 2, 9)


def test_every_request_is_served_or_rejected_with_a_reason(spark):
    stations = spark.createDataFrame([("1.1", "Pier", 40.70, -74.00), ("2.2", "Park", 40.72, -73.98)], "short_name string, name string, lat double, lon double")
    weather = spark.createDataFrame([("central", T, 20.0, 0.0, 5.0, 0.0, 0.0)],
                                    "location string, datetime timestamp_ntz, temperature_2m double, precipitation_mm double, windspeed double, snowfall double, snow_depth double")
    holidays = spark.createDataFrame([], "date date, name string, year long, holiday_type string")
    cases = {
        None: ("Pier", " PARK ", T, "central"), "missing_name": ("Pier", None, None, "central"), "unknown_station": ("Pier", "Depot", T, "central"),
        "same_station": ("pier", "Pier", T, "central"), "missing_time": ("Pier", "Park", None, None), "no_weather": ("Pier", "Park", T - dt.timedelta(days=2), "central"),
    }
    requests = spark.createDataFrame([(i, *c[:3], True, False, c[3], T) for i, c in enumerate(cases.values())],
                                     "request_id long, start_station string, end_station string, selected_time timestamp_ntz, is_ebike boolean, is_member boolean, location string, submitted_at timestamp_ntz")
    served, rejected = request_features(requests, stations, weather, holidays)
    assert {r["request_id"]: r["reason"] for r in rejected.collect()} == {i: reason for i, reason in enumerate(cases) if reason}
    assert [r["request_id"] for r in served.collect()] == [0]
