"""Reports compared with their reference SQL, run by DuckDB over the same tables.

Runs on the smallest scale and on the copy with nulls, repeated rows and
repeated keys.
"""

import math
import os

import duckdb
import pandas as pd
import pytest

from spokewise.plans import fleet_plans, station_reports, trip_reports, weather_reports

CASES = [
    (trip_reports.hourly_station_departures, trip_reports.HOURLY_STATION_DEPARTURES_SQL,
     ["start_station_id", "start_hour"]),
    (trip_reports.daily_station_flow, trip_reports.DAILY_STATION_FLOW_SQL, ["station_id", "date"]),
    (trip_reports.top_od_pairs, trip_reports.TOP_OD_PAIRS_SQL, ["rank"]),
    (trip_reports.monthly_ridership_summary, trip_reports.MONTHLY_RIDERSHIP_SUMMARY_SQL, ["month_label"]),
    (trip_reports.od_median_duration, trip_reports.OD_MEDIAN_DURATION_SQL,
     ["start_station_id", "end_station_id"]),
    (trip_reports.negative_duration_report, trip_reports.NEGATIVE_DURATION_REPORT_SQL, ["month_label"]),
    (trip_reports.late_archive_report, trip_reports.LATE_ARCHIVE_REPORT_SQL, ["archive_month"]),
    (trip_reports.duplicate_ride_report, trip_reports.DUPLICATE_RIDE_REPORT_SQL, ["ride_id"]),
    (trip_reports.hourly_demand_profile, trip_reports.HOURLY_DEMAND_PROFILE_SQL, ["is_weekend", "hour"]),
    (fleet_plans.station_rebalancing_plan, fleet_plans.STATION_REBALANCING_PLAN_SQL, ["month_label", "station_id", "hour"]),
    (station_reports.station_directory, station_reports.STATION_DIRECTORY_SQL, ["short_name"]),
    (weather_reports.weather_daily_summary, weather_reports.WEATHER_DAILY_SUMMARY_SQL, ["location", "date"]),
]


def _duck(root, sql):
    con = duckdb.connect()
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{root}/{f}')")
    return con.execute(sql).df()


def _norm(df, keys):
    df = df.copy()
    for c in df.columns:
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            df[c] = pd.to_datetime(df[c]).astype("datetime64[us]")
        elif df[c].dtype == object and len(df) and hasattr(df[c].iloc[0], "isoformat"):
            df[c] = pd.to_datetime(df[c]).astype("datetime64[us]")
    return df.sort_values(keys).reset_index(drop=True)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_dir, scale, query, sql, keys):
    root = os.path.join(data_dir, scale)
    got = query(spark, root).toPandas()
    want = _duck(root, sql)
    assert list(got.columns) == list(want.columns)
    got, want = _norm(got, keys), _norm(want, keys)
    assert len(got) == len(want)
    for c in got.columns:
        g, w = got[c].tolist(), want[c].tolist()
        if pd.api.types.is_float_dtype(got[c]) or pd.api.types.is_float_dtype(want[c]):
            for a, b in zip(g, w):
                if a is None or b is None or (isinstance(a, float) and math.isnan(a)):
                    assert (a is None or math.isnan(a)) and (b is None or math.isnan(b)), c
                else:
                    assert a == pytest.approx(b, rel=1e-9, abs=1e-9), c
        else:
            assert [str(x) for x in g] == [str(x) for x in w], c
