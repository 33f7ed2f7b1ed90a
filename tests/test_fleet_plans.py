"""Plans for bikes and docks, on small tables whose answers are worked out by hand or in plain Python."""

import datetime as dt
import os
from collections import defaultdict

import numpy as np
import pytest

from spokewise.plans import features, fleet_plans, ingest

DAY = dt.datetime(2025, 1, 6)
TRIPS = "ride_id string, start_station_id string, end_station_id string, started_at timestamp_ntz, ended_at timestamp_ntz"


def test_time_under_several_outages_counts_once(spark):
    def at(days):
        return DAY + dt.timedelta(days=days)

    outages = [("a", 1, at(0), at(2)), ("a", 1, at(1), at(3)), ("a", 1, at(0.5), at(1)), ("a", 1, at(0), at(2)),
               ("a", 2, at(8), None), ("a", 3, at(0), at(5)), ("a", 0, at(0), at(5)), ("b", 1, at(2), at(1)),
               ("c", 1, at(-9), at(0.25)), (None, 1, at(0), at(1)), ("c", None, at(0), at(1)), ("depot", 1, at(0), at(1))]
    table = spark.createDataFrame(outages, "short_name string, dock_number bigint, reported_at timestamp_ntz, repaired_at timestamp_ntz")
    capacities = spark.createDataFrame([("a", 2), ("b", 5), ("c", 5)], "short_name string, capacity bigint")
    got = fleet_plans.dock_days_out(table, capacities, DAY.date(), DAY.date() + dt.timedelta(days=9)).collect()
    assert {r["short_name"]: r["out_dock_days"] for r in got} == {"a": 5.0, "c": 0.25}


def test_percentiles_of_cell_pairs(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    cells = {r["short_name"]: r["h3_r8"] for r in features.station_cells_job(spark, root).collect()}
    minutes = defaultdict(list)
    for t in ingest.trips(spark, root).collect():
        if t["start_station_id"] in cells and t["end_station_id"] in cells and t["ended_at"] > t["started_at"]:
            minutes[cells[t["start_station_id"]], cells[t["end_station_id"]]].append((t["ended_at"] - t["started_at"]).total_seconds() / 60)
    got = {(r[0], r[1]): r[2:] for r in fleet_plans.trip_duration_by_cell_pair(spark, root).collect()}
    assert got.keys() == minutes.keys()
    for pair, values in minutes.items():
        assert got[pair] == pytest.approx((len(values), np.percentile(values, 50), np.percentile(values, 90)))


def test_demand_is_learned_from_the_past_only(spark, data_dir):
    trips = ingest.trips(spark, os.path.join(data_dir, "sf0.01")).cache()
    month, since = dt.date(2026, 3, 1), dt.date(2025, 1, 1)
    got = fleet_plans.demand_forecast(trips, month, since).toPandas()
    assert (got.groupby("station_id").size() == 744).all()
    assert not got.duplicated(["station_id", "start_hour"]).any()
    assert np.isfinite(got.predicted_rides).all() and (got.predicted_rides >= 0).all()
    past = trips.where("started_at < TIMESTAMP_NTZ '2026-03-01'")
    constant = past.count() / (got.station_id.nunique() * 10_176)
    assert ((got.predicted_rides - got.rides) ** 2).mean() < ((constant - got.rides) ** 2).mean()
    without = fleet_plans.demand_forecast(past, month, since).toPandas()
    order = ["station_id", "start_hour"]
    assert without.rides.sum() == 0 < got.rides.sum()
    assert np.allclose(without.sort_values(order).predicted_rides, got.sort_values(order).predicted_rides)
