"""Plans for bikes and docks: truck moves, expected demand, dock use and travel times between cells."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.functions.time import duration_seconds, hour_floor, hour_of, is_weekend, month_label
from spokewise.operators.quantiles import exact_percentiles
from spokewise.plans import features, ingest
from spokewise.plans.trip_reports import SPAN_FIRST, SPAN_LAST, station_capacities, station_turnover
from spokewise.session import stored
from spokewise.sources.tables import read_raw

FORECAST_MONTH = dt.date(2026, 3, 1)


def _weekdays_of_month(month: str) -> Column:
    """Days from Monday to Friday in the calendar month 'yyyy-MM'."""
    first = F.to_date(F.concat(F.col(month), F.lit("-01")))
    return F.size(F.filter(F.sequence(first, F.last_day(first)), lambda d: F.weekday(d) < 5))


def rebalancing_plan(trips: DataFrame) -> DataFrame:
    """Departures, arrivals and expected net inflow per month, station and hour of a weekday.

    Each end of a ride counts under its own date and hour. A positive inflow
    means that bikes pile up, a negative one that the station drains.
    """
    ends = trips.select(F.inline(F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.col("started_at").alias("at"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("end_station_id").alias("station_id"), F.col("ended_at").alias("at"), F.lit(0).alias("dep"), F.lit(1).alias("arr")))))
    keys = ["month_label", "station_id", "hour"]
    flows = (ends.where(F.weekday("at") < 5)
             .groupBy(month_label("at").alias("month_label"), "station_id", hour_of("at").cast("bigint").alias("hour"))
             .agg(F.sum("dep").alias("departures"), F.sum("arr").alias("arrivals")))
    return flows.select(*keys, "departures", "arrivals",
                        ((F.col("arrivals") - F.col("departures")) / _weekdays_of_month("month_label")).alias("expected_net_inflow"))


def station_rebalancing_plan(spark: SparkSession, root: str) -> DataFrame:
    return rebalancing_plan(ingest.trips(spark, root))


def stock_needs(trips: DataFrame) -> DataFrame:
    """Bikes and free docks that each station needs at midnight to get through each day without a truck.

    The first is how far arrivals minus departures since midnight fall below
    zero, the second how far they rise above it. Rides at the same instant count
    together. Balances are followed within each hour and then from hour to hour,
    so that no task has to order a whole day of a busy station.
    """
    moves = trips.select(F.inline(F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.col("started_at").alias("at"), F.lit(-1).alias("bikes")),
        F.struct(F.col("end_station_id").alias("station_id"), F.col("ended_at").alias("at"), F.lit(1).alias("bikes")))))
    day, hour = ["station_id", "date"], ["station_id", "date", "hour"]
    instants = moves.groupBy("station_id", "at").agg(F.sum("bikes").alias("bikes")).withColumns({"date": F.to_date("at"), "hour": hour_of("at")})
    hours = (instants.withColumn("balance", F.sum("bikes").over(Window.partitionBy(*hour).orderBy("at")))
             .groupBy(*hour).agg(F.sum("bikes").alias("net"), F.min("balance").alias("lowest"), F.max("balance").alias("highest")))
    before = F.sum("net").over(Window.partitionBy(*day).orderBy("hour")) - F.col("net")
    return hours.withColumn("before", before).groupBy(*day).agg(
        F.greatest(F.lit(0), -F.min(F.col("before") + F.col("lowest"))).alias("bikes_needed"),
        F.greatest(F.lit(0), F.max(F.col("before") + F.col("highest"))).alias("docks_needed"))


def station_stock_needs(spark: SparkSession, root: str) -> DataFrame:
    """The stock each station needs per day, and whether its docks suffice for both."""
    capacities = stored(station_capacities(read_raw(spark, root, "station_feed")), "capacities").withColumnRenamed("short_name", "station_id")
    return (stock_needs(ingest.trips(spark, root)).join(capacities, "station_id", "left")
            .select("station_id", "date", "bikes_needed", "docks_needed", F.col("capacity").cast("long").alias("capacity"),
                    (F.col("bikes_needed") + F.col("docks_needed") <= F.col("capacity")).alias("fits")))


def trip_duration_by_cell_pair(spark: SparkSession, root: str) -> DataFrame:
    """Trips with their median and 90th-percentile minutes per ordered pair of cells at the middle resolution.

    A fallback for the travel time between stations that no ride has joined yet.
    """
    trips = ingest.trips(spark, root).where(F.col("ended_at") > F.col("started_at"))
    located = features.with_stations(trips, features.station_cells(ingest.stations(spark, root)))
    pair = ["origin_h3_r8", "dest_h3_r8"]
    minutes = located.select(*pair, (duration_seconds("started_at", "ended_at") / 60).alias("minutes"))
    return exact_percentiles(minutes, pair, "minutes", {"median_minutes": 0.5, "p90_minutes": 0.9}).select(
        *pair, F.col("n").alias("trips"), "median_minutes", "p90_minutes")


def dock_days_out(outages: DataFrame, capacities: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """`out_dock_days` per station: time its docks were out from `first` to the end of `last`.

    Time that several outages of one dock cover counts once. Outages that were
    repaired at or before their report, or that name no dock of the station, are
    ignored. Stations without outages are absent.
    """
    opens = F.lit(dt.datetime.combine(first, dt.time())).cast("timestamp_ntz")
    closes = F.lit(dt.datetime.combine(last + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz")
    spans = (outages.where("short_name IS NOT NULL AND reported_at IS NOT NULL AND (repaired_at IS NULL OR repaired_at > reported_at)")
             .select("short_name", "dock_number", F.greatest("reported_at", opens).alias("since"),
                     F.least(F.coalesce("repaired_at", closes), closes).alias("until"))
             .where("until > since")
             .join(capacities, "short_name").where("dock_number BETWEEN 1 AND capacity"))
    # The outages of one dock are few, however many docks there are.
    earlier = Window.partitionBy("short_name", "dock_number").orderBy("since", "until").rowsBetween(Window.unboundedPreceding, -1)
    fresh = spans.withColumn("since", F.greatest("since", F.max("until").over(earlier))).where("until > since")
    return fresh.groupBy("short_name").agg((F.sum(duration_seconds("since", "until")) / 86_400).alias("out_dock_days"))


def turnover_per_working_dock(spark: SparkSession, root: str, first: dt.date = SPAN_FIRST, last: dt.date = SPAN_LAST) -> DataFrame:
    """Departures per dock and day for each station, without the days that docks were out of service."""
    stations = station_turnover(spark, root, first, last).select("short_name", "capacity", "departures")
    stations = stored(stations, "station-departures")
    out = dock_days_out(read_raw(spark, root, "dock_outages"), stations.select("short_name", "capacity"), first, last)
    days = (last - first).days + 1
    return (stations.join(out, "short_name", "left")
            .withColumn("out_dock_days", F.coalesce("out_dock_days", F.lit(0.0)))
            .withColumn("working_dock_days", days * F.col("capacity") - F.col("out_dock_days"))
            .withColumn("turnover", F.try_divide("departures", "working_dock_days")))


def demand_forecast(trips: DataFrame, month: dt.date, since: dt.date) -> DataFrame:
    """Rides and predicted rides per station and hour of the month that starts on `month`.

    The prediction learns only from rides before the month: a station's hourly
    rate from `since` on, times how busy that hour of a weekday or weekend day
    is across the city. Each station's count is blended with one ride's worth of
    the average station, so that a station with hardly any rides isn't trusted
    blindly. Stations that start no ride before the month are absent.
    """
    begins = F.lit(dt.datetime.combine(month, dt.time())).cast("timestamp_ntz")
    next_month = (month + dt.timedelta(days=31)).replace(day=1)
    hours = 24 * (month - since).days
    days = [since + dt.timedelta(days=d) for d in range((month - since).days)]
    weekend_days = sum(d.weekday() >= 5 for d in days)
    counts = stored(trips.where(F.col("started_at") < F.lit(dt.datetime.combine(next_month, dt.time())).cast("timestamp_ntz"))
                    .groupBy(F.col("start_station_id").alias("station_id"), hour_floor("started_at").alias("start_hour"))
                    .agg(F.count("*").alias("rides")), "station-hours")
    history = counts.where(F.col("start_hour") < begins)
    learned = F.when(F.col("start_hour") >= F.lit(dt.datetime.combine(since, dt.time())).cast("timestamp_ntz"), F.col("rides")).otherwise(0)
    stations = history.groupBy("station_id").agg(F.sum(learned).alias("n"))
    mean = stations.agg(F.avg("n").alias("mean"))
    rate = (F.col("n") + 1) * F.col("mean") / (F.col("mean") + 1) / hours
    # Rides of an hour of the day on a day of its kind, against the mean of all hours.
    slot = [is_weekend("start_hour").alias("weekend"), hour_of("start_hour").alias("hour")]
    slots = history.groupBy(*slot).agg(F.sum(learned).alias("in_slot"))
    busy = slots.select("weekend", "hour", F.try_divide(
        F.col("in_slot") * hours / F.when(F.col("weekend"), weekend_days).otherwise(len(days) - weekend_days),
        F.sum("in_slot").over(Window.partitionBy())).alias("busy"))
    month_hours = F.sequence(begins, F.lit(dt.datetime.combine(next_month, dt.time()) - dt.timedelta(hours=1)).cast("timestamp_ntz"), F.expr("INTERVAL 1 HOUR"))
    grid = stations.join(F.broadcast(mean), how="inner").select("station_id", rate.alias("rate"), F.explode(month_hours).alias("start_hour"))
    return (grid.select("*", *slot).join(F.broadcast(busy), ["weekend", "hour"], "left")
            .join(counts, ["station_id", "start_hour"], "left")
            .select("station_id", "start_hour", F.coalesce("rides", F.lit(0)).cast("bigint").alias("rides"),
                    (F.col("rate") * F.coalesce("busy", F.lit(0.0))).alias("predicted_rides")))


def forecast_station_demand(spark: SparkSession, root: str) -> DataFrame:
    return demand_forecast(ingest.trips(spark, root), FORECAST_MONTH, SPAN_FIRST)


STATION_REBALANCING_PLAN_SQL = "WITH trips AS (" + ingest.CURRENT_TRIPS_SQL + """)
, ends AS (
  SELECT start_station_id AS station_id, started_at AS moment, 1 AS dep, 0 AS arr FROM trips
  UNION ALL SELECT end_station_id, ended_at, 0, 1 FROM trips
), weekdays AS (
  SELECT strftime(d, '%Y-%m') AS month_label, count(*) AS days
  FROM range(DATE '2024-01-01', DATE '2028-01-01', INTERVAL 1 DAY) AS t(d) WHERE isodow(d) <= 5 GROUP BY ALL
), flows AS (
  SELECT strftime(moment, '%Y-%m') AS month_label, station_id, hour(moment) AS hour,
         sum(dep)::BIGINT AS departures, sum(arr)::BIGINT AS arrivals
  FROM ends WHERE isodow(moment) <= 5 GROUP BY ALL
)
SELECT month_label, station_id, hour, departures, arrivals, (arrivals - departures) / days AS expected_net_inflow
FROM flows JOIN weekdays USING (month_label)
"""
