"""Reports over the trip table and the raw archive rows.

All are grouped aggregates whose partial (map-side) aggregation keeps a hot
station or month from concentrating rows in one task; exact medians use the
histogram-refinement operator rather than a per-group value buffer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.functions.time import duration_seconds, hour_floor, hour_of, is_weekend, month_label
from spokewise.operators.quantiles import exact_percentiles
from spokewise.operators.versions import latest_per_key
from spokewise.plans import ingest
from spokewise.schemas import TRIP_ROW_SCHEMA
from spokewise.sources.station_feed import named_entries
from spokewise.sources.tables import read_raw

# The span of the trip data: the first and last day of the service period.
SPAN_FIRST = dt.date(2025, 1, 1)
SPAN_LAST = dt.date(2026, 3, 31)


def _trips(spark: SparkSession, root: str) -> DataFrame:
    return ingest.trips(spark, root)


def hourly_station_departures(spark: SparkSession, root: str) -> DataFrame:
    """Departures, member departures and e-bike departures per station and hour."""
    t = _trips(spark, root)
    return t.groupBy("start_station_id", hour_floor("started_at").alias("start_hour")).agg(
        F.count("*").alias("departures"),
        F.count_if(F.col("member_casual") == "member").alias("member_departures"),
        F.count_if(F.col("rideable_type") == "electric_bike").alias("ebike_departures"))


def daily_station_flow(spark: SparkSession, root: str) -> DataFrame:
    """Departures, arrivals and net flow per station and day, for rebalancing.

    Each ride contributes one departure row and one arrival row to a single
    aggregation, so there is one shuffle and no join.
    """
    t = _trips(spark, root)
    ends = F.explode(F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.to_date("started_at").alias("date"),
                 F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("end_station_id").alias("station_id"), F.to_date("ended_at").alias("date"),
                 F.lit(0).alias("dep"), F.lit(1).alias("arr"))))
    flows = t.select(ends.alias("e")).select("e.*")
    out = flows.groupBy("station_id", "date").agg(F.sum("dep").cast("bigint").alias("departures"),
                                                  F.sum("arr").cast("bigint").alias("arrivals"))
    return out.withColumn("net_flow", F.col("arrivals") - F.col("departures"))


def top_od_pairs(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k most travelled ordered station pairs, ties by start then end id."""
    t = _trips(spark, root)
    pairs = t.groupBy("start_station_id", "end_station_id").agg(F.count("*").alias("rides"))
    top = pairs.orderBy(F.desc("rides"), "start_station_id", "end_station_id").limit(k)
    w = Window.orderBy(F.desc("rides"), "start_station_id", "end_station_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "start_station_id", "end_station_id", "rides")


def monthly_ridership_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per start month: rides, members, e-bikes, round trips and exact median minutes."""
    t = _trips(spark, root).withColumn(
        "minutes", duration_seconds("started_at", "ended_at") / F.lit(60.0))
    counts = t.groupBy("month_label").agg(
        F.count("*").alias("rides"),
        F.count_if(F.col("member_casual") == "member").alias("member_rides"),
        F.count_if(F.col("rideable_type") == "electric_bike").alias("ebike_rides"),
        F.count_if(F.col("start_station_id") == F.col("end_station_id")).alias("round_trips"))
    med = exact_percentiles(t, ["month_label"], "minutes", {"median_minutes": 0.5}).drop("n")
    return counts.join(med, "month_label", "left")


def _span_days(first: dt.date, last: dt.date, spark: SparkSession) -> DataFrame:
    """Calendar days of the span with their weekend flag, generated by Spark."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("d")) \
        .select(is_weekend(F.col("d").cast("timestamp_ntz")).alias("is_weekend"))


def hourly_demand_profile(spark: SparkSession, root: str, first: dt.date = SPAN_FIRST,
                          last: dt.date = SPAN_LAST) -> DataFrame:
    """Average rides per day for each hour, weekdays against weekends (48 rows)."""
    t = _trips(spark, root)
    t = t.where((F.col("started_at") >= F.lit(dt.datetime.combine(first, dt.time())))
                & (F.col("started_at") < F.lit(dt.datetime.combine(last + dt.timedelta(days=1), dt.time()))))
    rides = t.groupBy(is_weekend("started_at").alias("is_weekend"),
                      hour_of("started_at").alias("hour")).agg(F.count("*").alias("rides"))
    days = _span_days(first, last, spark).groupBy("is_weekend").agg(F.count("*").alias("days"))
    grid = days.select("is_weekend", "days", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("h")) \
        .select("is_weekend", "days", F.col("h").cast("bigint").alias("hour"))
    out = grid.join(rides, ["is_weekend", "hour"], "left").withColumn(
        "rides", F.coalesce(F.col("rides"), F.lit(0)).cast("bigint"))
    return out.select("is_weekend", "hour", "rides", "days",
                      (F.col("rides") / F.col("days")).alias("rides_per_day"))


def od_median_duration(spark: SparkSession, root: str) -> DataFrame:
    """Typical travel time between each ordered station pair (positive durations)."""
    t = _trips(spark, root).where(F.col("ended_at") > F.col("started_at"))
    t = t.withColumn("secs", duration_seconds("started_at", "ended_at"))
    keys = ["start_station_id", "end_station_id"]
    agg = t.groupBy(*keys).agg(F.count("*").alias("rides"), F.min("secs").alias("min_seconds"),
                               F.max("secs").alias("max_seconds"))
    med = exact_percentiles(t, keys, "secs", {"median_seconds": 0.5}).drop("n")
    return agg.join(med, keys, "left").select(*keys, "rides", "median_seconds",
                                              "min_seconds", "max_seconds")


def negative_duration_report(spark: SparkSession, root: str) -> DataFrame:
    """Per start month: rides ending before they start, zero-length and over 24 h."""
    t = _trips(spark, root).withColumn("secs", duration_seconds("started_at", "ended_at"))
    out = t.groupBy("month_label").agg(
        F.count("*").alias("rides"),
        F.count_if(F.col("ended_at") < F.col("started_at")).alias("negative"),
        F.count_if(F.col("ended_at") == F.col("started_at")).alias("zero"),
        F.count_if(F.col("secs") > 86400).alias("over_24h"))
    return out.withColumn("negative_pct", F.round(F.lit(100.0) * F.col("negative") / F.col("rides"), 4))


def unknown_station_report(spark: SparkSession, root: str) -> DataFrame:
    """Station ids used by loaded rides that the station table does not know."""
    t = _trips(spark, root)
    known = ingest.stations(spark, root).select(F.col("short_name").alias("station_id"))
    uses = t.select(F.explode(F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.lit(1).alias("s"), F.lit(0).alias("e")),
        F.struct(F.col("end_station_id").alias("station_id"), F.lit(0).alias("s"), F.lit(1).alias("e"))))
        .alias("u")).select("u.*")
    counts = uses.groupBy("station_id").agg(F.sum("s").cast("bigint").alias("as_start"),
                                            F.sum("e").cast("bigint").alias("as_end"))
    return counts.join(known, "station_id", "left_anti")


def trip_null_report(spark: SparkSession, root: str) -> DataFrame:
    """Nulls and empty strings per raw trip column, over all archive rows."""
    rows = read_raw(spark, root, "trip_rows")
    aggs = [F.count("*").alias("_total")]
    for f in TRIP_ROW_SCHEMA.fields:
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n_{f.name}"))
        if f.dataType.typeName() == "string":
            aggs.append(F.count_if(F.col(f.name) == "").alias(f"e_{f.name}"))
    one = rows.agg(*aggs)
    items = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"n_{f.name}").alias("null_count"),
                      (F.col(f"e_{f.name}") if f.dataType.typeName() == "string" else F.lit(0).cast("bigint"))
                      .alias("empty_count"))
             for f in TRIP_ROW_SCHEMA.fields]
    return one.select(F.explode(F.array(*items)).alias("c"), "_total").select(
        "c.column_name", "c.null_count", "c.empty_count", F.col("_total").alias("total_rows"))


def duplicate_ride_report(spark: SparkSession, root: str) -> DataFrame:
    """Rides published more than once in the primary archives, and whether copies differ."""
    rows = read_raw(spark, root, "trip_rows").where(~ingest.is_second_system("entry"))
    versions = rows.groupBy(*TRIP_ROW_SCHEMA.fieldNames()).agg(F.count("*").alias("copies"))
    out = versions.groupBy("ride_id").agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("distinct_versions"),
        F.count_distinct("archive").alias("archive_count"),
        F.min("archive").alias("first_archive"), F.max("archive").alias("last_archive"))
    return out.where(F.col("row_count") > 1)


def late_archive_report(spark: SparkSession, root: str) -> DataFrame:
    """Per archive month: rows filed in an archive other than their start month."""
    rows = read_raw(spark, root, "trip_rows").where(~ingest.is_second_system("entry"))
    rows = rows.withColumn("archive_month", ingest.archive_month("archive")).withColumn(
        "start_month", month_label("started_at"))
    return rows.groupBy("archive_month").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("start_month") < F.col("archive_month")).alias("late_rows"),
        F.count_if(F.col("start_month") > F.col("archive_month")).alias("early_rows"),
        F.min("started_at").alias("first_start"), F.max("started_at").alias("last_start"))


def approx_station_duration_quantiles(spark: SparkSession, root: str,
                                      accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th-percentile duration per start station.

    `percentile_approx` keeps a mergeable sketch per group, so a hot station
    costs bounded memory; each answer is a value of the data within rank
    error n / accuracy.
    """
    t = _trips(spark, root).withColumn("secs", duration_seconds("started_at", "ended_at"))
    out = t.groupBy("start_station_id").agg(
        F.count("*").alias("rides"),
        F.percentile_approx("secs", [0.5, 0.9], accuracy).alias("q"))
    return out.select("start_station_id", "rides", F.col("q")[0].alias("p50_seconds"),
                      F.col("q")[1].alias("p90_seconds"))


def approx_distinct_od_pairs(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct ordered station pairs per start month (HyperLogLog++)."""
    t = _trips(spark, root)
    return t.groupBy("month_label").agg(
        F.count("*").alias("rides"),
        F.approx_count_distinct(F.xxhash64("start_station_id", "end_station_id"), rsd)
        .alias("distinct_od_pairs"))


def approx_top_start_stations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k busiest start stations of each month with their ride counts.

    Counts per (month, station) are exact and cheap: the aggregate is bounded by
    months x stations, and partial aggregation absorbs a hot station. The
    ranking window then sees one month's stations per partition.
    """
    t = _trips(spark, root)
    counts = t.groupBy("month_label", "start_station_id").agg(F.count("*").alias("approx_rides"))
    w = Window.partitionBy("month_label").orderBy(F.desc("approx_rides"), "start_station_id")
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k))


def _latest_entries(feed: DataFrame) -> DataFrame:
    """Per short_name, its entry in the latest snapshot listing it."""
    e = named_entries(feed)
    return latest_per_key(e, ["short_name"], ["last_updated", "snapshot_id", "pos"],
                          ["name", "lat", "lon", "capacity"])


def station_capacities(feed: DataFrame) -> DataFrame:
    """`short_name` and `capacity` of each station whose latest entry has docks."""
    return _latest_entries(feed).where(F.col("capacity") > 0).select("short_name", "capacity")


def station_turnover(spark: SparkSession, root: str, first: dt.date = SPAN_FIRST,
                     last: dt.date = SPAN_LAST) -> DataFrame:
    """Departures per dock per day for each station with a positive capacity."""
    days = (last - first).days + 1
    cap = station_capacities(read_raw(spark, root, "station_feed"))
    t = _trips(spark, root)
    dep = t.groupBy(F.col("start_station_id").alias("short_name")).agg(
        F.count("*").alias("departures"),
        F.count_distinct(F.to_date("started_at")).alias("active_days"))
    out = cap.join(dep, "short_name", "left").select(
        "short_name", "capacity",
        F.coalesce("departures", F.lit(0)).cast("bigint").alias("departures"),
        F.coalesce("active_days", F.lit(0)).cast("bigint").alias("active_days"))
    return out.withColumn("turnover", F.col("departures") / (F.col("capacity") * F.lit(float(days))))


def idle_stations(spark: SparkSession, root: str, since: dt.date = dt.date(2026, 3, 18),
                  until: dt.date = SPAN_LAST) -> DataFrame:
    """Stations of the current feed with no ride starting or ending there recently."""
    feed = read_raw(spark, root, "station_feed")
    e = named_entries(feed)
    latest = feed.agg(F.max("last_updated").alias("last_updated"))
    cur = e.join(F.broadcast(latest), "last_updated", "left_semi")
    cur = latest_per_key(cur, ["short_name"], ["snapshot_id", "pos"], ["name"])
    t = _trips(spark, root)
    lo = dt.datetime.combine(since, dt.time())
    hi = dt.datetime.combine(until + dt.timedelta(days=1), dt.time())
    recent = t.where((F.col("started_at") >= F.lit(lo)) & (F.col("started_at") < F.lit(hi)))
    used = recent.select(F.explode(F.array("start_station_id", "end_station_id")).alias("short_name")).distinct()
    last_dep = t.groupBy(F.col("start_station_id").alias("short_name")).agg(
        F.max("started_at").alias("last_departure"))
    idle = cur.join(used, "short_name", "left_anti")
    return idle.join(last_dep, "short_name", "left").select("short_name", "name", "last_departure")


# Reference SQL of the reports above, over the raw tables registered as views
# under their names. Each starts from the trip table's contents.
_TRIPS_CTE = "WITH trips AS (" + ingest.CURRENT_TRIPS_SQL + ")\n"

HOURLY_STATION_DEPARTURES_SQL = _TRIPS_CTE + """
SELECT start_station_id, date_trunc('hour', started_at) AS start_hour, count(*) AS departures,
       count(*) FILTER (WHERE member_casual = 'member') AS member_departures,
       count(*) FILTER (WHERE rideable_type = 'electric_bike') AS ebike_departures
FROM trips GROUP BY ALL
"""

DAILY_STATION_FLOW_SQL = _TRIPS_CTE + """
, ends AS (
  SELECT start_station_id AS station_id, CAST(started_at AS DATE) AS date, 1 AS dep, 0 AS arr FROM trips
  UNION ALL
  SELECT end_station_id, CAST(ended_at AS DATE), 0, 1 FROM trips
)
SELECT station_id, date, sum(dep) AS departures, sum(arr) AS arrivals, sum(arr) - sum(dep) AS net_flow
FROM ends GROUP BY ALL
"""

TOP_OD_PAIRS_SQL = _TRIPS_CTE + """
SELECT row_number() OVER (ORDER BY rides DESC, start_station_id, end_station_id) AS rank,
       start_station_id, end_station_id, rides
FROM (SELECT start_station_id, end_station_id, count(*) AS rides FROM trips GROUP BY ALL)
QUALIFY rank <= 100
"""

MONTHLY_RIDERSHIP_SUMMARY_SQL = _TRIPS_CTE + """
SELECT month_label, count(*) AS rides,
       count(*) FILTER (WHERE member_casual = 'member') AS member_rides,
       count(*) FILTER (WHERE rideable_type = 'electric_bike') AS ebike_rides,
       count(*) FILTER (WHERE start_station_id = end_station_id) AS round_trips,
       quantile_cont(epoch_us(ended_at) - epoch_us(started_at), 0.5) / 60e6 AS median_minutes
FROM trips GROUP BY ALL
"""

OD_MEDIAN_DURATION_SQL = _TRIPS_CTE + """
, d AS (SELECT start_station_id, end_station_id,
               (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS secs
        FROM trips WHERE ended_at > started_at)
SELECT start_station_id, end_station_id, count(*) AS rides, quantile_cont(secs, 0.5) AS median_seconds,
       min(secs) AS min_seconds, max(secs) AS max_seconds
FROM d GROUP BY ALL
"""

NEGATIVE_DURATION_REPORT_SQL = _TRIPS_CTE + """
SELECT month_label, count(*) AS rides,
       count(*) FILTER (WHERE ended_at < started_at) AS negative,
       count(*) FILTER (WHERE ended_at = started_at) AS zero,
       count(*) FILTER (WHERE (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 > 86400) AS over_24h,
       round(100.0 * count(*) FILTER (WHERE ended_at < started_at) / count(*), 4) AS negative_pct
FROM trips GROUP BY ALL
"""

_PRIMARY_ROWS_SQL = "SELECT * FROM trip_rows WHERE NOT starts_with(lower(entry), 'jc-')"

LATE_ARCHIVE_REPORT_SQL = f"""
WITH r AS (
  SELECT *, CASE WHEN regexp_extract(archive, '^([0-9]{{6}})', 1) = '' THEN NULL
                 ELSE substr(archive, 1, 4) || '-' || substr(archive, 5, 2) END AS archive_month,
         strftime(started_at, '%Y-%m') AS start_month
  FROM ({_PRIMARY_ROWS_SQL})
)
SELECT archive_month, count(*) AS row_count,
       count(*) FILTER (WHERE start_month < archive_month) AS late_rows,
       count(*) FILTER (WHERE start_month > archive_month) AS early_rows,
       min(started_at) AS first_start, max(started_at) AS last_start
FROM r GROUP BY ALL
"""

DUPLICATE_RIDE_REPORT_SQL = f"""
SELECT ride_id, count(*) AS row_count,
       count(DISTINCT struct_pack({", ".join(f"{c} := {c}" for c in TRIP_ROW_SCHEMA.fieldNames())}))
         AS distinct_versions,
       count(DISTINCT archive) AS archive_count, min(archive) AS first_archive, max(archive) AS last_archive
FROM ({_PRIMARY_ROWS_SQL})
GROUP BY ride_id HAVING count(*) > 1
"""

HOURLY_DEMAND_PROFILE_SQL = _TRIPS_CTE + f"""
, days AS (
  SELECT dayofweek(d) IN (0, 6) AS is_weekend, count(*) AS days
  FROM range(DATE '{SPAN_FIRST}', DATE '{SPAN_LAST}' + INTERVAL 1 DAY, INTERVAL 1 DAY) AS t(d) GROUP BY ALL
), rides AS (
  SELECT dayofweek(started_at) IN (0, 6) AS is_weekend, hour(started_at) AS hour, count(*) AS rides
  FROM trips
  WHERE started_at >= TIMESTAMP '{SPAN_FIRST}' AND started_at < TIMESTAMP '{SPAN_LAST}' + INTERVAL 1 DAY
  GROUP BY ALL
), grid AS (SELECT is_weekend, days, h AS hour FROM days, range(0, 24) AS r(h))
SELECT g.is_weekend, g.hour, coalesce(r.rides, 0) AS rides, g.days, coalesce(r.rides, 0) / g.days AS rides_per_day
FROM grid g LEFT JOIN rides r ON g.is_weekend = r.is_weekend AND g.hour = r.hour
"""
