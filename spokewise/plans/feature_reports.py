"""Reports over the feature table and the inputs of the feature build."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.functions.time import duration_bucket_from_minutes, hour_floor, hour_of, month_label
from spokewise.plans import features, ingest
from spokewise.schemas import WEATHER_LOCATIONS
from spokewise.session import stored

# Predictors whose values have an order; cells and encoded pairs have none.
DRIFT_PREDICTORS = [
    "is_member", "is_ebike", "is_weekend", "is_rush_hour", "is_holiday", "hour", "euclidean_dist_m", "dist_ratio", "actual_temp",
    "precipitation_mm", "windspeed", "snowfall", "snow_depth", "precip_last_3h", "mins_since_rain",
]
DRIFT_TYPE = "array<struct<month_label:string,n_train:bigint,n_month:bigint,drift:double>>"


def holiday_ridership(spark: SparkSession, root: str) -> DataFrame:
    """Rides and trip length on holidays, weekends and ordinary weekdays."""
    f = features.features_from_root(spark, root)
    day_type = (F.when(F.col("is_holiday"), "holiday").when(F.col("is_weekend"), "weekend")
                .otherwise("weekday"))
    out = f.groupBy(day_type.alias("day_type")).agg(
        F.count("*").alias("rides"),
        F.count_distinct(F.to_date("started_at")).alias("days"),
        F.avg(F.exp("log_duration") / 60.0).alias("avg_minutes"))
    return out.select("day_type", "rides", "days", (F.col("rides") / F.col("days")).alias("rides_per_day"),
                      "avg_minutes")


def rain_ridership_effect(spark: SparkSession, root: str) -> DataFrame:
    """Rides started per city-weather hour, rainy against dry, by hour of day."""
    city = features.average_hourly_weather(ingest.weather(spark, root))
    t = ingest.trips(spark, root)
    per_hour = t.groupBy(hour_floor("started_at").alias("datetime")).agg(F.count("*").alias("n"))
    j = city.join(per_hour, "datetime", "left")
    return j.groupBy("is_raining", hour_of("datetime").alias("hour")).agg(
        F.count("*").alias("weather_hours"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rides")).withColumn(
        "rides_per_hour", F.col("rides") / F.col("weather_hours"))


CITY_MEASURES = {"temperature": "temperature_2m", "apparent_temp": "apparent_temp", "precipitation": "precipitation_mm",
                 "windspeed": "windspeed", "snowfall": "snowfall", "snow_depth": "snow_depth"}


def weather_feature_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per start month: shares of rides whose start hour has city weather, all of its measures, or lacks one."""
    rides = (features.time_features(ingest.trips(spark, root)).groupBy("month_label", "start_hour").agg(F.count("*").alias("n")))
    city = features.average_hourly_weather(ingest.weather(spark, root)).withColumn("_known", F.lit(True))
    hours = rides.join(city, rides["start_hour"] == city["datetime"], "left")

    def share(condition):
        return F.sum(F.when(condition, F.col("n")).otherwise(0)) / F.sum("n")

    known = F.col("_known").isNotNull()
    complete = known
    for measure in CITY_MEASURES.values():
        complete = complete & F.col(measure).isNotNull()
    return hours.groupBy("month_label").agg(
        F.sum("n").alias("rides"), share(known).alias("weather_share"), share(complete).alias("complete_share"),
        *(share(known & F.col(measure).isNull()).alias(f"no_{name}_share") for name, measure in CITY_MEASURES.items()))


def join_attrition(spark: SparkSession, root: str) -> DataFrame:
    """Per start month: rides loaded, left after the station joins and after the weather join."""
    t = features.time_features(ingest.trips(spark, root))
    st = ingest.stations(spark, root).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    st = stored(st.select("short_name").distinct(), "station-names")
    s_ok = st.select(F.col("short_name").alias("start_station_id"), F.lit(True).alias("_s"))
    e_ok = st.select(F.col("short_name").alias("end_station_id"), F.lit(True).alias("_e"))
    city = features.average_hourly_weather(ingest.weather(spark, root))
    w_ok = stored(city.where(F.col("temperature_2m").isNotNull()).select(F.col("datetime").alias("start_hour")),
                  "weather-hours").withColumn("_w", F.lit(True))
    j = (t.join(s_ok, "start_station_id", "left").join(e_ok, "end_station_id", "left")
         .join(w_ok, "start_hour", "left"))
    stations_ok = F.col("_s").isNotNull() & F.col("_e").isNotNull()
    out = j.groupBy("month_label").agg(
        F.count("*").alias("trips_loaded"),
        F.count_if(stations_ok).alias("after_station_join"),
        F.count_if(stations_ok & F.col("_w").isNotNull()).alias("after_weather_join"))
    return out.withColumn("dropped", F.col("trips_loaded") - F.col("after_weather_join"))


def feature_input_gaps(spark: SparkSession, trips: DataFrame, stations: DataFrame,
                       weather: DataFrame, holidays: DataFrame, first: str = "2025-01",
                       last: str = "2026-03", locations=WEATHER_LOCATIONS) -> DataFrame:
    """Every missing input of each month in [first, last]: trips, weather hours, stations, holidays.

    The expected hours of each month are generated by Spark from the month
    range; only weather rows are compared against them.
    """
    f = dt.date(int(first[:4]), int(first[5:7]), 1)
    l_ = dt.date(int(last[:4]), int(last[5:7]), 1)
    months = spark.range(1).select(
        F.explode(F.sequence(F.lit(f), F.lit(l_), F.expr("INTERVAL 1 MONTH"))).alias("m"))
    months = months.select(F.date_format("m", "yyyy-MM").alias("month_label"), "m")
    hours = months.select(
        "month_label",
        F.explode(F.sequence(F.col("m").cast("timestamp_ntz"),
                             (F.add_months("m", 1).cast("timestamp_ntz") - F.expr("INTERVAL 1 HOUR")),
                             F.expr("INTERVAL 1 HOUR"))).alias("datetime"))
    locs = hours.select("month_label", "datetime",
                        F.explode(F.array(*[F.lit(x) for x in locations])).alias("location"))
    have = weather.select("location", "datetime").distinct()
    missing_w = (locs.join(have, ["location", "datetime"], "left_anti")
                 .groupBy("month_label", "location").agg(F.count("*").alias("missing_hours"))
                 .select("month_label", F.concat(F.lit("weather:"), F.col("location")).alias("missing"),
                         "missing_hours"))
    trip_months = trips.select("month_label").distinct()
    missing_t = (months.join(trip_months, "month_label", "left_anti")
                 .select("month_label", F.lit("trips").alias("missing"),
                         F.lit(None).cast("bigint").alias("missing_hours")))
    n_st = stations.agg(F.count("*").alias("n"))
    missing_s = (months.join(F.broadcast(n_st), F.col("n") == 0, "inner")
                 .select("month_label", F.lit("stations").alias("missing"),
                         F.lit(None).cast("bigint").alias("missing_hours")))
    years = holidays.select(F.year("date").alias("y")).distinct()
    missing_h = (months.withColumn("y", F.year("m")).join(years, "y", "left_anti")
                 .select("month_label", F.lit("holidays").alias("missing"),
                         F.lit(None).cast("bigint").alias("missing_hours")))
    return missing_t.unionByName(missing_w).unionByName(missing_s).unionByName(missing_h)


def check_feature_inputs(spark: SparkSession, root: str) -> DataFrame:
    return feature_input_gaps(spark, ingest.trips(spark, root), ingest.stations(spark, root),
                              ingest.weather(spark, root), ingest.holidays(spark, root))


def duration_bucket_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Trips per start month and trip-length bucket, with the bucket's share of the month."""
    f = features.features_from_root(spark, root)
    b = duration_bucket_from_minutes(F.exp("log_duration") / 60.0)
    counts = f.groupBy(month_label("started_at").alias("month_label"), b.alias("trip_length_bucket")) \
        .agg(F.count("*").alias("trips"))
    w = Window.partitionBy("month_label")
    return counts.withColumn("share_pct", F.round(F.lit(100.0) * F.col("trips") / F.sum("trips").over(w), 4))


def cell_demand_r8(spark: SparkSession, root: str) -> DataFrame:
    """Departures, distinct destination cells and mean minutes per origin cell."""
    f = features.features_from_root(spark, root)
    return f.groupBy("origin_h3_r8").agg(
        F.count("*").alias("departures"),
        F.count_distinct("dest_h3_r8").alias("distinct_dest_cells"),
        F.avg(F.exp("log_duration") / 60.0).alias("avg_minutes"))


def pearson(x: str, y: str):
    """Pearson correlation over rows where both are non-null; null if undefined.

    Null (not an error) for fewer than two complete rows or a constant column.
    """
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs, ys = F.when(both, F.col(x)), F.when(both, F.col(y))
    cov = F.covar_samp(xs, ys)
    den = F.stddev_samp(xs) * F.stddev_samp(ys)
    return F.when(F.count_if(both) >= 2, F.try_divide(cov, F.when(den > 0, den)))


# The predictor pairs checked for collinearity, with their output names.
CORRELATION_PAIRS = [
    ("corr_actual_vs_apparent", "actual_temp", "apparent_temp"),
    ("corr_snowfall_vs_snow_depth", "snowfall", "snow_depth"),
    ("corr_euclidean_vs_manhattan", "euclidean_dist_m", "manhattan_dist_m"),
]


def correlations(df: DataFrame, pairs=CORRELATION_PAIRS) -> DataFrame:
    return df.agg(*[pearson(x, y).alias(name) for name, x, y in pairs])


def feature_correlations(spark: SparkSession, root: str) -> DataFrame:
    return correlations(features.features_from_root(spark, root))


def predictor_drift(feature_table: DataFrame, predictors=DRIFT_PREDICTORS, test_start: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Per predictor and hold-out month, the greatest gap between its distribution then and in the year before.

    That is the two-sample Kolmogorov-Smirnov distance of the values, rounded to
    4 places and without nulls: 0 for equal distributions, 1 for no overlap.
    Counts per value are added up within slices of each predictor's range and
    then shifted by what the slices before hold, so no task sorts all values.
    """
    year = F.year("started_at")
    rows = stored(feature_table.where((year == test_start.year) | (year == test_start.year - 1)).select(
        F.when(year == test_start.year, month_label("started_at")).otherwise("train").alias("part"),
        *[F.round(F.col(p).cast("double"), 4).alias(p) for p in predictors]), "drift-values")
    months = [r["part"] for r in rows.where("part <> 'train'").select("part").distinct().orderBy("part").collect()]
    parts = ["train", *months]
    counts = rows.unpivot("part", list(predictors), "predictor", "x").groupBy("predictor", "x").agg(
        *[F.count_if((F.col("part") == p) & F.col("x").isNotNull()).alias(p) for p in parts])
    counts = stored(counts, "drift-counts")
    span = counts.groupBy("predictor").agg(F.min("x").alias("low"), F.max("x").alias("high"), *[F.sum(p).alias(f"all {p}") for p in parts])
    piece = F.floor(F.coalesce(F.try_divide(F.col("x") - F.col("low"), F.col("high") - F.col("low")), F.lit(0.0)) * 1000)
    placed = counts.join(F.broadcast(span), "predictor").withColumn("slice", piece)
    before = Window.partitionBy("predictor").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = placed.groupBy("predictor", "slice").agg(*[F.sum(p).alias(p) for p in parts]).select(
        "predictor", "slice", *[F.coalesce(F.sum(p).over(before), F.lit(0)).alias(f"before {p}") for p in parts])
    upto = Window.partitionBy("predictor", "slice").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    shares = placed.join(slices, ["predictor", "slice"]).select("predictor", *[F.col(f"all {p}") for p in parts], *[
        F.try_divide(F.col(f"before {p}") + F.sum(p).over(upto), F.col(f"all {p}")).alias(p) for p in parts])
    gaps = shares.groupBy("predictor").agg(F.array(*[F.struct(
        F.lit(m).alias("month_label"), F.max("all train").alias("n_train"), F.max(f"all {m}").alias("n_month"),
        F.max(F.abs(F.col("train") - F.col(m))).alias("drift")) for m in months]).cast(DRIFT_TYPE).alias("gaps"))
    return gaps.select("predictor", F.inline("gaps"))


def predictor_drift_by_month(spark: SparkSession, root: str) -> DataFrame:
    return predictor_drift(features.features_from_root(spark, root))
