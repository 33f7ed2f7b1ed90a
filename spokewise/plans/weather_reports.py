"""Reports over the hourly weather table and the raw weather documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.functions.time import duration_seconds, month_label
from spokewise.operators.versions import latest_per_key
from spokewise.plans import ingest
from spokewise.sources.tables import read_raw
from spokewise.sources.weather_docs import MEASURES, weather_readings



def weather_gaps(weather: DataFrame) -> DataFrame:
    """Maximal runs of missing hours inside each location's first-to-last span.

    Found from consecutive present rows (lead over datetime), so no hourly grid
    is built; a location's series is one window partition.
    """
    w = Window.partitionBy("location").orderBy("datetime")
    nxt = weather.select("location", "datetime").withColumn("_next", F.lead("datetime").over(w))
    gaps = nxt.withColumn("_h", F.floor(duration_seconds("datetime", "_next") / 3600)) \
        .where(F.col("_h") > 1)
    return gaps.select("location", (F.col("datetime") + F.make_dt_interval(hours=F.lit(1))).alias("gap_start"),
                       (F.col("_next") - F.make_dt_interval(hours=F.lit(1))).alias("gap_end"),
                       (F.col("_h") - 1).cast("bigint").alias("missing_hours"))


def weather_gap_report(spark: SparkSession, root: str) -> DataFrame:
    return weather_gaps(ingest.weather(spark, root))


def weather_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per location and day: hours, temperature range and mean, rain, peak wind, rainy hours."""
    w = ingest.weather(spark, root)
    return w.groupBy("location", F.to_date("datetime").alias("date")).agg(
        F.count("*").alias("hours"),
        F.min("temperature_2m").alias("min_temp"), F.max("temperature_2m").alias("max_temp"),
        F.avg("temperature_2m").alias("mean_temp"),
        F.sum("precipitation_mm").alias("total_precip_mm"),
        F.max("windspeed").alias("max_windspeed"),
        F.count_if(F.col("is_rainy")).alias("rainy_hours"))


def weather_revision_report(spark: SparkSession, root: str) -> DataFrame:
    """Location-months fetched more than once, and the hours the latest fetch changed."""
    r = weather_readings(read_raw(spark, root, "weather_docs")).withColumn("month", month_label("datetime"))
    docs = r.select("location", "month", "doc_id", "fetched_at").distinct()
    per = docs.groupBy("location", "month").agg(
        F.count_distinct("doc_id").alias("documents"),
        F.min(F.struct("fetched_at", "doc_id")).alias("_first"),
        F.max(F.struct("fetched_at", "doc_id")).alias("_last"))
    per = per.where(F.col("documents") > 1).select(
        "location", "month", "documents", F.col("_first.doc_id").alias("first_doc"),
        F.col("_last.doc_id").alias("last_doc"))
    cols = ["datetime", *MEASURES]
    a = r.select("location", "month", F.col("doc_id").alias("first_doc"),
                 *[F.col(c).alias(f"a_{c}") for c in cols])
    b = r.select("location", "month", F.col("doc_id").alias("last_doc"),
                 *[F.col(c).alias(f"b_{c}") for c in cols])
    pairs = per.join(a, ["location", "month", "first_doc"]).join(b, ["location", "month", "last_doc"])
    pairs = pairs.where(F.col("a_datetime") == F.col("b_datetime"))
    same = None
    for m in MEASURES:
        eq = F.col(f"a_{m}").eqNullSafe(F.col(f"b_{m}"))
        same = eq if same is None else same & eq
    changed = pairs.groupBy("location", "month").agg(F.count_if(~same).alias("changed_hours"))
    return per.join(changed, ["location", "month"], "left").select(
        "location", "month", "documents",
        F.coalesce("changed_hours", F.lit(0)).cast("bigint").alias("changed_hours"))


# Reference SQL over the raw `weather_docs` table: one reading per document and
# list position (NaN as null, repeated documents once), the latest fetch per
# location and hour, then the daily summary above.
CURRENT_WEATHER_SQL = """
WITH docs AS (SELECT DISTINCT ON (doc_id) * FROM weather_docs),
readings AS (
  SELECT doc_id, fetched_at, location.name AS location, location.lat AS lat, location.lon AS lon,
         unnest(hourly.time) AS t, unnest(hourly.temperature_2m) AS temperature_2m,
         unnest(hourly.apparent_temperature) AS apparent_temp, unnest(hourly.precipitation) AS precipitation_mm,
         unnest(hourly.wind_speed_10m) AS windspeed, unnest(hourly.snowfall) AS snowfall,
         unnest(hourly.snow_depth) AS snow_depth
  FROM docs
), typed AS (
  SELECT doc_id, fetched_at, location, lat, lon, strptime(t, '%Y-%m-%dT%H:%M') AS datetime,
         CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END AS temperature_2m,
         CASE WHEN isnan(apparent_temp) THEN NULL ELSE apparent_temp END AS apparent_temp,
         CASE WHEN isnan(precipitation_mm) THEN NULL ELSE precipitation_mm END AS precipitation_mm,
         CASE WHEN isnan(windspeed) THEN NULL ELSE windspeed END AS windspeed,
         CASE WHEN isnan(snowfall) THEN NULL ELSE snowfall END AS snowfall,
         CASE WHEN isnan(snow_depth) THEN NULL ELSE snow_depth END AS snow_depth
  FROM readings
)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY location, datetime
    ORDER BY fetched_at DESC, doc_id DESC, lat DESC, lon DESC, temperature_2m DESC, apparent_temp DESC,
             precipitation_mm DESC, windspeed DESC, snowfall DESC, snow_depth DESC) AS rn
  FROM typed)
WHERE rn = 1
"""

WEATHER_DAILY_SUMMARY_SQL = "WITH weather AS (" + CURRENT_WEATHER_SQL + """)
SELECT location, CAST(datetime AS DATE) AS date, count(*) AS hours,
       min(temperature_2m) AS min_temp, max(temperature_2m) AS max_temp, avg(temperature_2m) AS mean_temp,
       sum(precipitation_mm) AS total_precip_mm, max(windspeed) AS max_windspeed,
       count(*) FILTER (WHERE precipitation_mm > 0.1) AS rainy_hours
FROM weather GROUP BY ALL
"""
