"""Weather forecasts: how far they stray from readings, and what was known when a trip was planned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.functions.time import duration_seconds, hour_floor
from spokewise.operators.windows import add_rain_history
from spokewise.plans import ingest
from spokewise.plans.requests import as_of_series
from spokewise.schemas import FORECAST_MEASURES
from spokewise.session import stored
from spokewise.sources.tables import read_raw
from spokewise.sources.weather_docs import weather_readings

# Measure of the hourly tables -> start of its column in the error report.
ERRORS = {"temperature_2m": "temperature", "precipitation_mm": "precipitation", "windspeed": "windspeed",
          "snowfall": "snowfall", "snow_depth": "snow_depth"}


def forecast_hours(forecasts: DataFrame) -> DataFrame:
    """One row per forecast and hour: forecast_id, issued_at, location, datetime and the measures."""
    docs = forecasts.withColumnsRenamed({"forecast_id": "doc_id", "issued_at": "fetched_at"})
    return (weather_readings(docs, FORECAST_MEASURES)
            .withColumnsRenamed({"doc_id": "forecast_id", "fetched_at": "issued_at"}).drop("lat", "lon"))


def lead_errors(forecasts: DataFrame, weather: DataFrame) -> DataFrame:
    """Mean absolute error of each measure per location and hours of lead, from one hour on."""
    lead = (duration_seconds(hour_floor("issued_at"), "datetime") / 3600).cast("bigint")
    ahead = forecast_hours(forecasts).withColumn("lead_hours", lead).where("lead_hours >= 1")
    read = weather.select("location", "datetime", *[F.col(m).alias(f"read_{m}") for m in ERRORS])
    return ahead.join(read, ["location", "datetime"]).groupBy("location", "lead_hours").agg(
        F.count("*").alias("n_hours"),
        *[F.avg(F.abs(F.col(m) - F.col(f"read_{m}"))).alias(f"{name}_mae") for m, name in ERRORS.items()])


def forecast_error_by_lead(spark: SparkSession, root: str) -> DataFrame:
    return lead_errors(read_raw(spark, root, "weather_forecasts"), ingest.weather(spark, root))


def current_forecasts(requests: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Each request's `forecast_id`: the latest one for its location issued by the time it was sent.

    A forecast is current until the next one of its location. It is listed under
    each day of that time, so requests meet it on location and day, and only the
    one or two forecasts of a day are compared by time.
    """
    issued = forecasts.groupBy(F.col("location.name").alias("location"), "issued_at").agg(F.max("forecast_id").alias("forecast_id"))
    following = F.lead("issued_at").over(Window.partitionBy("location").orderBy("issued_at"))
    last = requests.agg(F.to_date(F.max("submitted_at")).alias("last"))
    first_day = F.to_date("issued_at")
    days = F.sequence(first_day, F.greatest(first_day, F.coalesce(F.to_date("replaced_at"), "last")))
    listed = issued.where("issued_at IS NOT NULL").withColumn("replaced_at", following).join(F.broadcast(last), how="inner").withColumn("day", F.explode(days))
    sent = requests.withColumn("day", F.to_date("submitted_at"))
    return (sent.join(stored(listed, "forecast-days"), ["location", "day"])
            .where("issued_at <= submitted_at AND (replaced_at IS NULL OR submitted_at < replaced_at)")
            .select("request_id", "selected_time", "forecast_id"))


def request_weather_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Weather of each planned trip as the forecast had it that was current when the request was sent."""
    forecasts = read_raw(spark, root, "weather_forecasts")
    requests = read_raw(spark, root, "trip_requests").where("selected_time IS NOT NULL")
    return as_of_series(current_forecasts(requests, forecasts), forecast_hours(forecasts), "forecast_id")


def fill_from_forecasts(weather: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Hourly weather without gaps: readings, and where one is missing, the latest forecast of that measure.

    Each location has a row for every hour from its first reading to its last
    hour in either table. `filled_values` counts the measures taken from a
    forecast. The rain history is computed anew over these rows.
    """
    newest = forecast_hours(forecasts).groupBy("location", "datetime").agg(*[
        F.max(F.when(F.col(m).isNotNull(), F.struct("issued_at", "forecast_id", F.col(m).alias("value")))).alias(f"forecast_{m}") for m in ERRORS])
    newest = stored(newest, "newest-forecasts")
    read = weather.select("location", "datetime", *ERRORS)
    first = read.groupBy("location").agg(F.min("datetime").alias("first"), F.max("datetime").alias("last_read"))
    last = newest.groupBy("location").agg(F.max("datetime").alias("last_forecast"))
    every_hour = F.explode(F.sequence("first", F.greatest("last_read", "last_forecast"), F.expr("INTERVAL 1 HOUR")))
    hours = first.join(last, "location", "left").select("location", every_hour.alias("datetime"))
    both = hours.join(read, ["location", "datetime"], "left").join(newest, ["location", "datetime"], "left")
    filled = sum((F.col(m).isNull() & F.col(f"forecast_{m}").isNotNull()).cast("int") for m in ERRORS)
    whole = both.select("datetime", "location", *[F.coalesce(m, f"forecast_{m}.value").alias(m) for m in ERRORS], filled.alias("filled_values"))
    return add_rain_history(whole)


def complete_weather(spark: SparkSession, root: str) -> DataFrame:
    """Hourly weather of each location with gaps filled from forecasts."""
    return fill_from_forecasts(ingest.weather(spark, root), read_raw(spark, root, "weather_forecasts"))
