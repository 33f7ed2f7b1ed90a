"""Turn hourly weather documents (parallel lists) into one row per reading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.schemas import HOURLY_MEASURES

# Output names of the six hourly measures, in document order.
MEASURE_NAMES = {
    "temperature_2m": "temperature_2m",
    "apparent_temperature": "apparent_temp",
    "precipitation": "precipitation_mm",
    "wind_speed_10m": "windspeed",
    "snowfall": "snowfall",
    "snow_depth": "snow_depth",
}
MEASURES = list(MEASURE_NAMES.values())

TIME_FORMAT = "yyyy-MM-dd'T'HH:mm"


def _nan_to_null(c):
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def weather_readings(docs: DataFrame, measures=HOURLY_MEASURES) -> DataFrame:
    """One row per document and list position.

    Columns: doc_id, fetched_at, location, lat, lon, datetime and the measures
    under their table names (apparent_temp, precipitation_mm, windspeed, ...).
    Times are local wall-clock `yyyy-MM-ddTHH:mm` parsed as TIMESTAMP_NTZ, and
    NaN readings become null. A document repeated under one doc_id counts once.
    A forecast document without some measure can pass a shorter `measures`.
    """
    docs = docs.dropDuplicates(["doc_id"])
    zipped = F.arrays_zip(
        F.col("hourly.time").alias("time"),
        *[F.col(f"hourly.{m}").alias(m) for m in measures],
    )
    rows = docs.select(
        "doc_id", "fetched_at",
        F.col("location.name").alias("location"),
        F.col("location.lat").alias("lat"),
        F.col("location.lon").alias("lon"),
        F.inline(zipped),
    )
    return rows.select(
        "doc_id", "fetched_at", "location", "lat", "lon",
        F.to_timestamp_ntz(F.col("time"), F.lit(TIME_FORMAT)).alias("datetime"),
        *[_nan_to_null(F.col(m)).alias(MEASURE_NAMES[m]) for m in measures],
    )
