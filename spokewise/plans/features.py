"""The feature build: trips joined to stations, grid cells, city weather and holidays.

One lazy plan: the trip table is scanned once and joined to four small,
dimensions of known size (stations with their cells, twice; hourly city weather;
holiday dates) by broadcast hash joins, so the trips are not shuffled for the
joins. Cells are computed once per station, not once per trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions import geo
from spokewise.functions.hashing import md5_mod, od_pair
from spokewise.functions.time import (
    hour_floor, hour_of, is_rush_hour, is_weekend, log_duration, month_label, month_of,
)
from spokewise.plans import ingest
from spokewise.schemas import FEATURE_COLUMNS
from spokewise.session import stored

WEATHER_AVERAGED = [
    "temperature_2m", "apparent_temp", "precipitation_mm", "windspeed", "snowfall",
    "snow_depth", "precip_last_3h", "mins_since_rain",
]


# ------------------------------------------------------------------ per-ride parts

def time_features(trips: DataFrame) -> DataFrame:
    """Add log_duration, calendar, rush-hour and rider flags and time keys."""
    return trips.withColumns({
        "log_duration": log_duration("started_at", "ended_at"),
        "hour": hour_of("started_at"),
        "month": month_of("started_at"),
        "is_weekend": is_weekend("started_at"),
        "is_rush_hour": is_rush_hour("started_at"),
        "is_member": F.col("member_casual").eqNullSafe("member"),
        "is_ebike": F.col("rideable_type").eqNullSafe("electric_bike"),
        "start_hour": hour_floor("started_at"),
        "start_date": F.to_date("started_at"),
        "month_label": month_label("started_at"),
    })


def trip_time_features(trips: DataFrame) -> DataFrame:
    return time_features(trips).select(
        "ride_id", "log_duration", "hour", "month", "is_weekend", "is_rush_hour",
        "is_member", "is_ebike", "start_hour", "start_date", "month_label")


def station_cells(stations: DataFrame) -> DataFrame:
    """Stations with coordinates and their grid cells at resolutions 7, 8 and 9."""
    located = stations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return geo.hex_cells(located, "lat", "lon")


def _end(stations_cells: DataFrame, side: str) -> DataFrame:
    """A station dimension renamed for the start ('start'/'origin') or end side."""
    prefix, cell = ("start", "origin") if side == "start" else ("end", "dest")
    return stations_cells.select(
        F.col("short_name").alias(f"{prefix}_station_id"),
        F.col("lat").alias(f"{prefix}_lat"), F.col("lon").alias(f"{prefix}_lon"),
        *[F.col(f"h3_r{r}").alias(f"{cell}_h3_r{r}") for r in (9, 8, 7)])


def with_stations(trips: DataFrame, stations_cells: DataFrame) -> DataFrame:
    """Inner-join both ends to stations by exact short_name; add distances and pairs."""
    return join_stations(trips, stored(stations_cells, "station-cells"))


def join_stations(trips: DataFrame, stations_cells: DataFrame) -> DataFrame:
    """`with_stations` for a station table that is stored already."""
    t = (trips.join(_end(stations_cells, "start"), "start_station_id", "inner")
         .join(_end(stations_cells, "end"), "end_station_id", "inner"))
    eu = geo.haversine_m("start_lat", "start_lon", "end_lat", "end_lon")
    mh = geo.manhattan_m("start_lat", "start_lon", "end_lat", "end_lon")
    t = t.withColumns({"euclidean_dist_m": eu, "manhattan_dist_m": mh})
    t = t.withColumn("dist_ratio", geo.dist_ratio("euclidean_dist_m", "manhattan_dist_m"))
    t = t.withColumns({"od_pair_r9": od_pair("origin_h3_r9", "dest_h3_r9"),
                       "od_pair_r8": od_pair("origin_h3_r8", "dest_h3_r8")})
    return t.withColumn("od_encoded", md5_mod("od_pair_r9"))


def trip_distances(trips: DataFrame, stations: DataFrame) -> DataFrame:
    return with_stations(trips, station_cells(stations)).select(
        "ride_id", "start_lat", "start_lon", "end_lat", "end_lon",
        "euclidean_dist_m", "manhattan_dist_m", "dist_ratio")


def od_pair_encoding(trips: DataFrame, stations: DataFrame) -> DataFrame:
    return with_stations(trips, station_cells(stations)).select(
        "ride_id", "origin_h3_r9", "dest_h3_r9", "od_pair_r9", "od_pair_r8", "od_encoded")


# ----------------------------------------------------------------- city weather

def average_hourly_weather(weather: DataFrame, rain_threshold: float = 0.1) -> DataFrame:
    """Per hour, the null-skipping mean over locations of eight measures.

    `is_raining` compares the mean precipitation, rounded to 6 places (so that
    three readings of exactly 0.1 do not count as rain through float error).
    """
    agg = weather.groupBy("datetime").agg(*[F.avg(c).alias(c) for c in WEATHER_AVERAGED])
    return agg.withColumn("is_raining", F.coalesce(
        F.round(F.col("precipitation_mm"), 6) > F.lit(rain_threshold), F.lit(False)))


# --------------------------------------------------------------------- assembly

def feature_sides(stations: DataFrame, weather: DataFrame, holidays: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What trips are joined to, stored: stations with their cells, the city's weather by hour, and the dates of holidays."""
    city = average_hourly_weather(weather).where(F.col("temperature_2m").isNotNull())
    city = city.select(
        F.col("datetime").alias("start_hour"),
        F.col("temperature_2m").alias("actual_temp"), "apparent_temp", "precipitation_mm",
        "is_raining", "windspeed", "snowfall", "snow_depth", "precip_last_3h", "mins_since_rain")
    days = holidays.select(F.col("date").alias("start_date")).distinct()
    return stored(station_cells(stations), "station-cells"), stored(city, "city-weather"), stored(days, "holiday-dates")


def join_sides(trips: DataFrame, stations_cells: DataFrame, city: DataFrame, days: DataFrame) -> DataFrame:
    """The 32-column feature table of `trips` from the stored `feature_sides`."""
    t = join_stations(time_features(trips), stations_cells)
    t = t.join(city, "start_hour", "inner")
    t = t.join(days.withColumn("is_holiday", F.lit(True)), "start_date", "left").withColumn(
        "is_holiday", F.coalesce(F.col("is_holiday"), F.lit(False)))
    return t.select(*FEATURE_COLUMNS)


def assemble_features(trips: DataFrame, stations: DataFrame, weather: DataFrame,
                      holidays: DataFrame) -> DataFrame:
    """The 32-column feature table from the four cleaned inputs.

    Rides need known stations at both ends and city weather with a temperature
    at their start hour; `is_holiday` marks start dates on the holiday table
    (either type) without adding or removing rows.
    """
    return join_sides(trips, *feature_sides(stations, weather, holidays))


def features_from_root(spark: SparkSession, root: str) -> DataFrame:
    return assemble_features(ingest.trips(spark, root), ingest.stations(spark, root),
                             ingest.weather(spark, root), ingest.holidays(spark, root))


# ------------------------------------------------------------- jobs over a root

def build_features(spark: SparkSession, root: str) -> DataFrame:
    """The flagship feature table, one row per ride with stations and weather."""
    return features_from_root(spark, root)


def trip_time_features_job(spark: SparkSession, root: str) -> DataFrame:
    return trip_time_features(ingest.trips(spark, root))


def trip_distances_job(spark: SparkSession, root: str) -> DataFrame:
    return trip_distances(ingest.trips(spark, root), ingest.stations(spark, root))


def station_cells_job(spark: SparkSession, root: str) -> DataFrame:
    return station_cells(ingest.stations(spark, root)).select("short_name", "h3_r7", "h3_r8", "h3_r9")


def od_pair_encoding_job(spark: SparkSession, root: str) -> DataFrame:
    return od_pair_encoding(ingest.trips(spark, root), ingest.stations(spark, root))


def average_hourly_weather_job(spark: SparkSession, root: str) -> DataFrame:
    return average_hourly_weather(ingest.weather(spark, root))


def duration_by_rush_and_rain(spark: SparkSession, root: str) -> DataFrame:
    """How long and how far the average trip is, by rush hour and rain."""
    f = features_from_root(spark, root)
    return f.groupBy("is_rush_hour", "is_raining").agg(
        F.count("*").alias("trips"),
        F.avg(F.exp("log_duration") / 60.0).alias("avg_minutes"),
        F.avg("euclidean_dist_m").alias("avg_distance_m"))
