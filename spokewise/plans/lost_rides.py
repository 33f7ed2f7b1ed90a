"""Rides whose start or end names no known station, given the nearest station instead."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.geo import DEG_TO_RAD, EARTH_RADIUS_M, haversine_m
from spokewise.operators.versions import latest_per_key
from spokewise.plans import ingest
from spokewise.schemas import TRIP_COLUMNS, TRIP_REQUIRED
from spokewise.session import stored
from spokewise.sources.tables import read_raw

#: Metres within which a station may stand in for a missing one.
REACH_M = 174.0
ENDS = ("start", "end")


def rides_with_places(rows: DataFrame) -> DataFrame:
    """The current version of each ride with its coordinates; one without station ids counts only if no other is complete."""
    places = [f"{end}_{axis}" for end in ENDS for axis in ("lat", "lng")]
    good = rows.where(~ingest.is_second_system("entry"))
    for c in TRIP_REQUIRED:
        good = good.where(F.col(c).isNotNull())
    good = good.select(*TRIP_COLUMNS, F.col("archive").alias("source_archive"), F.col("entry").alias("source_entry"), *places)
    values = [*(c for c in TRIP_COLUMNS if c != "ride_id"), "source_archive", "source_entry", *places]
    return latest_per_key(good, ["ride_id"], [~ingest.lacks_station(), *ingest.trip_version_order()], values)


def grid_row(lat: Column, reach_m: float) -> Column:
    return F.floor(lat / (math.degrees(reach_m / EARTH_RADIUS_M) * 1.01)).cast("long")


def grid_column(row: Column, lon: Column, reach_m: float) -> Column:
    """Column of the grid in a row; it is at least `reach_m` wide in that row and the next ones."""
    height = math.degrees(reach_m / EARTH_RADIUS_M) * 1.01
    widest = F.least((F.abs(row) + 2) * height, F.lit(89.0)) * DEG_TO_RAD
    return F.floor(lon * F.cos(widest) / height).cast("long")


def nearest(points: DataFrame, stations: DataFrame, reach_m: float = REACH_M) -> DataFrame:
    """`lat`, `lon`, `short_name` and `distance_m` of the nearest station of each distinct point that has one within reach.

    Stations are listed in the nine cells of a grid around them, so a point only
    meets those of its own cell. Of stations equally far, the smallest name wins.
    """
    around = F.array(*map(F.lit, (-1, 0, 1)))
    listed = (stations.select("short_name", F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"))
              .withColumn("row", F.explode(F.transform(around, lambda i: grid_row(F.col("to_lat"), reach_m) + i)))
              .withColumn("column", F.explode(F.transform(around, lambda i: grid_column(F.col("row"), F.col("to_lon"), reach_m) + i))))
    points = points.select("lat", "lon").where(~F.isnan("lat") & ~F.isnan("lon")).distinct().withColumn("row", grid_row(F.col("lat"), reach_m))
    met = points.withColumn("column", grid_column(F.col("row"), F.col("lon"), reach_m)).join(stored(listed, "station-grid"), ["row", "column"])
    met = met.withColumn("distance_m", haversine_m("lat", "lon", "to_lat", "to_lon")).where(F.col("distance_m") <= reach_m)
    return met.groupBy("lat", "lon").agg(F.min(F.struct("distance_m", "short_name")).alias("best")).select("lat", "lon", "best.short_name", "best.distance_m")


def recover_rides(rides: DataFrame, stations: DataFrame, reach_m: float = REACH_M) -> DataFrame:
    """Rides with an end at no known station: both station ids, known or found, and how far the found ones are.

    `recovered` tells whether both ends have a station now. Known ids never
    change; ends without coordinates, or too far from any station, stay null.
    """
    stations = stored(stations.where("lat IS NOT NULL AND lon IS NOT NULL").select("short_name", "lat", "lon"), "known-stations")
    for end in ENDS:
        names = stations.select(F.col("short_name").alias(f"{end}_known"))
        rides = rides.join(names, F.col(f"{end}_station_id") == F.col(f"{end}_known"), "left")
    lost = stored(rides.where("start_known IS NULL OR end_known IS NULL")
                  .select("ride_id", *(c for end in ENDS for c in (f"{end}_known", f"{end}_lat", f"{end}_lng"))), "lost-rides")
    ends = [lost.where(f"{end}_known IS NULL").select(F.col(f"{end}_lat").alias("lat"), F.col(f"{end}_lng").alias("lon")) for end in ENDS]
    found = stored(nearest(ends[0].union(ends[1]), stations, reach_m), "nearest-stations")
    for end in ENDS:
        place = found.select(F.col("lat").alias(f"{end}_lat"), F.col("lon").alias(f"{end}_lng"), F.col("short_name").alias(f"{end}_near"), F.col("distance_m").alias(f"{end}_metres"))
        lost = lost.join(place, [f"{end}_lat", f"{end}_lng"], "left")
    ids = [F.coalesce(f"{end}_known", f"{end}_near") for end in ENDS]
    return lost.select("ride_id", *(i.alias(f"{end}_station_id") for end, i in zip(ENDS, ids)),
                       *(F.when(F.col(f"{end}_known").isNull(), F.col(f"{end}_metres")).alias(f"{end}_distance_m") for end in ENDS),
                       (ids[0].isNotNull() & ids[1].isNotNull()).alias("recovered"))


def recover_lost_rides(spark: SparkSession, root: str) -> DataFrame:
    """Rides that the feature build would drop for want of a station, with the nearest one."""
    return recover_rides(rides_with_places(read_raw(spark, root, "trip_rows")), ingest.stations(spark, root))
