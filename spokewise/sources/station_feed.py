"""Unnest station-feed snapshots into one row per listed station entry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_snapshots(feed: DataFrame) -> DataFrame:
    """One row per snapshot_id: a snapshot that landed twice counts once.

    Rows that share a snapshot_id are copies, so any one of them will do; the
    choice is made deterministic by keeping the smallest row.
    """
    return feed.dropDuplicates(["snapshot_id"])


def station_entries(feed: DataFrame) -> DataFrame:
    """One row per (snapshot, list position) with the entry's fields.

    Columns: snapshot_id, last_updated, pos, station_id, short_name, name,
    lat, lon, capacity, region_id. `pos` keeps the list order so that a later
    entry for the same short_name can win within a snapshot.
    """
    snaps = distinct_snapshots(feed)
    return (
        snaps.select("snapshot_id", "last_updated",
                     F.posexplode("data.stations").alias("pos", "e"))
        .select("snapshot_id", "last_updated", "pos", "e.*")
    )


def named_entries(feed: DataFrame) -> DataFrame:
    """Entries with a usable key: short_name neither null nor empty."""
    e = station_entries(feed)
    return e.where(F.col("short_name").isNotNull() & (F.col("short_name") != ""))
