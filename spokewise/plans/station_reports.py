"""Reports over the station dimension and the station-feed snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.operators.versions import latest_per_key
from spokewise.plans import ingest
from spokewise.sources.station_feed import named_entries
from spokewise.sources.tables import read_raw


def station_directory(spark: SparkSession, root: str) -> DataFrame:
    """Every station with name and coordinates, ordered by name (nulls last), then short_name."""
    s = ingest.stations(spark, root)
    return s.orderBy(F.col("name").asc_nulls_last(), F.col("short_name"))


def snapshot_entries(feed: DataFrame) -> DataFrame:
    """Per snapshot and short_name the entry that wins (the later one in the list),
    with the snapshot's position `seq` (1, 2, ...) in last_updated order."""
    e = named_entries(feed)
    per = latest_per_key(e, ["snapshot_id", "short_name"], ["pos"], ["last_updated", "name", "lat", "lon"])
    snaps = feed.select("snapshot_id", "last_updated").distinct()
    # One row per snapshot: a feed holds a few snapshots a month, so a single
    # ordered window over them is small.
    seq = snaps.withColumn("seq", F.row_number().over(Window.orderBy("last_updated", "snapshot_id")))
    return per.join(seq.select("snapshot_id", "seq"), "snapshot_id"), seq


def station_feed_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot: stations listed, and stations added, removed or changed since the previous one."""
    entries, seq = snapshot_entries(read_raw(spark, root, "station_feed"))
    cur = entries.select("seq", "short_name", F.struct("name", "lat", "lon").alias("c"))
    prev = entries.select((F.col("seq") + 1).alias("seq"), "short_name", F.struct("name", "lat", "lon").alias("p"))
    j = cur.join(prev, ["seq", "short_name"], "full_outer")
    same = (F.col("c.name").eqNullSafe(F.col("p.name")) & F.col("c.lat").eqNullSafe(F.col("p.lat"))
            & F.col("c.lon").eqNullSafe(F.col("p.lon")))
    counts = j.groupBy("seq").agg(
        F.count_if(F.col("c").isNotNull()).alias("stations"),
        F.count_if(F.col("c").isNotNull() & F.col("p").isNull()).alias("added"),
        F.count_if(F.col("c").isNull() & F.col("p").isNotNull()).alias("removed"),
        F.count_if(F.col("c").isNotNull() & F.col("p").isNotNull() & ~same).alias("changed"))
    # A snapshot without any usable entry still has its row.
    return (seq.join(counts, "seq", "left").select("snapshot_id", "last_updated", *(
        F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("stations", "added", "removed", "changed"))))


def station_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Versioned station history: a new version at each change of name or position."""
    entries, _ = snapshot_entries(read_raw(spark, root, "station_feed"))
    w = Window.partitionBy("short_name").orderBy("seq")
    prev = F.lag(F.struct("name", "lat", "lon")).over(w)
    e = entries.withColumn("_prev", prev)
    changed = (F.col("_prev").isNull()
               | ~(F.col("_prev.name").eqNullSafe(F.col("name")) & F.col("_prev.lat").eqNullSafe(F.col("lat"))
                   & F.col("_prev.lon").eqNullSafe(F.col("lon"))))
    v = e.where(changed)
    return v.select(
        "short_name", F.row_number().over(w).cast("bigint").alias("version"), "name", "lat", "lon",
        F.col("last_updated").alias("valid_from"),
        F.lead("last_updated").over(w).alias("valid_to"))


# Reference SQL of the station directory over the raw `station_feed` table:
# snapshots once each, entries with a key and both coordinates, the latest
# applied entry per short_name (snapshot time, then snapshot id, then list position).
STATION_DIRECTORY_SQL = """
WITH snaps AS (SELECT DISTINCT ON (snapshot_id) * FROM station_feed),
entries AS (
  SELECT snapshot_id, last_updated, generate_subscripts(data.stations, 1) AS pos, unnest(data.stations) AS e
  FROM snaps
), named AS (
  SELECT snapshot_id, last_updated, pos, e.short_name AS short_name, e.name AS name, e.lat AS lat, e.lon AS lon
  FROM entries
  WHERE e.short_name IS NOT NULL AND e.short_name <> '' AND e.lat IS NOT NULL AND e.lon IS NOT NULL
)
SELECT short_name, name, lat, lon FROM named
QUALIFY row_number() OVER (PARTITION BY short_name ORDER BY last_updated DESC, snapshot_id DESC, pos DESC) = 1
ORDER BY name NULLS LAST, short_name
"""
