"""Ingest jobs: raw trip rows, station feed, weather documents and holidays to clean tables.

Each job has a pure part (a DataFrame of what the table should hold) and a
load part that writes it with the table maintenance of `spokewise.tables`.
Reports and the feature build use the pure part, so they stay one lazy plan.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokewise import tables
from spokewise.functions.time import month_label
from spokewise.operators.versions import latest_per_key
from spokewise.operators.windows import add_rain_history
from spokewise.schemas import (
    STATION_TABLE_SCHEMA, TRIP_COLUMNS, TRIP_REQUIRED, TRIP_TABLE_SCHEMA, WEATHER_TABLE_SCHEMA,
    HOLIDAY_TABLE_SCHEMA,
)
from spokewise.session import scratch_path
from spokewise.sources.station_feed import named_entries
from spokewise.sources.tables import read_raw
from spokewise.sources.weather_docs import MEASURES, weather_readings

# --------------------------------------------------------------------------- trips

SECOND_SYSTEM_PREFIX = "jc-"


def archive_month(archive="archive") -> Column:
    """The YYYYMM that begins an archive name, as 'yyyy-MM'."""
    a = F.col(archive) if isinstance(archive, str) else archive
    ym = F.regexp_extract(a, r"^(\d{6})", 1)
    return F.when(ym == "", F.lit(None)).otherwise(F.concat(F.substring(ym, 1, 4), F.lit("-"),
                                                            F.substring(ym, 5, 2)))


def is_second_system(entry="entry", prefix: str = SECOND_SYSTEM_PREFIX) -> Column:
    """Entries of the second system: base name starts with the prefix, case ignored."""
    e = F.col(entry) if isinstance(entry, str) else entry
    return F.lower(e).startswith(prefix)


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == "")


def lacks_station() -> Column:
    return _blank("start_station_id") | _blank("end_station_id")


def loadable_rows(rows: DataFrame) -> DataFrame:
    """Archive rows of the primary system with both station ids present."""
    return rows.where(~is_second_system("entry") & ~lacks_station())


def archive_range(rows: DataFrame, first: str | None, last: str | None, archive: str = "archive") -> DataFrame:
    """Rows of the archive months from `first` to `last` ('yyyy-MM'); null leaves that end open."""
    if first is not None:
        rows = rows.where(archive_month(archive) >= first)
    if last is not None:
        rows = rows.where(archive_month(archive) <= last)
    return rows


def missing_reason() -> Column:
    """The required values that a row lacks, or an empty string."""
    parts = [F.when(F.col(c).isNull(), F.lit(f"null {c}")) for c in TRIP_REQUIRED]
    return F.concat_ws(", ", *parts)


def quarantined_trips(rows: DataFrame) -> DataFrame:
    """Loadable rows that miss a required value, with the reason; they are not loaded."""
    return (loadable_rows(rows).withColumn("reason", missing_reason())
            .where(F.col("reason") != ""))


def current_trips(rows: DataFrame, keep_source: bool = False) -> DataFrame:
    """One current row per ride_id, as the trip table holds it.

    The version from the latest archive month wins; exact repeats count once;
    among differing versions of one archive month the latest `ended_at`, then
    the greatest entry name wins. Station ids stay text exactly as given.
    Adds `month_label` of `started_at`; with `keep_source`, also the winning
    row's `source_archive` and `source_entry`.
    """
    good = loadable_rows(rows)
    for c in TRIP_REQUIRED:
        good = good.where(F.col(c).isNotNull())
    good = good.select(*TRIP_COLUMNS, F.col("archive").alias("source_archive"),
                       F.col("entry").alias("source_entry"))
    cur = latest_per_key(good, ["ride_id"], trip_version_order(),
                         [c for c in TRIP_COLUMNS if c != "ride_id"] + ["source_archive", "source_entry"])
    cur = cur.withColumn("month_label", month_label("started_at"))
    cols = TRIP_COLUMNS + (["source_archive", "source_entry"] if keep_source else []) + ["month_label"]
    return cur.select(*cols)


def trip_version_order() -> list[Column]:
    """Which version of a ride is current: archive month, then end time, then entry."""
    return [archive_month("source_archive"), F.col("ended_at"), F.col("source_entry")]


def load_trips(spark: SparkSession, rows: DataFrame, table_path: str,
               archives: Sequence[str] | None = None) -> list[str]:
    """Upsert archive rows into the month-partitioned trip table at `table_path`.

    Creates the table if absent. With `archives`, only rows of those archives
    are read (one scheduled month, or a re-run). A ride whose start moved to
    another month moves partition. Returns the rewritten month labels.
    """
    if archives is not None:
        rows = rows.where(F.col("archive").isin(list(archives)))
    return merge_trips(spark, current_trips(rows, keep_source=True), table_path)


def merge_trips(spark: SparkSession, rides: DataFrame, table_path: str) -> list[str]:
    """Upsert rides, one row each with its source, into the trip table; return the rewritten month labels."""
    return tables.upsert(spark, table_path, TRIP_TABLE_SCHEMA, rides, ["ride_id"],
                         trip_version_order(), "month_label",
                         sort_by=["rideable_type", "member_casual"])


# The trip table's contents in plain SQL over the raw `trip_rows` table: the
# same rules as `current_trips` (primary system, both station ids, required
# values present; latest archive month, then latest end, then greatest entry,
# then the row values themselves). Used as a cross-check of the Spark plan.
CURRENT_TRIPS_SQL = """
WITH good AS (
  SELECT ride_id, rideable_type, started_at, ended_at, start_station_id, end_station_id,
         member_casual, archive AS source_archive, entry AS source_entry,
         CASE WHEN regexp_extract(archive, '^([0-9]{6})', 1) = '' THEN NULL
              ELSE substr(archive, 1, 4) || '-' || substr(archive, 5, 2) END AS archive_month
  FROM trip_rows
  WHERE NOT starts_with(lower(entry), 'jc-')
    AND coalesce(start_station_id, '') <> '' AND coalesce(end_station_id, '') <> ''
    AND ride_id IS NOT NULL AND rideable_type IS NOT NULL AND started_at IS NOT NULL
    AND ended_at IS NOT NULL AND member_casual IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY ride_id
    ORDER BY archive_month DESC NULLS LAST, ended_at DESC, source_entry DESC,
             rideable_type DESC, started_at DESC, ended_at DESC, start_station_id DESC,
             end_station_id DESC, member_casual DESC, source_archive DESC, source_entry DESC) AS rn
  FROM good
)
SELECT ride_id, rideable_type, started_at, ended_at, start_station_id, end_station_id,
       member_casual, strftime(started_at, '%Y-%m') AS month_label
FROM ranked WHERE rn = 1
"""


def ingest_trips(spark: SparkSession, root: str, table_path: str | None = None,
                 first: str | None = None, last: str | None = None) -> DataFrame:
    """Load archive months into the trip table (by default a fresh one) and return the table's rows.

    `first` and `last` ('yyyy-MM') bound the archive months; one that isn't
    published yet adds nothing. Rows that lack a required value are kept with
    the reason in a folder beside the table, one for each load.
    """
    path = table_path or scratch_path(spark, "trips")
    rows = archive_range(read_raw(spark, root, "trip_rows"), first, last)
    quarantined_trips(rows).write.parquet(f"{path.rstrip('/')}_rejected/{uuid.uuid4().hex[:12]}")
    load_trips(spark, rows, path)
    return tables.read_table(spark, path, TRIP_TABLE_SCHEMA).select(*TRIP_COLUMNS, "month_label")


def trips(spark: SparkSession, root: str) -> DataFrame:
    """The trips under `root`: its stored `trips` table, or else the same rows from the raw archive.

    A stored table, loaded with `ingest_trips(..., table_path=f"{root}/trips")`,
    spares each report the search for current versions, and filters on
    `month_label` read only those months.
    """
    path = f"{root.rstrip('/')}/trips"
    if tables.path_exists(spark, path):
        return tables.read_table(spark, path, TRIP_TABLE_SCHEMA).select(*TRIP_COLUMNS, "month_label")
    return current_trips(read_raw(spark, root, "trip_rows"))


def ride_starts(spark: SparkSession, root: str) -> DataFrame:
    """`started_at` of all `trips` under `root`, and perhaps of more archive rows: enough to size what is made of them."""
    path = f"{root.rstrip('/')}/trips"
    if tables.path_exists(spark, path):
        return tables.read_table(spark, path, TRIP_TABLE_SCHEMA).select("started_at")
    return read_raw(spark, root, "trip_rows").select("started_at")


# ------------------------------------------------------------------------ stations

# The station table on disk: the four station columns plus the position of
# the applied entry in feed order, so re-applying an older snapshot (or the
# same one twice) never overrides a newer entry. One partition.
STATION_STORE_SCHEMA = T.StructType(STATION_TABLE_SCHEMA.fields + [
    T.StructField("applied_at", T.TimestampNTZType()), T.StructField("snapshot_id", T.LongType()),
    T.StructField("pos", T.IntegerType()), T.StructField("_part", T.StringType())])
STATION_ORDER = ["applied_at", "snapshot_id", "pos"]


def station_quarantine(feed: DataFrame) -> DataFrame:
    """Feed entries with a null coordinate; they are not applied."""
    e = named_entries(feed)
    return e.where(F.col("lat").isNull() | F.col("lon").isNull()).withColumn(
        "reason", F.lit("null coordinate"))


def station_dimension(feed: DataFrame, keep_order: bool = False) -> DataFrame:
    """One row per short_name ever applied, from its latest applied entry.

    Snapshots apply in last_updated order, a later list entry winning within a
    snapshot; entries with an empty key are ignored and those with a null
    coordinate quarantined. Values are kept exactly as given. With
    `keep_order`, the entry's feed position columns are kept as well.
    """
    e = (named_entries(feed).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
         .withColumnRenamed("last_updated", "applied_at"))
    cols = ["name", "lat", "lon"] + (STATION_ORDER if keep_order else [])
    return latest_per_key(e, ["short_name"], STATION_ORDER, cols)


def load_stations(spark: SparkSession, feed: DataFrame, table_path: str) -> list[str]:
    """Upsert the feed's stations into the station table; stations are never deleted."""
    src = station_dimension(feed, keep_order=True).withColumn("_part", F.lit("all"))
    return tables.upsert(spark, table_path, STATION_STORE_SCHEMA, src, ["short_name"],
                         [F.col(c) for c in STATION_ORDER], "_part")


def stations(spark: SparkSession, root: str) -> DataFrame:
    return station_dimension(read_raw(spark, root, "station_feed"))


def ingest_stations(spark: SparkSession, root: str) -> DataFrame:
    """Apply every snapshot, in order, to a fresh station table; export its CSV.

    Entries without a coordinate are kept with the reason in a folder beside the table.
    """
    path = scratch_path(spark, "stations")
    feed = read_raw(spark, root, "station_feed")
    station_quarantine(feed).write.parquet(f"{path}_rejected")
    load_stations(spark, feed, path)
    table = tables.read_table(spark, path, STATION_STORE_SCHEMA).select(*STATION_TABLE_SCHEMA.fieldNames())
    tables.write_csv(table.coalesce(1), f"{path}-csv", STATION_TABLE_SCHEMA.fieldNames())
    return table


# ------------------------------------------------------------------------- weather

def weather_hourly(docs: DataFrame, measures_rounding: int | None = 2) -> DataFrame:
    """The hourly weather table: one row per (location, datetime) with rain features.

    The latest-fetched document supplies each reading. Rain features are
    computed over each location's whole series, counting rows.
    """
    r = weather_readings(docs)
    cur = latest_per_key(r, ["location", "datetime"], ["fetched_at", "doc_id"],
                         ["lat", "lon", *MEASURES])
    out = add_rain_history(cur, digits=measures_rounding)
    return out.select(*WEATHER_TABLE_SCHEMA.fieldNames())


def weather(spark: SparkSession, root: str) -> DataFrame:
    return weather_hourly(read_raw(spark, root, "weather_docs"))


def load_weather(spark: SparkSession, docs: DataFrame, table_path: str) -> list[str]:
    """Replace, as a whole, the rows of every location present in `docs`."""
    table = weather_hourly(docs).checkpoint()
    locs = [r[0] for r in table.select("location").distinct().collect()]
    tables.replace_partitions(table, table_path, "location", locs, sort_by=["datetime"])
    return sorted(locs)


def export_weather_csv(table: DataFrame, path: str) -> None:
    """One headed CSV per location and month, written after the rolling features."""
    out = table.withColumn("month_label", month_label("datetime"))
    tables.write_csv_partitioned(out, path, ["location", "month_label"], sort_by=["datetime"])


def ingest_weather(spark: SparkSession, root: str) -> DataFrame:
    path = scratch_path(spark, "weather")
    docs = read_raw(spark, root, "weather_docs")
    load_weather(spark, docs, path)
    table = tables.read_table(spark, path, WEATHER_TABLE_SCHEMA)
    export_weather_csv(table, f"{path}-csv")
    return table.select(*WEATHER_TABLE_SCHEMA.fieldNames())


# ------------------------------------------------------------------------ holidays

STATE_CALENDAR = "US-NY"
FEDERAL_CALENDAR = "US"


def holiday_table(entries: DataFrame, state: str = STATE_CALENDAR,
                  federal: str = FEDERAL_CALENDAR) -> DataFrame:
    """Distinct (date, name) of the state calendar, typed by date.

    `holiday_type` is 'federal' when the date is in the federal calendar (by
    date, not name), else 'state'; `year` is the smallest of its entries.
    """
    st = (entries.where(F.col("calendar") == state)
          .groupBy(F.col("holiday_date").alias("date"), "name")
          .agg(F.min("year").alias("year")))
    fed = (entries.where(F.col("calendar") == federal).select(F.col("holiday_date").alias("date"))
           .distinct().withColumn("_fed", F.lit(True)))
    out = st.join(fed, "date", "left").select(
        "date", "name", "year",
        F.when(F.col("_fed"), F.lit("federal")).otherwise(F.lit("state")).alias("holiday_type"))
    return out


def holidays(spark: SparkSession, root: str) -> DataFrame:
    return holiday_table(read_raw(spark, root, "holiday_entries"))


def build_holidays(spark: SparkSession, root: str) -> DataFrame:
    """Fully replace a holiday table and its CSV export; rows ordered by date, name."""
    path = scratch_path(spark, "holidays")
    table = holidays(spark, root)
    tables.overwrite_table(table.coalesce(1), path)
    stored = tables.read_table(spark, path, HOLIDAY_TABLE_SCHEMA).orderBy("date", "name")
    tables.write_csv(stored.coalesce(1), f"{path}-csv", HOLIDAY_TABLE_SCHEMA.fieldNames())
    return stored
