"""Streaming ingest of trip rows, station snapshots and weather documents.

Each job keeps its tables and its checkpoint under `home`. Started again with
the same `home`, it goes on where it stopped; without one it begins afresh.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokewise import tables
from spokewise.functions.time import hour_floor, month_label
from spokewise.operators.versions import latest_per_key
from spokewise.operators.windows import add_rain_history
from spokewise.plans import ingest
from spokewise.schemas import RAW_SCHEMAS, TRIP_COLUMNS, TRIP_TABLE_SCHEMA, WEATHER_TABLE_SCHEMA
from spokewise.session import scratch_path
from spokewise.sources.weather_docs import MEASURES, weather_readings


def raw_stream(spark: SparkSession, root: str, name: str, files_per_batch: int | None = 1) -> DataFrame:
    """Stream the Parquet files of raw table `name` under `root`, oldest first.

    They are the part files in a folder `name.parquet`, or else files in `root`
    whose names begin with `name`. Without `files_per_batch`, all files that
    have arrived make one batch. Jobs that merge batches into a table read them
    so: a merge rewrites every partition it touches, and one for each file
    would rewrite the table as often as there are files.
    """
    files = spark.readStream.schema(RAW_SCHEMAS[name])
    if files_per_batch is not None:
        files = files.option("maxFilesPerTrigger", files_per_batch)
    folder = f"{root.rstrip('/')}/{name}.parquet"
    if tables.is_folder(spark, folder):
        return files.parquet(folder)
    return files.option("pathGlobFilter", f"{name}*.parquet").parquet(root)


def _run(stream: DataFrame, apply, checkpoint: str) -> None:
    """Process everything available now through `apply(batch_df, epoch)`, then stop."""
    def each(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            apply(batch, epoch)
        finally:
            batch.unpersist()
    q = (stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


# ------------------------------------------------------------------------- trips

def trip_stream_to_table(spark: SparkSession, stream: DataFrame, table_path: str, checkpoint: str,
                         quarantine_path: str | None = None, on_months=None) -> None:
    """Upsert each micro-batch of archive rows into the month-partitioned trip table.

    Rows missing required values go to `quarantine_path` (one folder per
    micro-batch, overwritten on replay). `on_months(months)` is called with the
    month partitions each batch rewrote.
    """
    def apply(batch: DataFrame, epoch: int) -> None:
        if quarantine_path is not None:
            bad = ingest.quarantined_trips(batch)
            bad.write.mode("overwrite").parquet(f"{quarantine_path}/batch={epoch}")
        months = ingest.load_trips(spark, batch, table_path)
        if on_months is not None and months:
            on_months(months)
    _run(stream, apply, checkpoint)


def stream_trip_ingest(spark: SparkSession, root: str, home: str | None = None) -> DataFrame:
    """Stream the archive rows into a fresh trip table and return its rows."""
    base = home or scratch_path(spark, "stream-trips")
    trip_stream_to_table(spark, raw_stream(spark, root, "trip_rows", files_per_batch=None), f"{base}/table",
                         f"{base}/checkpoint", f"{base}/quarantine")
    return tables.read_table(spark, f"{base}/table", TRIP_TABLE_SCHEMA).select(*TRIP_COLUMNS, "month_label")


DEPARTURES_SCHEMA = T.StructType([
    T.StructField("start_station_id", T.StringType()), T.StructField("start_hour", T.TimestampNTZType()),
    T.StructField("departures", T.LongType()), T.StructField("month_label", T.StringType())])


def hourly_departures(trips: DataFrame) -> DataFrame:
    return trips.groupBy("start_station_id", hour_floor("started_at").alias("start_hour")).agg(
        F.count("*").alias("departures")).withColumn("month_label", month_label("start_hour"))


def stream_hourly_departures(spark: SparkSession, root: str, home: str | None = None) -> DataFrame:
    """Live departures per station and hour, each ride counted once at its current version.

    Each batch is upserted into the trip table first; the departure counts of
    every month partition that batch rewrote (including the month a corrected
    or late ride left) are then recomputed from the trip table and replaced.
    """
    base = home or scratch_path(spark, "stream-departures")
    trips_path, agg_path = f"{base}/trips", f"{base}/departures"
    tables.ensure_table(spark, agg_path, DEPARTURES_SCHEMA, ["month_label"])

    def refresh(months):
        t = tables.read_table(spark, trips_path, TRIP_TABLE_SCHEMA).where(F.col("month_label").isin(months))
        counts = hourly_departures(t).checkpoint()
        tables.replace_partitions(counts, agg_path, "month_label", months, sort_by=["start_station_id"])

    trip_stream_to_table(spark, raw_stream(spark, root, "trip_rows", files_per_batch=None), trips_path, f"{base}/checkpoint",
                         f"{base}/quarantine", on_months=refresh)
    return tables.read_table(spark, agg_path, DEPARTURES_SCHEMA).select(
        "start_station_id", "start_hour", "departures")


# ---------------------------------------------------------------------- stations

def stream_station_upsert(spark: SparkSession, root: str, home: str | None = None) -> DataFrame:
    """Apply station-feed snapshots as they arrive to the station dimension."""
    base = home or scratch_path(spark, "stream-stations")
    path = f"{base}/table"

    def apply(batch: DataFrame, epoch: int) -> None:
        ingest.station_quarantine(batch).write.mode("overwrite").parquet(f"{base}/quarantine/batch={epoch}")
        ingest.load_stations(spark, batch, path)

    _run(raw_stream(spark, root, "station_feed", files_per_batch=None), apply, f"{base}/checkpoint")
    return tables.read_table(spark, path, ingest.STATION_STORE_SCHEMA).select("short_name", "name", "lat", "lon")


# ----------------------------------------------------------------------- weather

READINGS_SCHEMA = T.StructType([
    T.StructField("datetime", T.TimestampNTZType()), T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("doc_id", T.LongType()), T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType()),
    *[T.StructField(m, T.DoubleType()) for m in MEASURES], T.StructField("location", T.StringType())])


def stream_weather_ingest(spark: SparkSession, root: str, home: str | None = None) -> DataFrame:
    """Append weather documents as they arrive, keeping each location's rain features right.

    Readings are upserted per (location, datetime), the latest fetch winning.
    The rain features of every location a batch touched are recomputed over
    that location's whole series and its partition of the weather table is
    replaced, so a re-fetched month also corrects the rows after it.
    """
    base = home or scratch_path(spark, "stream-weather")
    readings_path, table_path = f"{base}/readings", f"{base}/table"

    def apply(batch: DataFrame, epoch: int) -> None:
        r = weather_readings(batch).select(*READINGS_SCHEMA.fieldNames())
        locs = tables.upsert(spark, readings_path, READINGS_SCHEMA, r, ["location", "datetime"],
                             ["fetched_at", "doc_id"], "location", sort_by=["datetime"])
        if not locs:
            return
        cur = tables.read_table(spark, readings_path, READINGS_SCHEMA).where(F.col("location").isin(locs))
        table = add_rain_history(cur).select(*WEATHER_TABLE_SCHEMA.fieldNames()).checkpoint()
        tables.replace_partitions(table, table_path, "location", locs, sort_by=["datetime"])

    _run(raw_stream(spark, root, "weather_docs", files_per_batch=None), apply, f"{base}/checkpoint")
    return tables.read_table(spark, table_path, WEATHER_TABLE_SCHEMA).select(*WEATHER_TABLE_SCHEMA.fieldNames())
