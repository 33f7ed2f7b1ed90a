"""The monthly load: raw trips, stations, weather and holidays into stored tables, features last.

One folder holds the results: the tables `trips`, `stations`, `weather`,
`holidays` and `features`, the rows that were turned away with the reason
(`rejected_trips`, `rejected_stations`), the inputs that months lack
(`missing_inputs`) and a CSV export of the features (`feature_exports`). Every
step replaces what it writes as a whole or keeps the newest version of a key, so
a load that stopped is simply started again, and one that finished can be
repeated without changing anything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise import tables
from spokewise.functions.time import month_label
from spokewise.plans import features, ingest
from spokewise.plans.backfill import FEATURE_TABLE_SCHEMA
from spokewise.plans.feature_exports import export_features_csv
from spokewise.schemas import HOLIDAY_TABLE_SCHEMA, STATION_TABLE_SCHEMA, TRIP_TABLE_SCHEMA, WEATHER_LOCATIONS, WEATHER_TABLE_SCHEMA
from spokewise.session import scratch_path, stored
from spokewise.sources.tables import read_raw

FATES = ("rows_other_system", "rows_without_station", "rows_quarantined", "rows_superseded", "rides_loaded")


def row_account(rows: DataFrame, trips: DataFrame) -> DataFrame:
    """What became of the archive rows of each start month: one fate for each row.

    A row belongs to another system, lacks a station, lacks another required
    value, was replaced by another version or copy of its ride, or is in `trips`,
    the table loaded from `rows`.
    """
    fate = (F.when(ingest.is_second_system("entry"), FATES[0]).when(ingest.lacks_station(), FATES[1])
            .when(ingest.missing_reason() != "", FATES[2]).otherwise("loadable"))
    read = rows.groupBy(month_label("started_at").alias("month_label")).agg(
        F.count("*").alias("rows_read"), *(F.count_if(fate == name).alias(name) for name in (*FATES[:3], "loadable")))
    loaded = trips.groupBy("month_label").agg(F.count("*").alias("rides_loaded"))
    return (read.join(loaded, "month_label", "left").withColumn("rides_loaded", F.coalesce("rides_loaded", F.lit(0)))
            .withColumn("rows_superseded", F.col("loadable") - F.col("rides_loaded")).select("month_label", "rows_read", *FATES))


def missing_inputs(spark: SparkSession, months: Sequence[str], stations: DataFrame, weather: DataFrame, holidays: DataFrame) -> DataFrame:
    """`month_label` and `missing` for each input without which a month gets no features.

    These are the weather of each location, of which the month needs at least an
    hour, the stations and the holidays.
    """
    wanted = spark.createDataFrame([(m, f"weather:{place}") for m in months for place in WEATHER_LOCATIONS], "month_label string, missing string")
    there = weather.select(month_label("datetime").alias("month_label"), F.concat(F.lit("weather:"), "location").alias("missing")).distinct()
    empty = [name for name, table in (("stations", stations), ("holidays", holidays)) if table.isEmpty()]
    whole = spark.createDataFrame([(m, name) for m in months for name in empty], wanted.schema)
    return wanted.join(there, ["month_label", "missing"], "left_anti").unionByName(whole)


def load_month_features(spark: SparkSession, home: str, months: Sequence[str]) -> None:
    """Replace the features of whole months from the stored tables in `home`, and export them as CSV.

    A month that lacks an input gets none; `missing_inputs` says which it lacks.
    """
    def table(name: str, schema) -> DataFrame:
        return tables.read_table(spark, f"{home}/{name}", schema)

    trips, stations = table("trips", TRIP_TABLE_SCHEMA), table("stations", ingest.STATION_STORE_SCHEMA).select(*STATION_TABLE_SCHEMA.fieldNames())
    weather, holidays = table("weather", WEATHER_TABLE_SCHEMA), table("holidays", HOLIDAY_TABLE_SCHEMA)
    gaps = stored(missing_inputs(spark, months, stations, weather, holidays), "missing-inputs")
    tables.replace_partitions(gaps, f"{home}/missing_inputs", "month_label", months)
    lacking = {r["month_label"] for r in gaps.select("month_label").distinct().collect()}
    whole = [m for m in months if m not in lacking]
    feats = features.assemble_features(trips.where(F.col("month_label").isin(whole)), stations, weather, holidays)
    feats = feats.withColumn("month_label", month_label("started_at")).select(*FEATURE_TABLE_SCHEMA.fieldNames())
    tables.ensure_table(spark, f"{home}/features", FEATURE_TABLE_SCHEMA, ["month_label"])
    tables.replace_partitions(feats, f"{home}/features", "month_label", months, sort_by=["started_at"])
    # Exported from the table, which spares a copy of all features.
    built = table("features", FEATURE_TABLE_SCHEMA).where(F.col("month_label").isin(list(months)))
    export_features_csv(built.drop("month_label"), f"{home}/feature_exports", months)


def monthly_load(spark: SparkSession, root: str, home: str | None = None, first: str | None = None, last: str | None = None) -> DataFrame:
    """Load everything under `root` into the tables in `home`, and account for every trip row by start month.

    `home` is a fresh folder by default; loaded with `home=root`, the reports over
    `root` read the stored trips. `first` and `last` ('yyyy-MM') bound the archive
    months; one that isn't published adds nothing. Features are built anew for the
    months whose trips were loaded; `feature_rows` is 0 for a month that lacks an input.
    """
    home = (home or scratch_path(spark, "monthly-load")).rstrip("/")
    rows = ingest.archive_range(read_raw(spark, root, "trip_rows"), first, last)
    feed = read_raw(spark, root, "station_feed")
    archive = F.coalesce(ingest.archive_month(), F.lit("none"))
    turned_away = ingest.quarantined_trips(rows).withColumn("archive_month", archive)
    archives = [r[0] for r in rows.select(archive).distinct().collect()]
    tables.replace_partitions(turned_away, f"{home}/rejected_trips", "archive_month", archives)
    tables.overwrite_table(ingest.station_quarantine(feed), f"{home}/rejected_stations")

    months = ingest.load_trips(spark, rows, f"{home}/trips")
    ingest.load_stations(spark, feed, f"{home}/stations")
    ingest.load_weather(spark, read_raw(spark, root, "weather_docs"), f"{home}/weather")
    tables.overwrite_table(ingest.holidays(spark, root).coalesce(1), f"{home}/holidays")
    load_month_features(spark, home, months)

    trips = ingest.archive_range(tables.read_table(spark, f"{home}/trips", TRIP_TABLE_SCHEMA), first, last, "source_archive")
    built = tables.read_table(spark, f"{home}/features", FEATURE_TABLE_SCHEMA).groupBy("month_label").agg(F.count("*").alias("feature_rows"))
    return (row_account(rows, trips).join(built, "month_label", "left")
            .select("month_label", "rows_read", *FATES, F.coalesce("feature_rows", F.lit(0)).alias("feature_rows")))
