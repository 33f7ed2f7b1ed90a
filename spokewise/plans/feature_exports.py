"""Monthly CSV exports of the feature table, and reading them back typed.

The export writes a headed CSV file per start month, in a folder of its own. Reading
back never infers a schema: every file's header is read, files are grouped
by header, and each group is parsed as text with its own column names, so
columns are matched by name whatever their order; unknown columns are
dropped and a file whose header lacks a feature column is rejected. Text is
then cast to the declared types: booleans from trimmed, lower-cased
'true'/'false' (anything else is null), ids and grid cells kept as text.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokewise import tables
from spokewise.functions.time import month_label
from spokewise.plans import features, ingest
from spokewise.schemas import FEATURE_SCHEMA
from spokewise.session import scratch_path

# Timestamps are written with their milliseconds.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
BOM = "﻿"


#: Rides in one CSV file. Ordinary months fit; a larger one is split, so that no task writes an unbounded file.
FILE_ROWS = 20_000_000


def export_features_csv(feats: DataFrame, path: str, months: Sequence[str] | None = None, rides: DataFrame | None = None) -> None:
    """Write `feats` as one headed CSV for each start month, in a folder `month_label=yyyy-MM`.

    Only the months in `feats`, and those of `months` (which lose their export
    if they have no rows), are replaced; exports of other months stay. The rows of
    a month are counted first, to split a very large one. `rides` can name a table
    that is cheaper to count: one with `started_at` that holds at least the rides of `feats`.
    """
    feats = feats.withColumn("month_label", month_label("started_at"))
    counted = feats if rides is None else rides.select(month_label("started_at").alias("month_label"))
    files = {r["month_label"]: -(-r["n"] // FILE_ROWS) for r in counted.groupBy("month_label").agg(F.count("*").alias("n")).collect()}
    split = F.lit(0)
    for month, n in files.items():
        if n > 1:
            split = F.when(F.col("month_label") == month, F.pmod(F.xxhash64("ride_id"), F.lit(n))).otherwise(split)
    (feats.repartition(F.col("month_label"), split).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .options(**tables.EXACT_CSV).option("timestampNTZFormat", TIMESTAMP_FORMAT).partitionBy("month_label").csv(path))
    if months and rides is not None:
        files = {r["month_label"] for r in feats.select("month_label").distinct().collect()}
    for month in set(months or ()) - set(files):
        header = feats.sparkSession.createDataFrame([], FEATURE_SCHEMA)
        header.coalesce(1).write.mode("overwrite").options(**tables.EXACT_CSV).csv(f"{path.rstrip('/')}/month_label={month}")


def _csv_files(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    it = fs.listFiles(root, True)
    while it.hasNext():
        p = it.next().getPath()
        name = p.getName()
        if not name.startswith(("_", ".")) and name.endswith(".csv"):
            found.append(p.toString())
    return sorted(found)


def _header(spark: SparkSession, file: str, limit: int = 1 << 20) -> tuple[str, ...]:
    """The parsed header line of one file (a byte-order mark is dropped)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(file)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(p), "UTF-8"), limit)
    try:
        line = reader.readLine() or ""
    finally:
        reader.close()
    line = line.removeprefix(BOM)
    return tuple(next(csv.reader([line]), []))


def _parse(col: str, dtype: T.DataType) -> Column:
    c = F.col(f"`{col}`")
    if isinstance(dtype, T.BooleanType):
        t = F.lower(F.trim(c))
        return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.TimestampNTZType):
        return F.to_timestamp_ntz(F.trim(c))
    return F.trim(c).cast(dtype)


def read_feature_exports(spark: SparkSession, path: str,
                         schema: T.StructType = FEATURE_SCHEMA) -> DataFrame:
    """The rows of every CSV file under `path`, typed by `schema`, matched by header name."""
    files = _csv_files(spark, path)
    groups: dict[tuple[str, ...], list[str]] = {}
    for f in files:
        groups.setdefault(_header(spark, f), []).append(f)
    wanted = schema.fieldNames()
    parts = []
    for header, members in groups.items():
        missing = [c for c in wanted if c not in header]
        if missing:
            raise ValueError(f"{members[0]}: header lacks required columns {missing}")
        # Name every header position; repeated or blank names get placeholders.
        seen: set[str] = set()
        names = []
        for i, h in enumerate(header):
            names.append(h if h and h not in seen else f"_unnamed_{i}")
            seen.add(h)
        text = T.StructType([T.StructField(n, T.StringType()) for n in names])
        raw = (spark.read.schema(text).option("header", True).option("enforceSchema", True)
               .option("mode", "PERMISSIVE").csv(members))
        parts.append(raw.select(*[_parse(f.name, f.dataType).alias(f.name) for f in schema.fields]))
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_feature_exports(spark: SparkSession, root: str) -> DataFrame:
    """Export the feature table built from `root` as monthly CSV, then read it back typed."""
    path = scratch_path(spark, "feature-exports")
    export_features_csv(features.build_features(spark, root), path, rides=ingest.ride_starts(spark, root))
    return read_feature_exports(spark, path)
