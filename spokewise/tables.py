"""Sinks and table maintenance for Parquet tables kept at a path.

Tables are plain Parquet folders, partitioned by a label column (such as
`month_label` or `location`) and sorted within files by their clustering
columns so that Parquet statistics prune row groups.

Parquet has no MERGE or DELETE, so maintenance rewrites whole partitions:
  - `replace_partitions` overwrites the named partitions and nothing else; a
    named partition with no new rows is emptied (dynamic overwrite alone would
    leave its old rows in place).
  - `upsert` merges new rows into a keyed table: the affected partitions are
    those of the new rows *and* of the stored rows they replace (a row can move
    to another partition), and only those are rewritten.
New contents are checkpointed before any overwrite, so a job never reads the
files it is replacing. A table has one writer at a time, and a rewrite of
several partitions is not atomic across them; re-running a load converges.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokewise.operators.layout import clustered
from spokewise.operators.versions import latest_per_key
from spokewise.session import checkpoint_root, stored


#: A header, and text exactly as it is: the CSV writer would otherwise trim it.
EXACT_CSV = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def ensure_table(spark: SparkSession, path: str, schema: T.StructType,
                 partition_by: Sequence[str] = ()) -> None:
    """Create an empty table at `path` with `schema` if nothing is there yet."""
    if path_exists(spark, path):
        return
    empty = spark.createDataFrame([], schema)
    writer = empty.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table with its declared schema (partition columns included)."""
    return spark.read.schema(schema).parquet(path)


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                    sort_by: Sequence[str] = ()) -> None:
    """Truncate and load: the table becomes exactly `df`."""
    if sort_by or partition_by:
        df = df.sortWithinPartitions(*partition_by, *sort_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _partition_path(path: str, column: str, value: str) -> str:
    return f"{path.rstrip('/')}/{column}={value}"


def replace_partitions(df: DataFrame, path: str, column: str, values: Iterable[str],
                       sort_by: Sequence[str] = (), cluster_by: Sequence[str] = ()) -> None:
    """Make each partition `column=value` of `values` hold exactly the rows of `df` for it.

    Other partitions are left alone. `df` must only hold rows of `values`.
    `cluster_by` names columns that readers filter on: the rows are then dealt
    so that each file covers a small box of their values.
    """
    values = sorted(set(values))
    if not values:
        return
    spark = df.sparkSession
    rows = df.where(F.col(column).isin(values))
    rows = clustered(rows, cluster_by, [column]) if cluster_by else rows.sortWithinPartitions(column, *sort_by)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))
    # Partitions with no rows left: overwrite each with an empty file of the schema.
    present = {r[0] for r in rows.select(column).distinct().collect()}
    payload = [f for f in df.schema.fields if f.name != column]
    for v in values:
        if v not in present:
            empty = spark.createDataFrame([], T.StructType(payload))
            empty.coalesce(1).write.mode("overwrite").parquet(_partition_path(path, column, v))


def upsert(spark: SparkSession, path: str, schema: T.StructType, source: DataFrame,
           keys: Sequence[str], order: Sequence, partition_col: str,
           sort_by: Sequence[str] = ()) -> list[str]:
    """Merge `source` into the table at `path`, one current row per key.

    Among the stored row and the new rows of a key, the greatest by `order`
    wins (so loading the same data again, or older data after newer data,
    changes nothing). `order` may use the column `_incoming`, 1 on new rows
    and 0 on stored ones, to let new rows win. Returns the rewritten
    partition values.
    """
    checkpoint_root(spark)
    ensure_table(spark, path, schema, [partition_col])
    target = read_table(spark, path, schema)
    source = stored(source.select(*schema.fieldNames()), "upsert")
    src_keys = source.select(*keys).distinct()
    moved = target.join(src_keys, list(keys), "left_semi").select(partition_col)
    affected = [r[0] for r in source.select(partition_col).union(moved).distinct().collect()]
    if not affected:
        return []
    current = target.where(F.col(partition_col).isin(affected)).withColumn("_incoming", F.lit(0))
    incoming = source.withColumn("_incoming", F.lit(1))
    merged = latest_per_key(current.unionByName(incoming), keys, order,
                            [c for c in schema.fieldNames() if c not in keys])
    merged = merged.select(*schema.fieldNames()).checkpoint()
    replace_partitions(merged, path, partition_col, affected, sort_by)
    return sorted(affected)


def write_csv(df: DataFrame, path: str, columns: Sequence[str] | None = None) -> None:
    """Overwrite a headed CSV export with a fixed column order."""
    if columns is not None:
        df = df.select(*columns)
    df.write.mode("overwrite").options(**EXACT_CSV).csv(path)


def write_csv_partitioned(df: DataFrame, path: str, by: Sequence[str],
                          sort_by: Sequence[str] = ()) -> None:
    """One headed CSV folder per partition value (dynamic overwrite)."""
    (df.sortWithinPartitions(*by, *sort_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").options(**EXACT_CSV)
     .partitionBy(*by).csv(path))
