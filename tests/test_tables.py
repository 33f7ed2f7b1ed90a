"""Exports and streams of stored tables."""

import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from spokewise import tables
from spokewise.streaming import jobs


def test_csv_keeps_spaces_around_text(spark, scratch_dir):
    rows = spark.createDataFrame([(" Pier ", "a"), ("\tPark", "a"), ("Depot  ", "b")], "name string, part string")
    tables.write_csv(rows, f"{scratch_dir}/whole")
    tables.write_csv_partitioned(rows, f"{scratch_dir}/parts", ["part"])
    for folder in ("whole", "parts"):
        assert sorted(spark.read.option("header", True).csv(f"{scratch_dir}/{folder}").select("name", "part").collect()) == sorted(rows.collect())


def test_stream_reads_a_folder_of_part_files(spark, data_dir, scratch_dir):
    rows = spark.read.parquet(os.path.join(data_dir, "sf0.001", "weather_docs.parquet"))
    rows.repartition(3).write.parquet(f"{scratch_dir}/weather_docs.parquet")
    seen = []
    jobs._run(jobs.raw_stream(spark, scratch_dir, "weather_docs"), lambda batch, epoch: seen.append(batch.count()), f"{scratch_dir}/checkpoint")
    assert sum(seen) == rows.count() and len(seen) > 1


def test_clustered_partitions_let_filters_skip_files(spark, scratch_dir):
    """A filter on either column, or both, meets few files; all rows are kept, nulls and a very common value too."""
    rows = (spark.range(40_000).select("id", F.when(F.col("id") % 3 == 0, 500).otherwise(F.xxhash64("id") % 1000).alias("a"),
                                       F.when(F.col("id") % 50 != 0, F.format_string("%03d", F.abs(F.xxhash64("id", F.lit(1)) % 1000))).alias("b"),
                                       F.lit("x").alias("part")))
    with_settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "64"}
    before = {k: spark.conf.get(k) for k in with_settings}
    try:
        for k, v in with_settings.items():
            spark.conf.set(k, v)
        tables.replace_partitions(rows, f"{scratch_dir}/t", "part", ["x"], cluster_by=["a", "b"])
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert spark.read.parquet(f"{scratch_dir}/t").select(*rows.columns).exceptAll(rows).isEmpty()
    assert spark.read.parquet(f"{scratch_dir}/t").count() == 40_000
    groups = []
    for file in glob.glob(f"{scratch_dir}/t/part=x/*.parquet"):
        meta = pq.ParquetFile(file).metadata
        groups += [(meta.num_rows, *(meta.row_group(g).column(c).statistics for c in (1, 2))) for g in range(meta.num_row_groups)]
    assert len(groups) > 40 and max(n for n, _, _ in groups) < 4 * 40_000 / len(groups)

    def met(a=None, b=None):
        return sum((a is None or s.min <= a <= s.max) and (b is None or (t.has_min_max and t.min <= b <= t.max)) for _, s, t in groups) / len(groups)

    assert met(a=-700) < 0.3 and met(b="300") < 0.4 and met(a=-700, b="300") < 0.1
