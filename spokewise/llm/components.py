"""Connected groups of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.session import scratch_path


def _large_star(links: DataFrame) -> DataFrame:
    """Hang the larger neighbours of each node on its smallest one."""
    both = links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(links.select("b", "a"))
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (both.filter("other > node").join(least, "node")
            .select(F.col("other").alias("a"), F.least("node", "least").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of these."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return (links.join(least, "a").select(F.explode(F.array(F.struct(F.col("a").alias("a"), F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("x"))
            .select("x.a", "x.b").filter("a > b").distinct())


def group_links(links: DataFrame) -> DataFrame:
    """`node` and `root`, the smallest node reachable, for each node that isn't its own root.

    `links` has `a` and `b` in any order; loops and repeats don't matter. Each
    round writes the links to the shared folder and ends when they stay as they
    are. No node's neighbours are ever gathered: joins and minima treat them row
    by row, so a hub can be split over tasks.
    """
    spark = links.sparkSession
    home = scratch_path(spark, "links")
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    before, step = None, 0
    while True:
        path = f"{home}/{step}"
        links.write.parquet(path)
        links = spark.read.parquet(path)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before, step = now, step + 1
        links = _small_star(_large_star(links))
