"""Graph algorithms over an aggregated edge list, as iterated DataFrame joins.

The graphs here are station graphs: their size is bounded by the number of
stations (and station pairs), not by the number of rides, because edges are
aggregated with a partial (map-side) group-by before any iteration. Each
iteration is a join of the current node values with the edges and a group-by
on the target node. Several iterations are unrolled into one plan, and the
result is checkpointed to the shared checkpoint folder to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.session import checkpoint_root, scratch_path


def _written(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet and read it back: a relation with no lineage or
    carried-over constraints (repeated checkpoints of a self-joined plan keep
    accumulating derived constraints, and with them planning time)."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-12,
             max_iter: int = 400, unroll: int = 10) -> DataFrame:
    """Weighted PageRank: (node, rank), ranks summing to 1.

    `nodes` has column `node`; `edges` has `src`, `dst`, `w` (positive
    weights; self-loops should be removed by the caller). Mass of nodes
    without out-edges is spread evenly over all nodes. Iterates from the
    uniform vector until the L1 change over `unroll` steps is below `tol`.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    nodes = nodes.select("node").distinct().checkpoint()
    n = nodes.count()
    out_w = edges.groupBy("src").agg(F.sum("w").alias("_out"))
    real = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("_out")).alias("p"))
    sinks = nodes.join(out_w.select(F.col("src").alias("node")), "node", "left_anti")
    # One transition table, so a step reads the current ranks once: real edges,
    # a virtual edge from every sink to a sentinel (its mass is spread evenly),
    # and a zero self-edge per node so that every node receives a row.
    sentinel = F.lit(None).cast("string")
    trans = (real.unionByName(sinks.select(F.col("node").alias("src"), sentinel.alias("dst"),
                                           F.lit(1.0).alias("p")))
             .unionByName(nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"),
                                       F.lit(0.0).alias("p")))
             .checkpoint())
    base = (1.0 - damping) / n
    ranks = nodes.select("node", F.lit(1.0 / n).alias("rank"))

    def step(r: DataFrame) -> DataFrame:
        agg = (r.join(trans, r["node"] == trans["src"]).groupBy("dst")
               .agg(F.sum(F.col("rank") * F.col("p")).alias("_c")))
        # The aggregate has one row per node plus the sentinel: a small window.
        lost = F.sum(F.when(F.col("dst").isNull(), F.col("_c"))).over(Window.partitionBy())
        agg = agg.withColumn("_d", F.coalesce(lost, F.lit(0.0))).where(F.col("dst").isNotNull())
        return agg.select(F.col("dst").alias("node"), (F.lit(base) + F.lit(damping) * (
            F.col("_c") + F.col("_d") / F.lit(float(n)))).alias("rank"))

    done = 0
    while done < max_iter:
        prev = ranks
        cur = ranks
        for _ in range(min(unroll, max_iter - done)):
            cur = step(cur)
        done += unroll
        cur = cur.checkpoint()
        delta = (cur.alias("a").join(prev.alias("b"), "node")
                 .agg(F.sum(F.abs(F.col("a.rank") - F.col("b.rank")))).first()[0])
        ranks = cur
        if delta is not None and delta < tol:
            return ranks.select("node", "rank")
    raise RuntimeError(f"ranks still change by {delta} after {done} steps")


def label_propagation(nodes: DataFrame, edges: DataFrame, max_rounds: int = 200, unroll: int = 5) -> DataFrame:
    """Deterministic weighted label propagation: (node, label).

    Edges are undirected (`a`, `b`, `w`; give each pair once or both ways).
    Every node starts with its own id as label. In each round about half of the
    nodes may move, another half each time, so that neighbours don't keep
    swapping labels. A node moves to the label with the largest total edge
    weight among its neighbours (ties to the smallest label), and only if that
    weight is strictly larger than the weight behind its current label. Ends
    when no node wants to move; labels that haven't settled after `max_rounds`
    raise an error.

    `unroll` rounds run between two writes. Rounds after the labels have
    settled change nothing, so it has no effect on the result.
    """
    work = scratch_path(nodes.sparkSession, "label-propagation")
    nodes = nodes.select("node").distinct()
    # An edge of no weight from each node to itself brings the node's own label
    # along, so that a round reads the labels once.
    both = (edges.select(F.col("a").alias("u"), F.col("b").alias("v"), "w")
            .unionByName(edges.select(F.col("b").alias("u"), F.col("a").alias("v"), "w"))
            .where(F.col("u") != F.col("v"))
            .unionByName(nodes.select(F.col("node").alias("u"), F.col("node").alias("v"), F.lit(0.0).alias("w")))
            .groupBy("u", "v").agg(F.sum("w").alias("w")))
    both = _written(both, f"{work}/edges")
    labels = _written(nodes.withColumn("label", F.col("node")), f"{work}/round-0")

    def one_round(labels: DataFrame, rnd: int) -> DataFrame:
        own = F.col("_own")
        votes = (both.join(labels.select(F.col("node").alias("v"), "label"), "v").repartition("u")
                 .groupBy("u", "label").agg(F.sum("w").alias("_s"), F.max(F.col("u") == F.col("v")).alias("_own")))
        best = votes.groupBy(F.col("u").alias("node")).agg(
            F.min(F.struct((-F.col("_s")).alias("s"), "label")).alias("_best"),
            F.max(F.when(own, F.col("_s"))).alias("_have"), F.max(F.when(own, F.col("label"))).alias("_cur"))
        unsettled = -F.col("_best.s") > F.col("_have")
        moving = F.pmod(F.xxhash64("node", F.lit(rnd)), F.lit(2)) == 0
        return best.select("node", F.when(moving & unsettled, F.col("_best.label")).otherwise(F.col("_cur")).alias("label"),
                           unsettled.alias("_unsettled"))

    for start in range(0, max_rounds, unroll):
        for rnd in range(start, min(start + unroll, max_rounds)):
            labels = one_round(labels, rnd)
        labels = _written(labels, f"{work}/round-{start + unroll}")
        if labels.where("_unsettled").isEmpty():
            return labels.select("node", "label")
    raise RuntimeError(f"labels still move after {max_rounds} rounds")
