"""Station graph jobs: rider-flow rank and service-zone communities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.operators.graph import label_propagation, pagerank
from spokewise.plans import ingest
from spokewise.session import stored


def station_graph(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges): every station id used by a ride, and ride counts per ordered
    pair of different stations (round trips ignored).

    The rides are read once; both come from their stored counts per pair.
    """
    pairs = stored(trips.groupBy(F.col("start_station_id").alias("src"), F.col("end_station_id").alias("dst"))
                   .agg(F.count("*").cast("double").alias("w")), "station-pairs")
    nodes = pairs.select(F.explode(F.array("src", "dst")).alias("node")).where("node IS NOT NULL").distinct()
    return nodes, pairs.where(F.col("src") != F.col("dst"))


def station_flow_rank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank (damping 0.85) of stations over the ride graph, weighted by rides."""
    nodes, edges = station_graph(ingest.trips(spark, root))
    return pagerank(nodes, edges).select(F.col("node").alias("station_id"), "rank")


def station_communities(spark: SparkSession, root: str) -> DataFrame:
    """Communities of stations that mostly ride among themselves (weighted label propagation).

    Columns: station_id, community (the label, a member station id),
    community_size, and internal_share: the fraction of the community's
    ride-ends on rides that stay inside it.
    """
    trips = ingest.trips(spark, root)
    nodes, edges = station_graph(trips)
    labels = label_propagation(nodes, edges.select(F.col("src").alias("a"), F.col("dst").alias("b"), "w"))
    size = labels.groupBy("label").agg(F.count("*").alias("community_size"))
    la = labels.select(F.col("node").alias("src"), F.col("label").alias("la"))
    lb = labels.select(F.col("node").alias("dst"), F.col("label").alias("lb"))
    e = edges.join(la, "src").join(lb, "dst")
    ends = e.select(F.explode(F.array(
        F.struct(F.col("la").alias("label"), F.col("w"), (F.col("la") == F.col("lb")).alias("inside")),
        F.struct(F.col("lb").alias("label"), F.col("w"), (F.col("la") == F.col("lb")).alias("inside"))))
        .alias("x")).select("x.*")
    share = ends.groupBy("label").agg(
        (F.sum(F.when(F.col("inside"), F.col("w")).otherwise(0.0)) / F.sum("w")).alias("internal_share"))
    return (labels.join(size, "label").join(share, "label", "left")
            .select(F.col("node").alias("station_id"), F.col("label").alias("community"),
                    "community_size", "internal_share"))
