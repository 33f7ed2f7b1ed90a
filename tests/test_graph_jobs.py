"""Station graph jobs over the ride table: totals and shares that must hold."""

import os

import pytest
from pyspark.sql import functions as F

from spokewise.plans.graph_jobs import station_communities, station_flow_rank, station_graph
from spokewise.plans import ingest


def test_flow_rank_is_a_distribution_over_every_used_station(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    ranks = station_flow_rank(spark, root)
    nodes, _ = station_graph(ingest.trips(spark, root))
    assert ranks.count() == nodes.count()
    total = ranks.agg(F.sum("rank")).first()[0]
    assert total == pytest.approx(1.0, abs=1e-6)
    assert ranks.where("rank <= 0").count() == 0


def test_communities_partition_the_stations(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    out = station_communities(spark, root)
    assert out.groupBy("station_id").count().where("count > 1").count() == 0
    sizes = out.groupBy("community").agg(F.count("*").alias("n"), F.first("community_size").alias("s"))
    assert sizes.where("n != s").count() == 0
    bad = out.where("internal_share < 0 or internal_share > 1")
    assert bad.count() == 0
    # Every community is labelled by one of its own members.
    members = out.select(F.col("station_id").alias("community")).distinct()
    assert out.select("community").distinct().join(members, "community", "left_anti").count() == 0
