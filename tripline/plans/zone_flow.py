"""Zone importance in the trip flow graph: each trip is a weighted edge from its pickup zone to its dropoff zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.operators.graph import pagerank


def zone_flow_edges(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per (pickup zone, dropoff zone) with both ids in the lookup; self-loops kept.

    The scan of the trips is the heavy part: ids are checked against the
    lookup where they are read, and trips are counted per pair in
    each task before one shuffle, leaving at most one row per zone pair.
    """
    ids = zones.select(F.col("LocationID").alias("__id"))
    known = trips.select("PULocationID", "DOLocationID").join(
        ids.withColumnRenamed("__id", "PULocationID"), "PULocationID", "left_semi"
    ).join(ids.withColumnRenamed("__id", "DOLocationID"), "DOLocationID", "left_semi")
    return known.groupBy(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("w")
    )


def zone_flow_rank(trips: DataFrame, zones: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of every zone (``LocationID``, ``rank``) over the trip flow; ranks sum to 1."""
    nodes = zones.select(F.col("LocationID").alias("id"))
    ranks = pagerank(nodes, zone_flow_edges(trips, zones), damping=damping)
    return ranks.select(F.col("id").alias("LocationID"), "rank")
