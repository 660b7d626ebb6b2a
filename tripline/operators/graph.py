"""Weighted PageRank by sparse steps.

Each step joins the ranks to the edges and sums what arrives at each node, so
its cost follows the number of edges and node ids may be any whole numbers.
Steps are written to the shared checkpoint folder, which cuts lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.session import run_folder


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Ranks of ``nodes`` (column ``id``) over weighted ``edges`` (``src``, ``dst``, ``w``).

    Ranks sum to 1; a node without outgoing edges spreads its rank evenly.
    Stops when no rank changes by more than ``tolerance`` of itself.  Edges
    whose ends are not nodes must be removed beforehand.
    """
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(None).cast("double").alias("rank"))
    spark = nodes.sparkSession
    folder = run_folder(spark, "pagerank")

    def cut(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    out = edges.groupBy("src").agg(F.sum("w").alias("out"))
    shares = cut(edges.join(out, "src").groupBy("src", "dst").agg(F.sum(F.col("w") / F.col("out")).alias("share")), "shares")
    ranks = nodes.select("id", F.lit(1.0 / n).alias("rank"))
    change, step = 1.0, 0
    while change > tolerance:
        sent = shares.join(ranks, F.col("src") == F.col("id")).groupBy("dst").agg(F.sum(F.col("share") * F.col("rank")).alias("got"))
        moved = cut(
            ranks.join(sent, F.col("id") == F.col("dst"), "left").select("id", F.col("rank").alias("old"), F.coalesce("got", F.lit(0.0)).alias("got")),
            f"step{step}",
        )
        kept_back = 1.0 - moved.agg(F.sum("got")).first()[0]
        new = moved.withColumn("rank", (1 - damping) / n + damping * (F.col("got") + kept_back / n))
        change = new.agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank"))).first()[0]
        ranks, step = new.select("id", "rank"), step + 1
    return ranks
