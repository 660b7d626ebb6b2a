"""Even sharding on a consistent-hash ring with virtual nodes and bounded loads.

Each shard owns many points of a ring.  A row belongs to the next point
clockwise from its own hash.  A shard takes its own rows up to its quota; the
rest continue clockwise to the next shards with room.  Quotas differ by one
row at most, so the balance is exact, while only overflowing rows move.

The ring is cut into a fixed number of cells.  Rows are counted by cell, the
overflow is settled on these counts alone, and each row then finds its place
from its rank within its cell.  No task needs more than the rows of one cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Cells of the ring; this bounds every table that is broadcast here.
RING_CELLS = 1 << 14


def assign_shards(
    docs: DataFrame,
    key: Column | str,
    shards: int = 16,
    virtual_nodes: int = 64,
    order: tuple[Column, ...] = (),
) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Shards hold ``n // shards`` rows, the first ``n % shards`` of them one more.
    Rows are placed by the hash of ``key`` and ``order``; columns in ``order``
    also spread rows that share a key.  A null key is a key like any other.  An
    empty table gives an empty result.  Names that the input already has are
    replaced.
    """
    if shards < 1 or virtual_nodes < 1:
        raise ValueError("shards and virtual_nodes must be at least 1")
    spark = docs.sparkSession
    key = docs[key] if isinstance(key, str) else key
    names = [c for c in docs.columns if c not in ("shard", "slot")]
    rows = docs.select(F.struct(*[docs[c] for c in names]).alias("row"), F.xxhash64(key, *order).alias("spot"))
    rows = rows.withColumn("cell", _cell(F.col("spot")))

    cells = _settled(_ring(spark, shards, virtual_nodes), rows.groupBy("cell").agg(F.count("*").alias("n")), shards)
    ranked = rows.withColumn("at", (F.row_number().over(Window.partitionBy("cell").orderBy("spot")) - 1).cast("long"))
    placed = ranked.join(F.broadcast(cells), "cell")
    own = F.col("at") < F.col("room")
    turn = F.col("queue") + F.col("at") - F.col("room")
    free = F.filter("free", lambda s: (s["low"] <= turn) & (turn < s["high"]))[0]
    placed = placed.withColumn("got", F.when(own, F.struct(F.col("home").alias("shard"), (F.col("first") + F.col("at")).alias("slot")))
                               .otherwise(F.struct(free["shard"].alias("shard"), (free["slot"] + turn - free["low"]).alias("slot"))))
    return placed.select("row.*", "got.*")


def _ring(spark: SparkSession, shards: int, virtual_nodes: int) -> DataFrame:
    """For every cell: the next point clockwise (``arc``) and the shard that owns it (``home``)."""
    points = (
        spark.range(shards * virtual_nodes)
        .select((F.col("id") % shards).cast("int").alias("home"), F.floor(F.col("id") / shards).alias("node"))
        .select("home", _cell(F.xxhash64(F.lit("node"), "home", "node")).alias("cell"))
        .groupBy("cell").agg(F.min(F.struct("cell", "home")).alias("point"))
    )
    cells = spark.range(RING_CELLS).select(F.col("id").cast("int").alias("cell")).join(points, "cell", "left")
    everything = Window.partitionBy(F.lit(0))
    ahead = F.last("point", True).over(everything.orderBy(F.desc("cell")).rowsBetween(Window.unboundedPreceding, 0))
    first = F.min("point").over(everything)
    return cells.select("cell", F.coalesce(ahead["cell"], F.lit(RING_CELLS)).alias("arc"), F.coalesce(ahead, first)["home"].alias("home"))


def _cell(spot: Column) -> Column:
    return F.shiftrightunsigned(spot, 65 - RING_CELLS.bit_length()).cast("int")


#: Walks the ring twice.  Overflowing rows wait in line, and each shard on the way takes as many as it has room for.
_WALK = """
aggregate(
    concat(arcs, transform(arcs, a -> named_struct('arc', a.arc, 'home', a.home, 'over', 0L))),
    named_struct('queued', 0L, 'served', 0L, 'used', used, 'free', cast(array() AS array<struct<low: bigint, high: bigint, shard: int, slot: bigint>>)),
    (s, a) -> transform(
        array(least(s.queued + a.over - s.served, quota[a.home] - s.used[a.home])),
        took -> named_struct(
            'queued', s.queued + a.over,
            'served', s.served + took,
            'used', if(took = 0, s.used, transform(s.used, (u, i) -> if(i = a.home, u + took, u))),
            'free', if(took = 0, s.free, array_append(s.free, named_struct(
                'low', s.served, 'high', s.served + took, 'shard', a.home, 'slot', s.used[a.home])))))[0],
    s -> s.free)
"""


def _settled(ring: DataFrame, counts: DataFrame, shards: int) -> DataFrame:
    """Settle the overflow on the rows counted in each cell.

    For each cell: ``first`` (rows of its shard in the cells before), ``room``
    (how many of its rows its shard takes), ``queue`` (overflowing rows in the
    cells before) and ``free``, the slots that its overflowing rows get.
    """
    everything = Window.partitionBy(F.lit(0))
    earlier = (Window.unboundedPreceding, -1)
    quota = F.floor(F.col("total") / shards) + F.when(F.col("home") < F.col("total") % shards, 1).otherwise(0)
    cells = (
        ring.join(counts, "cell", "left").fillna(0, ["n"])
        .withColumn("total", F.sum("n").over(everything))
        .withColumn("first", F.coalesce(F.sum("n").over(Window.partitionBy("home").orderBy("cell").rowsBetween(*earlier)), F.lit(0)))
        .withColumn("room", F.least("n", F.greatest(F.lit(0), quota - F.col("first"))))
        .withColumn("over", F.col("n") - F.col("room"))
        .withColumn("queue", F.coalesce(F.sum("over").over(everything.orderBy("cell").rowsBetween(*earlier)), F.lit(0)))
    )
    numbers = F.sequence(F.lit(0), F.lit(shards - 1))
    arcs = cells.groupBy("total", "arc", "home").agg(F.sum("over").alias("over"), F.sum("room").alias("room"))
    walk = (
        arcs.groupBy("total").agg(
            F.array_sort(F.collect_list(F.struct("arc", "home", "over"))).alias("arcs"),
            F.collect_list(F.struct("home", "room")).alias("rooms"),
        )
        .withColumn("quota", F.transform(numbers, lambda s: (F.floor(F.col("total") / shards) + F.when(s < F.col("total") % shards, 1).otherwise(0)).cast("long")))
        .withColumn("used", F.transform(numbers, lambda s: F.aggregate(
            F.filter("rooms", lambda r: r["home"] == s), F.lit(0).cast("long"), lambda used, r: used + r["room"])))
        .select("total", F.expr(_WALK).alias("free"))
    )
    here = F.filter("free", lambda s: (s["low"] < F.col("queue") + F.col("over")) & (F.col("queue") < s["high"]))
    return cells.join(F.broadcast(walk), "total").select("cell", "home", "first", "room", "queue", F.when(F.col("over") > 0, here).alias("free"))
