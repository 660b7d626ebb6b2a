"""Mixing sources to target weights, exactly to the word.

Each document gets a hash-random key.  The keys of a source are cut into equal
ranges, so sorting within ranges sorts the source.  Sums by range give every
range its offset, and a running sum within the range gives each document its
place in the source's shuffled stream of words.  A source is then taken in
whole epochs and cut at the exact word where its budget ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Key ranges of each source; a source that holds a third of all rows is spread over as many tasks.
KEY_RANGES = 4096


def budgets(sources: DataFrame, total: Column, max_epochs: float = 3.0) -> DataFrame:
    """Add ``target`` to one row for each source (``source``, ``source_size``, ``weight``).

    Sources share ``total`` by weight.  A target stops at ``max_epochs`` times
    its source's size, and what is left over is shared again by weight until
    no target is above.  Sources are sorted by the share at which they stop, so
    running sums find the level at which the rest are even.  The table has a
    row for each source, never for each document.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    line = Window.partitionBy(F.lit(0)).orderBy(cap / F.col("weight"), "weight", "source")
    everything = Window.partitionBy(F.lit(0))
    earlier = line.rowsBetween(Window.unboundedPreceding, -1)
    level = (
        sources.withColumn("cap", cap)
        .withColumn("level", (total - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0)))
                    / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))))
        .withColumn("level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(everything)["level"])
    )
    target = F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap")))
    return level.select(*sources.columns, target.alias("target"))


def mix_sources(docs: DataFrame, size: Column, source: Column, targets: DataFrame, key: Column) -> DataFrame:
    """Add to each row what the mix takes of it.

    ``targets`` has ``source``, ``source_size`` and ``target``, one row for each
    source; null is a source like any other.  ``key`` decides the shuffled
    order, the same in every run.  Returns ``row`` (the input's columns, as a
    struct), ``size``, ``source_size``, ``target`` and ``taken``: whole epochs
    of the document, plus its part of the last one.  The taken sizes of a
    source add up to its target, rounded to a whole word.
    """
    # A key that is never null, so that the join and the sums below share one shuffle.
    named = lambda c: F.coalesce(F.concat(F.lit("="), c.cast("string")), F.lit(""))
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"), size.cast("long").alias("size"), named(source).alias("named"), key.alias("key")
    ).withColumn("range", F.shiftrightunsigned("key", 65 - KEY_RANGES.bit_length()).cast("int"))
    by_range = Window.partitionBy("named").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        rows.groupBy("named", "range").agg(F.sum("size").alias("held"))
        .withColumn("before", F.coalesce(F.sum("held").over(by_range), F.lit(0)))
        .join(targets.select(named(F.col("source")).alias("named"), "source_size", "target"), "named")
    )
    stream = Window.partitionBy("named", "range").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("within", F.coalesce(F.sum("size").over(stream), F.lit(0))).join(ranges, ["named", "range"])
    budget = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - whole * F.col("source_size") - F.col("before") - F.col("within")
    taken = whole * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return placed.select("row", "size", "source_size", "target", taken.cast("long").alias("taken"))
