"""Exact quantiles within groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Values whose logarithms (base 2) lie this close together are ranked in one task.
_PER_DOUBLING = 64


def exact_quantiles(rows: DataFrame, keys: Sequence[str], value: str, percents: Mapping[str, int]) -> DataFrame:
    """For each key the smallest ``value`` that at least so many percent of its values do not exceed.

    ``percents`` maps the names of the result's columns to whole numbers from 1 to
    100.  Values must be finite and not negative.  NULL is a key like any other.

    A group is never sorted as a whole.  Equal values are counted together, and
    values of similar size share a bin.  The sizes of a group's bins, a
    few thousand at most, tell which bins hold the ranks that are asked for, and only these are sorted.
    """
    size = F.when(F.col(value) > 0, F.floor(F.log2(value) * _PER_DOUBLING)).cast("long").alias("bin")
    counts = rows.groupBy(*keys, F.col(value).alias("value"), size).agg(F.count(F.lit(1)).alias("n"))
    line = Window.partitionBy(*keys).orderBy("bin")  # zeros have no bin and come first
    bins = counts.groupBy(*keys, "bin").agg(F.sum("n").alias("in_bin"))
    bins = bins.withColumns({"total": F.sum("in_bin").over(Window.partitionBy(*keys)), "upto": F.sum("in_bin").over(line)})
    ranks = F.array(*[F.struct(F.lit(name).alias("name"), F.expr(f"(total * {int(p)} + 99) div 100").alias("rank")) for name, p in percents.items()])
    # Each asked rank, with the bin that holds it and its rank within.
    asked = bins.select(*keys, "bin", "in_bin", "upto", F.inline(ranks)).where("rank <= upto AND rank > upto - in_bin")
    asked = asked.select(*[F.col(c).alias(f"__{c}") for c in [*keys, "bin"]], "name", (F.col("rank") - F.col("upto") + F.col("in_bin")).alias("rank"))
    same = _all_equal(counts, asked, [*keys, "bin"])
    within = Window.partitionBy(*keys, "bin", "name").orderBy("value")
    sorted_bins = counts.join(asked, same).withColumn("seen", F.sum("n").over(within))
    found = sorted_bins.where("seen >= rank").groupBy(*keys).agg(*[F.min(F.when(F.col("name") == name, F.col("value"))).alias(name) for name in percents])
    return found


def _all_equal(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    """Whether each column equals its namesake with two underscores, NULL being equal to NULL."""
    out = F.lit(True)
    for c in columns:
        out &= left[c].eqNullSafe(right[f"__{c}"])
    return out
