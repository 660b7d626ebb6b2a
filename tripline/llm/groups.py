"""Groups of sorted rows, and groups of linked nodes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.llm.storage import materialise


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Cut the sorted rows of a partition into one table for each value of ``key``.

    Unlike a grouped function, this costs next to nothing for each small group.
    """
    held: list[pa.RecordBatch] = []
    value = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            if held and keys[low] != value:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(low, high - low))
            value = keys[low]
    if held:
        yield pa.Table.from_batches(held)


def sorted_blocks(batches: Iterator[pa.RecordBatch], key: str, limit: int) -> Iterator[pa.Table]:
    """Cut the sorted rows of a partition into tables of about ``limit`` bytes that keep each value of ``key`` whole."""
    held, size = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        size += batch.nbytes
        if size > limit:
            table = pa.Table.from_batches(held)
            cut = int(np.searchsorted(table[key].to_numpy(), batch.column(key)[-1].as_py()))
            if cut:
                yield table.slice(0, cut)
                held = table.slice(cut).to_batches()
                size = sum(b.nbytes for b in held)
    if held:
        yield pa.Table.from_batches(held)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node in ``links`` (``a``, ``b``).

    Alternates between linking each node's larger neighbours and its smaller
    ones to the smallest of them, so long chains shrink to stars in few rounds.
    Every round writes its links, and a node with very many links is split.
    """
    edges = materialise(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = materialise(both.groupBy("a").agg(F.least("a", F.min("b")).alias("m")), "least-neighbours")
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = materialise(large.where("a != b").distinct(), "links")
        # Every link now points from a larger node to a smaller one.
        least = materialise(large.groupBy("a").agg(F.min("b").alias("m")), "least-neighbours")
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
        edges = materialise(small.where("a != b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
