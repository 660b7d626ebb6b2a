"""Nearest neighbours by inner product with a forest of hash prefixes.

Vectors are dealt to shards of bounded size.  Each shard keeps several trees:
arrays of long hash strings, sorted, so that all strings with a common prefix
lie side by side.  A query descends to its longest matching prefix in every
tree and then ascends in all of them at once, one character at a time, until
they have brought enough candidates.  Candidates are scored on their own
vectors, and the best of all shards are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BITS = 32
CACHED_VALUES = 65_536


class PrefixForest:
    """Sorted hash strings of one shard's vectors, one array for each tree.

    Inner products become angles by one more component that gives all vectors
    the same length, so the nearest by angle are the largest by inner product.
    """

    def __init__(self, vectors: np.ndarray, trees: int, seed: int = 0):
        self.vectors = vectors
        longest = np.linalg.norm(vectors, axis=1).max(initial=0.0) or 1.0
        scaled = vectors / longest
        rest = np.sqrt(np.maximum(0.0, 1 - (scaled * scaled).sum(1)))
        self.planes = np.random.default_rng(seed).normal(size=(vectors.shape[1] + 1, trees * BITS))
        # A row for each tree, so that what lies side by side in a tree does so in memory.
        keys = np.ascontiguousarray(self._strings(np.column_stack([scaled, rest])).T)
        self.order = np.argsort(keys, axis=1, kind="stable")
        self.keys = np.take_along_axis(keys, self.order, 1)

    def _strings(self, x: np.ndarray) -> np.ndarray:
        bits = (x @ self.planes > 0).reshape(len(x), -1, BITS)
        return (bits << np.arange(BITS - 1, -1, -1, dtype=np.uint64)).sum(2, dtype=np.uint64)

    def search(self, queries: np.ndarray, own: np.ndarray, k: int, candidates: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query the rows and inner products of its best candidates; row ``own`` is left out."""
        keys = self._strings(np.column_stack([queries, np.zeros(len(queries))])).T
        trees, n = self.keys.shape
        enough = min(candidates, n)
        low, high = [np.zeros(keys.shape, np.int64)], [np.full(keys.shape, n)]
        # The longest prefix whose ranges could bring enough.  They overlap, so it may take a shorter one.
        deepest = np.zeros(len(queries), np.int64)
        for length in range(1, BITS + 1):
            free = np.uint64(BITS - length)
            first = keys >> free << free
            after = first + (np.uint64(1) << free)
            low.append(np.stack([np.searchsorted(tree, of) for tree, of in zip(self.keys, first, strict=True)]))
            high.append(np.stack([np.searchsorted(tree, of) for tree, of in zip(self.keys, after, strict=True)]))
            wide = (high[length] - low[length]).sum(0) >= enough
            if not wide.any():
                break
            deepest[wide] = length
        block = max(1, CACHED_VALUES // queries.shape[1])
        out = []
        for q, query in enumerate(queries):
            found = np.zeros(n, bool)
            for length in range(deepest[q], -1, -1):
                for t in range(trees):
                    found[self.order[t, low[length][t, q] : high[length][t, q]]] = True
                if found.sum() >= enough:
                    break
            if own[q] >= 0:
                found[own[q]] = False
            rows = np.flatnonzero(found)
            if len(rows) > k:
                # A few at a time, so that their copies stay in the processor's cache.
                parts = np.split(rows, range(block, len(rows), block))
                near = np.concatenate([self.vectors[part] @ query for part in parts])
                worst = np.partition(near, -k)[-k]
                rows = rows[near >= worst - 1e-9 * (1 + abs(worst))]
            # Row by row, so that equal vectors get equal scores to the last bit.
            out.append((rows, (self.vectors[rows] * query).sum(1)))
        return out


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    trees: int = 32,
    candidate_share: float = 0.5,
    shard_rows: int = 16_384,
    block_rows: int = 16_384,
) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``queries``, by inner product in double precision.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to
    the smaller id.  A row is never its own neighbour.  Vectors that are null,
    empty, zero or hold a null or a value that isn't finite take no part.  Only
    vectors of the same length are compared.  Repeated rows count once; of
    different vectors with one id, the one with the smallest hash counts.

    Each block of queries meets each shard of vectors once, and no task holds
    more than one of either.  ``candidate_share`` is the part of a shard that the
    trees must bring before a query stops ascending; vectors without any
    clusters need a large one.
    """
    vectors, queries = (_usable(df, id_col, vector_col) for df in (vectors, queries))
    n, asked = vectors.count(), queries.count()
    shards, blocks = -(-n // shard_rows) or 1, -(-asked // block_rows) or 1
    part = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    other = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    held = vectors.select("id", "mark", "vector", "width", part(shards).alias("shard"), other(blocks).alias("block"))
    asks = queries.select("id", "mark", "vector", "width", other(shards).alias("shard"), part(blocks).alias("block"))

    def search(table: pa.Table, ask: pa.Table) -> pa.Table:
        found = []
        if len(table) and len(ask):
            ids, x = _matrix(table)
            names, q = _matrix(ask)
            at = np.minimum(np.searchsorted(ids, names), len(ids) - 1)
            hits = PrefixForest(x, trees).search(q, np.where(ids[at] == names, at, -1), k, max(4 * k + 1, int(np.ceil(candidate_share * len(ids)))))
            for name, (rows, scores) in zip(names, hits, strict=True):
                first = np.lexsort((ids[rows], -scores))[:k]
                found.append((np.full(len(first), name), ids[rows][first], scores[first]))
        columns = [np.concatenate([f[i] for f in found]) if found else [] for i in range(3)]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)], ["query_id", "vec_id", "score"])

    groups = ["width", "shard", "block"]
    hits = held.groupBy(*groups).cogroup(asks.groupBy(*groups)).applyInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _usable(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    x = df[vector_col].cast("array<double>")
    fine = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
    return df.where(df[id_col].isNotNull() & F.coalesce(fine, F.lit(False))).select(df[id_col].cast("long").alias("id"), F.xxhash64(x).alias("mark"), x.alias("vector"), F.size(x).alias("width"))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in rising order, each once, and their vectors."""
    table = table.sort_by([("id", "ascending"), ("mark", "ascending")])
    table = table.take(pa.array(np.unique(table["id"].to_numpy(), return_index=True)[1])).combine_chunks()
    values = pa.concat_arrays([c.flatten() for c in table["vector"].chunks]).to_numpy()
    return table["id"].to_numpy(), values.reshape(len(table), -1)
