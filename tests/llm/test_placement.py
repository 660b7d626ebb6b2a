"""Shards, packed sequences and source mixes keep their laws."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripline.llm.mixing import budgets, mix_sources
from tripline.llm.packing import pack_documents
from tripline.llm.sharding import assign_shards


@pytest.mark.parametrize(("rows", "shards", "nodes"), [(1000, 16, 64), (1003, 7, 1), (5, 16, 64), (300, 1, 3)])
def test_shards_are_even_and_slots_gapless(spark, rows, shards, nodes):
    found = assign_shards(spark.range(rows), "id", shards, nodes).collect()
    by_shard = defaultdict(list)
    for r in found:
        by_shard[r["shard"]].append(r["slot"])
    assert sorted(r["id"] for r in found) == list(range(rows))
    sizes = [len(by_shard[s]) for s in range(shards)]
    assert max(sizes) - min(sizes) <= 1
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())


def test_a_new_shard_moves_few_rows(spark):
    before, after = (
        {r["id"]: r["shard"] for r in assign_shards(spark.range(4000), "id", n, 256).collect()} for n in (16, 17)
    )
    assert sum(before[i] != after[i] for i in before) < 0.25 * len(before)


def test_rows_that_share_a_key_and_clashing_columns(spark, no_docs):
    rows = spark.range(90).select(F.lit(None).cast("long").alias("key"), F.col("id").alias("slot"))
    found = assign_shards(rows, "key", 4).groupBy("shard").count().collect()
    assert sorted(r["count"] for r in found) == [22, 22, 23, 23]
    assert assign_shards(no_docs, "doc_id").count() == 0


def encoder():
    return lambda texts: [[2 + len(w) for w in t.split()] for t in texts]


@pytest.mark.parametrize("chunk", [1 << 20, 300])
def test_packing_is_a_round_trip(docs, rows, chunk):
    found = pack_documents(docs, encoder, end_id=1, window=64, open_windows=3, chunk_tokens=chunk).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        assert len(r["ids"]) == 4 * r["length"]
        texts[r["doc_id"]].append((r["start"], np.frombuffer(r["ids"], "<u4").tolist(), r["doc_tokens"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc, text, *_ in rows:
        whole = encoder()([text or ""])[0] + [1]
        pieces = sorted(texts[doc])
        assert sum((p[1] for p in pieces), []) == whole
        assert [p[0] for p in pieces] == [sum(len(q[1]) for q in pieces[:k]) for k in range(len(pieces))]
        assert {p[2] for p in pieces} == {len(whole)}
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 64
    used = sum(r["length"] for r in found)
    assert used / (64 * len(sequences)) > 0.9


def test_packing_nothing(no_docs):
    assert pack_documents(no_docs, encoder, end_id=1).count() == 0


def shared_out(sizes, weights, total, most=3.0):
    """Share by weight; cap; share the excess again, until no target is above its cap."""
    target, capped = dict.fromkeys(sizes, 0.0), set()
    while True:
        rest = total - sum(most * sizes[s] for s in capped)
        open_ = [s for s in sizes if s not in capped]
        for s in open_:
            target[s] = rest * weights[s] / sum(weights[x] for x in open_)
        above = {s for s in open_ if target[s] > most * sizes[s]}
        if not above:
            return target
        capped |= above
        target |= {s: most * sizes[s] for s in above}


def test_mix_meets_its_targets(docs, rows):
    size = F.coalesce(F.length("text"), F.lit(0))
    sizes = Counter()
    for _, text, _, source, _ in rows:
        sizes[source] += len(text or "")
    weights = {None: 3.0, "a": 9.0, "b": 1.0, "ä": 4.0}
    total = float(sum(sizes.values()))
    spark = docs.sparkSession
    sources = spark.createDataFrame([(s, sizes[s], weights[s]) for s in sizes], "source string, source_size long, weight double")
    targets = budgets(sources, F.lit(total))
    expected = shared_out(sizes, weights, total)
    for r in targets.collect():
        assert r["target"] == pytest.approx(expected[r["source"]])
    mixed = mix_sources(docs, size, F.col("source"), targets, F.xxhash64("doc_id"))
    taken = Counter()
    found = mixed.collect()
    for r in found:
        assert 0 <= r["taken"] <= 3 * r["size"]
        assert r["row"]["size"] == "clash"
        taken[r["row"]["source"]] += r["taken"]
    assert len(found) == len(rows)
    for source, target in expected.items():
        assert abs(taken[source] - target) <= 1
    again = mix_sources(docs.repartition(3), size, F.col("source"), targets, F.xxhash64("doc_id"))
    assert {(r["row"]["doc_id"], r["taken"]) for r in again.collect()} == {(r["row"]["doc_id"], r["taken"]) for r in found}


def test_mixing_nothing(no_docs):
    none = no_docs.groupBy("source").agg(F.sum(F.length("text")).alias("source_size"), F.lit(1.0).alias("weight"))
    assert mix_sources(no_docs, F.lit(1), F.col("source"), budgets(none, F.lit(0.0)), F.xxhash64("doc_id")).count() == 0
