"""Exact copies, near copies and repeated strings, each against a brute-force version."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import SCHEMA, made_up_rows, made_up_text
from tripline.llm import jaccard_join, suffix_dedup
from tripline.llm.exact_dedup import dedup_by_content, keep_one_of_each_text
from tripline.llm.groups import connected_components
from tripline.llm.jaccard_join import _links, link_near_copies
from tripline.llm.suffix_array import common_prefixes, suffix_array
from tripline.llm.suffix_dedup import remove_repeats


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_copies(docs, rows, keep):
    groups = defaultdict(list)
    for doc, text, *_ in rows:
        groups[text or ""].append(doc)
    best = min if keep == "smallest" else max
    expected = {
        (d, best(g), len(g), d == best(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for d in g
    }
    assert {tuple(r) for r in dedup_by_content(docs, keep=keep).collect()} == expected


def test_a_group_of_copies_that_spans_partitions(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "same").otherwise(F.col("id").cast("string")).alias("text"))
    found = dedup_by_content(docs.repartition(6), keep="largest").where("group_size > 1")
    assert found.groupBy("keep_id", "group_size").agg(F.count("*"), F.sum(F.col("kept").cast("int"))).collect() == [(2999, 2000, 2000, 1)]


def test_repeated_rows_and_null_ids_keep_exactly_one(spark):
    docs = spark.createDataFrame([(1, "x"), (1, "x"), (None, "x"), (None, "y"), (5, "X ")], "doc_id long, text string")
    assert sorted(r["text"] for r in keep_one_of_each_text(docs).collect()) == ["X ", "x", "y"]
    folded = dedup_by_content(docs, normalise=lambda c: F.lower(F.trim(c))).where("group_size = 4")
    assert [(r["doc_id"], r["keep_id"]) for r in folded.where("kept").collect()] == [(1, 1)]
    assert folded.count() == 4


def components(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def shingle_set(text, n):
    words = [w for w in (text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
    words = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in words]
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))} if words else set()


@pytest.mark.parametrize(("n", "percent"), [(4, 85), (5, 80), (1, 50)])
def test_near_copies(docs, rows, n, percent):
    sets = {doc: shingle_set(text, n) for doc, text, *_ in rows}
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    label = components(sets, links)
    expected = {(doc, len(s), label[doc]) for doc, s in sets.items()}
    assert {tuple(r) for r in link_near_copies(docs, n, percent).collect()} == expected


def variants(count):
    """Different texts that each replace one word of the same text."""
    rng = random.Random(3)
    words = made_up_text(rng, 150).split()
    texts = []
    for _ in range(count):
        own = list(words)
        own[rng.randrange(len(own))] = made_up_text(rng, 1, "klmnopq")
        texts.append(" ".join(own))
    return texts


def test_large_groups_of_near_copies(spark, monkeypatch):
    """More variants of one text than a block holds; twice as many send about twice as many sets."""
    sent, verified = [], jaccard_join._verified
    monkeypatch.setattr(jaccard_join, "BLOCK", 32)
    monkeypatch.setattr(jaccard_join, "_verified", lambda members, tasks, percent: sent.append(tasks.count()) or verified(members, tasks, percent))
    total = []
    for count in (300, 600):
        docs = spark.createDataFrame([(i + 7, t) for i, t in enumerate(variants(count))], "doc_id long, text string")
        assert {r["component_id"] for r in link_near_copies(docs, 4, 85).collect()} == {7}
        total.append(sum(sent))
        sent.clear()
    assert total[1] < 2.5 * total[0]


@pytest.mark.parametrize("block", [2, 5])
def test_near_copies_in_lists_longer_than_a_block(docs, rows, block, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    test_near_copies(docs, rows, 4, 85)


def test_components_of_a_long_chain(spark):
    chain = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    other = spark.createDataFrame([(100, 90), (95, 100), (70, 70)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(chain.unionByName(other)).collect()}
    assert found == {n: 0 for n in range(61)} | {90: 90, 95: 90, 100: 90}


def test_links_at_the_exact_threshold():
    sets = [list(range(100)), list(range(80)), list(range(79))]
    group = pa.table({"node": [1, 2, 3], "label": [1, 2, 3], "elements": pa.array(sets, pa.list_(pa.int64()))})
    assert [x.tolist() for x in _links(group, 80)] == [[1, 2], [2, 3]]
    assert [x.tolist() for x in _links(group.take([0, 2]), 80)] == [[], []]
    connected = group.set_column(1, "label", pa.array([1, 1, 3]))
    assert [sorted(x.tolist()) for x in _links(connected, 80)] == [[3], [2]]


@pytest.mark.parametrize("letters", [1, 2, 5])
def test_suffix_array_against_sorting(letters):
    rng = np.random.default_rng(letters)
    for n in (0, 1, 2, 3, 50, 200):
        text = rng.integers(0, letters, n)
        data = bytes(text.astype(np.uint8))
        order = suffix_array(text)
        assert order.tolist() == sorted(range(n), key=lambda i: data[i:])
        if n > 1:
            common = common_prefixes(text + 1, order, 20)
            for a, b in zip(order[1:], order[:-1], strict=True):
                same = next((k for k in range(20) if data[a + k : a + k + 1] != data[b + k : b + k + 1] or a + k >= n), 20)
                assert common[a] == same


def without_repeats(rows, length):
    seen, out = set(), {}
    for doc, text, *_ in sorted(rows):
        data = (text or "").encode()
        removed = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                removed[i : i + length] = True
            seen.add(data[i : i + length])
        spans = int((np.diff(removed.astype(int), prepend=0) == 1).sum())
        out[doc] = (len(data), int(removed.sum()), spans, bytes(np.frombuffer(data, np.uint8)[~removed]))
    return out


@pytest.mark.parametrize("pieces", [suffix_dedup.SHARD_PIECES, 3])
def test_repeated_strings(docs, rows, pieces, monkeypatch):
    """With small shards, frequent passages take the way for crowded grams."""
    monkeypatch.setattr(suffix_dedup, "SHARD_PIECES", pieces)
    found = {r["doc_id"]: (r["n_bytes"], sum(x["high"] - x["low"] for x in r["removed"]), len(r["removed"]), bytes(r["kept"])) for r in remove_repeats(docs).collect()}
    assert found == without_repeats(rows, 100)


def test_windows_of_texts_longer_than_a_slice(monkeypatch):
    monkeypatch.setattr(suffix_dedup, "SLICE", 150)
    texts = [(t or "").encode() for _, t, *_ in made_up_rows(5, 40)]
    covered = defaultdict(int)
    for text, start, windows, _ in suffix_dedup._windows(texts, 100):
        for t, s, w in zip(text, start, windows, strict=True):
            for k in range(s, s + w):
                covered[t, k] += 1
    assert dict(covered) == {(t, k): 1 for t, x in enumerate(texts) for k in range(len(x) - 99)}


def test_empty_tables(no_docs, spark):
    assert dedup_by_content(no_docs).count() == link_near_copies(no_docs).count() == remove_repeats(no_docs).count() == 0
    assert keep_one_of_each_text(spark.createDataFrame([], SCHEMA)).columns == no_docs.columns


def test_the_suffix_array_decides_what_repeats(monkeypatch):
    """Different pieces with a passage in common; the order of their suffixes shows its windows."""
    rng = random.Random(9)
    passage, own = made_up_text(rng, 60).encode()[:150], ["".join(rng.choices(x, k=80)).encode() for x in ("klm", "nop", "qrs")]
    pieces = [x + passage + x[::-1] for x in own]
    sizes = []
    monkeypatch.setattr(suffix_dedup, "suffix_array", lambda text: sizes.append(len(text)) or suffix_array(text))
    table = pa.table({"doc_id": [5, 2, 9], "start": [0, 7, 0], "windows": [len(p) - 99 for p in pieces], "piece": pieces})
    found = [r for batch in suffix_dedup._shard(table, 100) for r in batch.to_pylist()]
    assert sizes == [3 * len(passage)]
    assert sorted(map(str, found)) == sorted(str({"doc_id": d, "low": 80, "high": 230}) for d in (5, 9))
