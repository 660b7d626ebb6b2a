"""The standard jobs and the corpus pipeline, from stored tables to their last column."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from itertools import pairwise
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_root
from tests.llm.conftest import made_up_text
from tripline.llm import jobs
from tripline.llm.lm_scoring import pseudo_likelihood, train_window_network
from tripline.llm.vector_search import nearest_neighbours


@pytest.fixture(scope="module")
def stored(docs, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("stored"))
    docs.write.parquet(f"{folder}/documents.parquet")
    return folder


def words_of(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def test_shards_and_their_digests(spark, stored, rows):
    found = {r["doc_id"]: r for r in jobs.document_shards(spark, stored).collect()}
    slots = defaultdict(list)
    for doc, text, *_ in rows:
        data = (text or "").encode()
        assert (found[doc]["size"], found[doc]["text_crc32"]) == (len(data) + 1, crc32(data))
        slots[found[doc]["shard"]].append(found[doc]["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_packed_pieces_hold_every_id_once(spark, stored, rows):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("needs the folder of tokenizer files")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in jobs.packed_sequences(spark, stored).collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc, text, *_ in rows:
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"), 0
        for r in sorted(pieces[doc], key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"], r["ids_crc32"]) == (at, len(ids), crc32(ids[at : at + r["length"]].tobytes()))
            at += r["length"]
        assert at == len(ids)
    for line in map(sorted, sequences.values()):
        assert line[0][0] == 0
        assert all(a + n == b for (a, n), (b, _) in pairwise(line))
        assert sum(line[-1]) <= 2048


def test_mix_reaches_its_targets(spark, stored, rows):
    """Targets by handing out the total by weight and sharing anew what a source can't take."""
    sizes = defaultdict(int)
    for _, text, _, source, _ in rows:
        sizes[source] += words_of(text)
    weight = {s: i % 3 + 1 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    target, left, open_sources = {}, sum(sizes.values()), set(sizes)
    while open_sources:
        level = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if level * weight[s] > 3 * sizes[s]}
        for s in full or open_sources:
            target[s] = 3 * sizes[s] if full else level * weight[s]
            left -= target[s] if full else 0
        open_sources = open_sources - full if full else set()
    source_of, taken = {r[0]: r[3] for r in rows}, defaultdict(int)
    for r in jobs.source_mix(spark, stored).collect():
        source = source_of[r["doc_id"]]
        assert r["source_size"] == sizes[source]
        assert r["target"] == pytest.approx(target[source])
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[source] += r["taken"]
    assert all(abs(taken[s] - target[s]) <= 1 for s in sizes)


def test_languages_are_learned_without_the_held_out_rows(spark, scratch_dir):
    """Wrong labels on held-out rows must not change a prediction."""
    docs = spark.read.parquet(f"{data_root()}/sf0.001/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs.write.parquet(f"{scratch_dir}/a/documents.parquet")
    docs.withColumn("lang", F.when(held_out, "xx").otherwise(F.col("lang"))).write.parquet(f"{scratch_dir}/b/documents.parquet")
    first, second = ({r["doc_id"]: (r["held_out"], r["lang_pred"]) for r in jobs.document_languages(spark, f"{scratch_dir}/{x}").collect()} for x in "ab")
    assert first == second
    assert {d for d, (held, _) in first.items() if held} == {d for d in first if crc32(str(d).encode()) % 3 == 1}


def test_pipeline_keeps_one_of_each_clean_text(spark):
    """Every stage works on what the one before kept, and the sequences hold all of the last one's documents."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("needs the folder of tokenizer files")
    folder = f"{data_root()}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("words", F.lit("clash")).cache()
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, folder).cache()
        kept[name] = docs
        if name != "packing":
            assert docs.columns == before.columns
            assert docs.where("words != 'clash'").isEmpty()
            assert docs.join(before, "doc_id", "left_anti").isEmpty()
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    good, bad = (labels.where(w).select("doc_id") for w in ("quality = 1 AND toxic = 0", "toxic = 1"))
    assert kept["quality"].join(good, "doc_id").count() > 0.95 * good.count()
    assert kept["quality"].join(bad, "doc_id").count() < 0.3 * bad.count()
    assert kept["exact copies"].count() == kept["quality"].select(F.coalesce("text", F.lit(""))).distinct().count()
    assert kept["source mix"].select("doc_id").distinct().count() == kept["near copies"].count()
    packed = kept["packing"].groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("one"))
    copies = kept["source mix"].groupBy("doc_id").count()
    assert packed.join(copies, "doc_id").where("n = one * count").count() == copies.count()


def test_repeated_vectors_and_other_lengths(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.9, 0.1]), (2, [0.9, 0.1]), (3, [1.0, 2.0, 3.0]), (4, [1.0, 1.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(vectors, vectors, k=5).collect()
    assert sorted((r["query_id"], r["rank"], r["vec_id"]) for r in found) == [(1, 1, 2), (2, 1, 1), (3, 1, 4), (4, 1, 3)]


def test_fluency_replaces_columns_of_its_names(spark):
    import random

    rng = random.Random(1)
    docs = spark.createDataFrame([(i, made_up_text(rng, 20), "x", "y") for i in range(40)], "doc_id long, text string, n_words string, log_likelihood string")
    found = pseudo_likelihood(docs, train_window_network(docs))
    assert found.columns == ["doc_id", "n_words", "log_likelihood"]
    assert {r["n_words"] for r in found.collect()} == {20}
