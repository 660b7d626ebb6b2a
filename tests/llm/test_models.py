"""Models on texts with a known signal, scored on rows they didn't see, and vector search against brute force."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import made_up_text
from tripline.llm.language_id import identify_language, train_language_model
from tripline.llm.lm_scoring import pseudo_likelihood, train_window_network
from tripline.llm.packing import WordCachedTokenizer
from tripline.llm.quality import grade, train_grades
from tripline.llm.vector_search import PrefixForest, nearest_neighbours


def test_languages_within_a_family(spark):
    """Four made-up languages that differ in their letters; two of them are close."""
    rng = random.Random(1)
    letters = {"de": "abcdefgh", "nl": "abcdefgk", "fr": "opqrstuv", "xx": "éèüöçñ"}
    rows = [(i, made_up_text(rng, rng.randint(8, 60), letters[lang]), lang) for i, lang in enumerate(list(letters) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_language_model(docs.where("doc_id % 3 > 0"))
    assert set(model.within) == {"germanic", "romance", "xx"}
    found = docs.where("doc_id % 3 = 0").select("lang", identify_language(docs, model).alias("p")).collect()
    assert np.mean([r["lang"] == r["p"]["lang"] for r in found]) > 0.95
    assert all(0 <= r["p"]["score"] <= 1 for r in found)


def test_languages_without_text_or_model(docs, no_docs):
    assert train_language_model(docs) is None
    assert {r["p"]["lang"] for r in docs.select(identify_language(docs, None).alias("p")).collect()} == {"und"}
    model = train_language_model(docs.withColumn("lang", F.lit("en")))
    found = {r["text"]: r["p"] for r in docs.select("text", identify_language(docs, model).alias("p")).collect()}
    assert [found[t]["lang"] for t in (None, "", "...", "one")] == ["und", "und", "und", "en"]
    assert no_docs.select(identify_language(no_docs, model)).count() == 0


def test_grades_on_unseen_documents(spark):
    """Made-up ratings: words of one list make a text bad, words of another middling."""
    rng = random.Random(2)
    signs = {0: ["vile", "foul"], 1: ["dull", "flat"], 2: []}
    rows = []
    for i in range(900):
        own = i % 3
        words = made_up_text(rng, rng.randint(5, 80)).split() + signs[own]
        rng.shuffle(words)
        rows.append((i, " ".join(words), own))
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = train_grades(docs.select("doc_id", "text"), docs.where("doc_id % 4 > 0").select("doc_id", "grade"), 3)
    assert list(model.thresholds) == sorted(model.thresholds)
    found = docs.where("doc_id % 4 = 0").select("grade", grade(F.col("text"), model).alias("p")).collect()
    assert np.mean([r["grade"] == round(r["p"]["expected_grade"]) for r in found]) > 0.9
    assert all(r["p"]["tail"][0] >= r["p"]["tail"][1] for r in found)


def test_grades_of_odd_texts(docs, no_docs):
    ratings = docs.select("doc_id", (F.col("doc_id") % 2).alias("grade"))
    model = train_grades(docs, ratings, 2)
    assert docs.select(grade(F.col("text"), model).alias("p")).where("p.expected_grade BETWEEN 0 AND 1").count() == docs.count()
    assert train_grades(no_docs, ratings.limit(0), 2) is None


def scored(spark, network, texts):
    """Number of words and log-likelihood of each text."""
    found = pseudo_likelihood(spark.createDataFrame([*enumerate(texts)], "id int, text string"), network).orderBy("id")
    return [(r["n_words"], r["log_likelihood"]) for r in found.collect()]


def test_fluent_text_scores_above_shuffled_text(spark):
    """A made-up grammar with a fixed order of words."""
    rng = random.Random(4)
    cycle = "the cat sees a dog and then".split()
    texts = [" ".join((cycle * 30)[(s := rng.randrange(7)) : s + rng.randint(10, 90)]) for _ in range(80)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    network = train_window_network(docs, words=8, classes=3)
    shuffled = [" ".join(rng.sample(t.split(), len(t.split()))) for t in texts]
    a, b = (scored(spark, network, x) for x in (texts, shuffled))
    assert all(x[1] > y[1] for x, y in zip(a, b, strict=True))
    assert a[0][0] == len(texts[0].split())
    every = np.arange(network.vocabulary.size)
    assert np.allclose(np.exp(network.log_p(every[:, None], every)).sum(2), 1, atol=1e-4)


def test_rare_words_count_in_fluency(spark):
    """Made-up words: the score tells common from rare and unknown words with the same ending."""
    rng = random.Random(5)
    frame = [f"w{i}" for i in range(70)]
    texts = [" ".join([*rng.sample(frame, 30), "cation" if i % 4 else "vocation", *rng.sample(frame, 30)]) for i in range(80)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    network = train_window_network(docs, words=64)
    common, rare, unknown = (s[1] for s in scored(spark, network, ["w1 cation w2", "w1 vocation w2", "w1 zzqtion w2"]))
    assert common - rare == pytest.approx(np.log((2 * 60 + 1) / (2 * 20 + 1)), abs=1e-4)
    assert rare - unknown == pytest.approx(np.log(2 * 20 + 1), abs=1e-4)


def test_fluency_vocabulary_grows_and_joins_agree(docs):
    """Words looked up by a join score like those at hand."""
    texts = docs.select("doc_id", "text")
    found = [
        {r["doc_id"]: r["log_likelihood"] for r in pseudo_likelihood(texts, train_window_network(docs, words=5, rounds=3, at_hand=n)).collect()}
        for n in (5, 200_000)
    ]
    assert found[0] == pytest.approx(found[1], rel=1e-5)
    assert len(found[0]) == docs.count()
    many = docs.withColumn("text", F.repeat(F.concat("text", F.lit(" ")), 400))
    assert train_window_network(many, rounds=1).vocabulary.size > train_window_network(docs, rounds=1).vocabulary.size


def test_fluency_of_odd_texts(docs, no_docs):
    network = train_window_network(docs)
    rows = pseudo_likelihood(docs.select("text", F.col("text").alias("copy")), network, "copy").collect()
    found = {r["text"]: (r["n_words"], r["log_likelihood"]) for r in rows}
    assert found[None] == found[""] == found[" \n\t "] == (0, 0.0)
    empty = train_window_network(no_docs)
    assert empty.vocabulary.size == 32
    assert np.allclose(empty.log_p(np.arange(32), np.arange(32)), -np.log(32))


@pytest.mark.parametrize("shard_rows", [10_000, 150])
def test_neighbours_against_brute_force(spark, shard_rows):
    x = np.random.default_rng(0).normal(size=(600, 16))
    x[7] = x[3]  # a tie
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(600, None), (601, []), (602, [0.0] * 16), (603, [float("nan")] * 16), (604, [None] * 16)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=10, shard_rows=shard_rows, block_rows=20).collect()
    queries = range(0, 600, 20)
    hits = 0
    for q in queries:
        scores = (x * x[q]).sum(1)
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:10]
        own = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert [(-r["score"], r["vec_id"]) for r in own] == sorted((-r["score"], r["vec_id"]) for r in own)
        assert all(r["score"] == pytest.approx(scores[r["vec_id"]], abs=1e-12) for r in own)
        hits += len({r["vec_id"] for r in own} & set(best))
    assert hits / (10 * len(queries)) >= 0.9
    assert {r["query_id"] for r in found} == set(queries)


def test_only_candidates_of_the_trees_are_scored():
    """Vectors that no tree brings are never read."""
    x = np.random.default_rng(0).normal(size=(2000, 16))
    read = []

    class Watched:
        def __getitem__(self, rows):
            read.append(len(rows))
            return x[rows]

    forest = PrefixForest(x, trees=8)
    forest.vectors = Watched()
    (rows, scores), = forest.search(x[:1], np.array([0]), k=5, candidates=100)
    assert 5 <= len(rows) < 100 <= max(read) + 1 < 2000
    assert scores == pytest.approx(x[rows] @ x[0])


def test_candidates_are_read_a_few_at_a_time():
    x = np.random.default_rng(0).normal(size=(5000, 64))
    read = []

    class Watched:
        def __getitem__(self, rows):
            read.append(len(rows))
            return x[rows]

    forest = PrefixForest(x, trees=8)
    forest.vectors = Watched()
    forest.search(x[:1], np.array([0]), k=5, candidates=2500)
    assert sum(read) >= 2500 and max(read) * 64 * 8 <= 2**19


@pytest.mark.parametrize("candidates", [1, 60, 700, 5000])
def test_search_takes_the_longest_prefix_that_brings_enough(candidates):
    """Against going through all prefixes one by one; some vectors are equal or lie close together."""
    rng = np.random.default_rng(1)
    x = rng.normal(size=(800, 8))
    x[:200] = x[0]
    x[200:400] = x[200] + rng.normal(scale=1e-6, size=(200, 8))
    asked = np.array([0, 200, 300, 500, 799])
    forest = PrefixForest(x, trees=4)
    strings = np.empty_like(forest.keys)
    np.put_along_axis(strings, forest.order, forest.keys, 1)
    queries = forest._strings(np.column_stack([x[asked], np.zeros(len(asked))]))
    for q, own, (rows, scores) in zip(queries, asked, forest.search(x[asked], asked, 800, candidates), strict=True):
        for length in range(32, -1, -1):
            free = np.uint64(32 - length)
            found = (strings >> free == (q >> free)[:, None]).any(0)
            if found.sum() >= min(candidates, 800):
                break
        found[own] = False
        assert rows.tolist() == np.flatnonzero(found).tolist()
        assert scores == pytest.approx(x[rows] @ x[own])


def test_few_or_no_vectors(spark):
    vectors = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [-3.0])], "vec_id long, embedding array<double>")
    found = nearest_neighbours(vectors, vectors.where("vec_id = 0"), k=20).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in found] == [(1, 2.0), (2, -3.0)]
    assert nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0


def test_cached_words_encode_as_whole_texts(rows):
    import os

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("needs the folder of tokenizer files")
    tokenizer = WordCachedTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [r[1] or "" for r in rows] + ["it's he'll, a.b x.. 5.5 ½. é.", "<|endoftext|> a<|endoftext|>,", "İI. ́a b́, \x1c x\x85y　z", "你好。 abc日本, ٣,"]
    assert [x.tolist() for x in tokenizer(texts)] == [tokenizer._encode(t).tolist() for t in texts]


def test_remembered_words_take_little_memory():
    import os

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("needs the folder of tokenizer files")
    tokenizer = WordCachedTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), remembered=50_000)
    # Made-up words, nearly all different.
    rng = random.Random(5)
    texts = [" ".join("".join(rng.choices("abcdefghij", k=9)) for _ in range(100)) for _ in range(400)]
    tracemalloc.start()
    try:
        before = pa.total_allocated_bytes()
        for low in range(0, len(texts), 50):
            tokenizer(texts[low : low + 50])
        held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before
    finally:
        tracemalloc.stop()
    assert held < 100 * 40_000
    # Ids stay right when words are forgotten and come again.
    tokenizer.remembered = 1000
    for part in (texts[:20], texts[10:30], texts[:20]):
        assert [x.tolist() for x in tokenizer(part)] == [tokenizer._encode(t).tolist() for t in part]
    assert len(tokenizer.words) <= 2000
