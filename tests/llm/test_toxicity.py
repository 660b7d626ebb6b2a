"""Toxic documents on rows whose labels the model never saw."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tests.llm.conftest import made_up_text
from tripline.llm import jobs
from tripline.llm.toxicity import fit_toxicity, text_features, toxicity, train_toxicity


def made_up_documents(count: int = 1500) -> list[tuple]:
    """A third holds an insult made up for the test, mostly with an ending of its own."""
    rng = random.Random(4)
    rows = []
    for i in range(count):
        words = made_up_text(rng, rng.randint(5, 120)).split()
        if i % 3 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(["Zworf", "klumpt"]) + made_up_text(rng, 1))
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    return rows


def test_endings_never_seen_in_training(spark):
    docs = spark.createDataFrame(made_up_documents(), "doc_id long, text string, toxic int").repartition(4).cache()
    model = train_toxicity(docs.select("doc_id", "text"), docs.where("doc_id % 5 > 0").select("doc_id", "toxic"))
    assert len(model.weights) < 200
    found = docs.where("doc_id % 5 = 0").select("toxic", toxicity(F.col("text"), model).alias("score")).collect()
    assert np.mean([(r["score"] >= 0.5) == r["toxic"] for r in found]) > 0.97


def test_order_of_words_counts():
    """Either word alone is harmless, and so are both apart."""
    texts = [("red blue", 1), ("red x y z blue", 0), ("red", 0), ("blue", 0), ("blue red", 0), ("red x blue", 1)] * 40
    model = fit_toxicity([np.unique(text_features(t)) for t, _ in texts], np.array([y for _, y in texts]), l1=0.5, rounds=20)
    assert [model.score(t) >= 0.5 for t, _ in texts[:6]] == [bool(y) for _, y in texts[:6]]


def test_sample_is_bounded_and_reruns_agree(spark):
    docs = spark.createDataFrame(made_up_documents(), "doc_id long, text string, toxic int").cache()
    models = [train_toxicity(docs.repartition(n), docs.select("doc_id", "toxic"), sample_rows=600) for n in (3, 7)]
    assert np.array_equal(models[0].hashes, models[1].hashes)
    assert np.array_equal(models[0].weights, models[1].weights)


def test_job_on_odd_rows_and_without_labels(spark, docs, no_docs, scratch_dir):
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    found = jobs.toxicity_scores(spark, scratch_dir)
    assert found.columns == ["doc_id", "held_out", "score", "predicted"]
    assert found.where("score = 0 AND predicted = 0").count() == docs.count()
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    odd_labels = labels.union(labels.where("doc_id < 9")).union(spark.createDataFrame([(None, 1), (3, None)], "doc_id long, toxic long"))
    model = train_toxicity(docs, odd_labels)
    assert {0 <= r[0] <= 1 for r in docs.select(toxicity(F.col("text"), model)).collect()} == {True}
    assert no_docs.select(toxicity(F.col("text"), model)).count() == 0
    assert train_toxicity(no_docs, labels) is None
