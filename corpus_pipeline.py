"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that the
next one works on.  Its result is written as Parquet and read again, so a lost
executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm.exact_dedup import keep_one_of_each_text
from tripline.llm.jaccard_join import link_near_copies
from tripline.llm.jobs import grade_model, is_good, pack, word_count
from tripline.llm.mixing import mix_sources
from tripline.llm.quality import grade
from tripline.llm.storage import materialise


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely good than toxic or of low quality."""
    return docs.where(is_good(grade(F.col("text"), grade_model(spark, data_dir))))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each text."""
    return keep_one_of_each_text(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its runs of five words."""
    groups = link_near_copies(docs, shingle_words=5, percent=80)
    return docs.join(groups.where("component_id != doc_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def balance_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of small sources, so that the largest weighs a little less.

    A source's share is its size to the power 0.9.  The largest source is taken
    once and the others up to twice, so no document is lost.
    """
    words = word_count(F.col("text"))
    sources = docs.groupBy("source").agg(F.sum(words).alias("source_size"))
    largest = sources.agg(F.max("source_size")).first()[0] or 0
    size = F.col("source_size")
    target = F.least(2.0 * size, F.pow(size, 0.9) * float(largest) ** 0.1)
    mixed = mix_sources(docs, words, F.col("source"), sources.withColumn("target", target), F.xxhash64("doc_id"))
    times = F.greatest(F.lit(1), F.round(F.col("taken") / F.when(F.col("size") > 0, F.col("size"))).cast("int"))
    return mixed.select("row", F.explode(F.sequence(F.lit(1), times))).select(*[F.col(f"row.{c}") for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids in sequences of at most 2048."""
    return pack(docs)


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, data_dir), f"stage-{name.replace(' ', '-')}")
    return docs
