"""Runnable jobs over the standard tables: ``(spark, data_dir)`` in, a DataFrame out."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripline.llm.exact_dedup import dedup_by_content
from tripline.llm.filter_audit import audit_filters, mark_later_copies, text_measures
from tripline.llm.jaccard_join import link_near_copies
from tripline.llm.language_id import identify_language, train_language_model
from tripline.llm.lm_scoring import pseudo_likelihood, train_window_network
from tripline.llm.mixing import budgets, mix_sources
from tripline.llm.packing import pack_documents, word_tokenizer
from tripline.llm.quality import GradeModel, grade, train_grades
from tripline.llm.sharding import assign_shards
from tripline.llm.spelling import count_words, group_variants
from tripline.llm.storage import materialise
from tripline.llm.suffix_dedup import remove_repeats
from tripline.llm.toxicity import toxicity, train_toxicity
from tripline.llm.vector_search import nearest_neighbours

#: The end of a document in packed sequences.
END_ID = 1


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once strings of 100 bytes that occur earlier are removed."""
    found = remove_repeats(_table(spark, data_dir, "documents"), length=100)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["high"] - r["low"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, by a model that never saw a third of them."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train_language_model(docs.where(~held_out).select("doc_id", "text", "lang"))
    found = docs.select("doc_id", held_out.alias("held_out"), identify_language(docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in 16 shards whose row counts differ by one at most."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = _table(spark, data_dir, "documents").select("doc_id", (F.length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = assign_shards(docs, "doc_id", shards=16, order=(F.col("text_crc32"), F.col("size")))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Documents as token ids in sequences of at most 2048; ``tokenizer_dir`` defaults to the variable TOKENIZER_DIR."""
    return _digests(pack(_table(spark, data_dir, "documents"), tokenizer_dir))


def pack(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(docs, word_tokenizer(path), END_ID, window=2048)


def _digests(packed: DataFrame) -> DataFrame:
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their runs of four words."""
    return link_near_copies(_table(spark, data_dir, "documents"), shingle_words=4, percent=85)


def fluency_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the words of each document fit their neighbours, by a network trained on all documents."""
    docs = _table(spark, data_dir, "documents")
    found = pseudo_likelihood(docs.select("doc_id", "text"), train_window_network(docs))
    likely = F.col("log_likelihood")
    return found.select("doc_id", "n_words", "log_likelihood", (likely / F.when(F.col("n_words") > 0, F.col("n_words"))).alias("per_word"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts; the largest id of each stays."""
    return dedup_by_content(_table(spark, data_dir, "documents"), keep="largest")


def grade_model(spark: SparkSession, data_dir: str) -> GradeModel | None:
    """Grades from the labels: 0 toxic, 1 of low quality, 2 good."""
    labels = _table(spark, data_dir, "labels")
    rating = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return train_grades(_table(spark, data_dir, "documents"), labels.select("doc_id", rating.alias("grade")), grades=3)


def is_good(found: Column) -> Column:
    """Whether a document is more likely good than not; true where there is no model."""
    return F.coalesce(found["tail"][1] >= 0.5, F.lit(True))


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of each document, its chance of being good, and whether it is kept."""
    found = _table(spark, data_dir, "documents").select("doc_id", grade(F.col("text"), grade_model(spark, data_dir)).alias("found"))
    return found.select("doc_id", "found.expected_grade", F.col("found.tail")[1].alias("p_good"), is_good(F.col("found")).alias("kept"))


def word_count(text: Column) -> Column:
    """Words between white space of the ASCII range; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """A mix of all sources, weighted 1, 2, 3 in turn, as large as the corpus and with no source more than three times."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    line = Window.partitionBy(F.lit(0)).orderBy(F.asc_nulls_last("source"))
    sources = sources.withColumn("weight", ((F.row_number().over(line) - 1) % 3 + 1).cast("double"))
    total = F.sum("source_size").over(Window.partitionBy(F.lit(0))).cast("double")
    targets = budgets(sources.withColumn("total", total), F.col("total"))
    mixed = mix_sources(docs, F.col("size"), F.col("source"), targets, F.xxhash64("doc_id", F.lit(10)))
    return mixed.select("row.doc_id", "size", "source_size", "target", "taken")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five cleaning filters remove from each source, in all 120 orders.

    A: fewer than 50 words.  B: under 65 % of the words are distinct.  C: over
    5 % capitals.  D: markup symbols.  E: the text of an earlier document.
    """
    docs = _table(spark, data_dir, "documents")
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    # Texts are read once; what follows moves a few numbers for each document.
    rows = materialise(docs.select("doc_id", "source", text_measures(F.col("text")).alias("m"), F.sha2(text, 256).alias("content")), "measures")
    labels = _table(spark, data_dir, "labels").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    fails = {
        "A": F.col("m.words") < 50,
        "B": 100 * F.col("m.distinct_words") < 65 * F.col("m.words"),
        "C": 100 * F.col("m.capitals") > 5 * F.col("m.characters"),
        "D": F.col("m.symbols") > 0,
        "E": F.col("is_copy"),
    }
    marked = mark_later_copies(rows, "content").join(labels, "doc_id", "left")
    return audit_filters(marked, F.col("source"), fails, {"good": F.col("good"), "toxic": F.col("toxic")})


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is toxic, by a model that never saw the labels of a fifth of them."""
    docs = _table(spark, data_dir, "documents")

    def held_out(doc_id: Column) -> Column:
        return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0

    model = train_toxicity(docs, _table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))))
    # Without a label to learn from, no document is called toxic.
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.coalesce(toxicity(F.col("text"), model), F.lit(0.0)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Likely right spellings of all words of at least six letters that occur five times or more."""
    return group_variants(materialise(count_words(docs, least_letters=6).where("n >= 5"), "words"), ratio=5)
