"""Groups of spelling variants: rare words that are one letter away from a frequent one.

Near words are found by pivotal grams.  All bigrams have one order, rarest first,
and a word's *prefix* is its three rarest.  One edit touches at most two
neighbouring bigrams, so of two disjoint *pivots* from the prefix one survives,
and it lies in the prefix of the other word or the same holds the other way
round.  Pivots therefore only have to meet prefixes, at a place and length that
one edit allows.  The surviving pivot has the edit on one side, so on its other
side both words are equal too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.llm.storage import materialise

#: Bigrams are counted by a hash below this number, so their counts stay small in any script.
GRAM_SLOTS = 1 << 16
#: Letters of Western European languages.
LETTERS = "A-Za-zÀ-ÿ"
#: Distinct words that a task counts before it passes them on.
COUNTED = 200_000


def count_words(docs: DataFrame, text_col: str = "text", letters: str = LETTERS, least_letters: int = 6) -> DataFrame:
    """``word`` and ``n``, its occurrences, for all runs of at least ``least_letters`` letters.

    Only A-Z are lower-cased.  A null text has no words.
    """
    run = re.compile(f"[{letters}]{{{least_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update(run.findall(text.lower().decode()))  # bytes: lower-cases ASCII alone
                if len(seen) > COUNTED:
                    yield _counted(seen)
                    seen.clear()
        yield _counted(seen)

    texts = docs.select(F.col(text_col).cast("binary").alias("text")).where("text IS NOT NULL")
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _counted(seen: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])


def choose_pivots(ranks: list[tuple[int, str]]) -> tuple[list[int], tuple[int, int]]:
    """Places of a word's prefix, and of two disjoint bigrams within it that are rarest together.

    ``ranks`` are the frequency and letters of each bigram.  Equal bigrams have
    equal ranks, so all that tie with the third rarest belong to the prefix.
    """
    last = sorted(ranks)[2]
    prefix = [i for i, rank in enumerate(ranks) if rank <= last]
    # Best single bigram that ends before each place, then the best pair that ends there.
    before: list[int | None] = [None, None]
    best, least = None, 0
    for i, rank in enumerate(ranks):
        single, newest = before[i], before[-1]
        if rank > last:
            before.append(newest)
            continue
        before.append(i if newest is None or rank < ranks[newest] else newest)
        if single is not None and (best is None or ranks[single][0] + rank[0] < least):
            best, least = (single, i), ranks[single][0] + rank[0]
    return prefix, best


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of ``words`` (``word``, ``n``) that differ by exactly one inserted, deleted or replaced letter.

    Returns ``a``, ``b`` and their counts ``a_n``, ``b_n``, each pair once, with
    ``a`` < ``b``.  Words must be distinct and have at least four letters.
    """
    spots = F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2))))
    slots = words.select(spots.alias("gram")).groupBy(F.crc32(F.col("gram").cast("binary")).bitwiseAND(GRAM_SLOTS - 1).alias("slot")).count()
    frequency = np.zeros(GRAM_SLOTS, np.int64)
    for slot, count in slots.collect():  # one row for each slot at most
        frequency[slot] = count

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from zlib import crc32

        ranks: dict[str, tuple[int, str]] = {}
        for batch in batches:
            row, pivot, key = [], [], []
            for at, word in enumerate(batch.column(0).to_pylist()):
                own = [word[i : i + 2] for i in range(len(word) - 1)]
                for gram in own:
                    if gram not in ranks:
                        ranks[gram] = (int(frequency[crc32(gram.encode()) & (GRAM_SLOTS - 1)]), gram)
                prefix, (first, second) = choose_pivots([ranks[g] for g in own])
                # An edit behind the first pivot leaves the word's start, any other edit its end from the second pivot on.
                found = [f"{n}<{word[: first + 2]}" for n in range(len(word) - 1, len(word) + 2)]
                found += [f"{n}>{word[second:]}" for n in range(len(word) - 1, len(word) + 2)]
                pivot += [True] * len(found)
                found += [f"{len(word)}<{word[: i + 2]}" for i in prefix]
                found += [f"{len(word)}>{word[i:]}" for i in prefix]
                pivot += [False] * (len(found) - 6)
                key += found
                row += [at] * len(found)
            if row:
                kept = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(pivot), pa.array(key)], ["word", "n", "pivot", "key"])

    keys = materialise(words.select("word", "n").mapInArrow(grams, "word string, n long, pivot boolean, key string"), "grams")
    pivots = keys.where("pivot").select("key", F.col("word").alias("p"), F.col("n").alias("p_n"))
    others = keys.where("NOT pivot").select("key", F.col("word").alias("o"), F.col("n").alias("o_n"))
    pairs = pivots.join(others, "key").where((F.col("p") != F.col("o")) & (F.levenshtein("p", "o", 1) == 1))
    one, other = F.struct(F.col("p").alias("w"), F.col("p_n").alias("n")), F.struct(F.col("o").alias("w"), F.col("o_n").alias("n"))
    sides = pairs.select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b"))
    return sides.select(F.col("a.w").alias("a"), F.col("a.n").alias("a_n"), F.col("b.w").alias("b"), F.col("b.n").alias("b_n")).distinct()


def group_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """The likely right spelling of each of ``words`` (distinct ``word`` of at least four letters, and ``n``).

    A word's ``form`` is its most frequent near word (ties: the smallest), if that
    is at least ``ratio`` times (over 1) as frequent; else null.  ``root`` is where
    the forms lead to in the end, or the word itself.  Returns ``word``, ``form``,
    ``root``, ``n``, ``n_near`` (its near words) and ``form_n``.
    """
    if ratio <= 1:
        raise ValueError("a form must be more frequent than its variants")
    pairs = near_words(words)
    near = pairs.select("a", "a_n", "b", "b_n").union(pairs.select("b", "b_n", "a", "a_n")).toDF("word", "n", "near", "near_n")
    alone = words.select("word", "n", F.lit(None).cast("string").alias("near"), F.lit(None).cast("long").alias("near_n"))
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("w"))))
    found = near.unionByName(alone).groupBy("word", "n").agg(F.count("near").alias("n_near"), best.alias("best"))
    fits = -F.col("best.n") >= ratio * F.col("n")
    forms = materialise(found.select("word", "n", "n_near", F.when(fits, F.col("best.w")).alias("form"), F.when(fits, -F.col("best.n")).alias("form_n")), "forms")
    # Every step doubles the length of the chains that are followed.
    ways = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ways = materialise(ways.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if ways.where("moved").isEmpty():
            break
        ways = ways.drop("moved")
    rooted = forms.join(ways.select("word", "root"), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
