"""Spelling variants against comparing all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tripline.llm.spelling import choose_pivots, count_words, group_variants


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def grouped(counts: dict[str, int], ratio: int) -> set[tuple]:
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= ratio * counts[word] else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.mark.parametrize(("letters", "ratio"), [("ab", 2), ("abcd", 5), ("aeéñxyz", 3)])
def test_variants_against_all_pairs(spark, letters, ratio):
    """Few letters give words full of repeated bigrams."""
    rng = random.Random(len(letters))
    counts = {"".join(rng.choices(letters, k=rng.randint(4, 9))): int(5 * rng.paretovariate(0.4)) for _ in range(500)}
    for word in list(counts)[:150]:
        at = rng.randrange(len(word))
        counts.setdefault(word[:at] + rng.choice(letters) + word[at:], 5)
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(5)
    assert {tuple(r) for r in group_variants(words, ratio).collect()} == grouped(counts, ratio)


def test_chains_of_forms_lead_to_their_last(spark):
    chain = ["abcdefgh", "abcdefg", "abcdef", "abcde", "abcd"]
    words = spark.createDataFrame([(w, 3**i) for i, w in enumerate(chain)], "word string, n long")
    found = {r["word"]: (r["form"], r["root"]) for r in group_variants(words, ratio=3).collect()}
    assert found == {w: (f, "abcd") for w, f in zip(chain, [*chain[1:], None], strict=True)}


def test_pivots_are_disjoint_and_rarest():
    ranks = [(5, "ab"), (1, "bc"), (2, "cd"), (3, "de"), (9, "ef")]
    assert choose_pivots(ranks) == ([1, 2, 3], (1, 3))
    assert choose_pivots([(1, "aa")] * 4) == ([0, 1, 2, 3], (0, 2))


def test_counting_words(spark, docs, rows):
    odd = [(1, "Übung ÜBUNGEN übungen a×b÷cde naïve-NAÏVE"), (2, "abcdef" * 3), (3, None), (4, "")]
    more = spark.createDataFrame(odd, "doc_id long, text string")
    expected = Counter()
    for text in [r[1] for r in rows] + [t for _, t in odd]:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            if len(run) >= 5:
                expected["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)] += 1
    found = count_words(docs.select("doc_id", "text").union(more), least_letters=5)
    assert {r["word"]: r["n"] for r in found.collect()} == expected


def test_no_words_and_equal_counts(spark, no_docs):
    assert group_variants(count_words(no_docs)).count() == 0
    with pytest.raises(ValueError, match="more frequent"):
        group_variants(count_words(no_docs), ratio=1)
