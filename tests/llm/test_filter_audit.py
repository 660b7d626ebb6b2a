"""Every order of the filters applied one after another, and a text-by-text count of what they look at."""

from __future__ import annotations

import re
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import SCHEMA, made_up_rows
from tripline.llm import jobs
from tripline.llm.filter_audit import audit_filters, mark_later_copies, potentials, text_measures


def save(df, folder, name):
    df.write.parquet(f"{folder}/{name}.parquet")


def failed_filters(rows):
    """The letters of the filters that each document fails, by reading its text."""
    first = {}
    for doc, text, *_ in rows:
        first[text or ""] = min(doc, first.get(text or "", doc))
    out = {}
    for doc, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        checks = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": re.search(r"[#$%&*|]", text) is not None,
            "E": doc != first[text],
        }
        out[doc] = {k for k, fails in checks.items() if fails}
    return out


def audited(rows, labels):
    failed, out = failed_filters(rows), set()
    for part in {r[3] or "" for r in rows}:
        docs = [r[0] for r in rows if (r[3] or "") == part]
        steps, shares = [], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = list(docs)
            for step, name in enumerate(order, 1):
                removed = [d for d in left if name in failed[d]]
                left = [d for d in left if name not in failed[d]]
                shares[name] += len(removed)
                lost = [sum(labels.get(d, (0, 0))[k] == 1 for d in removed) for k in (0, 1)]
                failing = [d for d in docs if name in failed[d]]
                only = sum(failed[d] == {name} for d in docs)
                steps.append((name, (part, "".join(order), step, len(left), len(removed), len(failing) - len(removed), only, *lost)))
        out |= {(*row, shares[name]) for name, row in steps}
    return out


def test_all_orders_against_applying_them(spark, scratch_dir):
    rows = [*made_up_rows(8, 90), (900, "A B# c " * 30, None, None, ""), (901, "A B# c " * 30, None, "", ""), (902, "ÀÉ x| " * 9, None, "b", "")]
    labels = {r[0]: (r[0] % 2, r[0] // 2 % 3 % 2) for r in rows if r[0] % 5}
    save(spark.createDataFrame(rows, SCHEMA).repartition(4), scratch_dir, "documents")
    save(spark.createDataFrame([(d, *v) for d, v in labels.items()] + [(900, None, None)], "doc_id long, quality int, toxic int"), scratch_dir, "labels")
    found = jobs.filter_interactions(spark, scratch_dir)
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {tuple(r) for r in found.collect()} == audited(rows, labels)


@pytest.mark.parametrize("filters", [1, 2, 4])
def test_potentials_share_out_everything(filters):
    """Shares add up to what all filters remove, in each of the orders."""
    rng = np.random.default_rng(filters)
    counts = rng.integers(0, 100, 1 << filters)
    removed = np.array([sum(c for s, c in enumerate(counts) if s & coalition) for coalition in range(1 << filters)])
    found = potentials(removed)
    everyone = (1 << filters) - 1
    shares = [found[everyone] - found[everyone & ~(1 << i)] for i in range(filters)]
    assert sum(shares) == len(list(permutations(range(filters)))) * removed[everyone]


def test_one_filter_with_nulls_and_no_rows(spark, no_docs):
    docs = spark.createDataFrame([("x", True), ("x", None), (None, False)], "kept string, failed boolean")
    found = audit_filters(docs, F.col("kept"), {"F": F.col("failed")}, {})
    assert {tuple(r) for r in found.collect()} == {("x", "F", 1, 1, 1, 0, 1, 1), ("", "F", 1, 1, 0, 0, 0, 0)}
    assert audit_filters(no_docs, F.col("source"), {"F": F.col("doc_id") > 0}, {}).count() == 0
    assert no_docs.select(text_measures(F.col("text"))).count() == 0


def test_copies_of_one_text(spark):
    """Null ids, repeated ids and a column that has the result's name."""
    rows = [(1, "a", 0), (1, "a", 0), (2, "a", 0), (None, "a", 0), (None, "b", 0), (5, None, 0), (6, None, 0)]
    found = mark_later_copies(spark.createDataFrame(rows, "doc_id long, text string, is_copy int"), "text").collect()
    assert sorted((r["text"] or "", r["doc_id"] or 0, r["is_copy"]) for r in found) == [
        ("", 5, False), ("", 6, True), ("a", 0, True), ("a", 1, False), ("a", 1, False), ("a", 2, True), ("b", 0, False)
    ]
