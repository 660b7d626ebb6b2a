"""What each filter of a cleaning chain removes, in every order of the filters.

Documents are counted by the set of filters that they fail.  These counts give
what any coalition of filters removes, and that is all an audit needs: a step of
an order is the difference of two coalitions, and a filter's fair share of the
removals (its Shapley value) is the difference of two potentials, the potential
of all filters less that without the filter.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def potentials(removed: np.ndarray) -> np.ndarray:
    """Hart and Mas-Colell's potential of each coalition, times the number of orders of all filters.

    ``removed[S]`` is what coalition ``S`` (a bit for each filter) removes.  A
    potential is the coalition's worth and the potentials of all coalitions with
    one member less, divided by its size.  The factor keeps it whole.
    """
    filters = len(removed).bit_length() - 1
    found = np.zeros(len(removed), np.int64)
    for coalition in range(1, len(removed)):
        members = [i for i in range(filters) if coalition >> i & 1]
        total = factorial(filters) * int(removed[coalition]) + sum(int(found[coalition & ~(1 << i)]) for i in members)
        found[coalition] = total // len(members)
    return found


def _removed(counts: np.ndarray) -> np.ndarray:
    """Documents that fail some member, for each coalition, from the counts by failed filters."""
    sets = np.arange(len(counts))
    return ((sets[:, None] & sets[None, :]) > 0) @ counts


def audit_filters(docs: DataFrame, part: Column, fails: dict[str, Column], marks: dict[str, Column]) -> DataFrame:
    """Audit every order of the filters named in ``fails`` (at most eight letters), for each ``part``.

    ``fails`` holds for each filter whether a document fails it, and ``marks``
    names groups of documents whose losses are counted; a null is false.  A null
    part counts as the empty string.  An empty table gives no rows.

    Returns ``part``, ``filter_order``, ``step`` (from 1), ``kept`` after the step,
    ``removed`` in it, ``redundant`` (fail this filter, but were removed
    before), ``unique_fails`` (fail no other filter), a column ``<name>_lost`` for
    each mark, and ``shapley``, the filter's removals summed over all orders.
    """
    names, count, groups = list(fails), len(fails), len(marks)
    failed = sum((F.coalesce(c.cast("int"), F.lit(0)) * (1 << i) for i, c in enumerate(fails.values())), F.lit(0))
    marked = [F.coalesce(c, F.lit(False)).cast("long").alias(f"mark{i}") for i, c in enumerate(marks.values())]
    rows = docs.select(F.coalesce(part.cast("string"), F.lit("")).alias("part"), failed.alias("failed"), *marked)
    sums = [F.count("*").alias("n"), *(F.sum(f"mark{i}").alias(f"n{i}") for i in range(groups))]
    # At most 2 ** filters rows for each part and task, whatever the size of the part.
    grouped = rows.groupBy("part", "failed").agg(*sums)
    parts = grouped.groupBy("part").agg(F.collect_list(F.struct("failed", "n", *(f"n{i}" for i in range(groups)))).alias("counts"))
    lost = [f"{name}_lost" for name in marks]
    numbers = ["kept", "removed", "redundant", "unique_fails", *lost, "shapley"]
    columns = ["part", "filter_order", "step", *numbers]

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                table = np.zeros((1 << count, 1 + groups), np.int64)
                for row in counts:
                    at, *values = row.values()
                    table[at] = values
                removed = _removed(table)
                worth = removed[:, 0]
                potential = potentials(worth)
                everyone = (1 << count) - 1
                out = []
                for order in permutations(range(count)):
                    before = 0
                    for step, i in enumerate(order, 1):
                        after = before | 1 << i
                        here = removed[after] - removed[before]
                        others = everyone & ~(1 << i)
                        out.append((
                            own, "".join(names[k] for k in order), step, table[:, 0].sum() - worth[after], here[0], worth[1 << i] - here[0],
                            worth[everyone] - worth[others], *here[1:], potential[everyone] - potential[others],
                        ))
                        before = after
                kinds = [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * len(numbers)]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], columns)

    return parts.mapInArrow(audit, ", ".join(["part string", "filter_order string", "step int", *(f"{n} long" for n in numbers)]))


def text_measures(text: Column) -> Column:
    """``words``, ``distinct_words``, ``capitals`` (A-Z), ``characters`` and ``symbols`` (any of ``#$%&*|``) of a whole text.

    Words lie between ASCII white space and are told apart by case.  A null text counts as empty.
    """

    @F.pandas_udf("words long, distinct_words long, capitals long, characters long, symbols long")
    def measure(texts):
        import pandas as pd

        rows = []
        for text in texts:
            # Bytes split at ASCII white space only, and no byte of another character looks like one.
            words = text.split()
            capitals = len(text) - len(text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
            characters = len(text.translate(None, bytes(range(0x80, 0xC0))))
            rows.append((len(words), len(set(words)), capitals, characters, len(text) - len(text.translate(None, b"#$%&*|"))))
        return pd.DataFrame(rows, columns=["words", "distinct_words", "capitals", "characters", "symbols"], dtype="int64")

    return measure(F.coalesce(text, F.lit("")).cast("binary"))


def mark_later_copies(docs: DataFrame, content: str, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with ``is_copy``: whether a row with a smaller id has the same ``content``, a column that names the text.

    A null id counts as larger than any other.  Rows that share the smallest id
    of their text aren't copies.
    """
    first = docs.groupBy(F.col(content).alias("__content")).agg(F.min(id_col).alias("__first"))
    # Joined by content and id, so the copies of one text are spread over all tasks.
    same = F.col(content).eqNullSafe(F.col("__content")) & F.col(id_col).eqNullSafe(F.col("__first"))
    rows = docs.join(first.withColumn("__found", F.lit(True)), same, "left")
    return rows.select(*docs.drop("is_copy").columns, F.col("__found").isNull().alias("is_copy"))
