"""Quality grades by ordinal regression on hashed text.

The model is a cumulative-link regression: one weight for each hashed feature,
shared by all grades, and ordered thresholds between the grades.  It gives the
chance that a document reaches each grade, so a selection can ask for the
expected grade or for the chance of a good one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 18
_CORE = re.compile(r"^([\W_]*)(.*?)([\W_]*)$", re.DOTALL)


@lru_cache(maxsize=1 << 16)
def _word_features(word: str) -> tuple[int, ...]:
    """A word's features: its letters, the marks around them, and whether it is written in capitals."""
    before, core, after = _CORE.match(word).groups()
    found = [crc32(core.lower().encode("utf-8", "replace"))] if core else []
    for mark in (f"<{before}", f">{after}"):
        if len(mark) > 1:
            found.append(crc32(mark.encode("utf-8", "replace")))
    if len(core) > 1 and core.isupper():
        found.append(crc32(b"^"))
    return tuple(x % FEATURES for x in found)


def text_features(text: str) -> np.ndarray:
    """Distinct features of a whole text; a word counts once, however long the text is.

    Shares that tell running text from lists and repeats are features too: how
    many words are new, how often the most frequent mark comes, and the length.
    """
    words = text.split()
    if not words:
        return np.array([crc32(b"empty") % FEATURES])
    distinct = set(words)
    found = set()
    for word in distinct:
        found.update(_word_features(word))
    size = int(np.log2(len(words)))
    new = int(8 * len(distinct) / len(words))
    marked = int(8 * sum(1 for w in words if not w[-1].isalnum()) / len(words))
    capital = int(8 * sum(1 for w in words if w.isupper()) / len(words))
    found.update(crc32(x.encode()) % FEATURES for x in (f"new {size} {new}", f"marked {marked}", f"capital {capital}"))
    return np.fromiter(found, np.int64, len(found))


@dataclass
class GradeModel:
    """``P(grade >= k) = sigmoid(weights . x - thresholds[k - 1])``, thresholds in rising order."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, features: list[np.ndarray]) -> np.ndarray:
        """For each document the chances of reaching grade 1, 2, ..."""
        sums = np.array([self.weights[x].sum() for x in features], np.float64)
        return _sigmoid(sums[:, None] - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_grades(
    features: list[np.ndarray], grades: np.ndarray, grades_total: int, rounds: int = 200, decay: float = 1e-3, least_rows: int = 3
) -> GradeModel:
    """Maximum likelihood with Adam over all rows at once; ``decay`` pulls the weights to zero.

    Features of fewer than ``least_rows`` rows are left out.  The others are
    scaled by how unevenly they fall on either side of a threshold, so that a
    few telling words outweigh many that tell nothing.
    """
    used, column, seen = np.unique(np.concatenate(features), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(features)), [len(x) for x in features])
    often = seen >= least_rows
    row, column = row[often[column]], (np.cumsum(often) - 1)[column[often[column]]]
    used = used[often]
    scale = np.zeros(len(used))
    for k in range(1, grades_total):
        up = grades >= k
        above, below = (np.bincount(column, side[row], len(used)) for side in (up, ~up))
        scale = np.maximum(scale, np.abs(np.log((above + 1) / (up.sum() + 2)) - np.log((below + 1) / ((~up).sum() + 2))))
    w = np.zeros(len(used))
    # Thresholds are a first one and positive gaps, so they stay in order.
    share = np.clip([(grades >= k).mean() for k in range(1, grades_total)], 1e-3, 1 - 1e-3)
    cut = -np.log(share / (1 - share))
    gaps = np.concatenate([cut[:1], np.log(np.maximum(np.diff(cut), 1e-2))])
    state = [np.zeros_like(w), np.zeros_like(w), np.zeros_like(gaps), np.zeros_like(gaps)]
    n = len(grades)
    for t in range(1, rounds + 1):
        theta = np.cumsum(np.concatenate([gaps[:1], np.exp(gaps[1:])]))
        at = np.concatenate([np.full((n, 1), 1.0), _sigmoid(np.bincount(row, (w * scale)[column], n)[:, None] - theta), np.zeros((n, 1))], 1)
        high, low = at[np.arange(n), grades], at[np.arange(n), grades + 1]
        likely = np.maximum(high - low, 1e-9)
        slope_high, slope_low = high * (1 - high), low * (1 - low)
        by_score = -(slope_high - slope_low) / likely
        g_theta = np.zeros(len(theta))
        inner = grades > 0
        np.add.at(g_theta, grades[inner] - 1, (slope_high / likely)[inner])
        inner = grades < len(theta)
        np.add.at(g_theta, grades[inner], -(slope_low / likely)[inner])
        g_w = scale * np.bincount(column, by_score[row], len(used)) / n + decay * w
        rest = np.cumsum(g_theta[::-1])[::-1] / n
        g_gaps = np.concatenate([rest[:1], rest[1:] * np.exp(gaps[1:])])
        rate = 0.05 * (1 - t / (rounds + 1))
        for value, grad, m, v in ((w, g_w, state[0], state[1]), (gaps, g_gaps, state[2], state[3])):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad * grad - v)
            value -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)
    weights = np.zeros(FEATURES, np.float32)
    weights[used] = w * scale
    return GradeModel(weights, np.cumsum(np.concatenate([gaps[:1], np.exp(gaps[1:])])))


def train_grades(docs: DataFrame, ratings: DataFrame, grades: int, id_col: str = "doc_id", text_col: str = "text", sample_rows: int = 20_000) -> GradeModel | None:
    """Fit on at most about ``sample_rows`` rated documents, chosen by a hash of their id.

    ``ratings`` has the id and ``grade`` (0 to ``grades`` - 1); rows without a
    grade or an id are left out.  With no rated document the result is None.
    """
    rated = ratings.where(F.col("grade").isNotNull() & F.col(id_col).isNotNull()).groupBy(id_col).agg(F.min("grade").cast("int").alias("grade"))
    share = sample_rows / max(rated.count(), 1)
    chosen = rated.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) < share * (1 << 30))
    rows = docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("text")).join(F.broadcast(chosen), id_col)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.sort(text_features(x)).astype("<u4").tobytes() for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary()), batch.column(2)], ["id", "x", "grade"])

    sample = rows.select(id_col, "text", "grade").mapInArrow(features, "id long, x binary, grade int").toArrow().sort_by([("id", "ascending"), ("x", "ascending")])
    if not len(sample):
        return None
    return fit_grades([np.frombuffer(x, "<u4") for x in sample["x"].to_pylist()], sample["grade"].to_numpy(), grades)


def grade(text: Column, model: GradeModel | None) -> Column:
    """A column of ``expected_grade`` and ``tail``, the chances of reaching grade 1, 2, ...

    A null text counts as empty.  Without a model both are null.
    """
    if model is None:
        return F.struct(F.lit(None).cast("double").alias("expected_grade"), F.lit(None).cast("array<double>").alias("tail"))

    @F.pandas_udf("expected_grade double, tail array<double>")
    def rate(texts):
        import pandas as pd

        tails = model.tails([text_features(x) for x in texts])
        return pd.DataFrame({"expected_grade": tails.sum(1), "tail": list(tails)})

    return rate(F.coalesce(text, F.lit("")))
