"""Toxicity scores by online logistic regression on hashed word sequences.

Features are words, their first letters (so that endings never seen in training
still count), pairs of neighbouring words and pairs with one word between them.
The model is trained by follow-the-regularised-leader: every feature has a
learning rate of its own, and an L1 penalty leaves most weights at exactly zero.
What remains is a short list of hashes and weights that is sent to every task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD = re.compile(r"\w+")
#: Hashes run from 0 to this number.  Few weights are not zero, so they rarely meet by chance.
FEATURES = 1 << 23
#: Lengths of the word beginnings that are features.
STEMS = (4, 5, 6)
#: Words whose hashes a Python worker keeps.
REMEMBERED = 300_000


class _Hashes(dict):
    """The hashes of a word and of its beginnings, worked out when the word is first seen."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        data = [word, *(f"{word[:n]}*" for n in STEMS if len(word) >= n)]
        found = [crc32(x.encode("utf-8", "replace")) for x in data]
        self[word] = value = (found[0], tuple(found[1:]))
        return value


_hashes = _Hashes()


def text_features(text: str) -> np.ndarray:
    """Hashes of a whole text's words, beginnings, pairs and pairs with a gap; repeats are left in."""
    words = _WORD.findall(text.lower())
    own = {w: _hashes[w] for w in set(words)}
    stems = [s for _, found in own.values() for s in found]
    line = np.fromiter((own[w][0] for w in words), np.uint32, len(words))
    pairs = line[:-1] * np.uint32(0x9E3779B1) + line[1:]
    gaps = line[:-2] * np.uint32(0x85EBCA6B) + line[2:] * np.uint32(0xC2B2AE35)
    return np.concatenate([line, np.array(stems, np.uint32), pairs, gaps]) >> np.uint32(9)


@dataclass
class ToxicityModel:
    """``P(toxic) = sigmoid(bias + the sum of the weights of a text's distinct features)``."""

    bias: float
    hashes: np.ndarray
    weights: np.ndarray

    @cached_property
    def _table(self) -> np.ndarray:
        table = np.zeros(FEATURES, np.float32)
        table[self.hashes] = self.weights
        return table

    def score(self, text: str) -> float:
        found = text_features(text)
        telling = np.unique(found[self._table[found] != 0])
        return float(_sigmoid(self.bias + self._table[telling].sum(dtype=np.float64)))

    def __getstate__(self) -> dict:
        return {"bias": self.bias, "hashes": self.hashes, "weights": self.weights}


def _sigmoid(x: float) -> float:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_toxicity(
    features: list[np.ndarray], toxic: np.ndarray, rate: float = 0.3, smooth: float = 1.0, l1: float = 4.0, l2: float = 1.0, rounds: int = 3
) -> ToxicityModel:
    """One update for each text and round; ``features`` are the distinct hashes of each text.

    ``l1`` is the summed error that a feature must gather before it gets a weight
    at all, so features of very few texts never do.
    """
    share = np.clip(toxic.mean(), 1e-3, 1 - 1e-3)
    bias = float(np.log(share / (1 - share)))
    # For each feature the summed slopes, shifted by the weights so far, and the summed squares of the slopes.
    z, n = np.zeros(FEATURES, np.float32), np.zeros(FEATURES, np.float32)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((smooth + np.sqrt(n)) / rate + l2), 0)

    for _ in range(rounds):
        for found, label in zip(features, toxic.tolist(), strict=True):
            old_z, old_n = z[found], n[found]
            w = weights(old_z, old_n)
            slope = _sigmoid(bias + w.sum()) - label
            n[found] = old_n + slope * slope
            z[found] = old_z + slope - (np.sqrt(n[found]) - np.sqrt(old_n)) / rate * w
    hashes = np.flatnonzero(np.abs(z) > l1)
    return ToxicityModel(bias, hashes, weights(z[hashes], n[hashes]).astype(np.float32))


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_rows: int = 12_000) -> ToxicityModel | None:
    """Fit on at most about ``sample_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has the id and ``toxic`` (0 or 1).  Rows without a label or an id
    are left out; of an id's different labels the larger counts.  A null text
    counts as empty.  With no labelled document the result is None.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.max("toxic").cast("int").alias("toxic"))
    share = sample_rows / max(known.count(), 1)
    # The sample is bounded by its number of rows, so it can be sent to every task.
    chosen = F.broadcast(known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share * (1 << 30)))
    rows = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text")).join(chosen, "id").select("id", "text", "toxic")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(text_features(x)).astype("<u4").tobytes() for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.string()), pa.array(found, pa.binary()), batch.column(2)], ["id", "x", "toxic"])

    # Updates depend on their order; a hash mixes it, and makes reruns agree.
    sample = rows.mapInArrow(features, "id string, x binary, toxic int").toArrow()
    found = [np.frombuffer(x.as_buffer(), "<u4") for x in sample["x"]]
    keys = [(crc32(i.encode()), i, crc32(x)) for i, x in zip(sample["id"].to_pylist(), found, strict=True)]
    order = sorted(range(len(keys)), key=keys.__getitem__)
    return fit_toxicity([found[i] for i in order], sample["toxic"].to_numpy()[order]) if order else None


def toxicity(text: Column, model: ToxicityModel | None) -> Column:
    """The chance that a text is toxic, 0 to 1; a null text counts as empty.  Without a model it is null."""
    if model is None:
        return F.lit(None).cast("double")

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        return pd.Series([model.score(x) for x in texts], dtype="float64")

    return score(F.coalesce(text, F.lit("")))
