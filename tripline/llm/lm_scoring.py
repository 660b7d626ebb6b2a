"""Masked pseudo-likelihood: how well each word of a document fits the words on both sides.

Every word of the corpus is counted and belongs to a class: the most frequent
words have one each, the others share classes by their last letters.  A window
network predicts the class of the middle word from the classes on both sides,
and the word's count says how likely it is within its class.  A document's
score is the sum of the log-probabilities of its words.

The number of classes grows with the corpus, so that the triples (left, middle,
right) that training counts grow in proportion to it.  These counts are all that
training needs: every pass over them is a pass over the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm.storage import materialise

#: Words that each process keeps at hand; all others are looked up by a join.
AT_HAND = 200_000
#: Words that a task counts before it sends its triples on.
CHUNK = 4_000_000
#: Pairs of sides in one block of training data.
PAIRS = 1024


def core(word: str) -> str:
    """The word without marks at its ends; marks alone are a word too."""
    return word.strip(".,;:!?\"'()") or word


class _Numbers(dict):
    """Numbers of the words seen so far in this process."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, word: str) -> int:
        number = self.vocabulary.number(core(word))
        if len(self) < AT_HAND:
            self[word] = number
        return number


@dataclass
class Vocabulary:
    """``ranks`` counts frequent words from 1.  The first ``own`` are classes of their own; all other words share ``classes`` more.

    Class 0 is the edge of a document.
    """

    ranks: dict[str, int]
    own: int
    classes: int

    @property
    def size(self) -> int:
        return 1 + self.own + self.classes

    def number(self, word: str) -> int:
        """Rank (0 for a word without one) times ``size``, plus class."""
        rank = self.ranks.get(word, 0)
        shared = 1 + self.own + crc32(word[-2:].encode("utf-8", "replace")) % self.classes
        return rank * self.size + (rank if 0 < rank <= self.own else shared)

    def read(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ranks of the words, and their classes between two edges."""
        if not hasattr(self, "_numbers"):
            self._numbers = _Numbers(self)
        ranks, classes = np.divmod(np.fromiter(map(self._numbers.__getitem__, words), np.int64, len(words)), self.size)
        return ranks, np.concatenate([[0], classes, [0]])

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "own": self.own, "classes": self.classes}


@dataclass
class Layers:
    """A window network with one hidden layer."""

    left: np.ndarray
    right: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    def hidden(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.tanh(self.left[left] + self.right[right])

    def log_p(self, hidden: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-probabilities of all classes, and what was taken off to make them add up to one."""
        logits = hidden @ self.out.T + self.bias
        top = logits.max(-1, keepdims=True)
        norm = top + np.log(np.exp(logits - top).sum(-1, keepdims=True))
        return logits - norm, norm[..., 0]

    def arrays(self) -> list[np.ndarray]:
        return [self.left, self.right, self.out, self.bias]


@dataclass
class Scorer:
    """What each process needs to score texts, but for the counts of words without a rank.

    ``norms[left, right]`` belongs to the network.  ``unseen`` holds for each class the
    log-probability of a word that the corpus lacks, and ``gains`` what a word's count adds to it.
    """

    vocabulary: Vocabulary
    layers: Layers
    norms: np.ndarray
    unseen: np.ndarray
    gains: np.ndarray

    def score(self, text: str) -> tuple[int, float, list[str]]:
        """Number of words, the sum of their log-probabilities, and the words whose counts it still lacks."""
        words = text.lower().split()
        if not words:
            return 0, 0.0, []
        ranks, classes = self.vocabulary.read(words)
        left, middle, right = classes[:-2], classes[1:-1], classes[2:]
        logits = np.einsum("ij,ij->i", self.layers.hidden(left, right), self.layers.out[middle]) + self.layers.bias[middle]
        found = (logits - self.norms[left, right]).sum(dtype=np.float64) + self.unseen[middle].sum() + self.gains[ranks].sum()
        return len(words), float(found), [core(words[i]) for i in np.flatnonzero(ranks == 0)]


@dataclass
class WindowNetwork:
    """``counts`` has ``word`` and ``n`` for every word of the corpus."""

    scorer: Scorer
    counts: DataFrame = field(repr=False)

    @property
    def vocabulary(self) -> Vocabulary:
        return self.scorer.vocabulary

    def log_p(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Log-probabilities of all classes between the given ones."""
        return self.scorer.layers.log_p(self.scorer.layers.hidden(left, right))[0]


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` and ``n`` over all texts, lower case and without marks at the ends."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for text in batch.column(0).to_pylist():
                found.update(text.lower().split())
            merged: Counter = Counter()
            for word, n in found.items():
                merged[core(word)] += n
            yield pa.RecordBatch.from_arrays([pa.array(merged.keys(), pa.string()), pa.array(merged.values(), pa.int64())], ["word", "n"])

    return _texts(docs, text_col).mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def train_window_network(
    docs: DataFrame,
    text_col: str = "text",
    words: int | None = None,
    classes: int | None = None,
    width: int = 24,
    rounds: int = 60,
    at_hand: int = AT_HAND,
) -> WindowNetwork:
    """Count the corpus and train the network on all of it.

    Up to ``words`` words have a class of their own, the others share
    ``classes``.  Both grow with the cube root of the corpus by default.
    ``at_hand`` only says how many words are looked up without a join.  An empty
    corpus gives even probabilities.
    """
    counts = materialise(count_words(docs, text_col), "word-counts")
    often = counts.groupBy("n").agg(F.count("*").alias("words")).toArrow().sort_by([("n", "descending")])
    n, upto = often["n"].to_numpy(), np.cumsum(often["words"].to_numpy())
    size = np.cbrt((n * often["words"].to_numpy()).sum()) / 2
    words = max(64, int(size * 2 / 3)) if words is None else words
    classes = max(31, int(size / 3)) if classes is None else classes

    # Words of one count get ranks together or not at all, so no order among them matters.
    known = int((upto <= max(at_hand, words)).sum())
    top = counts.where(F.col("n") >= int(n[known - 1])).toArrow().sort_by([("n", "descending"), ("word", "ascending")]) if known else None
    ranks = {word: 1 + k for k, word in enumerate(top["word"].to_pylist())} if known else {}
    own = int(upto[upto <= words].max(initial=0))
    vocabulary = Vocabulary(ranks, own, classes)
    gains = np.concatenate([[0.0], np.log(2.0 * top["n"].to_numpy() + 1)]) if known else np.zeros(1)
    gains[: own + 1] = 0

    small = Vocabulary({word: k for word, k in ranks.items() if k <= own}, own, classes)
    layers = _train(materialise(_triples(docs, text_col, small), "triples"), small.size, width, rounds)
    scorer = Scorer(vocabulary, layers, _norms(docs.sparkSession, layers), _unseen(counts, small), gains)
    return WindowNetwork(scorer, counts)


def _unseen(counts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Log-probability within each class of a word that the corpus lacks.

    Half an occurrence is added to each word of a class, and half a one stands
    for all that it lacks.  A word with n occurrences is then 2n + 1 times as likely.
    """
    size = vocabulary.size

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = np.zeros(size)
        for batch in batches:
            classes = [vocabulary.number(word) % size for word in batch.column(0).to_pylist()]
            weight += np.bincount(np.array(classes, np.int64), batch.column(1).to_numpy() + 0.5, size)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(weight)], ["class", "weight"])

    found = counts.select("word", "n").mapInArrow(summed, "class long, weight double").groupBy("class").agg(F.sum("weight").alias("weight")).toArrow()
    weight = np.zeros(size)
    weight[found["class"].to_numpy()] = found["weight"].to_numpy()
    unseen = -np.log(2 * weight + 1)
    unseen[: vocabulary.own + 1] = 0
    return unseen


def _triples(docs: DataFrame, text_col: str, vocabulary: Vocabulary) -> DataFrame:
    """Sorted ``triple`` and ``n`` in blocks; all triples with the same sides are in one block."""
    v = vocabulary.size
    blocks = -(-v * v // PAIRS)
    schema = "block long, triple array<long>, n array<long>"

    def dealt(held: list[np.ndarray]) -> pa.RecordBatch:
        triple, n = np.unique(np.concatenate(held), return_counts=True)
        block = (triple // v * 0x9E3779B1 >> 15) % blocks
        order = np.argsort(block, kind="stable")
        ends = np.searchsorted(block[order], np.arange(blocks + 1)).astype(np.int32)
        columns = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x[order])) for x in (triple, n)]
        return pa.RecordBatch.from_arrays([pa.array(np.arange(blocks)), *columns], ["block", "triple", "n"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                ids = vocabulary.read(text.lower().split())[1]
                held.append((ids[:-2] * v + ids[2:]) * v + ids[1:-1])
                size += len(ids)
                if size > CHUNK:
                    yield dealt(held)
                    held, size = [], 0
        if held:
            yield dealt(held)

    def merged(table: pa.Table) -> pa.Table:
        triple, n = (pa.concat_arrays([c.flatten() for c in table[name].chunks]).to_numpy() for name in ("triple", "n"))
        triple, at = np.unique(triple, return_inverse=True)
        n = np.bincount(at, n, len(triple)).astype(np.int64)
        return pa.table({"block": table["block"][:1], "triple": pa.array([triple], pa.list_(pa.int64())), "n": pa.array([n], pa.list_(pa.int64()))})

    return _texts(docs, text_col).mapInArrow(counted, schema).groupBy("block").applyInArrow(merged, schema)


def _train(triples: DataFrame, v: int, width: int, rounds: int) -> Layers:
    """Adam on all counted triples at once; tasks work out the slopes of their blocks."""
    prior = np.zeros(v)
    rng = np.random.default_rng(0)
    start = [rng.normal(0, 0.3, (v, width)), rng.normal(0, 0.3, (v, width)), np.zeros((v, width)), prior]
    layers = Layers(*(p.astype(np.float32) for p in start))
    seen = triples.select(F.explode(F.arrays_zip("triple", "n")).alias("x")).groupBy((F.col("x.triple") % v).alias("class")).agg(F.sum("x.n").alias("n")).toArrow()
    if not len(seen):
        return layers
    total = float(seen["n"].to_numpy().sum())
    prior[seen["class"].to_numpy()] = seen["n"].to_numpy()
    layers.bias[:] = np.log((prior + 1) / (total + v))
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in layers.arrays()]
    for t in range(1, rounds + 1):
        rate = 0.1 * (1 - t / (rounds + 1))
        for p, (m, s), g in zip(layers.arrays(), moments, _slopes(triples, layers, total), strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p -= rate * (m / (1 - 0.9**t)) / (np.sqrt(s / (1 - 0.99**t)) + 1e-9)
    return layers


def block_slopes(layers: Layers, triple: np.ndarray, n: np.ndarray, total: float) -> list[np.ndarray]:
    """Slopes of the mean negative log-probability for one block of sorted triples."""
    v = len(layers.bias)
    pair, middle = np.divmod(triple, v)
    first = np.concatenate([[True], pair[1:] != pair[:-1]])
    left, right = np.divmod(pair[first], v)
    counts = np.zeros((len(left), v), np.float32)
    counts[np.cumsum(first) - 1, middle] = n
    hidden = layers.hidden(left, right)
    error = (np.exp(layers.log_p(hidden)[0]) * counts.sum(1, keepdims=True) - counts) / np.float32(total)
    back = (error @ layers.out) * (1 - hidden * hidden)
    sides = [np.zeros_like(layers.left), np.zeros_like(layers.right)]
    np.add.at(sides[0], left, back)
    np.add.at(sides[1], right, back)
    return [*sides, error.T @ hidden, error.sum(0)]


def _slopes(triples: DataFrame, layers: Layers, total: float) -> list[np.ndarray]:
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.zeros_like(p) for p in layers.arrays()]
        for batch in batches:
            for k in range(batch.num_rows):
                triple, n = (batch.column(c)[k].values.to_numpy() for c in (0, 1))
                for whole, part in zip(found, block_slopes(layers, triple, n, total), strict=True):
                    whole += part
        yield pa.RecordBatch.from_arrays([pa.array([np.concatenate([x.ravel() for x in found]).tobytes()])], ["slopes"])

    rows = triples.select("triple", "n").mapInArrow(summed, "slopes binary").toArrow()["slopes"].to_pylist()
    flat = np.sum([np.frombuffer(x, np.float32) for x in rows], axis=0)
    ends = np.cumsum([p.size for p in layers.arrays()])[:-1]
    return [x.reshape(p.shape) for x, p in zip(np.split(flat, ends), layers.arrays(), strict=True)]


def _norms(spark: SparkSession, layers: Layers) -> np.ndarray:
    """The network's norm for every pair of sides."""
    v = len(layers.bias)

    def worked_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = batch.column(0).to_numpy()
            norms = [layers.log_p(layers.hidden(np.full(v, k), np.arange(v)))[1].tobytes() for k in left]
            yield pa.RecordBatch.from_arrays([pa.array(left), pa.array(norms, pa.binary())], ["left", "norms"])

    found = spark.range(v).mapInArrow(worked_out, "left long, norms binary").toArrow().sort_by("left")
    return np.stack([np.frombuffer(x, np.float32) for x in found["norms"].to_pylist()])


def _texts(docs: DataFrame, text_col: str) -> DataFrame:
    return docs.select(F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"))


def pseudo_likelihood(docs: DataFrame, network: WindowNetwork, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words`` and ``log_likelihood`` of the whole text in place of the text; null and empty texts give 0 and 0.0.

    Columns of ``docs`` that have one of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network.scorer)

    @F.pandas_udf("n_words long, log_likelihood double, open array<string>")
    def score(texts):
        import pandas as pd

        return pd.DataFrame([shared.value.score(x) for x in texts], columns=["n_words", "log_likelihood", "open"])

    rest = F.struct(*(docs[c] for c in docs.columns if c not in (text_col, "n_words", "log_likelihood"))).alias("doc")
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    found = materialise(docs.select(rest, F.monotonically_increasing_id().alias("row"), score(text).alias("found")), "word-scores")
    gains = (
        found.select("row", F.explode("found.open").alias("word")).join(network.counts, "word")
        .groupBy("row").agg(F.sum(F.log(2 * F.col("n") + 1)).alias("gain"))
    )
    likely = F.col("found.log_likelihood") + F.coalesce("gain", F.lit(0.0))
    return found.join(gains, "row", "left").select("doc.*", "found.n_words", likely.alias("log_likelihood"))
