"""Language identification in two steps: the family first, then the language within it.

Both steps are votes between linear support vector machines, one for each pair
of classes, on the byte pairs and triples of a text.  Closely related languages
thus get separators of their own, trained on nothing but their texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ISO 639-1 codes by family.  A language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr tt uz",
    "indic": "bn gu hi mr ne pa si ur",
    "iranian": "fa ku ps tg",
    "semitic": "am ar he mt",
}
UNKNOWN = "und"
#: Byte pairs and triples are hashed to this many features.
FEATURES = 1 << 14


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed grams of all texts in a row, and where each text begins."""
    data = [b" " + " ".join(text.lower().split()).encode("utf-8", "replace") + b"  " for text in texts]
    code = np.frombuffer(b"".join(data), np.uint8).astype(np.uint32)
    starts = np.cumsum([0] + [2 * len(d) for d in data])
    pair = code[:-1] | code[1:] << np.uint32(8)
    triple = pair[:-1] | code[2:] << np.uint32(16) | np.uint32(1 << 24)
    both = np.zeros(2 * len(code), np.uint32)
    both[: 2 * len(pair) : 2], both[1 : 2 * len(triple) : 2] = pair, triple
    return (both * np.uint32(2654435761)) >> np.uint32(32 - 14), starts


@dataclass
class Votes:
    """One-versus-one linear machines between ``classes``; ``weights`` has a column for each pair."""

    classes: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def winner(self, margins: np.ndarray) -> tuple[list[str], np.ndarray]:
        """The class with most contests won, and how sure its closest contest is (0.5 to 1)."""
        pairs = list(combinations(range(len(self.classes)), 2))
        if not pairs:
            return self.classes * len(margins), np.ones(len(margins))
        won = np.zeros((len(margins), len(self.classes)))
        for k, (a, b) in enumerate(pairs):
            sure = np.tanh(margins[:, k])
            won[:, a] += (sure > 0) + 1e-3 * sure
            won[:, b] += (sure <= 0) - 1e-3 * sure
        best = won.argmax(1)
        closest = np.full(len(margins), np.inf)
        for k, (a, b) in enumerate(pairs):
            side = np.where(best == a, margins[:, k], np.where(best == b, -margins[:, k], np.inf))
            closest = np.minimum(closest, side)
        return [self.classes[x] for x in best], 1 / (1 + np.exp(-np.clip(2 * closest, -30, 30)))


def _machine(kernel: np.ndarray, sign: np.ndarray, cost: float = 1.0, rounds: int = 60) -> np.ndarray:
    """Dual coordinate ascent for a linear machine with squared hinge loss; returns the dual weights times their signs."""
    alpha, decision = np.zeros(len(sign)), np.zeros(len(sign))
    order = np.random.default_rng(0)
    # Both classes weigh the same, however many texts they have.
    slack = np.where(sign > 0, (sign > 0).mean(), (sign < 0).mean()) / cost
    for _ in range(rounds):
        moved = 0.0
        for i in order.permutation(len(sign)):
            step = (1 - sign[i] * decision[i] - slack[i] * alpha[i]) / (kernel[i, i] + slack[i])
            step = max(step, -alpha[i])
            if abs(step) > 1e-9:
                alpha[i] += step
                decision += step * sign[i] * kernel[i]
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    return alpha * sign


def _votes(x: np.ndarray, kernel: np.ndarray, labels: list[str | None]) -> Votes:
    """Machines between the rows of ``x`` with a label; ``kernel`` holds the products of all rows."""
    classes, labels = sorted({label for label in labels if label is not None}), np.array(labels, object)
    weights, bias = [], []
    for a, b in combinations(classes, 2):
        part = np.flatnonzero((labels == a) | (labels == b))
        dual = np.zeros(len(x), np.float32)
        dual[part] = _machine(kernel[np.ix_(part, part)] + 1.0, np.where(labels[part] == a, 1.0, -1.0))
        weights.append(dual @ x)
        bias.append(float(dual.sum(dtype=np.float64)))
    shape = (x.shape[1], len(weights))
    return Votes(classes, np.array(weights).T.reshape(shape), np.array(bias))


@dataclass
class LanguageModel:
    """``families`` votes on the family; ``within`` has the votes inside each family."""

    families: Votes
    within: dict[str, Votes]

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text; the whole text counts."""
        votes = [self.families, *self.within.values()]
        weights = np.concatenate([v.weights for v in votes], 1).astype(np.float32)
        if not texts:
            return [], np.zeros(0)
        sums = []
        for text in _blocks(texts):
            grams, starts = _grams(text)
            sums.append(np.add.reduceat(weights[grams], starts[:-1], axis=0, dtype=np.float64) / np.diff(starts)[:, None])
        margins = np.concatenate(sums) if weights.shape[1] else np.zeros((len(texts), 0))
        low = len(self.families.bias)
        family, score = self.families.winner(margins[:, :low] + self.families.bias)
        family, out = np.array(family), np.full(len(texts), UNKNOWN, object)
        for name, own in self.within.items():
            high = low + len(own.bias)
            here = family == name
            if here.any():
                out[here], sure = own.winner(margins[here, low:high] + own.bias)
                score[here] = np.minimum(score[here], sure)
            low = high
        return out.tolist(), score


def _blocks(texts: list[str], size: int = 1 << 20) -> Iterator[list[str]]:
    """Texts in groups of about ``size`` characters; a longer text stands alone."""
    block, length = [], 0
    for text in texts:
        if block and length + len(text) > size:
            yield block
            block, length = [], 0
        block.append(text)
        length += len(text)
    yield block


def train_language_model(
    docs: DataFrame, seed_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", rows_per_language: int = 500
) -> LanguageModel | None:
    """Fit the machines on about ``rows_per_language`` texts of each language, chosen by a hash of ``seed_col``.

    Rows without a language or a letter are left out.  With no row left the
    result is None; with one language, every text gets it.
    """
    rows = docs.where(F.col(lang_col).isNotNull() & has_letter(F.col(text_col))).select(
        F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), (F.pmod(F.xxhash64(seed_col), F.lit(1 << 30)) / (1 << 30)).alias("dice")
    )
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, rows_per_language / n)])

    def histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, shares = [], []
            for text in batch.column(0).to_pylist():
                found, _ = _grams([text])
                gram, count = np.unique(found, return_counts=True)
                grams.append(gram.astype(np.int32))
                shares.append((count / len(found)).astype(np.float32))
            columns = [pa.array(grams, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32())), batch.column(1)]
            yield pa.RecordBatch.from_arrays(columns, ["grams", "shares", "lang"])

    sample = rows.where(F.col("dice") < share[F.col("lang")]).select("text", "lang").mapInArrow(
        histograms, "grams array<int>, shares array<float>, lang string"
    ).toArrow()
    if not len(sample):
        return None
    langs = sample["lang"].to_pylist()
    size = pc.list_value_length(sample["grams"]).to_numpy()
    grams, shares = (pc.list_flatten(sample[c]).to_numpy() for c in ("grams", "shares"))
    mark = np.add.reduceat(grams * shares.astype(np.float64), np.cumsum(size) - size)
    order = np.lexsort((mark, langs))  # whatever order the rows came in
    place = np.argsort(order)
    x = np.zeros((len(sample), FEATURES), np.float32)
    x[np.repeat(place, size), grams] = shares
    # Each feature is scaled by its spread, so that rare grams count as well.
    scale = 1 / (np.sqrt(x.mean(0) + 1e-6) * 8).astype(np.float32)
    x *= scale
    kernel = (x @ x.T).astype(np.float64)
    langs = [langs[i] for i in order]
    family_of = {lang: name for name, members in FAMILIES.items() for lang in members.split()}
    families = [family_of.get(lang, lang) for lang in langs]
    model = LanguageModel(_votes(x, kernel, families), {})
    for name in model.families.classes:
        model.within[name] = _votes(x, kernel, [lang if own == name else None for lang, own in zip(langs, families, strict=True)])
    for votes in (model.families, *model.within.values()):
        votes.weights *= scale[:, None]
    return model


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify_language(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> Column:
    """A column of (``lang``, ``score``) for each text.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text when there is no model.
    """
    if model is None:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))

    @F.pandas_udf("lang string, score double")
    def predict(texts):
        import pandas as pd

        lang, score = model.predict(texts.tolist())
        return pd.DataFrame({"lang": lang, "score": score})

    letters = has_letter(docs[text_col])
    # Every row passes the model, with an empty text where there is nothing to tell.
    found = predict(F.when(letters, docs[text_col]).otherwise(F.lit("")))
    return F.struct(F.when(letters, found["lang"]).otherwise(UNKNOWN).alias("lang"), F.when(letters, found["score"]).otherwise(0.0).alias("score"))
