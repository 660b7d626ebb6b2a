"""Small document tables that the tests make up."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, size string"


def made_up_text(rng: random.Random, words: int, letters: str = "abcdefghij") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(words))


def made_up_rows(seed: int = 0, count: int = 120) -> list[tuple]:
    """Random texts with exact and near copies, shared passages, and odd rows.

    ``size`` is a column that clashes with names the operators use.
    """
    rng = random.Random(seed)
    passage = made_up_text(rng, 40)
    texts: list[str | None] = [None, "", " \n\t ", "...", "one", "one two", "One TWO", "ä ö ü", "a" * 700, "x y " * 400, made_up_text(rng, 6000)]
    while len(texts) < count:
        kind = rng.random()
        if kind < 0.2:
            texts.append(rng.choice(texts))
        elif kind < 0.45:
            words = (rng.choice(texts[10:]) or "").split(" ")
            for _ in range(rng.randint(1, 4)):
                words[rng.randrange(len(words))] = made_up_text(rng, 1)
            texts.append(" ".join(words))
        elif kind < 0.6:
            texts.append(f"{made_up_text(rng, 30)} {passage} {made_up_text(rng, 20)}")
        else:
            texts.append(made_up_text(rng, rng.randint(3, 200)))
    ids = list(range(count))
    rng.shuffle(ids)
    sources = [None, "a", "b", "b", "b", "ä"]
    return [(i, t, None, rng.choice(sources), "clash") for i, t in zip(ids, texts, strict=True)]


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    return made_up_rows()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
