"""Made-up documents for the corpus operators."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, node string, text_key string, score string"


def prose(seed: int, words: int) -> str:
    """Invented words in sentences, the same for the same seed."""
    rng = random.Random(seed)
    syllables = ["ba", "ke", "li", "mo", "nu", "ra", "se", "ti", "vo", "zu", "dar", "fen", "gol", "hin"]
    out = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)]
    return " ".join(w + "." if i % 9 == 8 else w for i, w in enumerate(out))


def rows(spark, texts, ids=None):
    """A documents table with columns whose names the operators use themselves."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "en", "s", None if t is None else len(t), "n", "k", "x") for i, t in zip(ids, texts, strict=True)], COLUMNS)


@pytest.fixture(scope="session")
def odd(spark):
    """Null ids and texts, empty and blank texts, a repeated row and one very long text."""
    long = prose(1, 30_000)
    return rows(spark, [None, "", " \n ", "word", "twice the same", "twice the same", long, "no id"], [1, 2, 3, 4, 5, 5, 6, None])


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)
