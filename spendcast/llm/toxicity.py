"""Toxic text found by compression distance: which of two zstandard dictionaries shortens a text more.

One dictionary is made of word beginnings that are typical of toxic text, the
other of those typical of ordinary text. Each text is cut into short windows,
and every window is compressed with both. Ordinary words fit neither, so a
window that gets shorter with the toxic dictionary stands out. How many such
windows, and how much shorter, make a text toxic is fitted on labelled texts.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.llm.batches import limit_batches
from spendcast.session import materialize

WINDOW_WORDS = 2
SAMPLE_TEXTS = 2000  # labelled texts to learn from, for each of the two labels
SAMPLE_CHARS = 10_000  # longer texts are not learned from
STEM_CHARS = range(4, 13)
STEM_SHARE, STEM_LIFT = 0.02, 10
DICTIONARY_CHARS = 8000
THRESHOLD = 0.7
MOST = 12  # differences in bytes are counted up to this
# Both dictionaries end with this text and every window starts with it, so that
# the fixed cost of a compressed block is the same on both sides.
LEAD = "".join(map(chr, range(1, 25)))


def _stems(text: str) -> set[str]:
    """Beginnings of the words of a text, each after a space, and whole words between two spaces."""
    words = set(text.lower().split())
    return {f" {w[:k]}" for w in words for k in STEM_CHARS if k <= len(w)} | {f" {w} " for w in words}


def _without_copies(texts: list[str]) -> list[str]:
    """The texts without those that share most of their word triples with earlier ones.

    Copies of one toxic text would make all of its words look typical.
    """
    seen: set[int] = set()
    kept = []
    for t in texts:
        w = t.lower().split()
        triples = {h for x in zip(w, w[1:], w[2:]) if (h := zlib.crc32(" ".join(x).encode("utf-8", "surrogatepass"))) % 4 == 0}
        if 2 * len(triples & seen) <= len(triples):
            kept.append(t)
        seen |= triples
    return kept


def typical_stems(texts: list[str], others: list[str]) -> list[str]:
    """Word beginnings far more frequent in ``texts`` than in ``others``, the most frequent last.

    Of beginnings that continue each other only one stays: the shortest, made
    longer as long as most of its texts agree on the next letter.
    """
    texts, others = _without_copies(texts), _without_copies(others)
    held, elsewhere = (Counter(s for t in group for s in _stems(t)) for group in (texts, others))
    least, scale = max(4, STEM_SHARE * len(texts)), len(texts) / max(len(others), 1)
    typical = {s: n for s, n in held.items() if n >= least and n > STEM_LIFT * (elsewhere[s] + 0.5) * scale}
    longer: dict[str, list[str]] = {}
    for s in typical:
        longer.setdefault(s[:-1], []).append(s)
    chosen = []
    for s in sorted(typical):
        if any(s[:k] in typical for k in range(STEM_CHARS[0] + 1, len(s))):
            continue
        while more := [x for x in longer.get(s, ()) if typical[x] >= 0.8 * typical[s]]:
            s = more[0]
        chosen.append(s)
    return sorted(chosen, key=lambda s: (typical[s], s))


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries and the weights of the counted differences; small enough to travel with each task."""

    toxic: bytes
    ordinary: bytes
    weights: np.ndarray

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        plain = zstandard.ZstdCompressionParameters(
            window_log=17, hash_log=13, chain_log=13, search_log=5, min_match=5, strategy=zstandard.STRATEGY_LAZY2,
            format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_checksum=0, write_dict_id=0,
        )
        kind = zstandard.DICT_TYPE_RAWCONTENT
        return [zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d, dict_type=kind), compression_params=plain) for d in (self.ordinary, self.toxic)]

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_compressors"}

    def differences(self, text: str | None) -> np.ndarray:
        """How many windows of a whole text get shorter by 0, 1, ... MOST bytes with the toxic dictionary.

        Windows that get longer count as 0. Null and blank texts have no windows.
        """
        words = text.lower().split() if text else []
        ordinary, toxic = (c.compress for c in self._compressors)
        counts = [0] * (MOST + 1)
        for at in range(0, len(words), WINDOW_WORDS):
            window = f"{LEAD} {' '.join(words[at : at + WINDOW_WORDS])} ".encode("utf-8", "surrogatepass")
            shorter = len(ordinary(window)) - len(toxic(window))
            counts[min(max(shorter, 0), MOST)] += 1
        return np.array(counts)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Probability that a text is toxic, from its counted differences (a row per text)."""
        return 1 / (1 + np.exp(-_features(counts) @ self.weights))


def _features(counts: np.ndarray) -> np.ndarray:
    """For every difference from 1 on: whether and how densely windows reach it; and a constant."""
    reached = counts[:, ::-1].cumsum(axis=1)[:, ::-1]
    windows = np.maximum(reached[:, :1], 1)
    return np.hstack([np.minimum(reached[:, 1:], 3), 10 * np.sqrt(reached[:, 1:] / windows), np.log1p(windows), np.ones((len(counts), 1))])


def _logistic(x: np.ndarray, y: np.ndarray, shares: np.ndarray, ridge: float = 1.0, steps: int = 25) -> np.ndarray:
    """Weights of a logistic regression, by Newton steps; a row of label y counts ``shares[y]`` times."""
    w = np.zeros(x.shape[1])
    hold = np.full(len(w), ridge)
    hold[-1] = 1e-6
    each = shares[y]
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (each * p * (1 - p))[:, None]).T @ x + np.diag(hold), x.T @ (each * (p - y)) + hold * w)
    return w


def dictionaries(texts: list[str], toxic: list[int]) -> tuple[bytes, bytes]:
    """The toxic and the ordinary dictionary learned from labelled texts."""
    groups = [[t for t, y in zip(texts, toxic, strict=True) if y == label] for label in (1, 0)]
    typical = ["".join(typical_stems(a, b))[-DICTIONARY_CHARS:] for a, b in (groups, groups[::-1])]
    return tuple(f"{stems.rjust(8)}{LEAD}".encode("utf-8", "surrogatepass") for stems in typical)


def _held_out(doc_id: Column) -> Column:
    """True for the third of the documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from at most SAMPLE_TEXTS labelled documents of either label, chosen by a hash of their doc_id.

    Two thirds of them make the dictionaries, the others set the weights. A
    document labelled twice counts once, by the larger label. Without
    documents of both labels every score is 0.5.
    """
    usable = labels.where("doc_id is not null and toxic is not null").where(~_held_out(F.col("doc_id")))
    known = materialize(usable.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label")))
    total = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    place = F.xxhash64("doc_id")
    chosen = [known.where(F.col("label") == y).orderBy(place, "doc_id").limit(SAMPLE_TEXTS) for y in (0, 1)]
    sample = docs.select("doc_id", "text").where(F.length("text") <= SAMPLE_CHARS).join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    rows = sample.groupBy("doc_id", "label").agg(F.min("text").alias("text")).select("label", "text", (F.pmod(place, F.lit(3)) == 0).alias("weigh"), "doc_id").orderBy("doc_id").collect()
    shown, weighed = ([r for r in rows if r["weigh"] == w] for w in (False, True))
    toxic, ordinary = dictionaries([r["text"] for r in shown], [r["label"] for r in shown])
    model = ToxicityModel(toxic, ordinary, np.zeros(2 * MOST + 2))
    y = np.array([r["label"] for r in weighed], int)
    if len(set(y)) < 2:
        return model
    shares = np.array([total[0], total[1]]) / np.bincount(y)
    counts = np.stack([model.differences(r["text"]) for r in weighed])
    return ToxicityModel(toxic, ordinary, _logistic(_features(counts), y, shares / shares.max()))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of 0.7 on) for every row of ``docs``.

    ``docs`` needs doc_id and text, ``labels`` doc_id and toxic (0 or 1); other
    columns are ignored. Texts are scored whole. Null and empty texts get the
    score of a text without windows; a row with a null doc_id is scored and
    never learned from; repeated rows are scored as often as they occur.
    """
    limit_batches(docs.sparkSession)
    model = fit_toxicity(docs, labels)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack([model.differences(t) for t in texts])) if len(texts) else [], dtype=float)

    scored = docs.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def toxicity_report(spark, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels table."""
    return score_toxicity(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/labels.parquet"))
