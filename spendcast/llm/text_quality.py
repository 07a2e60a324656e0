"""Document quality from text statistics: random Fourier features, ridge regression, isotonic calibration.

Each text is reduced to a few statistics of its characters, words and lines.
Random Fourier features approximate a Gaussian kernel over them, so a linear
ridge fit on the features is a kernel regression whose normal equations are
sums over rows: every partition adds up its own. The raw fit is turned into a
probability by isotonic regression on a histogram of fitted values.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendcast.llm.batches import limit_batches
from spendcast.llm.sums import partition_sum
from spendcast.session import materialize

STATISTICS = (
    "log_words", "word_length", "log_line_words", "distinct_words", "repeated_neighbours", "distinct_lines",
    "lower", "upper", "digit", "space", "punctuation", "symbol", "other",
)
FEATURES = 256
RIDGE = 1e-4
BINS = 1000
THRESHOLD = 0.3


@cache
def _character_classes() -> np.ndarray:
    """Class 0 to 6 (lower, upper, digit, space, punctuation, symbol, other) of each code point of the basic plane."""
    kinds = {"Ll": 0, "Lo": 0, "Lm": 0, "Lu": 1, "Lt": 1, "N": 2, "Z": 3, "P": 4, "S": 5}
    classes = np.full(0x10000, 6, np.uint8)
    for i in range(0x10000):
        c = unicodedata.category(chr(i))
        classes[i] = kinds.get(c, kinds.get(c[0], 6))
    classes[[9, 10, 11, 12, 13]] = 3
    return classes


def text_statistics(text: str | None) -> np.ndarray:
    """The numbers named in STATISTICS for one whole text; null and empty texts give zeros."""
    out = np.zeros(len(STATISTICS), np.float32)
    if not text:
        return out
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    shares = np.bincount(_character_classes()[np.minimum(points, 0xFFFF)], minlength=7) / len(points)
    words, lines = text.split(), text.split("\n")
    n = max(len(words), 1)
    repeats = sum(map(str.__eq__, words[1:], words))
    out[:6] = (
        np.log1p(len(words)),
        min((1 - shares[3]) * len(points) / n, 40),
        np.log1p(n / len(lines)),
        len(set(words)) / n**0.8,
        repeats / n,
        len(set(lines)) / len(lines),
    )
    out[6:] = shares
    return out


@F.pandas_udf(T.ArrayType(T.FloatType()))
def document_statistics(texts: pd.Series) -> pd.Series:
    """Column of text statistics, in the order of STATISTICS."""
    return pd.Series([text_statistics(t) for t in texts])


@dataclass(frozen=True)
class QualityModel:
    """A fitted scorer; small enough to travel with each task."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    edges: np.ndarray
    levels: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features and a constant, a row per document."""
        z = np.cos(((statistics - self.mean) / self.scale) @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([z, np.ones((len(z), 1))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Calibrated probability of label 1, between 0 and 1."""
        return np.interp(self.raw(statistics), self.edges, self.levels)


def isotonic(totals: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """Non-decreasing shares that fit positives / totals best in the weighted least-squares sense, bin by bin."""
    blocks: list[list[float]] = []
    for n, p in zip(totals, positives, strict=True):
        blocks.append([n, p, 1])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][0] >= blocks[-1][1] * blocks[-2][0]:
            last = blocks.pop()
            blocks[-1] = [x + y for x, y in zip(blocks[-1], last, strict=True)]
    return np.concatenate([np.full(int(k), p / n if n else 0.5) for n, p, k in blocks])


def fit_quality(labelled: DataFrame, seed: int = 11) -> QualityModel:
    """Fit on all rows of ``labelled`` (statistics, label 0 or 1); rows with a null label are left out.

    Without any labelled row every score is 0.5.
    """
    rows = labelled.where("label is not null").select("statistics", F.col("label").cast("double").alias("label"))
    d = len(STATISTICS)

    def moments(total: np.ndarray, pdf: pd.DataFrame) -> None:
        if len(pdf):
            x = np.stack(pdf["statistics"].to_numpy()).astype(float)
            total += np.r_[len(x), x.sum(axis=0), (x**2).sum(axis=0)]

    sums = partition_sum(rows, moments, 2 * d + 1)
    n = max(sums[0], 1)
    mean = sums[1 : d + 1] / n
    scale = np.sqrt(np.maximum(sums[d + 1 :] / n - mean**2, 1e-6))
    rng = np.random.default_rng(seed)
    directions, phases = rng.normal(size=(d, FEATURES)) / np.sqrt(d / 2), rng.uniform(0, 2 * np.pi, FEATURES)
    blank = QualityModel(mean, scale, directions, phases, np.zeros(FEATURES + 1), np.array([0.0]), np.array([0.5]))
    if not sums[0]:
        return blank
    k = FEATURES + 1

    def equations(total: np.ndarray, pdf: pd.DataFrame) -> None:
        if len(pdf):
            z = blank.features(np.stack(pdf["statistics"].to_numpy()).astype(float))
            total += np.r_[(z.T @ z).ravel(), z.T @ pdf["label"].to_numpy()]

    sums = partition_sum(rows, equations, k * k + k, slices=4)
    gram, target = sums[: k * k].reshape(k, k), sums[k * k :]
    fitted = QualityModel(mean, scale, directions, phases, np.linalg.solve(gram + RIDGE * n * np.eye(k) / k, target), blank.edges, blank.levels)
    edges = np.linspace(-0.5, 1.5, BINS)

    def histogram(total: np.ndarray, pdf: pd.DataFrame) -> None:
        if len(pdf):
            raw = fitted.raw(np.stack(pdf["statistics"].to_numpy()).astype(float))
            at = np.clip(np.rint((raw - edges[0]) / (edges[1] - edges[0])), 0, BINS - 1).astype(int)
            total += np.r_[np.bincount(at, minlength=BINS), np.bincount(at, pdf["label"].to_numpy(), BINS)]

    totals, positives = partition_sum(rows, histogram, 2 * BINS).reshape(2, BINS)
    filled = totals > 0
    return QualityModel(mean, scale, directions, phases, fitted.weights, edges[filled], isotonic(totals[filled], positives[filled]))


def quality_score(statistics: Column, model: QualityModel) -> Column:
    """Score column between 0 and 1 from a column of text statistics."""

    @F.pandas_udf("double")
    def score(x: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(x.to_numpy()).astype(float)) if len(x) else [], dtype=float)

    return score(statistics)


def _held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def _one_label(labels: DataFrame) -> DataFrame:
    """One row per labelled doc_id that may be learned from; repeated labels count once, by their larger value."""
    usable = labels.where("doc_id is not null and quality is not null").where(~_held_out(F.col("doc_id")))
    return usable.groupBy("doc_id").agg(F.max("quality").alias("label"))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of 0.3 on) for every row of ``docs``.

    ``docs`` needs doc_id and text, ``labels`` doc_id and quality; other
    columns are ignored. Null and empty texts are scored like any other. A row
    with a null doc_id is scored and never learned from.
    """
    limit_batches(docs.sparkSession)
    known = materialize(docs.select("doc_id", document_statistics("text").alias("statistics")))
    model = fit_quality(known.join(_one_label(labels), "doc_id"))
    scored = known.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("statistics"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def quality_report(spark, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels table."""
    return score_quality(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/labels.parquet"))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score at least 0.3, with all columns as they are."""
    limit_batches(docs.sparkSession)
    known = materialize(docs.select("doc_id", document_statistics("text").alias("statistics")))
    model = fit_quality(known.join(_one_label(labels), "doc_id"))
    return docs.where(quality_score(document_statistics("text"), model) >= THRESHOLD)
