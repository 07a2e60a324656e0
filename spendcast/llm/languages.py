"""Language of whole texts by a string kernel with Nystrom landmarks.

The kernel of two texts is the number of character n-grams that both contain,
for several lengths n at once, over the geometric mean of their own counts. A
sample of labelled texts serves as landmarks; kernel ridge regression on them
gives one score per language against the rest. Counting n-grams is linear in
the text, and a block of texts is scored by one matrix product.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LENGTHS = (1, 2, 3, 4)
BUCKETS = 1 << 15
LANDMARKS = 256
SAMPLE_PER_LANGUAGE = 400
RIDGE = 1e-2
UNKNOWN = "und"
BLOCK = 128


@cache
def _of_category(kinds: str) -> np.ndarray:
    """True for the code points whose general category starts with one of ``kinds``."""
    return np.array([unicodedata.category(chr(i))[0] in kinds for i in range(0x110000)])


def ngram_presence(text: str | None) -> np.ndarray | None:
    """Which hashed character n-grams a text contains; None if it has no letter.

    Letters, marks and all characters beyond the basic plane count in lower
    case and every run of other characters as one space.
    """
    if not text:
        return None
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    if not _of_category("L")[points].any():
        return None
    kept = _of_category("LM")[points] | (points > 0xFFFF)
    space = np.uint32(32)
    padded = np.concatenate([[space], np.where(kept, points, space), [space]]).astype(np.uint32)
    padded = padded[np.r_[True, (padded[1:] != space) | (padded[:-1] != space)]]
    present = np.zeros(BUCKETS, bool)
    h = np.zeros(len(padded), np.uint32)
    for n in range(1, max(LENGTHS) + 1):
        if len(padded) < n:
            break
        h = (h[: len(padded) - n + 1] + padded[n - 1 :]) * np.uint32(0x9E3779B1)
        if n in LENGTHS:
            present[h >> np.uint32(17)] = True
    return present


def _unit_rows(present: np.ndarray) -> np.ndarray:
    """Rows of presence scaled so that the product of two rows is their kernel."""
    rows = present.astype(np.float32)
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


@dataclass(frozen=True)
class LanguageModel:
    """Learned languages and, per n-gram bucket, the weight of each: the landmarks times their coefficients."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: pd.Series) -> tuple[list[str], np.ndarray]:
        """Language and score (0 to 1) of each text; UNKNOWN with score 0 without letters or a learned language."""
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        if not self.languages:
            return names, scores
        values = texts.to_numpy()
        for at in range(0, len(values), BLOCK):
            rows = [(at + i, p) for i, t in enumerate(values[at : at + BLOCK]) if (p := ngram_presence(t)) is not None]
            if not rows:
                continue
            outputs = _unit_rows(np.stack([p for _, p in rows])) @ self.weights
            for (i, _), best, top in zip(rows, outputs.argmax(axis=1), outputs.max(axis=1), strict=True):
                names[i], scores[i] = self.languages[best], min(max(float(top), 0.0), 1.0)
        return names, scores


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Fit on a sample of (doc_id, text, lang): about SAMPLE_PER_LANGUAGE texts of each language.

    Which rows belong to the sample depends on their doc_id alone. Rows with a
    null text or lang are left out. Only the presence of n-grams, a few
    kilobytes a text, reaches the driver, and only for the sample.
    """
    rows = labelled.where("text is not null and lang is not null")
    share = {r["lang"]: SAMPLE_PER_LANGUAGE / r["count"] for r in rows.groupBy("lang").count().collect()}
    if not share:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32))
    steps = 1 << 30
    limits = F.create_map(*[F.lit(x) for lang, s in share.items() for x in (lang, int(min(s, 1) * steps))])
    sample = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(steps)) < limits[F.col("lang")])

    def presence(batches):
        for pdf in batches:
            each = [ngram_presence(t) for t in pdf["text"]]
            yield pd.DataFrame({"doc_id": pdf["doc_id"], "lang": pdf["lang"], "bits": [None if p is None else np.packbits(p).tobytes() for p in each]})

    known = sample.select("doc_id", "lang", "text").mapInPandas(presence, "doc_id long, lang string, bits binary").where("bits is not null").toPandas()
    if known.empty:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32))
    known = known.sort_values(["doc_id", "lang", "bits"]).sample(frac=1, random_state=7)
    bits = np.stack([np.frombuffer(b, np.uint8) for b in known["bits"]])
    landmarks = _unit_rows(np.unpackbits(bits[:LANDMARKS], axis=1))
    kernel = np.vstack([_unit_rows(np.unpackbits(bits[i : i + BLOCK], axis=1)) @ landmarks.T for i in range(0, len(bits), BLOCK)]).astype(float)
    values, vectors = np.linalg.eigh(kernel[: len(landmarks)])
    root = vectors / np.sqrt(np.maximum(values, 1e-6))
    features = kernel @ root
    languages = sorted(known["lang"].unique())
    targets = (known["lang"].to_numpy()[:, None] == np.array(languages, object)).astype(float)
    gram = features.T @ features + RIDGE * len(features) / len(landmarks) * np.eye(features.shape[1])
    coefficients = root @ np.linalg.solve(gram, features.T @ targets)
    return LanguageModel(languages, (landmarks.T @ coefficients).astype(np.float32))


def predicted_language(text: Column, model: LanguageModel, spark) -> Column:
    """Column with lang_pred and score for each text."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = shared.value.predict(texts)
        return pd.DataFrame({"lang_pred": names, "score": scores})

    return predict(text)


def identify_languages(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, lang_pred and score for every row of (doc_id, text, lang).

    A quarter of the documents, by checksum of doc_id, is held out and never
    learned from, so accuracy can be measured on it; nor are rows with a null
    doc_id. lang is only used for learning. Null texts and texts without a
    letter give ``und``. Other columns are ignored.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_languages(docs.where(~held_out & F.col("doc_id").isNotNull()))
    predicted = docs.select("doc_id", held_out.alias("held_out"), predicted_language(F.col("text"), model, docs.sparkSession).alias("predicted"))
    return predicted.select("doc_id", "held_out", "predicted.*")


def languages_report(spark, tables_dir: str) -> DataFrame:
    """Predicted language of every document of the corpus."""
    return identify_languages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
