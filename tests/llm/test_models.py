"""Held-out accuracy of the quality and language models, and odd rows."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from spendcast.llm import languages, text_quality


def test_quality_on_held_out_labels(spark, sf01):
    labels = spark.read.parquet(os.path.join(sf01, "labels.parquet"))
    scored = text_quality.quality_report(spark, sf01).where("held_out").join(labels.where("quality is not null"), "doc_id")
    right, good_kept = scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.avg(F.when(F.col("quality") == 1, F.col("predicted")))).first()
    assert right > 0.95 and good_kept > 0.97


def test_quality_of_odd_rows(spark, odd, nothing):
    labels = spark.createDataFrame([(1, 0), (4, 1), (6, 1), (6, 1), (7, None), (None, 0)], "doc_id long, quality int")
    got = text_quality.score_quality(odd, labels).collect()
    assert len(got) == odd.count() and all(0 <= r["score"] <= 1 for r in got)
    assert text_quality.score_quality(nothing, labels).collect() == []
    assert {r["score"] for r in text_quality.score_quality(odd, labels.limit(0)).collect()} == {0.5}
    assert text_quality.drop_low_quality(odd, labels.limit(0)).count() == odd.count()


def test_isotonic_fit_rises_and_keeps_the_total():
    n, p = np.array([4, 2, 3, 5.0]), np.array([1, 2, 1, 5.0])
    fit = text_quality.isotonic(n, p)
    assert np.allclose(fit, [0.25, 0.6, 0.6, 1]) and np.isclose((fit * n).sum(), p.sum())


def test_language_of_held_out_documents(spark, sf01):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    got = languages.identify_languages(docs).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_language_of_odd_rows(odd, nothing):
    got = {r["doc_id"]: r["lang_pred"] for r in languages.identify_languages(odd).collect()}
    assert (got[1], got[2], got[3], got[4], got[None]) == ("und", "und", "und", "en", "en")
    assert languages.identify_languages(nothing).collect() == []
    assert {r["lang_pred"] for r in languages.identify_languages(odd.withColumn("lang", F.lit(None).cast("string"))).collect()} == {"und"}


def test_kernel_counts_common_character_sequences():
    a, b = languages.ngram_presence("abc"), languages.ngram_presence("ABC 123")
    assert (a == b).all() and languages.ngram_presence("12 !") is None
    assert languages.ngram_presence("xyz")[a].sum() == 1  # only the space is common


def test_only_letters_make_a_language():
    assert languages.ngram_presence("\U0001f600 \U0001f680") is None and languages.ngram_presence("\u0301\u0302") is None
    assert languages.ngram_presence("\U00020000") is not None and languages.ngram_presence("e\u0301") is not None
