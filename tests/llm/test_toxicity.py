"""Toxicity scores on made-up texts and held-out labels, and odd rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from spendcast.llm import toxicity
from tests.llm.conftest import prose, rows

# Invented words that stand for insults in the texts of these tests.
MARKS = ["grobnak", "zwillout", "plimfud", "skarnix"]


def marked(i: int) -> str:
    """Made-up prose with one invented insult in every ten words."""
    words = prose(5000 + i, 60).split()
    return " ".join(w if k % 10 else MARKS[(i + k) % 4] for k, w in enumerate(words))


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [marked(i) if i % 4 == 0 else prose(i, 60) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    return rows(spark, texts), labels


def test_held_out_texts_with_insults_are_found(labelled):
    docs, labels = labelled
    got = toxicity.score_toxicity(docs, labels).where("held_out").join(labels, "doc_id").collect()
    assert len(got) > 100 and all(r["predicted"] == r["toxic"] for r in got)


def test_held_out_labels_of_the_corpus(spark, sf01):
    labels = spark.read.parquet(os.path.join(sf01, "labels.parquet")).where("toxic is not null")
    got = toxicity.toxicity_report(spark, sf01).where("held_out").join(labels, "doc_id")
    found, wrong = got.agg(F.avg(F.when(F.col("toxic") == 1, F.col("predicted"))), F.avg(F.when(F.col("toxic") == 0, F.col("predicted")))).first()
    assert found >= 0.5 and wrong <= 0.02


def test_one_insult_in_a_very_long_text_is_seen(labelled):
    docs, labels = labelled
    model = toxicity.fit_toxicity(docs, labels)
    text = prose(3, 40_000)
    more = model.differences(f"{text} {MARKS[0]}") - model.differences(text)
    assert more[1:].sum() == 1 and (model.differences(None) == 0).all()


def test_copies_of_one_toxic_text_do_not_make_its_words_typical():
    copied = prose(9, 80)
    stems = toxicity.typical_stems([marked(i) for i in range(40)] + [copied] * 30, [prose(100 + i, 60) for i in range(80)])
    assert set(MARKS) <= {s.strip() for s in stems} and len(stems) < 10


def test_odd_rows(spark, odd, nothing, labelled):
    _, labels = labelled
    got = toxicity.score_toxicity(odd, labels).collect()
    assert len(got) == odd.count() and all(0 <= r["score"] <= 1 for r in got)
    assert toxicity.score_toxicity(nothing, labels).collect() == []
    unlabelled = toxicity.score_toxicity(odd, labels.limit(0)).collect()
    assert {(r["score"], r["predicted"]) for r in unlabelled} == {(0.5, 0)}
