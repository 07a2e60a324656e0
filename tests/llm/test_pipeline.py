"""Known documents followed through all stages of the corpus pipeline."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from spendcast.session import materialize

KNOWN = 10**9  # ids of the documents added by the test start here


@pytest.fixture(scope="module")
def corpus(spark, sf01, tmp_path_factory):
    """The smaller corpus with documents made up for the test from the shuffled words of good ones."""
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    good = docs.join(labels.where("quality = 1"), "doc_id").where("lang = 'en' and n_chars between 1500 and 3000").orderBy("doc_id").limit(20)
    words = [w for r in good.select("text").collect() for w in r["text"].split()]
    item = spark.read.parquet(f"{sf01}/benchmark.parquet").orderBy("item_id").first()["text"]

    def text(seed: int, n: int = 300) -> str:
        return " ".join(random.Random(seed).choices(words, k=n)).replace(". ", ".\n")

    copied, passage = text(1), text(2, 70)
    texts = {
        "clean": text(3), "copy": copied, "near copy": copied.replace(" ", " edited ", 1), "junk": text(10).replace(" ", "%%% ").replace("\n", "$$$\n"),
        "passage": f"{text(4)} {passage} {text(5)}", "passage again": f"{text(6)} {passage} {text(7)}", "leak": f"{text(8)} {item} {text(9)}",
    }
    added = spark.createDataFrame([(KNOWN + i, t, "en", "made-up", len(t)) for i, t in enumerate(texts.values())], docs.schema)
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs.unionByName(added).write.parquet(f"{folder}/documents.parquet")
    for table in ("labels", "benchmark"):
        spark.read.parquet(f"{sf01}/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")
    return folder, list(texts), passage


def test_each_stage_acts_on_the_documents_meant_for_it(spark, corpus):
    folder, names, passage = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder))
        if name != "packing":
            assert docs.columns == columns
            left[name] = {names[r["doc_id"] - KNOWN]: r["text"] for r in docs.where(F.col("doc_id") >= KNOWN).collect()}
    everything = set(names)
    assert set(left["quality"]) == everything - {"junk"}
    assert set(left["near duplicates"]) == everything - {"junk", "near copy"}
    assert set(left["repeated passages"]) == set(left["near duplicates"])
    assert [passage in left["repeated passages"][n] for n in ("passage", "passage again")] == [True, False]
    assert set(left["benchmark leaks"]) == everything - {"junk", "near copy", "leak"}
    assert left["benchmark leaks"]["clean"] == left["quality"]["clean"]
    packed = docs.where(F.col("doc_id") >= KNOWN).select("doc_id", "length", "ids").toPandas()
    assert {names[i - KNOWN] for i in packed["doc_id"]} == set(left["benchmark leaks"])
    assert (packed["ids"].map(lambda ids: len(np.frombuffer(ids, "<u4"))) == packed["length"]).all()
