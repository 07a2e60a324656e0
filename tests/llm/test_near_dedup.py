"""Near-duplicate classes against brute force, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from spendcast.llm import near_dedup
from spendcast.llm.components import connected_components
from spendcast.llm.words import WordCodes, ngram_codes
from tests.llm.conftest import prose, rows


def edited(text: str, share: float, seed: int) -> str:
    """The text with a share of its words replaced."""
    rng = random.Random(seed)
    return " ".join(f"edit{rng.random():.6f}" if rng.random() < share else w for w in text.split())


def jaccard(a: str, b: str) -> float:
    x, y = ({tuple(t.lower().split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in (a, b))
    return len(x & y) / len(x | y)


def test_classes_hold_similar_texts_and_no_others(spark):
    texts = [prose(i, 150) for i in range(12)]
    texts += [edited(texts[i], share, 100 + i) for i, share in enumerate([0.01] * 4 + [0.3] * 4)]
    texts += [texts[0], texts[5]]
    got = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicate_classes(rows(spark, texts)).collect()}
    for i, a in enumerate(texts):
        for j, b in enumerate(texts[:i]):
            likeness = jaccard(a, b)
            if likeness >= 0.82 or likeness < 0.6:
                assert (got[i] == got[j]) == (likeness >= 0.82), (i, j, likeness)


def test_one_document_of_each_class_stays_with_its_columns(spark, odd):
    kept = near_dedup.drop_near_duplicates(odd)
    assert kept.columns == odd.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["1", "4", "5", "6", "None"]
    assert {r["node"] for r in kept.collect()} == {"n"}


def test_ids_stay_exact_beside_a_null_id(spark):
    ids = [2**53 + 1, 2**53 + 3, None]
    got = near_dedup.near_duplicate_classes(rows(spark, [prose(1, 40), prose(2, 40), prose(3, 40)], ids)).collect()
    assert {(r["doc_id"], r["class_id"]) for r in got} == {(i, i) for i in ids}


def test_odd_rows_have_classes(odd, nothing):
    got = near_dedup.near_duplicate_classes(odd).collect()
    assert len(got) == odd.count()
    assert near_dedup.near_duplicate_classes(nothing).collect() == []


def test_samples_agree_as_often_as_weighted_sets_do():
    rng = np.random.default_rng(3)
    codes = np.unique(rng.integers(0, 2**63, 900).astype(np.uint64))
    weights = rng.uniform(1, 3, len(codes)).astype(np.float32)
    variates = near_dedup._variates(2000)
    a, b = slice(0, 700), slice(200, 900)
    same = near_dedup.weighted_samples(codes[a], weights[a], variates) == near_dedup.weighted_samples(codes[b], weights[b], variates)
    assert abs(same.mean() - weights[200:700].sum() / weights[:900].sum()) < 0.05


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (None, 3)], "a long, b long")
    got = {r["node"]: r["label"] for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_links_of_a_large_group_of_edited_copies(spark):
    """Every text of 0.8 or more to another is linked, within and across the parts of a bucket."""
    texts = list(dict.fromkeys(edited(prose(70, 300), 0.01 + 0.01 * (i % 3), i) for i in range(300)))
    docs = rows(spark, texts)
    idf = near_dedup.inverse_frequencies(near_dedup.document_frequencies(docs), len(texts))
    codes = WordCodes()
    alike = near_dedup.similarities([np.sort(ngram_codes(codes.of(t), 5).astype(np.uint32)) for t in texts], idf) >= near_dedup.SIMILARITY
    degree = alike.sum(axis=1) - 1
    got = {r["doc_id"]: r for r in near_dedup.near_duplicate_classes(docs).collect()}
    links = np.array([got[i]["links"] for i in range(len(texts))])
    assert ((links > 0) == (degree > 0)).all() and (links <= degree).all() and links.sum() > 0.99 * degree.sum()
    assert all(got[i]["class_id"] == got[j]["class_id"] for i, j in zip(*np.nonzero(alike), strict=True))
    docs = docs.withColumn("node", F.unhex(F.md5("text")))
    signed = near_dedup._signatures(docs, idf, 5)
    parted = near_dedup.verified_links(docs, signed, idf, 5, near_dedup.SIMILARITY, block_texts=40)
    assert parted.agg(F.sum("links")).first()[0] == links.sum()


def test_similarity_of_bags_with_repeated_shingles():
    a, b, none = np.array([1, 1, 1, 2], np.uint32), np.array([1, 1, 3], np.uint32), np.zeros(0, np.uint32)
    got = near_dedup.similarities([a, b, none, none], np.ones(near_dedup.FREQUENCY_BUCKETS, np.float32))
    assert np.isclose(got[0, 1], (1 + np.log(2)) / (1 + np.log(3) + 2)) and np.allclose(np.diag(got), 1)
    assert got[2, 3] == 1 and got[0, 2] == 0


def test_links_do_not_depend_on_batches():
    rng = np.random.default_rng(5)
    bags = [np.sort(rng.choice(12, 10, replace=False)).astype(np.uint32).tobytes() for _ in range(60)]
    table = pd.DataFrame({"node": [bytes([i]) for i in range(60)], "band": 0, "bucket": np.sort(rng.integers(0, 6, 60)), "low": 0, "high": 0, "part": 0, "buckets": [np.zeros(12, np.int64)] * 60, "bag": bags})
    idf = np.ones(near_dedup.FREQUENCY_BUCKETS, np.float32)

    def found(size: int) -> set:
        parts = near_dedup._links((table[i : i + size] for i in range(0, len(table), size)), idf, 0.8)
        return set(pd.concat(parts).itertuples(index=False, name=None))

    assert len(found(60)) > 6 and found(1) == found(7) == found(60)
