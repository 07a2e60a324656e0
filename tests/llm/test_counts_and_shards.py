"""Length curve, shards and fingerprints on built rows."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendcast.llm import fingerprints, sharding, token_lengths
from tests.llm.conftest import prose, rows


def test_length_curve_against_plain_sums(spark):
    lengths = np.array([0, 0, 3, 7, 7, 1500, 1500, 5000, 5001])
    histogram = spark.createDataFrame([(int(x),) for x in lengths], "tokens long").groupBy("tokens").count().withColumnRenamed("count", "documents")
    curve = token_lengths.length_curve(histogram)
    for r in curve.collect():
        limit = r["tokens"]
        assert r["documents_over"] == (lengths > limit).sum() and r["tokens_within"] == lengths[lengths <= limit].sum()
        assert r["truncated_tokens"] == np.minimum(lengths, limit).sum() and np.isclose(r["share_within"], (lengths <= limit).mean())
    totals = {r["context_limit"]: tuple(r)[1:] for r in token_lengths.truncated_totals(histogram, [5, 2048]).collect()}
    assert totals == {5: (6, 33), 2048: (2, 7113)}
    assert {r["share"]: r["tokens"] for r in token_lengths.length_quantiles(curve, [0.5, 1.0]).collect()} == {0.5: 7, 1.0: 5001}


def test_lengths_of_odd_rows(odd, nothing):
    got = {r["tokens"]: r["documents"] for r in token_lengths.length_histogram(odd).collect()}
    assert got[0] == 2 and sum(got.values()) == odd.count()
    assert token_lengths.length_curve(token_lengths.length_histogram(nothing)).collect() == []


def test_long_white_space_counts_as_in_the_library():
    encoding = token_lengths.byte_encoding(token_lengths.tokenizer_file(token_lengths.BYTE_VOCABULARY))
    for space in (" ", "\t", "\n", " \n\u3000"):
        for text in (f"a{space * 200_000}b", f"{space * 200_000}", f"x y.{space * 150_000}-{space * 150_000}"):
            assert token_lengths.token_count(encoding, text) == len(encoding.encode_ordinary(text))
        assert token_lengths.token_count(encoding, f"a {space * 1_000_000} b") > 1000


def test_shards_are_even_and_keep_equal_texts_together(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BLOCK_ITEMS", 50)
    texts = [prose(i % 250, 5 + i % 90) for i in range(400)] + [prose(3, 8)] * 5
    got = sharding.shard_documents(rows(spark, texts), shards=4).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == len(texts) and len(sizes) == 4 and sizes.max() - sizes.min() <= 0.01 * sizes.mean()
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard")["slot"])
    assert got.assign(text=[texts[i] for i in got["doc_id"]]).groupby("text")["shard"].nunique().max() == 1


def test_levels_of_blocks_are_combined(spark):
    items = spark.createDataFrame([(i, 10 + i * i % 97) for i in range(300)], "item long, size long")
    got = sharding.balanced_parts(items, 3, block_items=40).join(items, "item").toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == 300 and sizes.max() - sizes.min() <= 10


def test_shards_of_odd_rows(odd, nothing):
    got = sharding.shard_documents(odd).toPandas()
    assert len(got) == odd.count() and set(got[got["doc_id"].isin([1, 2])]["size"]) == {8}
    assert sharding.shard_documents(nothing).collect() == []


@settings(max_examples=100, deadline=None)
@given(st.text("ab. \n", max_size=40), st.text("ab. \n", max_size=40))
def test_fingerprints_are_equal_exactly_for_equal_texts(a, b):
    x, y = fingerprints.merkle_tree(a), fingerprints.merkle_tree(b)
    assert (x.hash == y.hash) == (a == b)
    assert 0 <= fingerprints.likeness(x, y) <= 1 and fingerprints.likeness(x, y) == fingerprints.likeness(y, x)


def test_differing_branches_locate_an_edit():
    lines = [prose(i, 30) for i in range(20)]
    changed = [*lines[:7], "An edit", *lines[7:]]
    left, right = fingerprints.differing(*(fingerprints.merkle_tree("\n".join(x)) for x in (lines, changed)))
    assert left == [] and [n.size for n in right] == [len("An edit")]


@pytest.mark.parametrize("space", [" ", ""])
def test_one_edit_in_a_long_sentence_leaves_the_rest_alike(space):
    words = prose(3, 400).replace(".", "").split()
    text, changed = space.join(words), space.join([*words[:200], "edit", *words[201:]])
    assert 0.9 < fingerprints.likeness(*map(fingerprints.merkle_tree, (text, changed))) < 1


def test_fingerprints_of_odd_rows(odd):
    got = odd.select("doc_id", fingerprints.fingerprint(odd["text"]).alias("root")).collect()
    roots = {r["doc_id"]: r["root"] for r in got}
    assert roots[1] == roots[2] != roots[3] and len(got) == odd.count()
