"""Packing: every id exactly once, sequences full, ids as the tokenizer library gives them."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spendcast.llm import encoding, packing
from tests.llm.conftest import prose, rows


def library_ids(texts: list[str]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(encoding.tokenizer_file(encoding.WORD_VOCABULARY))
    tokenizer.encode_special_tokens = True
    return [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_pieces_make_up_the_documents_and_fill_sequences(spark, odd):
    texts = [prose(i, 25 * (i % 40)) for i in range(300)]
    pieces = packing.pack_documents(rows(spark, texts), group_chars=sum(map(len, texts)) // 3).toPandas()
    ids = {d: np.frombuffer(b"".join(p.sort_values("start")["ids"]), "<u4").tolist() for d, p in pieces.groupby("doc_id")}
    assert ids == {i: [*x, 1] for i, x in enumerate(library_ids(texts))}
    for _, p in pieces.sort_values("offset").groupby("sequence_id"):
        assert p["offset"].tolist() == [0, *p["length"].cumsum()[:-1]] and p["length"].sum() <= 2048
    assert pieces["sequence_id"].nunique() <= 11 / 9 * pieces["length"].sum() / 2048 + 3  # the method's bound, for each of 3 groups
    got = packing.pack_documents(odd).toPandas()
    lengths = defaultdict(int)
    for d, n in zip(got["doc_id"].fillna(-1), got["length"], strict=True):
        lengths[d] += n
    assert (lengths[1], lengths[2], lengths[3]) == (1, 1, 1) and lengths[5] == 2 * 4


def test_real_lengths_leave_little_padding(spark, sf01):
    lengths = packing.packing_report(spark, sf01).groupBy("sequence_id").sum("length").toPandas()["sum(length)"]
    assert lengths.sum() / (2048 * len(lengths)) > 0.99


def test_repeated_rows_and_long_texts_are_spread_over_groups(spark):
    """Ids too large for a double stay exact beside a null id."""
    ids = [2**53 + 1, None] * 300
    got = packing.pack_documents(rows(spark, ["the same words again"] * 600, ids), group_chars=2000).toPandas()
    assert (got["sequence_id"] // 2**32).value_counts().max() < 300
    counts = packing.pack_documents(rows(spark, ["x", "x"], [2**53 + 1, None])).groupBy("doc_id").count().collect()
    assert {r["doc_id"] for r in counts} == {2**53 + 1, None}


def test_an_empty_table_has_no_pieces(nothing):
    assert packing.pack_documents(nothing).collect() == []


@settings(max_examples=60, deadline=None)
@given(st.text(max_size=60))
def test_ids_equal_those_of_the_library(text):
    encoder = encoding.word_encoder(encoding.tokenizer_file(encoding.WORD_VOCABULARY))
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library_ids([text])[0]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 50), min_size=1, max_size=60))
def test_first_fit_decreasing_equals_a_plain_search(sizes):
    bins, offsets = packing.first_fit_decreasing(np.array(sizes), 50)
    room, expected = [], {}
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        b = next((b for b, r in enumerate(room) if r >= sizes[i]), len(room))
        room += [50] * (b == len(room))
        expected[i] = (b, 50 - room[b])
        room[b] -= sizes[i]
    assert {i: (int(b), int(o)) for i, (b, o) in enumerate(zip(bins, offsets, strict=True))} == expected
