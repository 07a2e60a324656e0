"""Repeated passages against brute force, and odd rows."""

from __future__ import annotations

from collections import defaultdict

import pytest

from spendcast.llm import passages
from tests.llm.conftest import prose, rows


def repeated_words(texts: list[str]) -> dict[int, set[int]]:
    """Word positions that lie in 50 words which another text holds too."""
    holders = defaultdict(set)
    windows = [[tuple(t.lower().split()[i : i + 50]) for i in range(len(t.split()) - 49)] for t in texts]
    for d, of in enumerate(windows):
        for w in of:
            holders[w].add(d)
    return {d: found for d, of in enumerate(windows) if (found := {i + k for i, w in enumerate(of) if len(holders[w]) > 1 for k in range(50)})}


def test_finds_all_shared_passages_and_leaves_one_copy(spark):
    shared = [prose(900, 60), prose(901, 120), prose(902, 49)]
    texts = [prose(i, 80) for i in range(8)]
    texts += [f"{prose(20 + i, 30 + i)} {shared[i % 3]} {prose(40 + i, 25)}" for i in range(9)]
    docs = rows(spark, texts)
    found = defaultdict(set)
    for r in passages.repeated_passages(docs).collect():
        found[r["doc_id"]].update(range(r["first_word"], r["first_word"] + r["n_words"]))
    assert found == repeated_words(texts)
    left = {r["doc_id"]: r["text"] for r in passages.drop_repeated_passages(docs).collect()}
    assert repeated_words([left[i] for i in range(len(texts))]) == {}
    for words in shared[:2]:
        assert sum(words in t for t in left.values()) == 1
    assert all(left[i] == texts[i] for i in [*range(8), 10, 13, 16])


@pytest.mark.parametrize(("own", "notice"), [(10, 45), (15, 40), (25, 45), (25, 25), (40, 30)])
def test_passages_that_end_or_start_with_a_frequent_notice_are_found(spark, own, notice):
    """Pairs of documents share some words beside a notice that 300 others hold as well."""
    common = prose(7000, notice)
    texts = [f"{prose(100 + i, 30)} {common} {prose(500 + i, 30)}" for i in range(300)]
    for i in range(40):
        shared = f"{prose(2000 + i, own)} {common}" if i % 2 else f"{common} {prose(2000 + i, own)}"
        texts += [f"{prose(3000 + 2 * i + k, 30)} {shared} {prose(4000 + 2 * i + k, 30)}" for k in (0, 1)]
    found = {r["doc_id"] for r in passages.repeated_passages(rows(spark, texts)).where(f"n_words >= {own + notice}").collect()}
    assert found <= set(range(300, 380)) and len(found) >= 0.9 * 80


def test_ids_stay_exact_beside_a_null_id(spark):
    passage, big = prose(8000, 70), 2**53 + 1
    docs = rows(spark, [f"{prose(i, 20)} {passage}" for i in range(3)], [big, big + 2, None])
    assert {r["doc_id"] for r in passages.repeated_passages(docs).collect()} == {big, big + 2, None}
    left = {r["doc_id"]: r["text"] for r in passages.drop_repeated_passages(docs).collect()}
    assert set(left) == {big, big + 2, None} and sum(passage in t for t in left.values()) == 1


def test_odd_rows_stay_as_they_are(odd, nothing):
    assert passages.repeated_passages(odd).collect() == []
    kept = passages.drop_repeated_passages(odd)
    assert kept.columns == odd.columns
    assert sorted(map(str, kept.collect())) == sorted(map(str, odd.collect()))
    assert passages.drop_repeated_passages(nothing).collect() == []


def test_cut_keeps_the_white_space_of_what_stays():
    assert passages.cut_words("a  b\nc d", [1], [2]) == "a d"
    assert passages.cut_words("a b", [0], [2]) == ""
