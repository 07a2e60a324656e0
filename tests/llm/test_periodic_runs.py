"""Runs of repeated words against brute force, and odd rows."""

from __future__ import annotations

import hashlib
import random

import pytest

from spendcast.llm import periodic_runs
from tests.llm.conftest import prose, rows


def brute_runs(s: list, min_length: int) -> list[tuple[int, int, int]]:
    """Every longest stretch with period q, for every q, unless a smaller period fits it too."""
    found = []
    for q in range(1, len(s) // 2 + 1):
        same = [a == b for a, b in zip(s, s[q:])] + [False]
        start = None
        for i, x in enumerate(same):
            if x and start is None:
                start = i
            elif not x and start is not None:
                part = s[start : i + q]
                smaller = any(part[r:] == part[:-r] for r in range(1, q))
                if len(part) >= max(min_length, 2 * q) and not smaller:
                    found.append((start, len(part), q))
                start = None
    return sorted(found)


@pytest.mark.parametrize("letters", [1, 2, 3, 6])
def test_all_runs_are_found(letters):
    rng = random.Random(letters)
    for _ in range(300):
        s = [rng.randrange(letters) for _ in range(rng.randint(1, 30))]
        s += s[-rng.randint(1, 9) :] * rng.randint(0, 5) + [rng.randrange(letters) for _ in range(rng.randint(0, 9))]
        assert [tuple(r) for r in periodic_runs.runs_of(s, 2).tolist()] == brute_runs(s, 2)
        words = [b"%d" % x for x in s]
        assert [tuple(r) for r in periodic_runs.runs_of_words(words).tolist()] == brute_runs(s, 12)


def test_texts_lose_their_repeats(spark):
    line, other = prose(1, 9), prose(2, 7)
    texts = [f"{prose(3, 30)} {line}\n{line} \t{line} {prose(4, 20)}", " ".join(["la"] * 50), f"{other} {line} {other}", f"{(other + ' ') * 2}{(line + ' ') * 4}"]
    got = {r["doc_id"]: r for r in periodic_runs.periodic_runs(rows(spark, texts)).collect()}
    assert [[tuple(x) for x in got[i]["runs"]] for i in range(4)] == [[(30, 27, 9)], [(0, 50, 1)], [], [(0, 14, 7), (14, 36, 9)]]
    assert [got[i]["collapsed"] for i in range(4)] == [f"{prose(3, 30)} {line} {prose(4, 20)}", "la", texts[2], f"{other} {line}"]


def test_report_of_odd_rows(spark, odd, nothing):
    got = {r["doc_id"]: r for r in periodic_runs.periodic_runs_report(odd.unionByName(rows(spark, ["a b " * 7], [2**53 + 1]))).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(got[1])[1:] == (0, None, None, None, None, empty, empty)
    assert got[None]["collapsed_sha256"] == hashlib.sha256(b"no id").hexdigest()
    assert tuple(got[2**53 + 1])[1:6] == (1, 0, 14, 2, 7000)
    assert got[2**53 + 1]["runs_sha256"] == hashlib.sha256(b"0,14,2\n").hexdigest()
    assert periodic_runs.periodic_runs_report(nothing).collect() == []
