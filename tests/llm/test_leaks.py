"""Benchmark items in documents: exact, edited and absent, and odd rows."""

from __future__ import annotations

import random

from spendcast.llm import leaks
from spendcast.llm.words import WordCodes
from tests.llm.conftest import prose, rows


def test_finds_exact_and_edited_items_only(spark):
    items = [prose(500 + i, 40) for i in range(5)]
    words = items[1].split()
    words[7], words[20] = "changed", "too"
    del words[30]
    texts = [prose(i, 200) for i in range(4)] + [f"{prose(9, 50)} {items[0]} {prose(10, 50)}", f"{prose(11, 30)} {' '.join(words)}", items[2]]
    benchmark = spark.createDataFrame([*enumerate(items), (5, None), (6, ""), (0, items[0])], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r for r in leaks.leaked_items(rows(spark, texts), benchmark).collect()}
    assert set(got) == {(4, 0), (5, 1), (6, 2)}
    assert got[4, 0]["similarity"] == 1 and (got[4, 0]["first_word"], got[4, 0]["n_words"]) == (50, 40)
    assert 0.8 < got[5, 1]["similarity"] < 1
    assert sorted(r["doc_id"] for r in leaks.drop_leaked(rows(spark, texts), benchmark).collect()) == [0, 1, 2, 3]


def test_finds_every_copy_that_is_similar_enough(spark):
    """Copies with 15 to 25 % of their words changed, beside exact copies, against alignment with whole texts."""
    rng, items, texts = random.Random(4), [prose(600 + i, 25 + 5 * i) for i in range(10)], []
    for i, item in enumerate(items):
        for share in [0.15, 0.2, 0.25] * 4:
            words = item.split()
            for at in rng.sample(range(len(words)), round(share * len(words))):
                words[at] = f"other{at}"
            texts.append(f"{prose(len(texts), 30)} {' '.join(words)} {prose(i, 30)}")
    texts += [items[0]] * 5 + [" new ".join(" ".join(items[1].split()[i : i + 2]) for i in range(0, 30, 2))]
    codes = WordCodes()
    expected = {(d, i) for d, t in enumerate(texts) for i, item in enumerate(items) if leaks.align(codes.of(item), codes.of(t))[0] >= leaks.SIMILARITY}
    got = leaks.leaked_items(rows(spark, texts), spark.createDataFrame([*enumerate(items)], "item_id long, text string"))
    assert len(expected) > 100 and {(r["doc_id"], r["item_id"]) for r in got.collect()} == expected


def test_odd_rows(spark, odd, nothing):
    benchmark = spark.createDataFrame([(1, prose(700, 30))], "item_id long, text string")
    assert leaks.leaked_items(odd, benchmark).collect() == []
    assert leaks.drop_leaked(odd, benchmark).count() == odd.count()
    assert leaks.drop_leaked(odd, benchmark.limit(0)).count() == odd.count()
    assert leaks.leaked_items(nothing, benchmark).collect() == []


def test_alignment_finds_the_best_local_match():
    codes = WordCodes()
    share, start, end = leaks.align(codes.of("a b c d"), codes.of("x a b q c d y"))
    assert (share, start, end) == ((4 * 2 - 1) / 8, 1, 6)
