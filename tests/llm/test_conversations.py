"""Repairs of conversations against a list of all possible edits, and odd rows."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

from spendcast.llm import conversations as c

EMPTY = hashlib.sha256(b"").hexdigest()


@cache
def all_ways(signature: str, budget: int) -> frozenset[tuple[int, str, str]]:
    """Price, letters and resulting roles of all edits of a signature that cost at most ``budget``."""
    if budget < 0:
        return frozenset()
    steps = [(3, "I", "u", signature), (3, "I", "a", signature)]
    if signature:
        turn, rest = signature[0], signature[1:]
        steps.append((4, "D", "", rest))
        if turn != "x":
            late = 3 * turn.isupper()
            steps += [(late, "K", turn.lower(), rest), (late + 3, "R", "u", rest), (late + 3, "R", "a", rest)]
    ways = {(cost + price, edit + letters, role + roles) for price, edit, role, rest in steps for cost, letters, roles in all_ways(rest, budget - price)}
    return frozenset(ways | ({(0, "", "")} if not signature else set()))


def test_repairs_are_the_cheapest_and_first_in_letter_order():
    rng = random.Random(4)
    signatures = {"".join(rng.choices("suaoxSUAO", k=rng.randint(0, 4))) for _ in range(150)}
    got = list(c.cheapest_repairs(sorted(signatures, key=lambda s: s[::-1])))
    assert {s for s, _, _ in got} == signatures
    for signature, cost, audit in got:
        assert (cost, audit) == min(w[:2] for w in all_ways(signature, 4 * len(signature)) if re.fullmatch("(s?(ua)+)?", w[2]))


def test_long_signatures_are_repaired():
    sound = "ua" * 20_000
    assert list(c.cheapest_repairs([sound, "x" + sound])) == [(sound, 0, "K" * 40_000), ("x" + sound, 4, "D" + "K" * 40_000)]


def test_faults_and_repaired_turns(spark):
    # Made-up chats, some with faults on purpose.
    rows = [
        (1, 0, "system", "Be kind.", 7), (1, 1, "user", "Hi!", 7), (1, 2, "assistant", "Hello.", 7),
        (2, 0, "user", "Why?", 7), (2, 0, "user", "Why?", 7), (2, 3, "assistant", " \n", 7), (2, 5, "assistant", "So it is", 7), (2, 5, "user", "Oh.\t", 7),
        (3, None, "assistant", "Yes.", 7), (3, 4, None, "No.", 7),
        (2**53 + 1, 1, "user", None, 7), (None, 1, "user", "Who?", 7), (None, 2, "assistant", "You.", 7),
    ]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place long")
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 2**53 + 1, None, 9, 9)], "conv_id long")
    got = {r["conv_id"]: tuple(r)[1:] for r in c.conversations_report(chats, ids).collect()}

    def digest(*turns: str) -> str:
        return hashlib.sha256("\n".join(turns).encode()).hexdigest()

    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hi!", "assistant:Hello.")),
        2: (3, 1, 1, 1, 2, 14, "KDDKKI", digest("user:Why?", "assistant:So it is", "user:Oh.\t", "assistant:")),
        3: (0, 0, 0, 0, 1, 6, "RR", digest("user:Yes.", "assistant:No.")),
        2**53 + 1: (0, 1, 0, 0, 0, 4, "D", EMPTY),
        None: (0, 0, 0, 0, 0, 0, "KK", digest("user:Who?", "assistant:You.")),
        9: (0, 0, 0, 0, 0, 0, "", EMPTY),
    }


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert c.conversations_report(none, none).collect() == []
