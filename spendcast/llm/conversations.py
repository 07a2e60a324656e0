"""Faults in the turns of conversations, and the cheapest repair of each conversation.

A sound conversation is empty or starts with at most one system turn, and then
user and assistant take turns, the assistant last. Turns may be kept, deleted,
given another role, or inserted with an empty text, each at a price.

What matters of a turn is its role's first letter and its fault. A conversation
is thus a short string, its signature. Conversations that end alike share the
nodes of one automaton, built from the end: at each node, and for each state of
the grammar, the cheapest way to the end is worked out once for all of them.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from spendcast.llm.batches import limit_batches
from spendcast.session import materialize

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
FORCED = "x"  # stands for a turn that must be deleted
WHITE_SPACE = " \t\n\x0b\x0c\r"
ORDERED_PAIRS = {"su", "ua", "au"}
# Grammar states by the last role's letter ("" at the start) and the letters that may follow; those in ENDS may end.
FOLLOW = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = {"", "a"}
STATES = list(FOLLOW)
FINDINGS = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, signature string"
REPAIRED = "conv_id long, place long, edit string, role string, text string"


class Node:
    """Cheapest way from one place of a signature to its end, for each state of the grammar.

    ``cost`` is its price and ``step`` its first edit with the state after it.
    Of equally cheap ways the one whose edits' letters sort first is taken;
    ``rank`` orders the ways of the states by these letters.
    """

    __slots__ = ("cost", "rank", "step")

    def __init__(self, turn: str = "", after: Node | None = None):
        self.cost, self.step = {}, {}
        for state in STATES:
            ways = [] if after else [(0 if state in ENDS else float("inf"), "", 0, state)]
            if after:
                ways.append((DELETE + after.cost[state], "D", after.rank[state], state))
            if after and turn != FORCED:
                price = TRUNCATED * turn.isupper()
                for role in FOLLOW[state]:
                    if role == turn.lower():
                        ways.append((price + after.cost[role], "K", after.rank[role], role))
                    if role != "s":
                        ways.append((price + REROLE + after.cost[role], "R", after.rank[role], role))
            self.cost[state], edit, _, then = min(ways)
            self.step[state] = edit, then
        for _ in STATES:
            for state in STATES:
                then = FOLLOW[state][-1]
                if (INSERT + self.cost[then], "I") < (self.cost[state], self.step[state][0]):
                    self.cost[state], self.step[state] = INSERT + self.cost[then], ("I", then)
        letters = {state: self._letters(state, after) for state in STATES}
        order = sorted(set(letters.values()))
        self.rank = {state: order.index(letters[state]) for state in STATES}

    def _letters(self, state: str, after: Node | None) -> tuple:
        """What orders the edits from a state on: their letters at this place, then the rank at the next."""
        edit, then = self.step[state]
        if edit == "I":
            return ("I", *self._letters(then, after))
        return (edit, after.rank[then]) if edit else ()


def cheapest_repairs(signatures: Iterable[str]) -> Iterator[tuple[str, int, str]]:
    """Signature, price and edits for signatures that come in the order of their reversals.

    Edits are K (keep), R (give another role), D (delete) and I (insert), in
    the order of the turns. Only the nodes of one signature are held at a time;
    the next one keeps those of the turns at its end that it has in common.
    """
    nodes, before = [Node()], ""
    for signature in signatures:
        backwards = signature[::-1]
        common = len(os.path.commonprefix([before, backwards]))
        del nodes[common + 1 :]
        for turn in backwards[common:]:
            nodes.append(Node(turn, nodes[-1]))
        before, at, state, edits = backwards, len(signature), "", []
        while nodes[at].step[state][0]:
            edit, state = nodes[at].step[state]
            edits.append(edit)
            at -= edit != "I"
        yield signature, nodes[-1].cost[""], "".join(edits)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int) -> Iterator[pa.RecordBatch]:
    for part in batched(rows, size):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), schema.types, strict=True)], schema=schema)


def _arrow(columns: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, columns.split(", "))])


def _findings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Faults and signature of each conversation, from its distinct turns in order."""

    def one(conv_id: int | None, turns: Iterator[tuple]) -> tuple:
        numbers, first_turn, last_turn = 0, None, None
        blanks = duplicates = late = illegal = 0
        before, signature = None, []
        for _, turn, role, _, is_blank, is_late, is_first, n in turns:
            if turn is not None and turn != last_turn:
                numbers, first_turn, last_turn = numbers + 1, turn if first_turn is None else first_turn, turn
            letter = role[:1]
            illegal += n - 1 + (before is not None and before + letter not in ORDERED_PAIRS)
            before = letter
            sound = not is_blank and is_first
            if sound:
                kind = letter if letter in ("s", "u", "a") else "o"
                signature.append(kind.upper() if is_late else kind)
                late += is_late
            signature.append(FORCED * (n - sound))
            blanks += n * is_blank
            duplicates += (n - sound) * (not is_blank)
        gaps = last_turn - first_turn + 1 - numbers if numbers else 0
        return conv_id, gaps, blanks, duplicates, late, illegal, "".join(signature)

    found = (one(conv_id, turns) for conv_id, turns in groupby(_rows(batches), itemgetter(0)))
    yield from _batches(found, _arrow(FINDINGS), 4096)


def _turns(conversations: DataFrame) -> DataFrame:
    """Turns without nulls in role and text, with a hash of the text."""
    turns = conversations.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    return turns.withColumn("text_key", F.md5("text"))


def _in_order(*more: str) -> list[Column]:
    return [F.col("conv_id"), *map(F.col, more), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text_key")]


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, gaps, blank, duplicate, truncated, illegal, cost and audit.

    ``gaps`` counts missing turn numbers between the first and the last. Each
    turn counts for one fault at most: blank (white space only), duplicate
    (role and text occurred before) or truncated (does not end in . ! or ?).
    ``illegal`` counts neighbouring roles out of order. ``cost`` is the price of
    the cheapest repair and ``audit`` its edits: K keep, R give another role,
    D delete, I insert. Blank and duplicate turns must go; a truncated turn that
    stays costs extra. Of equally cheap repairs the first in letter order counts.

    Turns are ordered by number, those without one first, then by role and a
    hash of the text. A null role or text counts as one space, a null conv_id
    is a conversation of its own, and other columns are ignored.
    """
    limit_batches(conversations.sparkSession)
    body = F.rtrim("text", F.lit(WHITE_SPACE))
    marked = _turns(conversations).select(
        "conv_id", "turn", "role", "text_key", (body == "").alias("is_blank"), (~F.substring(body, -1, 1).isin(".", "!", "?")).alias("is_late"),
    )
    distinct = marked.groupBy(*marked.columns).agg(F.count("*").alias("n"))
    same = W.partitionBy("conv_id", "role", "text_key").orderBy(F.col("turn").asc_nulls_first())
    placed = distinct.select(*marked.columns, (F.row_number().over(same) == 1).alias("is_first"), "n")
    found = materialize(placed.repartition("conv_id").sortWithinPartitions(*_in_order()).mapInArrow(_findings, FINDINGS))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(cheapest_repairs(row[0] for row in _rows(batches)), _arrow("signature string, cost long, audit string"), 4096)

    end = F.reverse("signature")
    signatures = found.select("signature").distinct().repartitionByRange(end).sortWithinPartitions(end)
    repairs = signatures.mapInArrow(solve, "signature string, cost long, audit string")
    return found.join(repairs, "signature").select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply the edits of each conversation, whose first row holds them, to the turns that follow."""

    def one(conv_id: int | None, rows: Iterator[tuple]) -> Iterator[tuple]:
        place, before = 0, ""
        for edit in next(rows)[1]:
            role, text = next(rows)[2:4] if edit != "I" else ("", "")
            if edit == "D":
                continue
            if edit != "K":
                role = "assistant" if before == "u" else "user"
            yield conv_id, place, edit, role, text
            place, before = place + 1, role[:1]

    turns = (turn for conv_id, rows in groupby(_rows(batches), itemgetter(0)) for turn in one(conv_id, rows))
    yield from _batches(turns, _arrow(REPAIRED), 256)


def repair_conversations(conversations: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns that are left after the edits in ``audits``: conv_id, place, edit, role and text.

    ``audits`` is what :func:`audit_conversations` found for the same rows.
    Places count from 0. The turns of a conversation lie together and in order.
    """
    turns = _turns(conversations).select("conv_id", F.lit(None).cast("string").alias("audit"), "role", "text", F.lit(1).alias("kind"), "turn", "text_key")
    nothing = [F.lit(None).cast(t).alias(c) for c, t in (("turn", "long"), ("text_key", "string"))]
    edits = audits.select("conv_id", "audit", F.lit("").alias("role"), F.lit("").alias("text"), F.lit(0).alias("kind"), *nothing)
    return edits.union(turns).repartition("conv_id").sortWithinPartitions(*_in_order("kind")).mapInArrow(_repaired, REPAIRED)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def one(turns: Iterator[tuple]) -> str:
        digest = hashlib.sha256()
        for _, place, _, role, text in turns:
            digest.update(f"{chr(10) * (place > 0)}{role}:{text}".encode("utf-8", "surrogatepass"))
        return digest.hexdigest()

    found = ((conv_id, one(turns)) for conv_id, turns in groupby(_rows(batches), itemgetter(0)))
    yield from _batches(found, _arrow("conv_id long, repaired_sha256 string"), 4096)


def conversations_report(conversations: DataFrame, ids: DataFrame) -> DataFrame:
    """Audit of every conversation in ``ids`` and the SHA-256 of its repaired turns, as ``role:text`` lines.

    Conversations of which ``conversations`` holds no row have no faults, no
    edits and the checksum of an empty text.
    """
    audits = materialize(audit_conversations(conversations))
    digests = repair_conversations(conversations, audits).mapInArrow(_digests, "conv_id long, repaired_sha256 string")
    every = ids.select(F.col("conv_id").alias("id")).distinct()
    rows = every.join(audits, every["id"].eqNullSafe(audits["conv_id"]), "left").drop("conv_id")
    rows = rows.join(digests, rows["id"].eqNullSafe(digests["conv_id"]), "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    empty = F.lit(hashlib.sha256(b"").hexdigest())
    return rows.select(F.col("id").alias("conv_id"), *counts, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", empty).alias("repaired_sha256"))
