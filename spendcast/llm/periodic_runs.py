"""Runs of words that repeat with a period, found with suffix trees, and texts without the repeats.

A run is a stretch of at least MIN_WORDS words that repeats its first
``period`` words at least twice in a row and cannot be made longer. Suffix trees
of the words and of their reversal tell at once how far two places agree in
either direction. Every run holds a Lyndon word as long as its period, the
longest one that starts at its place, so only these words need be extended.

Only stretches whose words all lie in repeated word sequences can hold a run,
so trees are built for those alone. They take about 1 kB of memory a word.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendcast.llm.batches import limit_batches
from spendcast.llm.words import ngram_codes

MIN_WORDS = 12
COLUMNS = ("starts", "lengths", "periods", "collapsed")
FOUND = T.StructType([*[T.StructField(c, T.ArrayType(T.LongType())) for c in COLUMNS[:3]], T.StructField(COLUMNS[3], T.BinaryType())])


def suffix_tree(s: list[int]) -> tuple[list[int], list[int], list[dict[int, int]], list[int]]:
    """Ukkonen's suffix tree of a sequence whose last number occurs nowhere else in it.

    Returns for each node where the label of its edge starts and ends in ``s``,
    its children by their first number, and the suffix it stands for (-1: none).
    """
    n, leaves = len(s), 0
    start, end, link, children, suffix = [0], [0], [0], [{}], [-1]
    node = edge = length = pending = 0
    for i, c in enumerate(s):
        pending += 1
        unlinked = 0
        while pending:
            if not length:
                edge = i
            below, first = children[node], s[edge]
            child = below.get(first)
            if child is None:
                parent = node
            else:
                at = start[child]
                span = end[child] - at
                if length >= span:
                    node, edge, length = child, edge + span, length - span
                    continue
                if s[at + length] == c:
                    length += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                below[first] = parent = len(start)
                start.append(at)
                end.append(at + length)
                link.append(0)
                children.append({s[at + length]: child})
                suffix.append(-1)
                start[child] = at + length
            children[parent][c] = len(start)
            start.append(i)
            end.append(n)
            link.append(0)
            children.append({})
            suffix.append(leaves)
            leaves += 1
            if unlinked:
                link[unlinked] = parent
            unlinked = parent if child is not None else 0
            pending -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - pending + 1
    return start, end, children, suffix


class CommonPrefixes:
    """How far any two suffixes of a sequence of numbers from 0 on agree, in constant time.

    An Euler tour of the suffix tree lists its leaves and, between every two,
    the depth of their lowest common ancestor. The least depth between two
    leaves is looked up in a table of minima over powers of two.
    """

    def __init__(self, s: list[int]):
        self._tree = suffix_tree([*s, -1])
        order, between = self._tour(1)
        self.rank = self._places(order)
        self._least = [np.array(between, np.int32)]
        while 1 << len(self._least) <= len(order):
            half, last = 1 << (len(self._least) - 1), self._least[-1]
            self._least.append(np.minimum(last[:-half], last[half:]))

    def _tour(self, direction: int) -> tuple[list[int], list[int]]:
        """Suffixes in lexicographic order of rising (1) or falling (-1) numbers, and how far each agrees with the one before."""
        start, end, children, suffix = self._tree
        order, between, stack = [], [], [(0, 0, 0)]
        while stack:
            node, depth, shared = stack.pop()
            if suffix[node] >= 0:
                order.append(suffix[node])
                between.append(shared)
                continue
            depth += end[node] - start[node]
            below = children[node]
            keys = sorted(below, reverse=direction > 0)
            if direction < 0 and keys[0] < 0:  # the end of the sequence comes first in either order
                keys.append(keys.pop(0))
            stack += [(below[k], depth, depth) for k in keys[:-1]]
            stack.append((below[keys[-1]], depth, shared))
        return order, between

    @staticmethod
    def _places(order: list[int]) -> np.ndarray:
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        return rank

    def falling_rank(self) -> np.ndarray:
        """Place of each suffix when larger numbers come first."""
        return self._places(self._tour(-1)[0])

    def longest(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Length of the longest common prefix of the suffixes at ``i`` and ``j``, which differ."""
        a, b = self.rank[i], self.rank[j]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((high - low).astype(float))[1] - 1
        out = np.empty(len(low), np.int64)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self._least[k][low[at]], self._least[k][high[at] - (1 << int(k))])
        return out


def _next_smaller(rank: np.ndarray) -> np.ndarray:
    """For each place but the last, the next one with a smaller rank: where the longest Lyndon word from there ends."""
    values = rank.tolist()
    out, open_ = [0] * len(values), []
    for i, r in enumerate(values):
        while open_ and values[open_[-1]] > r:
            out[open_.pop()] = i
        open_.append(i)
    return np.array(out[:-1], np.int64)


def runs_of(s: list[int], min_length: int = MIN_WORDS) -> np.ndarray:
    """All runs of a sequence of numbers from 0 on, as sorted rows (start, length, period)."""
    n = len(s)
    forward, backward = CommonPrefixes(s), CommonPrefixes(s[::-1])
    i, found = np.arange(n), []
    for rank in (forward.rank, forward.falling_rank()):
        j = _next_smaller(rank)
        left, right = i - backward.longest(n - i, n - j), j + forward.longest(i, j)
        run = np.stack([left, right - left, j - i], axis=1)
        found.append(run[run[:, 1] >= np.maximum(2 * run[:, 2], min_length)])
    return np.unique(np.concatenate(found), axis=0)


def repetitive_stretches(codes: np.ndarray, min_length: int = MIN_WORDS) -> list[tuple[int, int]]:
    """Stretches (from, until) outside of which no run can lie.

    Every word of a run lies in a sequence of half the least length that occurs
    again in the same stretch, at most half the stretch away.
    """
    half = min_length // 2
    if len(codes) < min_length:
        return []
    grams = ngram_codes(codes, half)
    stretch, place = np.zeros(len(grams), np.int64), np.arange(len(grams))
    size = np.array([len(codes)])
    while len(place):
        order = np.lexsort((place, grams[place], stretch))
        at, group = place[order], stretch[order]
        near = np.where((grams[at[1:]] == grams[at[:-1]]) & (group[1:] == group[:-1]), at[1:] - at[:-1], len(codes))
        near = np.minimum(np.r_[near, len(codes)], np.r_[len(codes), near])
        kept = np.sort(at[near <= size[group] // 2])
        if len(kept) == len(place):
            break
        new = np.r_[True, kept[1:] > kept[:-1] + half][: len(kept)]
        stretch, place = np.cumsum(new) - 1, kept
        first, last = kept[new], kept[np.r_[new[1:], True][: len(kept)]]
        size = last + half - first
        long = size[stretch] >= min_length
        stretch, place = stretch[long], place[long]
    if not len(place):
        return []
    edges = np.flatnonzero(np.diff(stretch)) + 1
    return [(int(p[0]), int(p[-1]) + half) for p in np.split(place, edges)]


def runs_of_words(words: list[bytes], min_length: int = MIN_WORDS) -> np.ndarray:
    """All runs of a list of words, as rows (start, length, period) in order."""
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    found = [np.zeros((0, 3), np.int64)]
    for a, b in repetitive_stretches(codes, min_length):
        numbers: dict[bytes, int] = {}
        runs = runs_of([numbers.setdefault(w, len(numbers)) for w in words[a:b]], min_length)
        found.append(runs + [a, 0, 0])
    return np.concatenate(found)


def without_repeats(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words outside of all runs and those of the first period of each run, unless another run drops them."""
    if not len(runs):
        return words
    start, length, period = runs.T
    change = np.bincount(start + period, minlength=len(words) + 1) - np.bincount(start + length, minlength=len(words) + 1)
    return [words[i] for i in np.flatnonzero(change.cumsum()[:-1] == 0)]


@F.pandas_udf(FOUND)
def _find(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        words = text.split() if text else []
        runs = runs_of_words(words)
        rows.append((*runs.T, b" ".join(without_repeats(words, runs))))
    return pd.DataFrame(rows, columns=COLUMNS)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """doc_id, runs and collapsed for every row of ``docs``.

    ``runs`` lists (start, length, period) in words, numbered from 0, by start
    and then period. ``collapsed`` is the text without the repeats: its words
    joined by one space, less those that a run repeats after its first period.
    Words are separated by ASCII white space. A null text counts as empty and
    has no runs; repeated rows stay repeated; other columns are ignored.
    """
    limit_batches(docs.sparkSession)
    found = docs.select("doc_id", _find(F.col("text").cast("binary")).alias("found"))
    runs = F.arrays_zip(F.col("found.starts").alias("start"), F.col("found.lengths").alias("length"), F.col("found.periods").alias("period"))
    return found.select("doc_id", runs.alias("runs"), F.col("found.collapsed").cast("string").alias("collapsed"))


def periodic_runs_report(docs: DataFrame) -> DataFrame:
    """One row per document: how many runs it has, the longest one, and checksums of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one of the smaller period.
    """
    found = periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    start, length, period = -F.col("longest.start"), F.col("longest.length"), -F.col("longest.period")
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
