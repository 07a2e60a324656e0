"""Merkle trees over the sections and paragraphs of a text.

A text is cut into paragraphs (lines), these into sentences and sentences into
short pieces, and runs of paragraphs are joined to sections. Every node's hash covers its children, so equal
roots mean equal texts, and where roots differ only differing branches need to
be followed to find the edits.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from spendcast.llm.words import ngram_codes

SECTION_PARAGRAPHS = 4
CUT_CHARS, PIECE_CHARS = 4, 32


class Node(NamedTuple):
    """Hash of a stretch of text, its length in code points and the nodes it consists of."""

    hash: bytes
    size: int
    children: tuple[Node, ...] = ()


def _parent(children: list[Node]) -> Node:
    data = b"".join(c.hash for c in children) + len(children).to_bytes(8, "little")
    return Node(xxhash.xxh3_128_digest(data), sum([c.size for c in children]), tuple(children))


def _cuts(text: str) -> list[int]:
    """Places where the CUT_CHARS characters before have a hash that says so, one in PIECE_CHARS.

    Characters decide, not words, so scripts without spaces are cut as well.
    """
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    if len(points) < CUT_CHARS:
        return []
    return (np.flatnonzero(ngram_codes(points, CUT_CHARS) % np.uint64(PIECE_CHARS) == 0) + CUT_CHARS).tolist()


def _sentence(text: str, start: int, end: int, cuts: list[int]) -> Node:
    """Node of a sentence, over its pieces if it has several; only cuts that its own characters decide count."""
    digest = xxhash.xxh3_128_digest
    inside = cuts[bisect_left(cuts, start + CUT_CHARS) : bisect_left(cuts, end)]
    if not inside:
        return Node(digest(text[start:end].encode("utf-8", "surrogatepass")), end - start)
    return _parent([Node(digest(text[a:b].encode("utf-8", "surrogatepass")), b - a) for a, b in zip([start, *inside], [*inside, end], strict=True)])


def merkle_tree(text: str | None) -> Node:
    """Tree of sections, paragraphs, sentences and pieces; null and empty texts have the same tree.

    A section ends with a paragraph whose hash says so, one in
    SECTION_PARAGRAPHS, so an inserted paragraph changes its own section and
    leaves the later ones alone.
    """
    sections: list[Node] = []
    section: list[Node] = []
    text = text or ""
    cuts, at = _cuts(text), 0
    for line in text.split("\n"):
        sentences = []
        for s in line.split(". "):
            sentences.append(_sentence(text, at, at + len(s), cuts))
            at += len(s) + len(". ")
        at += len("\n") - len(". ")
        section.append(_parent(sentences))
        if section[-1].hash[0] % SECTION_PARAGRAPHS == 0:
            sections.append(_parent(section))
            section = []
    if section:
        sections.append(_parent(section))
    return _parent(sections)


def differing(a: Node, b: Node) -> tuple[list[Node], list[Node]]:
    """Pieces of a that b lacks and the reverse, found by following only branches that differ."""
    left, right = [a], [b]
    while True:
        mine, theirs = Counter(n.hash for n in left), Counter(n.hash for n in right)
        if not mine.keys().isdisjoint(theirs):
            left, right = _without(left, theirs), _without(right, mine)
        if not any(n.children for n in left) and not any(n.children for n in right):
            return left, right
        left, right = [c for n in left for c in n.children or (n,)], [c for n in right for c in n.children or (n,)]


def _without(nodes: list[Node], others: Counter[bytes]) -> list[Node]:
    """The nodes that are left when each of the others takes away one of the same hash."""
    rest, out = Counter(others), []
    for n in nodes:
        if rest[n.hash]:
            rest[n.hash] -= 1
        else:
            out.append(n)
    return out


def likeness(a: Node, b: Node) -> float:
    """Share of the two texts, by length, that lies in pieces of both: 1 for equal texts, 0 for nothing common."""
    if a.hash == b.hash:
        return 1.0
    left, right = differing(a, b)
    return 1 - sum(n.size for n in left + right) / max(a.size + b.size, 1)


def fingerprint(text: Column) -> Column:
    """Root hash of each text's tree, as 32 hexadecimal digits."""

    @F.pandas_udf("string")
    def root(texts: pd.Series) -> pd.Series:
        return pd.Series([merkle_tree(t).hash.hex() for t in texts], dtype=object)

    return root(text)


def compare_fingerprints(text: Column, *others: Column) -> Column:
    """Fingerprints of a text and of others, and the likeness of the first to each.

    The column has ``fingerprints``, an array in the order of the arguments,
    and ``likeness``, one number per other text. Nulls count as empty texts.
    """

    @F.pandas_udf("fingerprints array<string>, likeness array<double>")
    def compare(*texts: pd.Series) -> pd.DataFrame:
        rows = []
        for row in zip(*texts, strict=True):
            first, *rest = map(merkle_tree, row)
            rows.append(([n.hash.hex() for n in (first, *rest)], [likeness(first, n) for n in rest]))
        return pd.DataFrame(rows, columns=["fingerprints", "likeness"])

    return compare(text, *others)
