"""Benchmark items that leaked into documents: n-gram seeds, then local alignment.

A test item is looked up by its rare word pairs. A copy that is similar enough
shares so many pairs with the item that some must be among the rare ones. Where
they lie close together, the passage around them is aligned with the whole item
by Smith-Waterman, so copies with changed, added or missing words are found too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendcast.llm.batches import limit_batches
from spendcast.llm.words import WordCodes, ngram_codes

SEED_WORDS = 2
SIMILARITY = 0.6
MATCH, MISMATCH, GAP = 2, -1, -1
ITEMS_PER_PASS = 50_000
RARE_SEEDS = 3  # rare seeds that a passage must hold, if every similar copy does


@dataclass(frozen=True)
class Items:
    """Test items as word codes, and their rare seeds: sorted n-gram hashes with the item and place of each.

    Every copy of an item shares at least ``shared`` of its n-grams and at
    least ``rare`` of its seeds.
    """

    ids: list[int | None]
    words: list[np.ndarray]
    sizes: np.ndarray
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray
    shared: np.ndarray
    rare: np.ndarray


def read_items(rows: list[tuple[int | None, str | None]], similarity: float = SIMILARITY) -> Items:
    """Items with their rare n-grams as seeds; items without a word have no seeds, short ones a single seed.

    If every copy shares k n-grams with an item, it shares r of those that are
    left without the k - r which most items hold.
    """
    codes = WordCodes()
    words = [codes.of(text) for _, text in rows]
    grams = [ngram_codes(w, SEED_WORDS) for w in words]
    item = np.repeat(np.arange(len(rows)), [len(g) for g in grams])
    place = np.concatenate([np.arange(len(g)) for g in grams] or [np.zeros(0, int)])
    seeds = np.concatenate(grams or [np.zeros(0, np.uint64)])
    sizes = np.array([len(w) for w in words], np.int64)
    shared = least_seeds(sizes, similarity)
    rare = np.minimum(shared, RARE_SEEDS)
    _, which, holders = np.unique(seeds, return_inverse=True, return_counts=True)
    order = np.lexsort((place, -holders[which], item))
    rank = np.arange(len(order)) - np.searchsorted(item, item[order])
    order = order[rank >= (shared - rare)[item[order]]]
    order = order[np.argsort(seeds[order], kind="stable")]
    return Items([i for i, _ in rows], words, sizes, seeds[order], item[order], place[order], shared, rare)


def _found(grams: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Positions of ``grams`` that are in the sorted array ``known``."""
    at = np.searchsorted(known, grams)
    return np.flatnonzero(known[np.minimum(at, len(known) - 1)] == grams) if len(known) else at[:0]


def least_seeds(size: np.ndarray, similarity: float) -> np.ndarray:
    """Number of seeds that every copy of at least ``similarity`` shares with an item of ``size`` words.

    k equal words in r runs hold k - r word pairs and score at most
    MATCH * k - (r - 1), as at least one edit parts two runs; k is at most
    ``size``. One seed is always asked for, so an item of up to five words is
    missed where no two of its words are left side by side.
    """
    return np.maximum(np.ceil((MATCH * similarity - 1) * size - 1 - 1e-9), 1).astype(np.int64)


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int, int]:
    """Smith-Waterman over words: score as a share of a full match, first word and end of the best local match."""
    n = len(passage)
    score, start = np.zeros(n + 1, np.int64), np.arange(n + 1)
    slope = -GAP * np.arange(n + 1)
    best = (0, 0, 0)
    for word in item:
        step = score[:-1] + np.where(passage == word, MATCH, MISMATCH)
        above = score[1:] + GAP
        here, origin = np.zeros(n + 1, np.int64), np.arange(n + 1)
        here[1:] = np.maximum(np.maximum(step, above), 0)
        origin[1:] = np.where(here[1:] == 0, origin[1:], np.where(step >= above, start[:-1], start[1:]))
        lifted = here + slope
        peak = np.maximum.accumulate(lifted)
        source = np.maximum.accumulate(np.where(lifted == peak, np.arange(n + 1), 0))
        score, start = peak - slope, origin[source]
        end = int(score.argmax())
        if score[end] > best[0]:
            best = (int(score[end]), int(start[end]), end)
    return best[0] / (MATCH * len(item)), best[1], best[2]


def _leaks(words: np.ndarray, items: Items, similarity: float) -> list[tuple[int | None, float, int, int]]:
    """The best match of every item that has enough seeds close together in the text, if it is similar enough.

    A similar copy has at most ``spare`` words added or left out, which bounds
    how far its seeds can shift against each other, and the passage to align.
    """
    grams = ngram_codes(words, SEED_WORDS)
    hits = _found(grams, items.seeds)
    if not len(hits):
        return []
    low, high = np.searchsorted(items.seeds, grams[hits]), np.searchsorted(items.seeds, grams[hits], side="right")
    seed = np.concatenate([np.arange(a, b) for a, b in zip(low, high, strict=True)])
    item, begins = items.item[seed], np.repeat(hits, high - low) - items.place[seed]
    order = np.lexsort((begins, item))
    item, begins = item[order], begins[order]
    spare = (MATCH * (1 - similarity) * items.sizes).astype(np.int64) + 1
    last = np.arange(len(item)) + items.rare[item] - 1
    near = last < len(item)
    near[near] = (item[last[near]] == item[near]) & (begins[last[near]] - begins[near] <= spare[item[near]])
    if not near.any():
        return []
    # Passages whose seeds lie close enough, joined where they overlap.
    first, last = np.flatnonzero(near), last[near]
    new = np.r_[True, (item[first[1:]] != item[first[:-1]]) | (begins[first[1:]] - begins[last[:-1]] > spare[item[first[1:]]])]
    out, found = [], {}
    for a, b in zip(first[new].tolist(), last[np.r_[new[1:], True]].tolist(), strict=True):
        i = int(item[a])
        at = max(0, int(begins[a]) - int(spare[i]))
        passage = slice(at, int(begins[b]) + int(items.sizes[i] + spare[i]))
        if np.isin(ngram_codes(items.words[i], SEED_WORDS), grams[passage]).sum() < items.shared[i]:
            continue
        share, start, end = align(items.words[i], words[passage])
        if share >= similarity and share > found.get(i, (0,))[0]:
            found[i] = (share, at + start, at + end)
    for i, (share, start, end) in found.items():
        out.append((items.ids[i], share, start, end - start))
    return out


LEAKS = T.ArrayType(
    T.StructType([T.StructField("item_id", T.LongType()), T.StructField("similarity", T.DoubleType()), T.StructField("first_word", T.IntegerType()), T.StructField("n_words", T.IntegerType())])
)


def leaks(text: Column, items: Items, spark, similarity: float = SIMILARITY) -> Column:
    """Column with the items found in each text: item_id, similarity, first_word and n_words."""
    shared = spark.sparkContext.broadcast(items)

    @F.pandas_udf(LEAKS)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codes = WordCodes()
        for texts in batches:
            yield pd.Series([_leaks(codes.of(t), shared.value, similarity) for t in texts], dtype=object)

    return find(text)


def _passes(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> Iterator[Items]:
    """The distinct test items with their seeds, at most ITEMS_PER_PASS at a time.

    The items are sent to the tasks, so their number is bounded; a larger
    benchmark takes several passes over the documents.
    """
    limit_batches(docs.sparkSession)
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    blocks = max(1, -(-items.count() // ITEMS_PER_PASS))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        yield read_items([(r["item_id"], r["text"]) for r in rows], similarity)


def leaked_items(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document and test item that it holds: doc_id, item_id, similarity, first_word, n_words.

    ``similarity`` is the alignment score as a share of the score of an exact
    copy. Null and empty texts hold no items, null and empty items are not
    looked for; repeated documents give repeated rows. Other columns are ignored.
    """
    found = None
    for items in _passes(docs, benchmark, similarity):
        rows = docs.select("doc_id", F.explode(leaks(F.col("text"), items, docs.sparkSession, similarity)).alias("leak")).select("doc_id", "leak.*")
        found = rows if found is None else found.union(rows)
    return found


def leaked_items_report(spark, tables_dir: str) -> DataFrame:
    """Test items of the benchmark that documents of the corpus hold, exactly or edited."""
    return leaked_items(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no test item, with all columns as they are."""
    kept = docs
    for items in _passes(docs, benchmark):
        kept = kept.where(F.size(leaks(F.col("text"), items, docs.sparkSession)) == 0)
    return kept
