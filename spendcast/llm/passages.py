"""Passages that repeat across documents, found with a sparse suffix array.

Only the suffixes that start at content-selected positions are kept: those
whose hash of ``ANCHOR_WORDS`` words is the smallest of a window. Two
documents that share ``MIN_WORDS`` words in a row select the same position
inside them. The suffixes are sorted over the cluster, neighbours in the order
are compared, and each match is extended word by word to both sides.

A passage may end in a notice that many other documents hold too. Its suffixes
then lie apart among all holders of the notice, so suffixes of frequent anchors
that match nothing are sorted once more, by the words before the anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window as W

from spendcast.llm.batches import limit_batches
from spendcast.llm.words import WordCodes, ngram_codes
from spendcast.session import materialize

MIN_WORDS = 50
ANCHOR_WORDS = 16
SIDE = MIN_WORDS - ANCHOR_WORDS
SUFFIXES = "anchor long, context binary, doc_id long, text_key long, at int"
NO_ID = -(2**63)  # stands for a null doc_id inside tasks, where pandas would make all ids inexact
OUTER, AGAIN = -1, -2  # in place of a match's first word: compare with other partitions; compare in the other order
MATCHES = "doc_id long, text_key long, first int, until int, source_doc_id long, source_key long, anchor long, context binary, at int"


def selected_positions(hashes: np.ndarray, window: int = SIDE + 1) -> np.ndarray:
    """Positions whose hash is the smallest of at least one window of neighbouring positions.

    Depends on the content inside the window alone, so equal passages give equal positions.
    """
    if len(hashes) <= window:
        return np.flatnonzero(hashes == hashes.min()) if len(hashes) else np.zeros(0, np.int64)
    low, high, span = hashes, None, 1
    while span < window:
        step = min(span, window - span)
        low = np.minimum(low[:-step], low[step:])
        span += step
    edge = np.zeros(window - 1, hashes.dtype)
    high, span = np.concatenate([edge, low, edge]), 1
    while span < window:
        step = min(span, window - span)
        high = np.maximum(high[:-step], high[step:])
        span += step
    return np.flatnonzero(high == hashes)


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per selected suffix: anchor hash, the SIDE words after and before it as 16-bit codes, and its place."""
    codes = WordCodes()
    around = np.r_[np.arange(SIDE) + ANCHOR_WORDS, -1 - np.arange(SIDE)] + SIDE
    for batch in batches:
        doc_id, text_key, texts = batch.columns
        anchors, contexts, places, counts = [], [], [], np.zeros(len(batch), np.int64)
        for i, text in enumerate(texts):
            words = codes.of(text.as_py())
            if len(words) < MIN_WORDS:
                continue
            hashes = ngram_codes(words, ANCHOR_WORDS)
            at = selected_positions(hashes)
            edge = np.zeros(SIDE, np.uint16)
            near = np.concatenate([edge, (words >> np.uint64(48)).astype(np.uint16) | np.uint16(1), edge])
            anchors.append(hashes[at].view(np.int64))
            contexts.append(near[at[:, None] + around])
            places.append(at.astype(np.int32))
            counts[i] = len(at)
        if not anchors:
            continue
        row, context = np.repeat(np.arange(len(batch)), counts), np.concatenate(contexts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(anchors)), _binary(context), doc_id.take(pa.array(row)), text_key.take(pa.array(row)), pa.array(np.concatenate(places))],
            names=["anchor", "context", "doc_id", "text_key", "at"],
        )


def _binary(rows: np.ndarray) -> pa.Array:
    """Arrow binary column with the bytes of each row of a contiguous matrix."""
    width = rows.shape[1] * rows.itemsize
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(width)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def _equal_run(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of equal leading words in each pair of rows; the padding beyond a text's ends (0) never counts."""
    differs = (a != b) | (a == 0)
    return np.where(differs.any(axis=1), differs.argmax(axis=1), a.shape[1])


def _compare(batches: Iterator[pd.DataFrame], backwards: bool = False) -> Iterator[pd.DataFrame]:
    """Matches among the suffixes of one partition in sorted order, and the rows to be compared once more.

    Each suffix is compared with the nearest suffix of another document on
    both sides and with the first document of its run, where a run is a series
    of neighbours that match. The partner with the smallest doc_id counts.
    Rows with a context are the outer ones of the partition and, unless
    ``backwards`` says that the words before the anchor come first in the
    order, those of anchors in three or more documents that match nothing.
    """
    if not (parts := [x for x in batches if len(x)]):
        return
    pdf = pd.concat(parts, ignore_index=True)
    n, anchor = len(pdf), pdf["anchor"].to_numpy()
    doc = pdf["doc_id"].to_numpy(np.int64)
    key = pdf["text_key"].to_numpy()
    context = np.frombuffer(b"".join(pdf["context"]), np.uint16).reshape(n, 2, SIDE)[:, :: -1 if backwards else 1]
    index = np.arange(n)

    def match(i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words equal after and before the anchors of rows i and j, and whether they make a repeated passage."""
        after, before = np.zeros(len(i), np.int64), np.zeros(len(i), np.int64)
        same = (anchor[i] == anchor[j]) & ((doc[i] != doc[j]) | (key[i] != key[j]))
        x, y = i[same], j[same]
        after[same] = _equal_run(context[x, 0], context[y, 0])
        before[same] = _equal_run(context[x, 1], context[y, 1])
        return after, before, same & (after + before + ANCHOR_WORDS >= MIN_WORDS)

    new_doc = np.r_[True, (doc[1:] != doc[:-1]) | (key[1:] != key[:-1]) | (anchor[1:] != anchor[:-1])]
    group = np.cumsum(new_doc) - 1
    starts = np.flatnonzero(new_doc)
    ends = np.r_[starts[1:], n] - 1
    previous, following = np.maximum(starts[group] - 1, 0), np.minimum(ends[group] + 1, n - 1)
    linked = match(index, previous)[2]
    run = np.cumsum(new_doc & ~linked) - 1
    order = np.lexsort((key, doc, run))
    keeper = order[np.r_[True, run[order][1:] != run[order][:-1]]]
    best_doc, first, until = doc.copy(), np.full(n, -1), np.full(n, -1)
    best_key, at = key.copy(), pdf["at"].to_numpy()
    for other in (keeper[run], previous, following):
        after, before, found = match(index, other)
        smaller = (doc[other] < best_doc) | ((doc[other] == best_doc) & (key[other] < best_key))
        take = found & ((first < 0) | smaller)
        first, until = np.where(take, at - before, first), np.where(take, at + ANCHOR_WORDS + after, until)
        best_doc, best_key = np.where(take & smaller, doc[other], best_doc), np.where(take & smaller, key[other], best_key)
    hit = first >= 0
    found = pdf.loc[hit, ["doc_id", "text_key"]].assign(first=first[hit], until=until[hit], source_doc_id=pd.Series(best_doc[hit], dtype="Int64").to_numpy(), source_key=best_key[hit], anchor=0, context=None, at=0)
    yield found
    columns = [f.split()[0] for f in MATCHES.split(", ")]
    outer = pdf.iloc[np.unique([0, keeper[run[0]], keeper[run[-1]], n - 1])]
    yield outer.assign(first=OUTER, until=OUTER, source_doc_id=None, source_key=None)[columns]
    if not backwards:
        of = np.cumsum(np.r_[True, anchor[1:] != anchor[:-1]]) - 1
        documents = np.bincount(of[starts])
        documents[[0, -1]] = 3  # may go on in the next partition
        again = pdf[~hit & (documents[of] > 2)]
        yield again.assign(first=AGAIN, until=AGAIN, source_doc_id=None, source_key=None)[columns]


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of at least MIN_WORDS words that occur in several documents.

    Returns one row per document and passage: doc_id, text_key (hash of its
    text), first_word, n_words, and source_doc_id, the smallest doc_id found
    that holds the same words. Where that is the document itself, it is the
    one that keeps the passage. Words are runs without white space, compared
    in lower case. Null and short texts have no passages; rows that repeat
    both doc_id and text count as one document; a null doc_id sorts first.
    """
    limit_batches(docs.sparkSession)
    rows = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.xxhash64("text").alias("text_key"), "text").where("text is not null")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ("anchor", "context", "doc_id", "text_key", "at")

    def compared(suffixes: DataFrame, backwards: bool) -> tuple[DataFrame, DataFrame]:
        """Matches of neighbours, within and across partitions, and all that was found within."""
        compare = partial(_compare, backwards=backwards)
        found = materialize(suffixes.repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInPandas(compare, MATCHES))
        outer = found.where(F.col("first") == OUTER).select(*order).distinct()
        across = outer.coalesce(1).sortWithinPartitions(*order).mapInPandas(compare, MATCHES)
        return found.union(across).where("first >= 0"), found

    matches, found = compared(rows.mapInArrow(_suffixes, SUFFIXES), backwards=False)
    half = 2 * SIDE
    turned = F.concat(F.substring("context", half + 1, half), F.substring("context", 1, half))
    again = found.where(F.col("first") == AGAIN).select(*order).withColumn("context", turned)
    return _merged(matches.union(compared(again, backwards=True)[0]))


def _merged(matches: DataFrame) -> DataFrame:
    """Join overlapping matches of a document that agree on whether the document keeps the words."""
    doc_id, source = (F.nullif(F.col(c), F.lit(NO_ID)).alias("doc_id") for c in ("doc_id", "source_doc_id"))
    kept = (F.col("doc_id") == F.col("source_doc_id")) & (F.col("text_key") == F.col("source_key"))
    spans = matches.select(doc_id, "text_key", "first", "until", source.alias("source_doc_id"), kept.alias("kept")).distinct()
    document = ("doc_id", "text_key", "kept")
    before = W.partitionBy(*document).orderBy("first", "until")
    reach = F.max("until").over(before.rowsBetween(W.unboundedPreceding, -1))
    marked = spans.withColumn("starts", F.when(F.col("first") <= reach, 0).otherwise(1))
    numbered = marked.withColumn("passage", F.sum("starts").over(before.rowsBetween(W.unboundedPreceding, 0)))
    joined = numbered.groupBy(*document, "passage").agg(F.min("first").alias("first_word"), (F.max("until") - F.min("first")).alias("n_words"), F.min("source_doc_id").alias("source_doc_id"))
    return joined.select("doc_id", "text_key", "first_word", "n_words", "source_doc_id", "kept")


def repeated_passages_report(spark, tables_dir: str) -> DataFrame:
    """Every passage of 50 or more words that documents of the corpus share."""
    return repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("text_key")


def cut_words(text: str, firsts: list[int], counts: list[int]) -> str:
    """The text without the given runs of words; white space before a kept word stays as it was."""
    drop = {i for first, n in zip(firsts, counts, strict=True) for i in range(first, first + n)}
    out, at = [], 0
    for i, word in enumerate(text.split()):
        start = text.index(word, at)
        if i not in drop:
            out.append(text[at : start + len(word)])
        at = start + len(word)
    return "".join(out).strip()


@F.pandas_udf(T.StringType())
def _cut(texts: pd.Series, firsts: pd.Series, counts: pd.Series) -> pd.Series:
    return pd.Series([t if f is None else cut_words(t, f, c) for t, f, c in zip(texts, firsts, counts, strict=True)], dtype=object)


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Cut every repeated passage from all documents but the one that keeps it.

    A document of which nothing is left goes; ``n_chars``, where there is such
    a column, is counted anew for texts that were cut. Everything else stays.
    """
    spans = repeated_passages(docs).where("not kept").groupBy("doc_id", "text_key").agg(F.collect_list("first_word").alias("firsts"), F.collect_list("n_words").alias("counts"))
    spans = materialize(spans).select(F.col("doc_id").alias("cut_id"), F.col("text_key").alias("cut_key"), "firsts", "counts")
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.struct("*").alias("row"))
    # Hashing the small side spares Spark from sorting whole texts, and only texts to be cut go to Python.
    joined = keyed.join(spans.hint("shuffle_hash"), keyed["doc_id"].eqNullSafe(spans["cut_id"]) & (keyed["text_key"] == spans["cut_key"]), "left")
    is_cut = F.col("firsts").isNotNull()
    text = F.col("row.text")
    cut = joined.withColumn("text", F.when(is_cut, _cut(F.when(is_cut, text), "firsts", "counts")).otherwise(text)).where(~is_cut | (F.length("text") > 0))
    new = {"text": F.col("text"), "n_chars": F.when(is_cut, F.length("text").cast("long"))}
    return cut.select(*[F.coalesce(new[c], F.col(f"row.`{c}`")).alias(c) if c in new else F.col(f"row.`{c}`") for c in docs.columns])
