"""Near-duplicate documents by weighted MinHash over TF-IDF word shingles.

Every text becomes a bag of hashed five-word shingles with TF-IDF weights.
Improved consistent weighted sampling draws a fixed number of samples per
text; the chance that two texts draw the same sample is their weighted
Jaccard similarity. Samples are banded, and all texts that share a band are
compared with each other on their whole bags. Links are joined to classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.llm.batches import limit_batches
from spendcast.llm.components import connected_components
from spendcast.llm.sums import partition_sum
from spendcast.llm.words import MULTIPLIER, WordCodes, ngram_codes
from spendcast.session import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 12, 3
FREQUENCY_BUCKETS = 1 << 20
VARIATES = 1 << 14
IDF_SPAN = 0.1
BLOCK_TEXTS, BLOCK_SHINGLES = 1 << 9, 1 << 18
FEATURES = 1 << 12


def document_frequencies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Number of documents per hashed shingle bucket, over all documents."""
    codes = WordCodes()

    def add(total: np.ndarray, pdf: pd.DataFrame) -> None:
        each = [np.unique(ngram_codes(codes.of(t), shingle_words) & np.uint64(FREQUENCY_BUCKETS - 1)) for t in pdf["text"]]
        total += np.bincount(np.concatenate(each).astype(np.int64), minlength=FREQUENCY_BUCKETS)

    return partition_sum(docs.select("text"), add, FREQUENCY_BUCKETS, slices=16)


def inverse_frequencies(frequencies: np.ndarray, documents: int) -> np.ndarray:
    """Smoothed idf per bucket: 1 for a shingle of every document, up to 1 + ``IDF_SPAN`` for the rarest.

    The span is narrow on purpose. The shingles that a large group of near
    copies shares are frequent because of the copies themselves; with a wide
    span the few edited words would outweigh the shared text, and large groups
    would fall apart.
    """
    share = np.maximum(frequencies, 1) / max(documents, 1)
    return (1 - IDF_SPAN * np.log(np.minimum(share, 1)) / np.log(max(documents, 2))).astype(np.float32)


def _bag(shingles: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles and their weights: (1 + ln count) x idf."""
    distinct, counts = np.unique(shingles, return_counts=True)
    return distinct, (1 + np.log(counts)).astype(np.float32) * idf[distinct & distinct.dtype.type(FREQUENCY_BUCKETS - 1)]


def _variates(samples: int) -> np.ndarray:
    """Random numbers r, ln c and beta of the sampling scheme and 1/r, for each of VARIATES shingle classes."""
    rng = np.random.default_rng(20240229)
    r, c = rng.gamma(2.0, 1.0, (2, VARIATES, samples))
    return np.stack([1 / r, rng.random((VARIATES, samples)), r, np.log(c)], axis=1).astype(np.float32)


def weighted_samples(distinct: np.ndarray, weights: np.ndarray, variates: np.ndarray, block: int = 20_000) -> np.ndarray:
    """One 64-bit sample per column of ``variates``: the winning shingle and its quantised weight."""
    k = variates.shape[2]
    best, sample = np.full(k, np.inf, np.float32), np.zeros(k, np.uint64)
    for at in range(0, len(distinct), block):
        codes = distinct[at : at + block]
        inverse, beta, r, ln_c = np.moveaxis(variates[(codes >> np.uint64(50)).astype(np.int64)], 1, 0)
        t = np.floor(np.log(weights[at : at + block])[:, None] * inverse + beta)
        score = ln_c - r * (t - beta + 1)
        row, column = score.argmin(axis=0), np.arange(k)
        better = score[row, column] < best
        found = codes[row] * MULTIPLIER + t[row, column].astype(np.int64).astype(np.uint64)
        best, sample = np.where(better, score[row, column], best), np.where(better, found, sample)
    return sample


def _signatures(docs: DataFrame, idf: np.ndarray, shingle_words: int) -> DataFrame:
    """(doc_id, node, buckets, size): the content key, one bucket per band and the number of shingles of each document."""
    shared = docs.sparkSession.sparkContext.broadcast(idf)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes, variates, idf = WordCodes(), _variates(BANDS * ROWS), shared.value
        for pdf in batches:
            samples, sizes = np.zeros((len(pdf), BANDS * ROWS), np.uint64), np.zeros(len(pdf), np.int64)
            for i, text in enumerate(pdf["text"]):
                shingles = ngram_codes(codes.of(text), shingle_words)
                samples[i], sizes[i] = weighted_samples(*_bag(shingles, idf), variates), len(shingles)
            bands = samples.reshape(len(pdf), BANDS, ROWS)
            buckets = np.arange(BANDS, dtype=np.uint64) + np.uint64(1)
            for i in range(ROWS):
                buckets = (buckets ^ bands[:, :, i]) * MULTIPLIER
                buckets = buckets ^ (buckets >> np.uint64(31))
            yield pd.DataFrame({"doc_id": pdf["doc_id"], "node": pdf["node"], "buckets": list(buckets.view(np.int64)), "size": sizes})

    # Ids travel as text: pandas would turn whole numbers beside a null into rounded ones.
    signed = docs.withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(sign, "doc_id string, node binary, buckets array<long>, size long")
    return signed.withColumn("doc_id", F.col("doc_id").cast("long"))


def shared_buckets(texts: DataFrame, block_texts: int = BLOCK_TEXTS) -> DataFrame:
    """Which texts to compare: (node, band, bucket, low, high, part), a group per (bucket, low, high).

    A bucket of many or long texts is cut into parts, with a group for every
    two of them, so that it is spread over tasks. Of buckets with the same
    texts only the one of the first band stays.
    """
    rows = texts.select("node", "size", F.posexplode("buckets").alias("band", "bucket"))
    held = rows.groupBy("bucket", "band").agg(F.count("*").alias("n"), F.sum("size").alias("shingles"), F.bit_xor(F.xxhash64("node")).alias("members")).where("n > 1")
    parts = F.ceil(F.greatest(F.col("n") / block_texts, F.col("shingles") / BLOCK_SHINGLES))
    once = held.groupBy("n", "shingles", "members").agg(F.min(F.struct("band", "bucket")).alias("first")).select("first.bucket", parts.alias("parts"))
    placed = rows.join(once, "bucket").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
    paired = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return paired.select("node", "band", "bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part")


def similarities(bags: list[np.ndarray], idf: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of every two sorted bags: the smaller weights over the larger ones, 1 for two empty bags.

    The n-th occurrence of a shingle is a feature of its own and weighs what it
    adds to the shingle's weight, so the features two bags share add up to the
    smaller weights, and matrix products give them for all pairs.
    """
    n, row, shingles = len(bags), np.repeat(np.arange(len(bags)), [len(b) for b in bags]), np.concatenate(bags)
    index = np.arange(len(shingles))
    new = np.r_[True, (shingles[1:] != shingles[:-1]) | (row[1:] != row[:-1])][: len(shingles)]
    earlier = index - np.maximum.accumulate(np.where(new, index, 0))
    weight = np.where(new, 1, np.log1p(1 / np.maximum(earlier, 1))) * idf[shingles & np.uint32(FREQUENCY_BUCKETS - 1)]
    total = np.bincount(row, weight, n)
    feature = (shingles.astype(np.uint64) << np.uint64(32)) | earlier.astype(np.uint64)
    order = np.argsort(feature, kind="stable")
    _, place, holders = np.unique(feature[order], return_inverse=True, return_counts=True)
    shared = holders > 1
    column, keep = (np.cumsum(shared) - 1)[place], shared[place]
    column, row, weight = column[keep], row[order][keep], weight[order][keep]
    common = np.zeros((n, n))
    for at in range(0, int(shared.sum()), FEATURES):
        a, b = np.searchsorted(column, [at, at + FEATURES])
        held = np.zeros((n, column[b - 1] - at + 1), np.float32)
        held[row[a:b], column[a:b] - at] = np.sqrt(weight[a:b])
        common += held @ held.T
    whole = total[:, None] + total - common
    likeness = np.divide(common, whole, out=np.ones((n, n)), where=whole > 0)
    np.fill_diagonal(likeness, 1)
    return likeness


def _tree(linked: np.ndarray) -> tuple[list[int], list[int]]:
    """As few of the links as join the same rows."""
    left, right, new = [], [], np.ones(len(linked), bool)
    for start in range(len(linked)):
        reached = [start] if new[start] else []
        new[start] = False
        for i in reached:
            found = np.flatnonzero(linked[i] & new).tolist()
            new[found] = False
            reached += found
            left += [i] * len(found)
            right += found
    return left, right


def _group_links(pdf: pd.DataFrame, idf: np.ndarray, similarity: float) -> pd.DataFrame:
    """Links of one group: rows (a, b) that join its classes, and rows (a, links) that count the links of each text.

    Pairs that share an earlier band, or lie in one part of two, belong to another group.
    """
    band, buckets, part = int(pdf["band"].iloc[0]), np.stack(pdf["buckets"].to_list()), pdf["part"].to_numpy()
    own = (part[:, None] != part) | (pdf["low"].iloc[0] == pdf["high"].iloc[0])
    np.fill_diagonal(own, False)
    for earlier in buckets[:, :band].T:
        own &= earlier[:, None] != earlier
    node = pdf["node"].to_numpy()
    linked = own & (similarities([np.frombuffer(b, np.uint32) for b in pdf["bag"]], idf) >= similarity) if own.any() else own
    left, right = _tree(linked)
    count = linked.sum(axis=1)
    edges = pd.DataFrame({"a": node[left], "b": node[right], "links": 0})
    return pd.concat([edges, pd.DataFrame({"a": node[count > 0], "b": None, "links": count[count > 0]})])


def _links(batches: Iterator[pd.DataFrame], idf: np.ndarray, similarity: float) -> Iterator[pd.DataFrame]:
    """Links of all groups of a partition sorted by group; only an unfinished group is carried from batch to batch."""
    key, carried = ["bucket", "low", "high"], []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch[key].to_numpy()
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(batch)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if carried and (carried[0][key].iloc[0].to_numpy() != keys[a]).any():
                yield _group_links(pd.concat(carried), idf, similarity)
                carried = []
            carried.append(batch.iloc[a:b])
    if carried:
        yield _group_links(pd.concat(carried), idf, similarity)


def verified_links(docs: DataFrame, texts: DataFrame, idf: np.ndarray, shingle_words: int, similarity: float, block_texts: int = BLOCK_TEXTS) -> DataFrame:
    """Links (a, b, links) among all texts that share a bucket and whose weighted Jaccard similarity reaches ``similarity``.

    Rows with ``b`` join the texts of a class, the others count links of ``a``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(idf)

    def bags(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = WordCodes()
        for pdf in batches:
            each = [np.sort(ngram_codes(codes.of(t), shingle_words).astype(np.uint32)).tobytes() for t in pdf["text"]]
            yield pd.DataFrame({"node": pdf["node"], "buckets": pdf["buckets"], "bag": each})

    groups = materialize(shared_buckets(texts, block_texts))
    needed = texts.join(groups.select("node").distinct(), "node").select("node", F.col("doc_id").alias("of"), "buckets")
    whole = docs.join(needed, (docs["node"] == needed["node"]) & docs["doc_id"].eqNullSafe(needed["of"])).select(docs["node"], "buckets", "text")
    sets = materialize(whole.mapInPandas(bags, "node binary, buckets array<long>, bag binary").dropDuplicates(["node"]))
    key = ("bucket", "low", "high")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = groups.join(sets, "node").repartition(parts, *key).sortWithinPartitions(*key)
    return dealt.mapInPandas(lambda batches: _links(batches, shared.value, similarity), "a binary, b binary, links long")


def near_duplicate_classes(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: doc_id, node (key of its text), class_id and links.

    ``class_id`` is the smallest doc_id among documents joined by links of at
    least ``similarity``; ``links`` counts the verified links of the document's
    text to other texts, so 0 means that only equal texts, if any, share its
    class. Equal texts are one class; a null text counts as empty, and texts
    below ``shingle_words`` words are one shingle. Repeated rows stay repeated.
    Other columns of ``docs`` are ignored; an empty table gives no rows.
    """
    limit_batches(docs.sparkSession)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("node", F.unhex(F.md5("text")))
    idf = inverse_frequencies(document_frequencies(docs, shingle_words), docs.count())
    signed = materialize(_signatures(docs, idf, shingle_words))
    texts = materialize(signed.groupBy("node").agg(F.min(F.struct("doc_id", "buckets", "size")).alias("first")).select("node", "first.*"))
    links = materialize(verified_links(docs, texts, idf, shingle_words, similarity))
    labels = connected_components(links)
    degree = links.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    named = materialize(texts.select("node", "doc_id").join(labels, "node", "left").join(degree, "node", "left").select("node", "doc_id", F.coalesce("label", "node").alias("label"), F.coalesce("links", F.lit(0)).alias("links")))
    smallest = materialize(named.groupBy("label").agg(F.min("doc_id").alias("class_id")))
    classes = materialize(named.join(smallest, "label").select("node", "class_id", "links"))
    return signed.select("doc_id", "node").join(classes, "node").select("doc_id", "node", "class_id", "links")


def near_duplicates_report(spark, tables_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document of the corpus."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return near_duplicate_classes(docs).select("doc_id", "class_id", "links")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of each near-duplicate class: the one with the smallest doc_id.

    Of rows that repeat doc_id and text one stays. Columns stay as they are.
    """
    classes = near_duplicate_classes(docs)
    kept = classes.where(F.col("doc_id").eqNullSafe(F.col("class_id"))).groupBy("class_id").agg(F.min("node").alias("kept_node"))
    keyed = docs.select("doc_id", F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("node"), F.struct("*").alias("row"))
    match = keyed["doc_id"].eqNullSafe(kept["class_id"]) & (keyed["node"] == kept["kept_node"])
    return keyed.join(kept, match, "left_semi").dropDuplicates(["doc_id", "node"]).select("row.*")
