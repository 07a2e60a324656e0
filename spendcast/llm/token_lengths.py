"""Exact histogram of document lengths in tokens, and what it says for every context limit."""

from __future__ import annotations

import base64
from functools import cache

import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window as W

from spendcast.llm.encoding import tokenizer_file
from spendcast.session import materialize

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
#: Split pattern that belongs to the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK = 1024
#: White space that the library's pattern matching has no room for.
LONG_SPACE = regex.compile(r"\p{White_Space}{100000,}")


@cache
def byte_encoding(path: str) -> tiktoken.Encoding:
    """The byte-pair encoding of a rank file, read once per Python worker."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_count(encoding: tiktoken.Encoding, text: str | None) -> int:
    """Number of tokens of a whole text; null and empty texts have none.

    Very long white space is encoded apart, as the one piece that the pattern
    makes of it: all of it, but for the last character where a word follows.
    """
    count, at = 0, 0
    for space in LONG_SPACE.finditer(text or ""):
        end = space.end() - (space.end() < len(text))
        count += len(encoding.encode_ordinary(text[at : space.start()]))
        count += len(encoding._encode_single_piece(text[space.start() : end]))
        at = end
    return count + len(encoding.encode_ordinary(text[at:])) if text else 0


def length_histogram(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(tokens, documents): how many documents have each encoded length; a null text has length 0."""
    path = vocabulary or tokenizer_file(BYTE_VOCABULARY)

    @F.pandas_udf(T.LongType())
    def length(texts: pd.Series) -> pd.Series:
        encoding = byte_encoding(path)
        return pd.Series([token_count(encoding, t) for t in texts], dtype="int64")

    return docs.select(length("text").alias("tokens")).groupBy("tokens").agg(F.count("*").alias("documents"))


def length_curve(histogram: DataFrame) -> DataFrame:
    """Running sums of a length histogram, one row per length that occurs.

    Taken as a context limit, each length has: documents_over (longer
    documents), tokens_within (tokens of the documents that fit),
    truncated_tokens (tokens left if longer documents are cut at the limit)
    and share_within (share of documents that fit, so the smallest length
    with a share of at least q is the q-quantile). Sums run first inside
    blocks of lengths and then over the blocks.
    """
    rows = histogram.withColumn("block", F.floor(F.col("tokens") / BLOCK)).withColumn("total", F.col("tokens") * F.col("documents"))
    later = W.orderBy(F.desc("block")).rowsBetween(W.unboundedPreceding, -1)
    blocks = rows.groupBy("block").agg(F.sum("documents").alias("block_documents"), F.sum("total").alias("block_total"))
    zero = F.lit(0)
    blocks = blocks.select("block", F.coalesce(F.sum("block_documents").over(later), zero).alias("over_block"), F.coalesce(F.sum("block_total").over(later), zero).alias("total_over_block"))
    whole = histogram.agg(F.sum("documents").alias("all_documents"), F.sum(F.col("tokens") * F.col("documents")).alias("all_tokens"))
    longer = W.partitionBy("block").orderBy(F.desc("tokens")).rowsBetween(W.unboundedPreceding, -1)
    over = F.coalesce(F.sum("documents").over(longer), zero) + F.col("over_block")
    tokens_over = F.coalesce(F.sum("total").over(longer), zero) + F.col("total_over_block")
    curve = rows.join(blocks, "block").select("tokens", "documents", over.alias("documents_over"), tokens_over.alias("tokens_over"))
    within = F.col("all_tokens") - F.col("tokens_over")
    return curve.join(F.broadcast(whole), F.lit(True)).select(
        "tokens",
        "documents",
        "documents_over",
        within.alias("tokens_within"),
        (within + F.col("documents_over") * F.col("tokens")).alias("truncated_tokens"),
        ((F.col("all_documents") - F.col("documents_over")) / F.col("all_documents")).alias("share_within"),
    )


def truncated_totals(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """For any context limits: (context_limit, documents_cut, truncated_tokens), exact from the histogram."""
    each = histogram.withColumn("context_limit", F.explode(F.array(*[F.lit(int(x)).cast("long") for x in limits])))
    cut = F.when(F.col("tokens") > F.col("context_limit"), F.col("documents")).otherwise(0)
    return each.groupBy("context_limit").agg(F.sum(cut).alias("documents_cut"), F.sum(F.least("tokens", "context_limit") * F.col("documents")).alias("truncated_tokens"))


def length_quantiles(curve: DataFrame, shares: list[float]) -> DataFrame:
    """(share, tokens): the smallest length within which at least that share of the documents lies."""
    each = curve.withColumn("share", F.explode(F.array(*[F.lit(float(x)) for x in shares])))
    return each.where(F.col("share_within") >= F.col("share")).groupBy("share").agg(F.min("tokens").alias("tokens"))


def token_lengths_report(spark, tables_dir: str) -> DataFrame:
    """Token totals of the corpus at every document length taken as context limit."""
    return length_curve(materialize(length_histogram(spark.read.parquet(f"{tables_dir}/documents.parquet"))))
