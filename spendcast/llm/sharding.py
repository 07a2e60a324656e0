"""Deal documents out to shards of nearly equal size without splitting equal texts.

Karmarkar-Karp differencing: the two partial partitions with the largest
spread are combined again and again, the largest part of one with the smallest
of the other. It runs in blocks side by side; the partitions of the blocks are
then combined in the same way, level by level, until one is left.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from spendcast.session import materialize

SHARDS = 24
BLOCK_ITEMS = 20_000
OVERHEAD_BYTES = 8
SLOT_ROWS = 20_000


def difference(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Combine partial partitions (a row of part sizes each) into one.

    Returns, for each row, the final part of each of its parts, and the sizes
    of the final parts, largest first.
    """
    n, k = parts.shape
    order = np.argsort(-parts, axis=1, kind="stable")
    sizes = list(np.take_along_axis(parts, order, axis=1))
    heap = [(int(s[-1] - s[0]), i) for i, s in enumerate(sizes)]
    heapq.heapify(heap)
    merged: list[tuple[int, int, np.ndarray]] = []
    while len(heap) > 1:
        _, a = heapq.heappop(heap)
        _, b = heapq.heappop(heap)
        both = sizes[a] + sizes[b][::-1]
        turn = np.argsort(-both, kind="stable")
        both = both[turn]
        place = np.empty(k, np.int64)
        place[turn] = np.arange(k)
        merged.append((a, b, place))
        heapq.heappush(heap, (int(both[-1] - both[0]), len(sizes)))
        sizes.append(both)
    final: list[np.ndarray | None] = [None] * len(sizes)
    final[-1] = np.arange(k)
    for i in range(len(merged) - 1, -1, -1):
        a, b, place = merged[i]
        at = final[n + i][place]
        final[a], final[b], final[n + i] = at, at[::-1], None if i < len(merged) - 1 else final[n + i]
    out = np.empty((n, k), np.int64)
    np.put_along_axis(out, order, np.stack(final[:n]), axis=1)
    return out, sizes[-1]


def balanced_parts(items: DataFrame, shards: int, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """(item, shard) for a table of distinct (item long, size long), sizes per shard nearly equal."""

    def combine(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("item", ignore_index=True)
        places, totals = difference(np.stack(pdf["sizes"].to_numpy()))
        return pd.DataFrame({"item": pdf["item"], "block": pdf["block"], "places": list(places), "totals": [totals, *[None] * (len(pdf) - 1)]})

    level = items.select("item", F.concat(F.array("size"), F.array_repeat(F.lit(0).cast("long"), shards - 1)).alias("sizes"))
    levels = []
    while True:
        blocks = max(1, -(-level.count() // block_items))
        dealt = level.withColumn("block", F.pmod(F.xxhash64("item"), F.lit(blocks)))
        done = materialize(dealt.groupBy("block").applyInPandas(combine, "item long, block long, places array<int>, totals array<long>"))
        levels.append(done)
        if blocks == 1:
            break
        level = done.where("totals is not null").select(F.col("block").alias("item"), F.col("totals").alias("sizes"))
    final = levels.pop().select("item", "places")
    for lower in reversed(levels):
        above = final.select(F.col("item").alias("block"), F.col("places").alias("above"))
        final = lower.join(above, "block").select("item", F.expr("transform(places, p -> above[p])").alias("places"))
    return final.select("item", F.col("places")[0].alias("shard"))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every row of ``docs``.

    ``size`` is the text's length in UTF-8 bytes, none for a null text, plus 8.
    Equal texts share a shard, so a text that fills more than a shard's share
    by its copies makes that shard larger. Slots number the rows of a shard
    from 0 without gaps. Repeated rows are placed as often as they occur.
    """
    text = F.coalesce("text", F.lit(""))
    rows = materialize(docs.select("doc_id", (F.octet_length(text) + OVERHEAD_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("item")))
    placed = materialize(balanced_parts(rows.groupBy("item").agg(F.sum("size").alias("size")), shards))
    series = max(8, -(-rows.count() // (shards * SLOT_ROWS)))
    dealt = materialize(rows.join(placed, "item").withColumn("series", F.pmod(F.xxhash64("doc_id", "size"), F.lit(series))))
    counts = dealt.groupBy("shard", "series").count()
    before = W.partitionBy("shard").orderBy("series").rowsBetween(W.unboundedPreceding, -1)
    starts = counts.select("shard", "series", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(W.partitionBy("shard", "series").orderBy("doc_id", "text_crc32")) - 1
    return dealt.withColumn("within", within).join(starts, ["shard", "series"]).select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("within")).alias("slot"))


def sharding_report(spark, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, balanced by bytes."""
    placed = shard_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
