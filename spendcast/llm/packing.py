"""Pack tokenised documents into training sequences of fixed length with little padding.

Documents are cut into pieces no longer than a sequence. The pieces are dealt
at random into groups, and each group is packed by itself: longest piece
first, into the first sequence with room. A tournament tree over the free room
of the sequences finds that one in a logarithmic number of steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.llm.batches import limit_batches
from spendcast.llm.encoding import WORD_VOCABULARY, tokenizer_file, word_encoder

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
GROUP_CHARS = 6_000_000
# Ids travel as text: pandas would turn whole numbers beside a null into rounded ones.
PIECES = "doc_id string, start long, length long, doc_tokens long, ids binary, group_id long"
PACKED = "doc_id string, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long"


class RoomTree:
    """Free room of a row of bins; each node of the tree holds the larger room of its two children."""

    def __init__(self, bins: int, room: int):
        self.leaves = 1 << max(bins - 1, 0).bit_length()
        self.room = [room] * (2 * self.leaves)

    def place(self, size: int) -> int:
        """Put ``size`` into the first bin that has room for it and return the bin."""
        room, node = self.room, 1
        while node < self.leaves:
            node *= 2
            if room[node] < size:
                node += 1
        room[node] -= size
        found = node - self.leaves
        while node > 1:
            node //= 2
            larger = max(room[2 * node], room[2 * node + 1])
            if room[node] == larger:
                break
            room[node] = larger
        return found


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset in the bin of each size, none of which is larger than ``capacity``."""
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    tree, used = RoomTree(len(sizes), capacity), [0] * len(sizes)
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        b = tree.place(size)
        bins[i], offsets[i] = b, used[b]
        used[b] += size
    return bins, offsets


def _pieces(docs: DataFrame, vocabulary: str, capacity: int, groups: int) -> DataFrame:
    """Token ids of each document with its end token, cut at every ``capacity`` ids, and a random group for each piece.

    The group follows from the task and the number of the piece in it, so a
    repeated task gives the same ones and repeated rows are spread like others.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end, width = word_encoder(vocabulary), np.array([END_TOKEN], "<u4").tobytes(), 4 * capacity
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for pdf in batches:
            rows = []
            for doc_id, text in zip(pdf["doc_id"], pdf["text"], strict=True):
                ids = encoder.encode(text) + end
                rows += [(doc_id, at // 4, len(ids) // 4, ids[at : at + width]) for at in range(0, len(ids), width)]
            out = pd.DataFrame(rows, columns=["doc_id", "start", "doc_tokens", "ids"])
            yield out.assign(length=out["ids"].str.len() // 4, group_id=rng.integers(groups, size=len(out)))[["doc_id", "start", "length", "doc_tokens", "ids", "group_id"]]
        encoder.forget()

    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(cut, PIECES)


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = SEQUENCE_TOKENS, group_chars: int = GROUP_CHARS) -> DataFrame:
    """One row per piece: doc_id, start, length, doc_tokens, ids, sequence_id and offset.

    ``ids`` are the piece's tokens as little-endian unsigned 32-bit numbers;
    pieces of a sequence follow each other without a gap from offset 0. Each
    document is encoded with the vocabulary file at ``vocabulary`` and ends
    with token 1, so a null or empty text is one piece of length 1. Repeated
    rows are packed as often as they occur; other columns are ignored.
    """
    limit_batches(docs.sparkSession)
    chars = docs.agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1)).first()[0]
    groups = max(1, round((chars or 0) / group_chars))
    pieces = _pieces(docs, vocabulary or tokenizer_file(WORD_VOCABULARY), capacity, groups)

    def pack(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["length", "doc_id", "start"], ascending=False, ignore_index=True)
        bins, pdf["offset"] = first_fit_decreasing(pdf["length"].to_numpy(), capacity)
        pdf["sequence_id"] = pdf["group_id"] * 2**32 + bins
        return pdf[[c.split()[0] for c in PACKED.split(", ")]]

    packed = pieces.groupBy("group_id").applyInPandas(pack, PACKED)
    return packed.withColumn("doc_id", F.col("doc_id").cast("long"))


def packing_report(spark, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    packed = pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
