"""Find the rows of a large table whose keys recur, without shuffling the others.

Most lines are delivered once. To learn which are not takes their keys alone;
a fixed number of bits, one for each of ``SLOTS`` hash values, then tells every
task which rows need to be brought together. Keys that share a hash value with
a recurring one are brought together as well, which costs a little and changes
nothing. Where most keys recur, most rows are shuffled, as they must be.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.session import PARTITION_BYTES, input_bytes

# Tables from this size on are read once more to find the keys that several rows have.
LARGE_TABLE = 32 << 20
SLOTS = 1 << 28  # the bits take some 50 MB at most, however many keys there are
WORD = 64
WORDS = 8  # in a row, so that the bits take more room than what Spark adds to each row


def single_rows_apart(rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame | None]:
    """Rows to bring together by key, and those that are alone with theirs; a small table stays whole.

    A large one is read three times, so ``rows`` should come straight from files.
    """
    size = input_bytes(rows)
    if size < LARGE_TABLE:
        return rows, None
    # Shuffled before they are counted: few keys recur, so counts of single scan tasks would only fill memory.
    counted = rows.select(*keys).repartition(size // PARTITION_BYTES + 1, *keys).groupBy(*keys).count()
    return split_by_keys(rows, counted.filter("count > 1"), keys)


def split_by_keys(rows: DataFrame, found: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """All rows with a key in ``found``, among a few others, and the remaining rows, none of which has one."""
    slot = F.pmod(F.xxhash64(*keys), F.lit(SLOTS))
    row = F.floor(slot / (WORD * WORDS)).alias("_row")
    word, bit = F.floor(slot / WORD % WORDS).cast("int"), (slot % WORD).cast("int")
    mark = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    words = [F.bit_or(F.when(word == i, mark).otherwise(F.lit(0).cast("long"))) for i in range(WORDS)]
    marks = found.groupBy(row).agg(F.array(*words).alias("_words"))
    marked = rows.withColumn("_row", row).join(F.broadcast(marks), "_row", "left")
    hit = F.coalesce(F.getbit(F.get("_words", word), bit) == 1, F.lit(False))
    return marked.filter(hit).select(rows.columns), marked.filter(~hit).select(rows.columns)
