"""Tables stored in parts, such as months, that are replaced without ever being half written.

Each part has two places. New rows of a part go to the place not in use, and
the table's description, which names the place and columns in use, is saved
afterwards (see :mod:`spendcast.sinks.records`). A write that stops changes
nothing that readers see, and replaced data takes no more room than one copy.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager, nullcontext
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from spendcast.session import input_bytes

PLACES = ("a", "b")
PLACE = "part_place"
# Tables from this size on are written to their parts from where their rows are.
LARGE_TABLE = 32 << 20
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


class SchemaMismatchError(ValueError):
    """Incoming rows do not fit the columns that a stored table has."""


def member(column: str, values: Collection[str | None]) -> Column:
    """Whether a column's value, which may be null, is one of ``values``."""
    return F.when(F.col(column).isNull(), F.lit(None in values)).otherwise(F.col(column).isin([v for v in values if v is not None]))


def _all_columns(old: StructType, new: StructType) -> StructType:
    """The columns of both, those of ``old`` first."""
    types = {f.name: f.dataType for f in old}
    if changed := [f.name for f in new if types.get(f.name, f.dataType) != f.dataType]:
        raise SchemaMismatchError(f"stored with another type: column(s) {changed}")
    return StructType([*old, *[f for f in new if f.name not in types]])


def part_values(table: dict | None) -> set[str | None]:
    """The parts that a table has now."""
    return {v for place in PLACES for v in table[place]} if table else set()


@contextmanager
def _open_files(spark: SparkSession, count: int) -> Iterator[None]:
    """Let a task write up to ``count`` parts side by side, so that it need not sort its rows by part."""
    before = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, count)
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES, before)


def write_parts(rows: DataFrame, path: str, column: str, table: dict | None, keep: Collection[str | None],
                sort: str | None = None) -> dict[str, Any]:
    """Write ``rows`` as new versions of the parts that ``column`` names; returns the table's new description.

    Of the parts that ``table`` describes, those in ``keep`` stay, unless
    ``rows`` replaces them, and all others go. The change takes effect once the
    description is saved. ``rows`` is read twice, first for its parts alone.
    With ``sort``, files hold their rows in the order of that column. Rows of a
    small table are gathered by part first, which saves files; of a large one
    each task writes a file per part, which saves a shuffle of all rows.
    """
    rows = rows.withColumn(column, F.col(column).cast("string"))
    values = [r[0] for r in rows.select(column).distinct().collect()]
    in_a = set(table["a"]) if table else set()
    placed = rows.withColumn(PLACE, F.when(member(column, in_a), "b").otherwise("a"))
    large = not sort and input_bytes(rows) >= LARGE_TABLE
    if sort:
        placed = placed.repartitionByRange(column, sort).sortWithinPartitions(column, PLACE, sort)
    elif not large:
        placed = placed.hint("rebalance", F.col(column))
    with _open_files(rows.sparkSession, 64) if large else nullcontext():
        placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column, PLACE).parquet(path)
    stay = [v for v in part_values(table) if v in keep and v not in values]
    fields = StructType([f for f in rows.schema if f.name != column])
    if stay:
        fields = _all_columns(StructType.fromJson(table["fields"]), fields)
    return {
        "column": column,
        "fields": fields.jsonValue(),
        "a": [v for v in stay if v in in_a] + [v for v in values if v not in in_a],
        "b": [v for v in stay if v not in in_a] + [v for v in values if v in in_a],
    }


def read_parts(spark: SparkSession, path: str, table: dict) -> DataFrame:
    """The rows of all current parts; the part column is text, and columns that a part lacks are null."""
    column, schema = table["column"], StructType.fromJson(table["fields"]).add(table["column"], StringType())
    if not part_values(table):
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(schema.add(PLACE, StringType())).parquet(path)
    current = [(F.col(PLACE) == place) & member(column, table[place]) for place in PLACES if table[place]]
    return stored.where(current[0] if len(current) == 1 else current[0] | current[1]).drop(PLACE)
