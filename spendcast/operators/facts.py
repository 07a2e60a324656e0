"""Fact cleaning: current lines, taxonomy mapping and the one-pass daily reduction.

Extracts deliver a line again when it is revised, repeat rows verbatim and
deliver rows late. Every report works on the *current* lines: for each line
id, the rows of its latest batch delivered by the as-of date, identical rows
once. One hash shuffle on the line id serves both the latest-batch window and
the duplicate removal, because the aggregate's required clustering on all
columns is already satisfied by the partitioning on ``line_id``. In large
extracts only lines with several rows are shuffled; the others are current.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendcast.functions.columns import trim_ws
from spendcast.operators.recurring import single_rows_apart
from spendcast.session import spread


def current_lines(
    df: DataFrame, as_of: dt.date, line_keys: Sequence[str] = ("line_id",)
) -> DataFrame:
    """Rows of each line's latest batch delivered on or before ``as_of``, repeats once.

    A large ``df`` is read three times, so it should come straight from files.
    """
    several, single = current_parts(df, as_of, line_keys)
    return several if single is None else several.unionByName(single)


def current_parts(
    df: DataFrame, as_of: dt.date, line_keys: Sequence[str] = ("line_id",)
) -> tuple[DataFrame, DataFrame | None]:
    """The current lines in two parts: rows together by line, and in large extracts lines of a single row apart."""
    rows, single = single_rows_apart(df.filter(F.col("batch_date") <= F.lit(as_of)), line_keys)
    latest = F.max("batch_date").over(Window.partitionBy(*line_keys))
    several = (
        spread(rows, *line_keys)
        .withColumn("_latest_batch", latest)
        .filter(F.col("batch_date") == F.col("_latest_batch"))
        .drop("_latest_batch")
        .dropDuplicates()
    )
    return several, single


def last_wins(code_maps: DataFrame, kind: str, value_cols: Sequence[str]) -> DataFrame:
    """One row per ``source_key`` of a lookup kind: the one with the highest ``row_no``."""
    picked = F.max_by(F.struct(*[F.col(c) for c in value_cols]), F.col("row_no"))
    return (
        code_maps.filter(F.col("map_kind") == kind)
        .groupBy("source_key")
        .agg(picked.alias("_v"))
        .select("source_key", *[F.col(f"_v.{c}").alias(c) for c in value_cols])
    )


def map_taxonomy(lines: DataFrame, code_maps: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Map source category / subcategory to the budget taxonomy.

    The category lookup is keyed by the source category; the subcategory
    lookup by source category and subcategory concatenated with no separator,
    falling back to the category's default subcategory. Unmapped categories
    are dropped; columns named in ``keep`` are carried along. Matching is exact. Both lookups are tiny sheets that Spark
    broadcasts after checking their size against the broadcast threshold.
    """
    cats = last_wins(code_maps, "category", ["category", "subcategory"]).select(
        F.col("source_key").alias("_cat_key"),
        F.col("category"),
        F.col("subcategory").alias("_default_sub"),
    )
    subs = last_wins(code_maps, "subcategory", ["subcategory"]).select(
        F.col("source_key").alias("_sub_key"), F.col("subcategory").alias("_mapped_sub")
    )
    return (
        lines.join(cats, lines["source_category"] == cats["_cat_key"], "inner")
        .join(
            subs,
            F.concat(lines["source_category"], lines["source_subcategory"]) == subs["_sub_key"],
            "left",
        )
        .select(
            "line_id",
            "batch_date",
            "process_date",
            trim_ws("period").alias("period"),
            "category",
            F.coalesce("_mapped_sub", "_default_sub").alias("subcategory"),
            "zone",
            "subzone",
            "qty",
            *keep,
        )
    )


def current_mapped_outpatient(
    outpatient_auth: DataFrame, code_maps: DataFrame, as_of: dt.date
) -> DataFrame:
    return map_taxonomy(current_lines(outpatient_auth, as_of), code_maps)


def fine_daily(mapped: DataFrame) -> DataFrame:
    """Reduce mapped lines once to (date, period, category, subcategory, zone, subzone).

    Null keys are kept so that each consumer drops only the keys it groups
    by. Everything downstream grows with series x days, not with fact rows,
    and map-side partial aggregation absorbs hot keys before the shuffle.
    """
    return mapped.groupBy(
        F.col("process_date").alias("date"),
        "period",
        "category",
        "subcategory",
        "zone",
        "subzone",
    ).agg(
        F.sum(F.coalesce(F.col("qty"), F.lit(0.0))).alias("qty"),
        F.count(F.lit(1)).alias("lines"),
    )


def grouped_totals(fine: DataFrame) -> DataFrame:
    """Daily totals at the full key, rows with any null key dropped."""
    keys = ["date", "period", "category", "subcategory", "zone", "subzone"]
    return fine.dropna(subset=keys).select(*keys, "qty", "lines")


def series_daily(fine: DataFrame) -> DataFrame:
    """Daily total per (date, category, subcategory); null keys dropped."""
    return (
        fine.dropna(subset=["date", "category", "subcategory"])
        .groupBy("date", "category", "subcategory")
        .agg(F.sum("qty").alias("qty"))
    )


def key_totals(fine: DataFrame) -> DataFrame:
    """Quantity per (category, subcategory, zone, subzone, period) over all dates."""
    return fine.groupBy("category", "subcategory", "zone", "subzone", "period").agg(
        F.sum("qty").alias("qty")
    )


def running_actual(series: DataFrame) -> DataFrame:
    """Month-to-date running quantity per series for every day with activity."""
    w = (
        Window.partitionBy("category", "subcategory", F.trunc("date", "month"))
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return series.select(
        "date", "category", "subcategory", "qty", F.sum("qty").over(w).alias("mtd_qty")
    )
