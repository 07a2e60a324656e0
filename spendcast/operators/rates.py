"""Rate card: unit values, multipliers and conversion factors, plus stock-based volumes.

Rate sheets are hand-kept and fixed-size; the rate card is keyed at the
budget grain, so its joins to budget rows are equi-joins on five keys that
Spark can broadcast when the card is under the broadcast threshold.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.functions.columns import parse_number, parse_number_comma, shift_period

K = ["category", "subcategory", "zone", "subzone", "period"]
WIDE_ID = ["sheet", "category", "subcategory", "zone", "subzone"]
_PERIOD_COLUMN = re.compile(r"^p_\d{6}$")


class RateCardError(ValueError):
    """Raised when a rate or factor key occurs more than once."""


def period_columns(wide: DataFrame) -> list[str]:
    """The ``p_YYYYMM`` columns of a wide sheet, found from its schema."""
    return [c for c in wide.columns if _PERIOD_COLUMN.match(c)]


def unpivot_periods(wide: DataFrame) -> DataFrame:
    """One row per input row and period column, empty cells kept."""
    cols = period_columns(wide)
    if not cols:
        raise ValueError("wide sheet has no p_YYYYMM period columns")
    long = wide.select(*WIDE_ID, *[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        WIDE_ID, cols, "_period_col", "value_text"
    )
    return long.select(
        *WIDE_ID, F.substring("_period_col", 3, 6).alias("period"), "value_text"
    )


def multipliers(rate_factors: DataFrame) -> DataFrame:
    return rate_factors.filter(F.col("kind") == "multiplier").select(
        "category", "zone", "period", parse_number_comma("value_text", 1.0).alias("multiplier")
    )


def conversions(rate_factors: DataFrame) -> DataFrame:
    return rate_factors.filter(F.col("kind") == "conversion").select(
        "category",
        "subcategory",
        "zone",
        "period",
        parse_number_comma("value_text", 1.0).alias("conversion"),
    )


def unit_values(wide: DataFrame) -> DataFrame:
    return (
        unpivot_periods(wide)
        .filter(F.col("sheet") == "unit_value")
        .select(*K, parse_number("value_text", 0.0).alias("unit_value"))
    )


def require_unique_keys(checks: list[tuple[str, DataFrame, list[str]]]) -> None:
    """Fail if any of the given key sets repeats; one small job checks them all."""
    found = None
    for label, df, keys in checks:
        dup = (
            df.groupBy(*keys)
            .count()
            .filter(F.col("count") > 1)
            .select(
                F.lit(label).alias("what"),
                F.concat_ws(" | ", *[F.coalesce(F.col(k), F.lit("<null>")) for k in keys]).alias("key"),
                F.col("count"),
            )
        )
        found = dup if found is None else found.unionByName(dup)
    first = found.limit(1).collect()
    if first:
        row = first[0]
        raise RateCardError(f"{row['what']} key [{row['key']}] occurs {row['count']} times")


def build_rate_card(wide: DataFrame, rate_factors: DataFrame, validate: bool = True) -> DataFrame:
    """Unit value per key and period with the coarser multiplier and conversion.

    Unreadable unit values are 0; unreadable factors are 1; a factor with no
    matching row stays null. Repeated keys are refused.
    """
    uv = unit_values(wide)
    mult = multipliers(rate_factors)
    conv = conversions(rate_factors)
    if validate:
        require_unique_keys(
            [
                ("unit value", uv, K),
                ("multiplier", mult, ["category", "zone", "period"]),
                ("conversion", conv, ["category", "subcategory", "zone", "period"]),
            ]
        )
    return uv.join(mult, ["category", "zone", "period"], "left").join(
        conv, ["category", "subcategory", "zone", "period"], "left"
    ).select(*K, "unit_value", "multiplier", "conversion")


def lagged_rate_lookup(keys: DataFrame, card: DataFrame) -> DataFrame:
    """Unit value and multiplier of each key's period; conversion of the previous month.

    The previous month is the calendar month before the key's period (not the
    previous row present); if it has no row or a null conversion, the key's
    own conversion is used.
    """
    here = card.select(
        *K, "unit_value", "multiplier", F.col("conversion").alias("_conv_here")
    )
    before = card.select(
        "category",
        "subcategory",
        "zone",
        "subzone",
        F.col("period").alias("_prev_period"),
        F.col("conversion").alias("_conv_before"),
    )
    return (
        keys.select(*K)
        .withColumn("_prev_period", shift_period(F.col("period"), -1))
        .join(here, K, "left")
        .join(before, ["category", "subcategory", "zone", "subzone", "_prev_period"], "left")
        .select(
            *K,
            "unit_value",
            "multiplier",
            F.coalesce("_conv_before", "_conv_here").alias("conversion"),
        )
    )


def stock_readings(rate_factors: DataFrame) -> DataFrame:
    """Readable stock readings (unreadable text is dropped, not zero)."""
    return (
        rate_factors.filter(F.col("kind") == "stock")
        .select("zone", "subzone", "period", parse_number("value_text", None).alias("stock"))
    )


def pivot_periods(rate_factors: DataFrame) -> DataFrame:
    """Mean stock per (zone, subzone), one column per period present."""
    readings = stock_readings(rate_factors).filter(F.col("period").isNotNull())
    return readings.groupBy("zone", "subzone").pivot("period").agg(F.avg("stock"))


def expected_volume(wide: DataFrame, rate_factors: DataFrame) -> DataFrame:
    """Usage rate times mean stock of the zone and subzone, per key and period."""
    rates = (
        unpivot_periods(wide)
        .filter(F.col("sheet") == "usage_rate")
        .select(*K, parse_number("value_text", 0.0).alias("usage_rate"))
    )
    stock = (
        stock_readings(rate_factors)
        .groupBy("zone", "subzone", "period")
        .agg(F.avg("stock").alias("stock"))
    )
    return rates.join(stock, ["zone", "subzone", "period"], "left").select(
        *K, "usage_rate", "stock", (F.col("usage_rate") * F.col("stock")).alias("expected")
    )
