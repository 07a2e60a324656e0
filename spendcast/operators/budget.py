"""Budget sheet readers and budget-versus-actual joins.

The budget workbook is one table with a ``sheet`` column; figures arrive as
typed text. Quantity sheets use a decimal point, money sheets a decimal comma.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.functions.columns import parse_number, parse_number_comma, trim_ws

K = ["category", "subcategory", "zone", "subzone", "period"]

# Sheets whose figures are quantities typed with a decimal point.
POINT_SHEETS = ("outpatient", "pharmacy_qty")
# Sheets whose figures are money typed with a decimal comma.
COMMA_SHEETS = ("pharmacy_amount", "supplies", "credit_notes")


def coerce_budget(budget_sheet: DataFrame, sheets: Sequence[str]) -> DataFrame:
    """Rows of the given sheets with ``budget`` parsed from ``value_text`` (0 if unreadable)."""
    parse = parse_number_comma if set(sheets) <= set(COMMA_SHEETS) else parse_number
    if not (set(sheets) <= set(COMMA_SHEETS) or set(sheets) <= set(POINT_SHEETS)):
        raise ValueError(f"sheets {sheets} mix point and comma layouts")
    return budget_sheet.filter(F.col("sheet").isin(*sheets)).withColumn(
        "budget", parse("value_text", 0.0)
    )


def keyed_budget(budget_sheet: DataFrame, sheet: str) -> DataFrame:
    """One row per budget line of a K-keyed sheet (repeated keys stay repeated)."""
    return coerce_budget(budget_sheet, [sheet]).select("row_no", *K, "budget")


def period_budget(
    budget_sheet: DataFrame, sheet: str, period: str, by: Sequence[str] = ("subcategory",)
) -> DataFrame:
    """Budget of one period summed by ``by`` (null keys dropped), not yet truncated."""
    rows = coerce_budget(budget_sheet, [sheet]).filter(trim_ws("period") == F.lit(period))
    return rows.dropna(subset=list(by)).groupBy(*by).agg(F.sum("budget").alias("budget"))


def attach_period_budget(budget_sheet: DataFrame, period: str) -> DataFrame:
    """Current-period outpatient budget per subcategory, truncated toward zero."""
    return period_budget(budget_sheet, "outpatient", period).select(
        "subcategory", F.col("budget").cast("long").alias("budget")
    )


def budget_vs_actual(budget_rows: DataFrame, actual_at_k: DataFrame) -> DataFrame:
    """Every budget row with the actual summed at its key, 0 if none, truncated.

    ``actual_at_k`` must hold one row per key (it is an aggregate), so the
    left join never multiplies budget rows; unbudgeted actuals are dropped.
    """
    return budget_rows.join(actual_at_k, K, "left").withColumn(
        "actual", F.coalesce(F.col("qty"), F.lit(0.0)).cast("long")
    ).drop("qty")
