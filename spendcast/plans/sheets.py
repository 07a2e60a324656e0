"""Hand-kept sheets read into typed tables: budget figures and the special-day calendar."""

from __future__ import annotations

from spendcast.operators.budget import COMMA_SHEETS, POINT_SHEETS, coerce_budget
from spendcast.operators.calendar import holiday_calendar, parse_dates
from spendcast.sources.tables import Tables


def coerce_numeric_report(spark, tables_dir):
    """Quantity budget figures typed with a decimal point, read as numbers (0 if unreadable)."""
    rows = coerce_budget(Tables(spark, tables_dir)["budget_sheet"], POINT_SHEETS)
    return rows.select("row_no", "sheet", "value_text", "budget")


def coerce_decimal_comma_report(spark, tables_dir):
    """Money budget figures typed with a decimal comma, read as numbers (0 if unreadable)."""
    rows = coerce_budget(Tables(spark, tables_dir)["budget_sheet"], COMMA_SHEETS)
    return rows.select("row_no", "sheet", "value_text", "budget")


def parse_dates_report(spark, tables_dir):
    """Day-first calendar dates parsed with a declared layout (null if invalid)."""
    return parse_dates(Tables(spark, tables_dir)["special_days"])


def holiday_calendar_report(spark, tables_dir):
    """One row per special date with holiday, non-working and tourist flags."""
    return holiday_calendar(Tables(spark, tables_dir)["special_days"])

