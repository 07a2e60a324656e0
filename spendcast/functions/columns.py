"""Scalar column helpers shared by every operator.

All of them build JVM-side expressions from `pyspark.sql.functions`, so they
stay inside whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space (spaces, tabs, line breaks, form feeds).
_EDGE_SPACE = r"^\s+|\s+$"

# A plain decimal number with a point separator: optional sign, optional
# exponent, optional surrounding white space. Commas and thousands
# separators are deliberately not part of it.
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# Day-first calendar dates as typed in the special-days sheet.
_DAY_FIRST = r"^\d{1,2}/\d{1,2}/\d{4}$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: str | Column) -> Column:
    """Remove surrounding white space; inner text, case and nulls unchanged."""
    return F.regexp_replace(col_(c), _EDGE_SPACE, "")


def parse_number(c: str | Column, default: float | None = 0.0) -> Column:
    """Read text typed with a decimal point as a double.

    Blank, null, NaN, junk such as ``n/a`` and numbers written with a comma
    give ``default`` (``None`` keeps them null).
    """
    c = col_(c)
    parsed = F.when(c.rlike(_NUMBER), F.trim(c).try_cast("double"))
    if default is None:
        return parsed
    return F.coalesce(parsed, F.lit(float(default)))


def parse_number_comma(c: str | Column, default: float | None = 0.0) -> Column:
    """Like :func:`parse_number` after turning every comma into a point."""
    return parse_number(F.translate(col_(c), ",", "."), default)


def parse_day_first(c: str | Column) -> Column:
    """Parse ``d/M/yyyy`` text (trimmed); anything else, or an impossible date, is null."""
    t = trim_ws(c)
    return F.when(t.rlike(_DAY_FIRST), F.try_to_date(t, "d/M/yyyy"))


def rint_long(c: str | Column) -> Column:
    """Round half to even to a whole number, typed bigint (null stays null)."""
    return F.rint(col_(c)).cast("long")


def round_even(c: str | Column, places: int) -> Column:
    """Round half to even to ``places`` decimals, as a double."""
    scale = float(10**places)
    return F.rint(col_(c).cast("double") * F.lit(scale)) / F.lit(scale)


def period_of(d: dt.date) -> str:
    """``YYYYMM`` text of a date."""
    return f"{d.year:04d}{d.month:02d}"


def add_months(d: dt.date, months: int) -> dt.date:
    """Calendar month shift with month-end clamping (Aug 31 - 6 months = Feb 28)."""
    m = d.year * 12 + (d.month - 1) + months
    year, month = divmod(m, 12)
    month += 1
    last = calendar.monthrange(year, month)[1]
    return dt.date(year, month, min(d.day, last))


def previous_period(d: dt.date) -> str:
    return period_of(add_months(d.replace(day=1), -1))


def shift_period(period: Column, months: int) -> Column:
    """Shift ``YYYYMM`` text by whole calendar months; unreadable text gives null."""
    return F.date_format(
        F.add_months(F.try_to_date(period, "yyyyMM"), months), "yyyyMM"
    )


def weekday(c: str | Column) -> Column:
    """Day of week, 0 = Monday to 6 = Sunday."""
    return F.weekday(col_(c))


def is_weekday(c: str | Column) -> Column:
    return F.weekday(col_(c)) < 5


def to_date_lit(d: dt.date) -> Column:
    return F.lit(d).cast("date")


# Months back from the current period to the last period treated as closed.
CLOSED_PERIOD_LAG = 5


def run_periods(as_of: dt.date) -> dict[str, str]:
    """The current, previous and closed (five months back) periods of a run day."""
    return {
        "current": period_of(as_of),
        "previous": previous_period(as_of),
        "closed": period_of(add_months(as_of.replace(day=1), -CLOSED_PERIOD_LAG)),
    }
