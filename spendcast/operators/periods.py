"""Row selection by billing period or by a look-back window of days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.functions.columns import run_periods, trim_ws


def period_filter(df: DataFrame, as_of: dt.date, which: str = "current", period_col: str = "period") -> DataFrame:
    """Rows whose trimmed period is the run's current, previous or closed period.

    ``which`` may also be ``"through_current"`` (every period up to the current
    one) or ``"from_closed"`` (the closed period and later).
    """
    p = run_periods(as_of)
    period = trim_ws(period_col)
    if which in p:
        return df.filter(period == F.lit(p[which]))
    if which == "through_current":
        return df.filter(period <= F.lit(p["current"]))
    if which == "from_closed":
        return df.filter(period >= F.lit(p["closed"]))
    raise ValueError(f"unknown period selection {which!r}")


def lookback_filter(df: DataFrame, as_of: dt.date, days: int, date_col: str = "process_date",
                    include_as_of: bool = False) -> DataFrame:
    """Rows dated in ``[as_of - days, as_of)`` (or through ``as_of`` when asked); pushed into the scan."""
    d = F.col(date_col)
    upper = d <= F.lit(as_of) if include_as_of else d < F.lit(as_of)
    return df.filter((d >= F.lit(as_of - dt.timedelta(days=days))) & upper)
