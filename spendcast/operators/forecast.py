"""Weekday-mean daily forecasts and the running projections built on them.

Inputs are daily totals per series (already reduced from facts), so every
window here runs over series x days of one month, never over fact rows.
All windows are partitioned by the series key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendcast.operators.calendar import adjust_for_special_days, with_day_flags

# Days of history behind the weekday means.
WINDOW_DAYS = 30


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a single-row frame (a global aggregate) to every row.

    The right side holds exactly one row by construction, so this adds columns
    without multiplying rows; it is broadcast.
    """
    return df.crossJoin(F.broadcast(one_row))


def weekday_profile(
    series: DataFrame,
    calendar: DataFrame,
    as_of: dt.date,
    keys: Sequence[str] = ("category", "subcategory"),
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Rounded mean daily total per series and weekday over ``[as_of - window, as_of)``.

    Special days are left out; days without rows are not counted as zero.
    """
    lo = as_of - dt.timedelta(days=window_days)
    window = series.filter((F.col("date") >= F.lit(lo)) & (F.col("date") < F.lit(as_of)))
    ordinary = window.join(calendar.select("date"), "date", "left_anti")
    return ordinary.groupBy(*keys, F.weekday("date").alias("weekday")).agg(
        F.rint(F.avg("qty")).cast("long").alias("mean_qty")
    )


def month_spine(
    series: DataFrame,
    profile: DataFrame,
    as_of: dt.date,
    keys: Sequence[str] = ("category", "subcategory"),
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Every day of the anchor month for every series, with its actual and weekday mean.

    ``hist`` is the daily totals from ``as_of - window`` on, with no upper
    bound; the anchor month is that of its latest date over all series.
    """
    hist = series.filter(F.col("date") >= F.lit(as_of - dt.timedelta(days=window_days)))
    anchor = hist.agg(F.max("date").alias("anchor"))
    names = hist.select(*keys).distinct()
    spine = attach_one_row(names, anchor).select(
        *keys, F.explode(F.sequence(F.trunc("anchor", "month"), F.last_day("anchor"))).alias("date")
    )
    return (
        spine.join(hist, ["date", *keys], "left")
        .withColumn("weekday", F.weekday("date"))
        .join(profile, [*keys, "weekday"], "left")
        .select(
            "date",
            *keys,
            F.coalesce(F.col("qty"), F.lit(0.0)).alias("actual"),
            F.col("mean_qty"),
        )
    )


def holiday_adjust(days: DataFrame, profile: DataFrame, calendar: DataFrame) -> DataFrame:
    """Forecast per day and series: the weekday mean scaled by the day's special types."""
    flagged = with_day_flags(days.withColumn("weekday", F.weekday("date")), calendar)
    keyed = flagged.join(profile, "weekday", "inner")
    return keyed.select(
        "date",
        "category",
        "subcategory",
        F.col("mean_qty").alias("base"),
        adjust_for_special_days(F.col("mean_qty")).alias("forecast"),
    )


def _running(partition: Sequence[str | Column], order: Sequence[str]) -> Window:
    return (
        Window.partitionBy(*partition)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def splice_after_last_actual(
    daily: DataFrame, group: str = "subcategory", order: Sequence[str] = ("category", "date")
) -> DataFrame:
    """Add ``running_actual`` and ``projected`` to a frame with ``actual`` and ``forecast``.

    Within each group (ordered by ``order``) the projection follows the
    running actual on rows with a positive actual; every other row takes the
    running actual at the last positive row plus the forecasts after that row
    up to itself. A group with no positive actual is the running forecast.
    """
    run = _running([group], order)
    whole = Window.partitionBy(group)
    df = (
        daily.withColumn("_pos", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
        .withColumn("running_actual", F.sum("actual").over(run))
        .withColumn("_last", F.max(F.when(F.col("actual") > 0, F.col("_pos"))).over(whole))
    )
    df = (
        df.withColumn(
            "_at_last",
            F.max(F.when(F.col("_pos") == F.col("_last"), F.col("running_actual"))).over(whole),
        )
        .withColumn(
            "_after_last",
            F.sum(F.when(F.col("_pos") > F.col("_last"), F.col("forecast")).otherwise(F.lit(0)))
            .over(run),
        )
        .withColumn("_run_forecast", F.sum("forecast").over(run))
    )
    projected = (
        F.when(F.col("_last").isNull(), F.col("_run_forecast"))
        .when(F.col("actual") > 0, F.col("running_actual"))
        .otherwise(F.col("_at_last") + F.col("_after_last"))
    )
    return df.withColumn("projected", projected.cast("long")).drop(
        "_pos", "_last", "_at_last", "_after_last", "_run_forecast"
    )


def splice_at_as_of(
    daily: DataFrame, as_of: dt.date, group: str = "subcategory", order: Sequence[str] = ("date",)
) -> DataFrame:
    """Add ``running_actual`` and ``projected``: actuals before ``as_of``, forecasts from it on."""
    run = _running([group], order)
    step = F.when(F.col("date") < F.lit(as_of), F.col("actual")).otherwise(F.col("forecast"))
    return daily.withColumn("running_actual", F.sum("actual").over(run)).withColumn(
        "projected", F.sum(step).over(run).cast("long")
    )


def finish_daily(df: DataFrame, as_of: dt.date) -> DataFrame:
    """Show the running actual before ``as_of`` and the projection from it on (else 0)."""
    before = F.col("date") < F.lit(as_of)
    return df.select(
        "date",
        "category",
        "subcategory",
        "actual",
        "forecast",
        F.when(before, F.col("running_actual")).otherwise(F.lit(0)).cast("long").alias("cum_actual"),
        F.when(~before, F.col("projected")).otherwise(F.lit(0)).cast("long").alias("cum_projected"),
        "budget",
    )


def month_end_value(daily: DataFrame, as_of: dt.date, group: str = "subcategory") -> DataFrame:
    """Closing projection per group (last row in (category, date) order) and yesterday's running actual."""
    yesterday = as_of - dt.timedelta(days=1)
    return daily.groupBy(group).agg(
        F.max_by("cum_projected", F.struct("category", "date")).alias("close"),
        F.coalesce(
            F.max_by(
                F.when(F.col("date") == F.lit(yesterday), F.col("cum_actual")),
                F.when(F.col("date") == F.lit(yesterday), F.struct("category")),
            ),
            F.lit(0),
        )
        .cast("long")
        .alias("actual_to_yesterday"),
    )
