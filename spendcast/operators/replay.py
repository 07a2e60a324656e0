"""Replay the daily outpatient projection for many as-of days in one plan.

For every day D of a range, the projection must use the data as known on D:
rows delivered by D (``batch_date <= D``) whose authorisation day has passed
(``process_date <= D``), made current (latest such batch per line id). A row
is therefore *visible* from ``known_from = max(batch_date, process_date)``
until the day before a later batch of the same line becomes visible. The
weekday means and the month spine only look at the last 30 days, so a row
matters for D in ``[known_from, next_visible - 1] ∩ [process_date, process_date + 30]``.

Instead of running the report once per day (hundreds of plans, each
re-shuffling all facts), the facts are shuffled once by line id to find each
row's visibility interval, pre-aggregated to (process_date, series, interval)
with map-side combining, and only then exploded over the days of the
interval (at most 31 per aggregate row). Every later step carries ``as_of``
as a key, so all windows are partitioned by (as_of, subcategory).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendcast.functions.columns import trim_ws
from spendcast.operators.calendar import adjust_for_special_days, with_day_flags
from spendcast.operators.facts import map_taxonomy
from spendcast.operators.forecast import WINDOW_DAYS
from spendcast.operators.recurring import single_rows_apart
from spendcast.session import spread


def visible_daily_totals(outpatient_auth: DataFrame, code_maps: DataFrame, lo: dt.date, hi: dt.date,
                         window_days: int = WINDOW_DAYS) -> DataFrame:
    """Daily totals per (as_of, date, category, subcategory) for as_of in ``[lo, hi]``.

    Only dates in ``[as_of - window_days, as_of]`` are produced, which is all
    the daily projection reads.
    """
    rows, single = single_rows_apart(outpatient_auth.filter(F.col("batch_date") <= F.lit(hi)), ["line_id"])
    known_from = F.when(
        F.col("process_date").isNotNull(), F.greatest(F.col("batch_date"), F.col("process_date"))
    )
    later = (
        Window.partitionBy("line_id")
        .orderBy(F.unix_date("batch_date"))
        .rangeBetween(1, Window.unboundedFollowing)
    )
    rows = spread(rows, "line_id").withColumn("_known_from", known_from).withColumn(
        "_next_known", F.min("_known_from").over(later)
    ).dropDuplicates()  # after the window: both then need the rows by line id only
    if single is not None:
        rows = rows.unionByName(single.withColumns({"_known_from": known_from, "_next_known": F.lit(None).cast("date")}))
    mapped = map_taxonomy(rows, code_maps, keep=("_known_from", "_next_known"))
    start = F.greatest(F.lit(lo), F.col("_known_from"))
    end = F.least(
        F.lit(hi),
        F.coalesce(F.date_sub("_next_known", 1), F.lit(hi)),
        F.date_add("process_date", window_days),
    )
    spans = (
        mapped.filter(F.col("process_date").isNotNull() & F.col("category").isNotNull()
                      & F.col("subcategory").isNotNull())
        .withColumn("_start", start)
        .withColumn("_end", end)
        .filter(F.col("_start") <= F.col("_end"))
        .groupBy("process_date", "category", "subcategory", "_start", "_end")
        .agg(F.sum(F.coalesce(F.col("qty"), F.lit(0.0))).alias("qty"))
    )
    return (
        spans.select(
            F.explode(F.sequence("_start", "_end")).alias("as_of"),
            F.col("process_date").alias("date"),
            "category",
            "subcategory",
            "qty",
        )
        .groupBy("as_of", "date", "category", "subcategory")
        .agg(F.sum("qty").alias("qty"))
    )


def replay_daily(hist: DataFrame, calendar: DataFrame, budget_by_period: DataFrame,
                 window_days: int = WINDOW_DAYS) -> DataFrame:
    """Daily projection rows per as_of, the same columns as the single-day report plus ``as_of``.

    ``hist`` comes from :func:`visible_daily_totals`; ``budget_by_period``
    holds (period, subcategory, budget) already truncated.
    """
    a = F.col("as_of")
    profile = (
        hist.filter(F.col("date") < a)
        .join(calendar.select("date"), "date", "left_anti")
        .groupBy("as_of", "category", "subcategory", F.weekday("date").alias("weekday"))
        .agg(F.rint(F.avg("qty")).cast("long").alias("mean_qty"))
    )
    anchors = hist.groupBy("as_of").agg(F.max("date").alias("anchor"))
    series = hist.select("as_of", "category", "subcategory").distinct()
    spine = series.join(anchors, "as_of").select(
        "as_of", "category", "subcategory",
        F.explode(F.sequence(F.trunc("anchor", "month"), F.last_day("anchor"))).alias("date"),
    )
    base = (
        spine.join(hist, ["as_of", "date", "category", "subcategory"], "left")
        .withColumn("weekday", F.weekday("date"))
        .join(profile, ["as_of", "category", "subcategory", "weekday"], "left")
    )
    flagged = with_day_flags(base, calendar).select(
        "as_of", "date", "category", "subcategory",
        F.coalesce(F.col("qty"), F.lit(0.0)).cast("long").alias("actual"),
        F.coalesce(adjust_for_special_days(F.col("mean_qty")), F.lit(0).cast("long")).alias("forecast"),
        F.date_format(a, "yyyyMM").alias("period"),
    ).join(budget_by_period, ["period", "subcategory"], "left")

    group = ["as_of", "subcategory"]
    order = ["category", "date"]
    run = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*group)
    df = (
        flagged.withColumn("_pos", F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
        .withColumn("_c", F.sum("actual").over(run))
        .withColumn("_last", F.max(F.when(F.col("actual") > 0, F.col("_pos"))).over(whole))
    )
    df = (
        df.withColumn("_at_last", F.max(F.when(F.col("_pos") == F.col("_last"), F.col("_c"))).over(whole))
        .withColumn("_after", F.sum(F.when(F.col("_pos") > F.col("_last"), F.col("forecast")).otherwise(0)).over(run))
        .withColumn("_runf", F.sum("forecast").over(run))
    )
    projected = (
        F.when(F.col("_last").isNull(), F.col("_runf"))
        .when(F.col("actual") > 0, F.col("_c"))
        .otherwise(F.col("_at_last") + F.col("_after"))
    )
    before = F.col("date") < a
    return df.select(
        "as_of", "date", "category", "subcategory", "actual", "forecast",
        F.when(before, F.col("_c")).otherwise(0).cast("long").alias("cum_actual"),
        F.when(~before, projected).otherwise(0).cast("long").alias("cum_projected"),
        "budget",
    )


def replay_month_end(daily: DataFrame) -> DataFrame:
    """Close per (as_of, subcategory): cum_projected of the last row in (category, date) order."""
    return daily.groupBy("as_of", "subcategory").agg(
        F.max_by("cum_projected", F.struct("category", "date")).cast("long").alias("close")
    )


def budget_by_period(budget_sheet: DataFrame) -> DataFrame:
    """Outpatient budget per (period, subcategory), truncated, for every period."""
    from spendcast.operators.budget import coerce_budget

    rows = coerce_budget(budget_sheet, ["outpatient"]).dropna(subset=["subcategory"])
    return rows.groupBy(trim_ws("period").alias("period"), "subcategory").agg(
        F.sum("budget").cast("long").alias("budget")
    )
