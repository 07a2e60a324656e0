"""Pharmacy and vaccine reports: daily projection, quantities, amounts and the tracker.

The two feeds are made current separately (a line id may exist in both) and
stacked. The pharmacy series is one subcategory, so its daily projection is
a single small series; the per-key reports join budget rows to aggregates.
One-row results (unit cost, projected close) are global aggregates attached
to rows with a broadcast single-row join, never collected to the driver.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.functions.columns import period_of, rint_long, round_even, trim_ws
from spendcast.operators import budget as B
from spendcast.operators import facts, forecast
from spendcast.operators.calendar import (
    adjust_for_special_days,
    days_of_anchor,
    holiday_calendar,
    with_day_flags,
)
from spendcast.session import materialize
from spendcast.sources.tables import Tables

DEFAULT_AS_OF = dt.date(2026, 9, 15)
SHOW_AFTER_DAY = 10
# The subcategory that forms the projected pharmacy series; vaccines are never projected.
PHARMACY = "Pharmacy"
FEEDS = ("pharmacy", "vaccine")
K = B.K


def union_feeds(pharmacy_auth: DataFrame, as_of: dt.date) -> DataFrame:
    """Current lines of each feed, stacked by name; nothing removed across feeds."""
    current = facts.current_lines(
        pharmacy_auth.filter(F.col("feed").isin(*FEEDS)), as_of, line_keys=("feed", "line_id")
    )
    return current.withColumn("period", trim_ws("period"))


class PharmacyRun:
    def __init__(self, tables: Tables, as_of: dt.date = DEFAULT_AS_OF):
        self.tables = tables
        self.spark: SparkSession = tables.spark
        self.as_of = as_of
        self.period = period_of(as_of)

    @cached_property
    def feeds(self) -> DataFrame:
        return union_feeds(self.tables["pharmacy_auth"], self.as_of)

    @cached_property
    def fine(self) -> DataFrame:
        """Current lines reduced once per run to daily totals at the full key (nulls as 0)."""
        return materialize(
            self.feeds.groupBy("process_date", *K).agg(
                F.sum(F.coalesce(F.col("qty"), F.lit(0.0))).alias("qty"),
                F.sum(F.coalesce(F.col("amount"), F.lit(0).cast("decimal(18,2)"))).alias("amount"),
            )
        )

    @cached_property
    def pharmacy_lines(self) -> DataFrame:
        """Daily totals of the pharmacy series only."""
        return self.fine.filter(F.col("subcategory") == PHARMACY)

    @cached_property
    def calendar(self) -> DataFrame:
        return holiday_calendar(self.tables["special_days"])

    @cached_property
    def daily(self) -> DataFrame:
        """Pharmacy quantity per day before the as-of date (the single series)."""
        before = self.pharmacy_lines.filter(F.col("process_date") < F.lit(self.as_of))
        return before.groupBy(F.col("process_date").alias("date")).agg(
            F.sum("qty").alias("qty")
        ).withColumn("subcategory", F.lit(PHARMACY))

    @cached_property
    def pharmacy_daily_detail(self) -> DataFrame:
        profile = forecast.weekday_profile(self.daily, self.calendar, self.as_of, keys=("subcategory",))
        anchor = self.daily.agg(F.max("date").alias("anchor"))
        days = days_of_anchor(anchor).withColumn("subcategory", F.lit(PHARMACY))
        spine = (
            days.join(self.daily, ["date", "subcategory"], "left")
            .withColumn("weekday", F.weekday("date"))
            .join(profile, ["subcategory", "weekday"], "left")
        )
        budget = B.period_budget(self.tables["budget_sheet"], "pharmacy_qty", self.period).filter(
            F.col("subcategory") == PHARMACY
        )
        flagged = with_day_flags(spine, self.calendar).select(
            "date",
            F.lit(PHARMACY).alias("category"),
            "subcategory",
            F.coalesce(F.col("qty"), F.lit(0.0)).cast("long").alias("actual"),
            F.coalesce(adjust_for_special_days(F.col("mean_qty")), F.lit(0).cast("long")).alias("forecast"),
        )
        with_budget = flagged.join(budget, "subcategory", "left").withColumn(
            "budget", F.coalesce(F.col("budget"), F.lit(0.0)).cast("long")
        )
        return forecast.splice_at_as_of(with_budget, self.as_of)

    @cached_property
    def pharmacy_daily(self) -> DataFrame:
        return forecast.finish_daily(self.pharmacy_daily_detail, self.as_of)

    @cached_property
    def close(self) -> DataFrame:
        """One row: closing projection and the running actual of the day before."""
        yesterday = self.as_of - dt.timedelta(days=1)
        d = self.pharmacy_daily
        return d.agg(
            F.coalesce(F.max_by("cum_projected", "date"), F.lit(0)).cast("long").alias("total"),
            F.coalesce(
                F.max(F.when(F.col("date") == F.lit(yesterday), F.col("cum_actual"))), F.lit(0)
            ).cast("long").alias("actual_to_yesterday"),
        )

    # -- quantities --------------------------------------------------------
    @cached_property
    def pharmacy_quantity(self) -> DataFrame:
        rows = B.keyed_budget(self.tables["budget_sheet"], "pharmacy_qty")
        at_k = self.fine.groupBy(*K).agg(F.sum("qty").alias("qty"))
        base = B.budget_vs_actual(rows, at_k)
        zones = (
            self.pharmacy_lines.filter(F.col("process_date") < F.lit(self.as_of))
            .dropna(subset=["zone", "subzone"])
            .groupBy("zone", "subzone")
            .agg(F.sum("qty").alias("_zone_qty"))
        )
        grand = zones.agg(F.sum("_zone_qty").alias("_grand"))
        shares = forecast.attach_one_row(zones, grand).select(
            "zone",
            "subzone",
            F.when(F.col("_grand") > 0, F.col("_zone_qty") / F.col("_grand")).otherwise(F.lit(0.0)).alias("_share"),
        )
        rows = forecast.attach_one_row(
            base.join(shares, ["zone", "subzone"], "left"), self.close.select("total")
        )
        share = F.coalesce(F.col("_share"), F.lit(0.0))
        current = F.col("period") == F.lit(self.period)
        in_period = rint_long(F.col("total") * share) if self.as_of.day > SHOW_AFTER_DAY else F.lit(0).cast("long")
        projected = F.when(
            F.col("subcategory") == PHARMACY,
            F.when(current, in_period).otherwise(F.col("actual")),
        ).otherwise(F.lit(0))
        return rows.select(*K, "budget", "actual", projected.cast("long").alias("projected"))

    # -- amounts -----------------------------------------------------------
    @cached_property
    def period_days(self) -> DataFrame:
        """Pharmacy quantity and amount per day of the current period before the as-of date."""
        lines = self.pharmacy_lines.filter(
            (F.col("period") == F.lit(self.period)) & (F.col("process_date") < F.lit(self.as_of))
        )
        return lines.groupBy("process_date").agg(
            F.sum("qty").alias("qty"), F.sum("amount").cast("double").alias("amount")
        )

    @cached_property
    def mean_daily_unit_cost(self) -> DataFrame:
        d = self.period_days
        mean_cost = F.avg(F.when(F.col("qty") != 0, F.col("amount") / F.col("qty")))
        return d.agg(
            F.when(F.sum("qty") > 0, F.coalesce(mean_cost, F.lit(0.0))).otherwise(F.lit(0.0)).alias("unit_cost")
        )

    @cached_property
    def project_amount(self) -> DataFrame:
        so_far = self.period_days.agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount_so_far"))
        one = forecast.attach_one_row(forecast.attach_one_row(so_far, self.mean_daily_unit_cost), self.close)
        to_come = F.greatest(F.col("total") - F.col("actual_to_yesterday"), F.lit(0)).cast("long")
        return one.select(
            "amount_so_far",
            to_come.alias("to_come"),
            round_even(F.col("unit_cost") * to_come + F.col("amount_so_far"), 2).alias("projected_amount"),
        )

    @cached_property
    def pharmacy_amount(self) -> DataFrame:
        rows = B.keyed_budget(self.tables["budget_sheet"], "pharmacy_amount")
        at_k = self.fine.groupBy(*K).agg(F.sum("amount").cast("double").alias("_amount"))
        joined = forecast.attach_one_row(
            rows.join(at_k, K, "left"), self.project_amount.select(F.col("projected_amount").alias("_close"))
        )
        amount = F.coalesce(F.col("_amount"), F.lit(0.0))
        projected = (
            F.when((F.col("subcategory") == PHARMACY) & (F.col("period") == F.lit(self.period)), F.col("_close"))
            .when(F.col("period") < F.lit(self.period), amount)
            .otherwise(F.lit(0.0))
        )
        return joined.select(*K, "budget", amount.alias("amount"), projected.alias("projected_amount"))

    @cached_property
    def pharmacy_amount_tracker(self) -> DataFrame:
        budget = (
            B.coerce_budget(self.tables["budget_sheet"], ["pharmacy_amount"])
            .filter((F.col("subcategory") == PHARMACY) & (trim_ws("period") == F.lit(self.period)))
            .agg(F.coalesce(F.sum("budget"), F.lit(0.0)).alias("budget"))
        )
        return forecast.attach_one_row(self.project_amount, budget).select(
            F.lit(self.as_of).alias("date"),
            round_even(F.col("amount_so_far"), 2).alias("amount"),
            round_even(F.col("projected_amount"), 2).alias("projected_amount"),
            round_even(F.col("budget"), 2).alias("budget"),
        )


def _run(spark, tables_dir, as_of):
    return PharmacyRun(Tables(spark, tables_dir), as_of)


def union_feeds_report(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Current pharmacy and vaccine lines stacked by column name."""
    return _run(spark, tables_dir, as_of).feeds


def pharmacy_daily_report(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Daily pharmacy actual, forecast, running totals and budget for the month."""
    return _run(spark, tables_dir, as_of).pharmacy_daily


def splice_at_as_of_report(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Running pharmacy projection: actuals before the as-of date, forecasts from it on."""
    return _run(spark, tables_dir, as_of).pharmacy_daily_detail.select("date", "projected")


def pharmacy_quantity_report(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Pharmacy and vaccine budget, actual and projected quantity per key."""
    return _run(spark, tables_dir, as_of).pharmacy_quantity


def mean_daily_unit_cost_report(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Unweighted mean daily pharmacy cost per unit in the current period."""
    return _run(spark, tables_dir, as_of).mean_daily_unit_cost


def project_amount_report(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Projected month-close pharmacy amount."""
    return _run(spark, tables_dir, as_of).project_amount


def pharmacy_amount_report(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Pharmacy and vaccine money budget, actual and projected amount per key."""
    return _run(spark, tables_dir, as_of).pharmacy_amount


def pharmacy_amount_row(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """The tracker row of one run day (before it is merged into its history)."""
    return _run(spark, tables_dir, as_of).pharmacy_amount_tracker
