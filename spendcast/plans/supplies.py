"""Supplies reports: class summary, daily business-day run rate, wholesale and credit notes.

The daily report covers one month: the data's own month, found from its
earliest date. Its rows are the month's (date, origin) totals plus filler
rows for days without any data, so the work is bounded by days x origins.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendcast.functions.columns import period_of, trim_ws
from spendcast.operators import budget as B
from spendcast.operators.calendar import (
    business_day_index,
    days_of_anchor,
    holiday_calendar,
    is_business_day,
    with_day_flags,
)
from spendcast.operators.forecast import attach_one_row
from spendcast.session import materialize
from spendcast.sources.tables import Tables

DEFAULT_AS_OF = dt.date(2026, 9, 15)
# The supply type sold by wholesalers.
WHOLESALE_TYPE = "SPECIAL MEDICATION"
# Creditors whose supplies are classed as food.
DEFAULT_FOOD_CREDITORS = ("318204", "552917", "610043", "774120", "905531", "129876", "443019", "867305")
# Origins that get a run rate and filler rows.
STANDARD_ORIGINS = ("Outpatient", "Inpatient")


def classify_supplies(supply_auth: DataFrame, food_creditors: Sequence[str] = DEFAULT_FOOD_CREDITORS) -> DataFrame:
    """Class each supplies line (first match wins): Wholesale, Food or Other."""
    rows = supply_auth.dropDuplicates().withColumn("creditor_id", trim_ws("creditor_id")).withColumn(
        "period", trim_ws("period")
    )
    klass = (
        F.when(F.col("supply_type") == F.lit(WHOLESALE_TYPE), F.lit("Wholesale"))
        .when(F.col("creditor_id").isin(*food_creditors), F.lit("Food"))
        .otherwise(F.lit("Other"))
    )
    return rows.select(
        "line_id", "process_date", "period", "supply_type", "origin", "creditor_id",
        klass.alias("supply_class"), "qty", "amount",
    )


def normalize_keys(supply_auth: DataFrame) -> DataFrame:
    """Supplies join keys and periods as trimmed text (null stays null)."""
    return supply_auth.select("line_id", trim_ws("creditor_id").alias("creditor_id"), trim_ws("period").alias("period"))


def supplies_credit_notes(credit_notes: DataFrame) -> DataFrame:
    """Cleaned credit-note detail; a missing amount becomes 0."""
    return credit_notes.select(
        trim_ws("period").alias("period"),
        F.col("received_date").alias("date"),
        trim_ws("creditor_id").alias("creditor_id"),
        "creditor_desc",
        "document_no",
        F.coalesce(F.col("amount"), F.lit(0).cast("decimal(18,2)")).cast("decimal(18,2)").alias("amount"),
    )


def supplies_budget(budget_sheet: DataFrame) -> DataFrame:
    return B.coerce_budget(budget_sheet, ["supplies"]).select(
        "row_no",
        trim_ws("supply_class").alias("supply_class"),
        trim_ws("origin").alias("origin"),
        trim_ws("period").alias("period"),
        "budget",
    )


def first_budget_per_origin(budget_sheet: DataFrame, period: str) -> DataFrame:
    """The lowest-``row_no`` budget row of each origin in ``period``, whatever its class."""
    rows = supplies_budget(budget_sheet).filter(
        (F.col("period") == F.lit(period)) & F.col("origin").isNotNull()
    )
    first = F.min_by(F.struct("row_no", "supply_class", "budget"), "row_no")
    return rows.groupBy("origin").agg(first.alias("_f")).select(
        "origin", "_f.row_no", "_f.supply_class", "_f.budget"
    )


class SuppliesRun:
    def __init__(self, tables: Tables, as_of: dt.date = DEFAULT_AS_OF,
                 food_creditors: Sequence[str] = DEFAULT_FOOD_CREDITORS,
                 supplies: DataFrame | None = None, daily_supplies: DataFrame | None = None,
                 credit_notes: DataFrame | None = None):
        self.tables = tables
        self.spark: SparkSession = tables.spark
        self.as_of = as_of
        self.period = period_of(as_of)
        self.food_creditors = tuple(food_creditors)
        self._supplies = supplies
        self._daily_supplies = daily_supplies
        self._credit_notes = credit_notes

    @cached_property
    def classified(self) -> DataFrame:
        src = self._supplies if self._supplies is not None else self.tables["supply_auth"]
        return classify_supplies(src, self.food_creditors)

    @cached_property
    def classified_daily(self) -> DataFrame:
        if self._daily_supplies is None:
            return self.classified
        return classify_supplies(self._daily_supplies, self.food_creditors)

    @cached_property
    def calendar(self) -> DataFrame:
        return holiday_calendar(self.tables["special_days"])

    @staticmethod
    def _reduce(classified: DataFrame) -> DataFrame:
        return materialize(
            classified.groupBy("process_date", "period", "supply_class", "origin").agg(
                F.sum(F.coalesce(F.col("amount"), F.lit(0).cast("decimal(18,2)"))).alias("amount"),
                F.sum(F.coalesce(F.col("qty"), F.lit(0.0))).alias("qty"),
            )
        )

    @cached_property
    def fine(self) -> DataFrame:
        """Classified lines reduced once per run to (date, period, class, origin) totals."""
        return self._reduce(self.classified)

    @cached_property
    def fine_daily(self) -> DataFrame:
        if self._daily_supplies is None:
            return self.fine
        return self._reduce(self.classified_daily)

    @cached_property
    def data(self) -> DataFrame:
        """(date, origin) totals of the current period."""
        rows = self.fine_daily.filter(
            (F.col("period") == F.lit(self.period))
            & F.col("process_date").isNotNull()
            & F.col("origin").isNotNull()
        )
        return rows.groupBy(F.col("process_date").alias("date"), "origin").agg(
            F.sum("amount").alias("amount"), F.sum("qty").alias("qty")
        )

    @cached_property
    def month(self) -> DataFrame:
        """Every day of the data's month (earliest data date, else the as-of month), indexed."""
        anchor = self.data.agg(F.coalesce(F.min("date"), F.lit(self.as_of)).alias("anchor"))
        return business_day_index(days_of_anchor(anchor), self.calendar, self.as_of)

    @cached_property
    def fill_empty_days(self) -> DataFrame:
        empty = self.month.select("date").join(self.data.select("date"), "date", "left_anti")
        return empty.select(
            "date",
            F.explode(F.array(*[F.lit(o) for o in STANDARD_ORIGINS])).alias("origin"),
            F.lit(0.0).alias("amount"),
            F.lit(0.0).alias("qty"),
        )

    @cached_property
    def run_rate(self) -> DataFrame:
        """Per origin: total amount, elapsed business days, daily rate."""
        elapsed = (
            self.data.select("date").distinct()
            .join(self.month.filter("is_business"), "date", "inner")
            .agg(F.coalesce(F.max("business_day_no"), F.lit(0)).cast("int").alias("elapsed"))
        )
        origins = self.data.select("origin", "amount").unionByName(
            self.fill_empty_days.select("origin", F.lit(0).cast("decimal(38,2)").alias("amount"))
        ).groupBy("origin").agg(F.sum("amount").cast("double").alias("amount"))
        standard = F.col("origin").isin(*STANDARD_ORIGINS) & (F.col("elapsed") > 0)
        return attach_one_row(origins, elapsed).select(
            "origin",
            "amount",
            "elapsed",
            F.when(standard, F.col("amount") / F.col("elapsed")).otherwise(F.lit(0.0)).alias("rate"),
        )

    @cached_property
    def supplies_daily(self) -> DataFrame:
        rows = self.data.withColumn("amount", F.col("amount").cast("double")).unionByName(self.fill_empty_days)
        flagged = with_day_flags(rows, self.calendar).withColumn("_business", is_business_day())
        rated = flagged.join(self.run_rate.select("origin", "rate"), "origin", "left")
        from_as_of = F.col("date") >= F.lit(self.as_of)
        forecast = F.when(from_as_of, F.coalesce(F.col("rate"), F.lit(0.0))).otherwise(F.lit(0.0))
        rated = rated.withColumn("forecast", forecast).withColumn(
            "_effective", F.when(F.col("_business"), F.col("forecast")).otherwise(F.lit(0.0))
        )
        run = Window.partitionBy("origin").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        whole = Window.partitionBy("origin")
        running_amount = F.sum("amount").over(run)
        budget = first_budget_per_origin(self.tables["budget_sheet"], self.period).select("origin", "budget")
        return rated.join(budget, "origin", "left").select(
            "date",
            "origin",
            "amount",
            "qty",
            "forecast",
            F.when(~from_as_of, running_amount).alias("cum_actual"),
            F.when(from_as_of, running_amount + F.sum("_effective").over(run)).alias("cum_projected"),
            "budget",
            F.sum(F.col("amount") + F.col("_effective")).over(whole).alias("month_close"),
        )

    @cached_property
    def business_day_run_rate(self) -> DataFrame:
        close = self.supplies_daily.groupBy("origin").agg(F.first("month_close").alias("month_close"))
        return self.run_rate.join(close, "origin", "inner").select(
            "origin", "amount", "elapsed", "rate", "month_close"
        )

    @cached_property
    def supplies_summary(self) -> DataFrame:
        rows = supplies_budget(self.tables["budget_sheet"])
        totals = self.fine.groupBy("supply_class", trim_ws("origin").alias("origin"), "period").agg(
            F.sum("amount").cast("double").alias("_amount"), F.sum("qty").alias("_qty")
        )
        close = self.supplies_daily.groupBy("origin").agg(F.first("month_close").alias("_close"))
        joined = rows.join(totals, ["supply_class", "origin", "period"], "left").join(close, "origin", "left")
        amount = F.coalesce(F.col("_amount"), F.lit(0.0))
        return joined.select(
            F.lit("supplies").alias("line"),
            "supply_class",
            "origin",
            "period",
            "budget",
            amount.alias("amount"),
            F.coalesce(F.col("_qty"), F.lit(0.0)).alias("qty"),
            F.when(F.col("period") == F.lit(self.period), F.col("_close")).otherwise(amount).alias("projected_amount"),
        )

    @cached_property
    def credit_notes(self) -> DataFrame:
        src = self._credit_notes if self._credit_notes is not None else self.tables["credit_notes"]
        return supplies_credit_notes(src)

    @cached_property
    def supplies_wholesale(self) -> DataFrame:
        wholesale = self.supplies_summary.filter(F.col("supply_class") == "Wholesale").groupBy("period").agg(
            *[F.sum(F.coalesce(F.col(c), F.lit(0.0))).alias(c) for c in ("qty", "amount", "projected_amount", "budget")]
        )
        notes = self.credit_notes.groupBy("period").agg(F.sum("amount").cast("double").alias("credit_note_amount"))
        note_budget = (
            B.coerce_budget(self.tables["budget_sheet"], ["credit_notes"])
            .groupBy(trim_ws("period").alias("period"))
            .agg(F.sum("budget").alias("credit_note_budget"))
        )
        return wholesale.join(notes, "period", "left").join(note_budget, "period", "left").select(
            "period", "qty", "amount", "projected_amount", "budget",
            F.coalesce(F.col("credit_note_amount"), F.lit(0.0)).alias("credit_note_amount"),
            F.coalesce(F.col("credit_note_budget"), F.lit(0.0)).alias("credit_note_budget"),
        )


def creditor_concentration(supply_auth: DataFrame) -> DataFrame:
    """Each creditor's amount in a period, its share of the period's total, and its position by amount.

    Lines without a creditor form a row of their own. Shares are null where
    the period's total is not positive; equal amounts share a position.
    """
    lines = supply_auth.dropDuplicates().withColumn("period", trim_ws("period")).withColumn("creditor_id", trim_ws("creditor_id"))
    sums = lines.filter(F.col("period").isNotNull()).groupBy("period", "creditor_id").agg(
        F.max(F.when(F.col("creditor_id").isNotNull(), F.col("creditor_desc"))).alias("creditor_desc"),
        F.sum(F.coalesce(F.col("amount"), F.lit(0).cast("decimal(18,2)"))).alias("total"),
    )
    by_amount = Window.partitionBy("period").orderBy(F.desc("total"))
    up_to_equal = by_amount.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    whole = F.sum("total").over(Window.partitionBy("period")).cast("double")

    def share(amount):
        return F.when(whole > 0, amount.cast("double") / whole)

    return sums.select(
        "period", "creditor_id", "creditor_desc", F.col("total").cast("double").alias("amount"),
        share(F.col("total")).alias("share"),
        F.rank().over(by_amount).cast("long").alias("position"),
        share(F.sum("total").over(up_to_equal)).alias("cum_share"),
    )


def _run(spark, tables_dir, as_of):
    return SuppliesRun(Tables(spark, tables_dir), as_of)


def classify_supplies_report(spark, tables_dir, food_creditors=DEFAULT_FOOD_CREDITORS):
    """Each supplies line classed as wholesale, food or other."""
    return classify_supplies(Tables(spark, tables_dir)["supply_auth"], food_creditors)


def normalize_keys_report(spark, tables_dir):
    """Supplies creditor ids and periods as trimmed text."""
    return normalize_keys(Tables(spark, tables_dir)["supply_auth"])


def business_day_index_report(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Business-day numbering of the as-of month."""
    t = Tables(spark, tables_dir)
    anchor = spark.range(1).select(F.lit(as_of).alias("anchor"))
    return business_day_index(days_of_anchor(anchor), holiday_calendar(t["special_days"]), as_of)


def fill_empty_days_report(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Filler rows for days of the supplies month without data for any origin."""
    return _run(spark, tables_dir, as_of).fill_empty_days


def business_day_run_rate_report(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Supplies amount per elapsed business day and the implied month close."""
    return _run(spark, tables_dir, as_of).business_day_run_rate


def first_budget_per_origin_report(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """First current-period supplies budget row per origin."""
    return first_budget_per_origin(Tables(spark, tables_dir)["budget_sheet"], period_of(as_of))


def supplies_daily_report(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Daily supplies amount per origin with its linear business-day projection."""
    return _run(spark, tables_dir, as_of).supplies_daily


def supplies_summary_report(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Supplies budget against amount and quantity by class, origin and period."""
    return _run(spark, tables_dir, as_of).supplies_summary


def supplies_wholesale_report(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Wholesale supplies per period with credit notes and their budget."""
    return _run(spark, tables_dir, as_of).supplies_wholesale


def supplies_credit_notes_report(spark, tables_dir):
    """Cleaned credit-note detail."""
    return supplies_credit_notes(Tables(spark, tables_dir)["credit_notes"])


def creditor_concentration_report(spark, tables_dir):
    """Dependence on single suppliers: share of supplies amount per creditor and period."""
    return creditor_concentration(Tables(spark, tables_dir)["supply_auth"])
