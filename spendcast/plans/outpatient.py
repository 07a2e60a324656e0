"""Outpatient reports: daily projection, allocation, variance and valuation.

Facts are made current and mapped once, then reduced once to a daily
aggregate at (date, period, category, subcategory, zone, subzone). Every
report below reads that aggregate, so the work after the first shuffle grows
with series x days and budget keys, not with fact rows. ``OutpatientRun``
holds the shared frames for one as-of date; a job may ``persist`` the
aggregate so the four reports reuse it.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendcast.functions.columns import period_of, rint_long, round_even, trim_ws
from spendcast.operators import budget as B
from spendcast.operators import facts, forecast, rates
from spendcast.operators.calendar import holiday_calendar, month_days, with_day_flags
from spendcast.session import materialize
from spendcast.sources.tables import Tables

DEFAULT_AS_OF = dt.date(2026, 9, 15)
# Allocation and valuation of the current period start after this day of the month.
SHOW_AFTER_DAY = 10
# First period of the valuation report.
DEFAULT_VALUATION_START = "202607"

K = B.K


class OutpatientRun:
    """Shared, lazily built frames of one outpatient run at ``as_of``."""

    def __init__(self, tables: Tables, as_of: dt.date = DEFAULT_AS_OF, facts_override: DataFrame | None = None):
        self.tables = tables
        self.spark: SparkSession = tables.spark
        self.as_of = as_of
        self.period = period_of(as_of)
        self._facts_override = facts_override

    # -- facts -------------------------------------------------------------
    @cached_property
    def current(self) -> DataFrame:
        raw = self._facts_override if self._facts_override is not None else self.tables["outpatient_auth"]
        return facts.current_lines(raw, self.as_of)

    @cached_property
    def mapped(self) -> DataFrame:
        return facts.map_taxonomy(self.current, self.tables["code_maps"])

    @cached_property
    def fine(self) -> DataFrame:
        """Facts reduced once per run; every report below reads this checkpointed aggregate."""
        return materialize(facts.fine_daily(self.mapped))

    @cached_property
    def series(self) -> DataFrame:
        return facts.series_daily(self.fine)

    @cached_property
    def calendar(self) -> DataFrame:
        return holiday_calendar(self.tables["special_days"])

    # -- daily projection --------------------------------------------------
    @cached_property
    def profile(self) -> DataFrame:
        return forecast.weekday_profile(self.series, self.calendar, self.as_of)

    @cached_property
    def spine(self) -> DataFrame:
        return forecast.month_spine(self.series, self.profile, self.as_of)

    @cached_property
    def daily(self) -> DataFrame:
        """Daily report with the projection columns still attached."""
        budget = B.attach_period_budget(self.tables["budget_sheet"], self.period)
        return daily_projection(self.spine, self.calendar, budget)

    @cached_property
    def outpatient_daily(self) -> DataFrame:
        return forecast.finish_daily(self.daily, self.as_of)

    @cached_property
    def month_end(self) -> DataFrame:
        return forecast.month_end_value(self.outpatient_daily, self.as_of)

    # -- allocation and valuation -----------------------------------------
    @cached_property
    def budget_rows(self) -> DataFrame:
        return B.keyed_budget(self.tables["budget_sheet"], "outpatient")

    @cached_property
    def budget_vs_actual(self) -> DataFrame:
        return B.budget_vs_actual(self.budget_rows, facts.key_totals(self.fine))

    @cached_property
    def historical_share(self) -> DataFrame:
        return historical_share(self.fine, self.period)

    @cached_property
    def allocate_projection(self) -> DataFrame:
        close = self.month_end.select("subcategory", F.col("close").alias("total"))
        return allocate_projection(self.budget_vs_actual, self.historical_share, close, self.as_of)

    @cached_property
    def rate_card(self) -> DataFrame:
        return rates.build_rate_card(self.tables["rate_sheets_wide"], self.tables["rate_factors"])

    @cached_property
    def lagged_rates(self) -> DataFrame:
        return rates.lagged_rate_lookup(self.allocate_projection, self.rate_card)

    @cached_property
    def variance_detail(self) -> DataFrame:
        """Allocation rows with remaining, gaps and deviation (before hiding)."""
        return variance_detail(self.allocate_projection, self.lagged_rates, self.as_of)

    @cached_property
    def outpatient_variance(self) -> DataFrame:
        return self.variance_detail.select(
            *K, "budget", "actual", "projected", "remaining", "gap", "gap_total"
        )

    @cached_property
    def variance_valuation(self) -> DataFrame:
        return self.variance_detail.select(*K, "deviation", "remaining", "gap", "gap_total")

    def outpatient_valuation(self, start_period: str = DEFAULT_VALUATION_START) -> DataFrame:
        return valuation(self.allocate_projection, self.lagged_rates, start_period, self.period)

    @cached_property
    def outpatient_other(self) -> DataFrame:
        return outpatient_other(self.current)


def daily_projection(spine: DataFrame, calendar: DataFrame, budget: DataFrame) -> DataFrame:
    """Actual, special-day forecast, budget and the spliced running projection of each spine day."""
    flagged = with_day_flags(spine, calendar)
    base = flagged.select(
        "date",
        "category",
        "subcategory",
        F.col("actual").cast("long").alias("actual"),
        F.coalesce(forecast.adjust_for_special_days(F.col("mean_qty")), F.lit(0).cast("long")).alias("forecast"),
    ).join(budget, "subcategory", "left")
    return forecast.splice_after_last_actual(base)


def allocate_projection(budget_vs_actual: DataFrame, shares: DataFrame, closes: DataFrame,
                        as_of: dt.date) -> DataFrame:
    """Spread each subcategory's month-end close over its budget rows by historical share.

    Current-period rows get ``rint(total * share)`` after day ``SHOW_AFTER_DAY``
    (0 before); other periods keep their actual. Rows are then summed by key,
    so repeated budget keys add up and rounded parts need not sum to the total.
    """
    period = period_of(as_of)
    rows = (
        budget_vs_actual.join(
            shares.select("category", "subcategory", "zone", "subzone", "share"),
            ["category", "subcategory", "zone", "subzone"], "left",
        )
        .join(closes.select("subcategory", F.col("total").alias("_total")), "subcategory", "left")
        .withColumn("_share", F.coalesce("share", F.lit(0.0)))
        .withColumn("_total", F.coalesce("_total", F.lit(0)))
    )
    current = F.col("period") == F.lit(period)
    in_period = rint_long(F.col("_total") * F.col("_share")) if as_of.day > SHOW_AFTER_DAY else F.lit(0).cast("long")
    projected = F.when(current, in_period).otherwise(F.col("actual"))
    return (
        rows.withColumn("projected", projected.cast("long"))
        .groupBy(*K)
        .agg(
            F.sum("budget").alias("budget"),
            F.sum("actual").cast("long").alias("actual"),
            F.sum("projected").cast("long").alias("projected"),
        )
    )


def _shown(period: str, as_of: dt.date):
    return (F.col("period") < F.lit(period)) | (
        (F.col("period") == F.lit(period)) & F.lit(as_of.day > SHOW_AFTER_DAY)
    )


def variance_detail(alloc: DataFrame, lagged: DataFrame, as_of: dt.date) -> DataFrame:
    """Remaining quantity, valued gap to budget and relative deviation per key.

    A null factor makes a product 0. Remaining and gaps are shown only for
    closed periods, and for the current one after day ``SHOW_AFTER_DAY``.
    """
    period = period_of(as_of)
    rows = alloc.join(lagged, K, "left")
    gap_total = F.coalesce(
        F.col("conversion") * F.col("unit_value") * (F.col("projected") - F.col("budget")), F.lit(0.0)
    )
    shown = _shown(period, as_of)
    deviation = round_even(F.try_divide(F.col("projected"), F.col("budget")) - F.lit(1.0), 6)
    return rows.select(
        *K,
        "budget",
        "actual",
        "projected",
        F.when(shown, F.col("projected") - F.col("actual")).otherwise(F.lit(0)).cast("long").alias("remaining"),
        F.when(shown, F.coalesce(F.col("multiplier") * gap_total, F.lit(0.0))).otherwise(F.lit(0.0)).alias("gap"),
        F.when(shown, gap_total).otherwise(F.lit(0.0)).alias("gap_total"),
        F.when(F.col("budget") != 0, deviation).alias("deviation"),
    )


def valuation(alloc: DataFrame, lagged: DataFrame, start_period: str, period: str) -> DataFrame:
    """Money value (conversion x unit value x quantity x multiplier) of actual, projected and budget."""
    rows = alloc.filter(
        (F.col("period") >= F.lit(start_period)) & (F.col("period") <= F.lit(period))
    ).join(lagged, K, "left")
    factor = F.col("conversion") * F.col("unit_value")

    def value(c: str):
        return F.coalesce(factor * F.col(c) * F.col("multiplier"), F.lit(0.0))

    return rows.select(
        *K,
        value("actual").alias("actual_value"),
        value("projected").alias("projected_value"),
        value("budget").alias("budget_value"),
    )


def historical_share(fine: DataFrame, period: str) -> DataFrame:
    """Share of each zone in its subcategory's quantity over periods before ``period``."""
    keys = ["category", "subcategory", "zone", "subzone"]
    past = fine.filter(F.col("period") < F.lit(period)).dropna(subset=keys + ["period"])
    per_zone = past.groupBy(*keys).agg(F.sum("qty").alias("qty"))
    total = F.sum("qty").over(Window.partitionBy("subcategory"))
    return per_zone.select(*keys, "qty", F.try_divide(F.col("qty"), F.when(total != 0, total)).alias("share"))


def outpatient_other(current: DataFrame) -> DataFrame:
    """Service detail per source taxonomy, geography, period and service."""
    keys = ["source_category", "source_subcategory", "zone", "subzone", "period", "item_id", "item_desc"]
    return (
        current.withColumn("period", trim_ws("period"))
        .groupBy(*keys)
        .agg(F.coalesce(F.sum("qty"), F.lit(0.0)).alias("qty"))
    )


def conform_columns(outpatient_auth: DataFrame) -> DataFrame:
    """Rename the extract's columns into the fact schema, keys first, nothing filtered."""
    return outpatient_auth.select(
        F.col("process_date").alias("date"),
        trim_ws("period").alias("period"),
        "source_category",
        "source_subcategory",
        "zone",
        "subzone",
        "qty",
    )


def holiday_adjusted_month(run: OutpatientRun) -> DataFrame:
    """Forecast of every day of the as-of month for every series with a weekday mean."""
    return forecast.holiday_adjust(month_days(run.spark, run.as_of), run.profile, run.calendar)


# -- query entry points: (spark, tables_dir) -> DataFrame ---------------------

def _run(spark: SparkSession, tables_dir: str, as_of: dt.date) -> OutpatientRun:
    return OutpatientRun(Tables(spark, tables_dir), as_of)


def outpatient_daily_report(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Daily actual, forecast, running actual, running projection and budget per subcategory."""
    return _run(spark, tables_dir, as_of).outpatient_daily


def grouped_totals_report(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Current outpatient lines reduced to daily totals at the full key."""
    return facts.grouped_totals(_run(spark, tables_dir, as_of).fine)


def map_taxonomy_report(spark, tables_dir):
    """Every outpatient line mapped to the budget taxonomy (repeats kept)."""
    t = Tables(spark, tables_dir)
    return facts.map_taxonomy(t["outpatient_auth"], t["code_maps"])


def weekday_profile_report(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Rounded weekday mean per series over the 30 days before the as-of date."""
    return _run(spark, tables_dir, as_of).profile.select("category", "subcategory", F.col("weekday").cast("int"), "mean_qty")


def holiday_adjust_report(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Weekday-mean forecast of each day of the as-of month scaled for special days."""
    return holiday_adjusted_month(_run(spark, tables_dir, as_of))


def month_spine_report(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Every day of the anchor month for every series, with actual and weekday mean."""
    return _run(spark, tables_dir, as_of).spine


def splice_after_last_actual_report(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Running projection that follows actuals to the last positive day, then forecasts."""
    return _run(spark, tables_dir, as_of).daily.select("date", "category", "subcategory", "projected")


def running_actual_report(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Month-to-date running quantity per series for every day with activity."""
    run = _run(spark, tables_dir, as_of)
    return facts.running_actual(run.series)


def attach_period_budget_report(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Current-period outpatient budget per subcategory, truncated."""
    return B.attach_period_budget(Tables(spark, tables_dir)["budget_sheet"], period_of(as_of))


def budget_vs_actual_report(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Every outpatient budget row with the actual quantity at its key."""
    return _run(spark, tables_dir, as_of).budget_vs_actual.select(
        "row_no", *K, "budget", "actual"
    )


def month_end_value_report(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Closing projection per subcategory and its running actual as of yesterday."""
    return _run(spark, tables_dir, as_of).month_end


def historical_share_report(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Each zone's share of its subcategory's quantity before the current period."""
    return _run(spark, tables_dir, as_of).historical_share


def allocate_projection_report(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Month-end projection spread over zones by historical share."""
    return _run(spark, tables_dir, as_of).allocate_projection


def outpatient_variance_report(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Budget, actual, projection, remaining quantity and valued gap per key."""
    return _run(spark, tables_dir, as_of).outpatient_variance


def variance_valuation_report(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Relative deviation, remaining quantity and valued gap per key."""
    return _run(spark, tables_dir, as_of).variance_valuation


def lagged_rate_lookup_report(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Rates of each budget key with the previous month's conversion."""
    return _run(spark, tables_dir, as_of).lagged_rates


def build_rate_card_report(spark, tables_dir):
    """The assembled outpatient rate card."""
    t = Tables(spark, tables_dir)
    return rates.build_rate_card(t["rate_sheets_wide"], t["rate_factors"])


def unpivot_periods_report(spark, tables_dir):
    """Wide rate sheets turned into one row per key and period."""
    return rates.unpivot_periods(Tables(spark, tables_dir)["rate_sheets_wide"])


def pivot_periods_report(spark, tables_dir):
    """Mean stock per zone and subzone, one column per period."""
    return rates.pivot_periods(Tables(spark, tables_dir)["rate_factors"])


def expected_volume_report(spark, tables_dir):
    """Usage rate times mean stock per key and period."""
    t = Tables(spark, tables_dir)
    return rates.expected_volume(t["rate_sheets_wide"], t["rate_factors"])


def outpatient_valuation_report(spark, tables_dir, as_of=DEFAULT_AS_OF, start_period=DEFAULT_VALUATION_START):
    """Money value of actual, projected and budget quantities from a start period."""
    return _run(spark, tables_dir, as_of).outpatient_valuation(start_period)


def outpatient_other_report(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Service detail per source taxonomy, geography, period and service."""
    return _run(spark, tables_dir, as_of).outpatient_other


def conform_columns_report(spark, tables_dir):
    """The outpatient extract renamed into the fact schema."""
    return conform_columns(Tables(spark, tables_dir)["outpatient_auth"])


def ordered_report(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """The variance report in key order (binary text order, nulls first)."""
    return _run(spark, tables_dir, as_of).outpatient_variance.orderBy(
        *[F.col(c).asc_nulls_first() for c in K]
    )


def period_scaffold(budget_sheet: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Each budgeted key repeated for every first-of-month in ``[lo, hi]``."""
    keys = budget_sheet.filter(F.col("sheet") == "outpatient").select(
        "category", "subcategory", "zone", "subzone"
    ).distinct()
    first = lo if lo.day == 1 else (lo.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    if first > hi:
        return keys.select("*", F.lit(None).cast("date").alias("month_start")).filter(F.lit(False))
    months = F.sequence(F.lit(first), F.lit(hi), F.expr("interval 1 month"))
    return keys.select("*", F.explode(months).alias("month_start"))


def period_scaffold_report(spark, tables_dir, lo=dt.date(2026, 1, 1), hi=dt.date(2026, 12, 31)):
    """Every budgeted outpatient key for every month start in a date range."""
    return period_scaffold(Tables(spark, tables_dir)["budget_sheet"], lo, hi)
