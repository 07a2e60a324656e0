"""Cross-line views and audits of the extracts: execution overview, coverage, revisions,
late deliveries, projection drift, forecast backtest and distinct services.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.functions.columns import trim_ws
from spendcast.operators import facts, replay
from spendcast.operators.calendar import holiday_calendar
from spendcast.plans import quality
from spendcast.plans.outpatient import DEFAULT_AS_OF, OutpatientRun
from spendcast.plans.pharmacy import PharmacyRun
from spendcast.plans.supplies import SuppliesRun
from spendcast.sources.tables import Tables

# Days between authorisation and delivery from which a row counts as late.
DEFAULT_LATE_DAYS = 7


def budget_execution_overview(tables: Tables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Budget, actual and projection per business line, measure and period."""
    out = OutpatientRun(tables, as_of).outpatient_variance
    ph = PharmacyRun(tables, as_of)
    sup = SuppliesRun(tables, as_of).supplies_summary

    def shape(df, line, measure, actual, projected):
        return df.select(
            F.lit(line).alias("line"), F.lit(measure).alias("measure"), "period",
            F.col("budget").cast("double").alias("budget"),
            F.col(actual).cast("double").alias("actual"),
            F.col(projected).cast("double").alias("projected"),
        )

    rows = (
        shape(out, "outpatient", "quantity", "actual", "projected")
        .unionByName(shape(ph.pharmacy_quantity, "pharmacy", "quantity", "actual", "projected"))
        .unionByName(shape(ph.pharmacy_amount, "pharmacy", "amount", "amount", "projected_amount"))
        .unionByName(shape(sup, "supplies", "amount", "amount", "projected_amount"))
    )
    return rows.groupBy("line", "measure", "period").agg(
        F.sum("budget").alias("budget"), F.sum("actual").alias("actual"), F.sum("projected").alias("projected")
    )


def zone_coverage_audit(tables: Tables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Geography with activity but no budget, for outpatient and pharmacy."""
    budget = tables["budget_sheet"]
    run = OutpatientRun(tables, as_of)
    outpatient = quality.unreferenced_zones(run.fine, budget.filter(F.col("sheet") == "outpatient"))
    pharmacy = quality.unreferenced_zones(
        PharmacyRun(tables, as_of).fine, budget.filter(F.col("sheet") == "pharmacy_qty")
    )
    return outpatient.select(F.lit("outpatient").alias("line"), "*").unionByName(
        pharmacy.select(F.lit("pharmacy").alias("line"), "*")
    )


def revision_audit(outpatient_auth: DataFrame) -> DataFrame:
    """Lines delivered in more than one batch, with their first and latest quantities.

    Lines with several batches are found from two columns first; only their
    rows are then compared as a whole. A batch with one row of a line keeps
    its quantity, null included; several different rows are summed.
    """
    several = (
        outpatient_auth.groupBy("line_id")
        .agg(F.min("batch_date").alias("_first"), F.max("batch_date").alias("_last"))
        .filter("_first < _last")
    )
    total = F.sum(F.coalesce(F.col("qty"), F.lit(0.0)))
    per_batch = (
        outpatient_auth.join(several, "line_id", "left_semi")
        .dropDuplicates()
        .groupBy("line_id", "batch_date")
        .agg(F.when(F.count("*") == 1, F.max("qty")).otherwise(total).alias("qty"))
    )
    lines = per_batch.groupBy("line_id").agg(
        F.count("*").alias("batches"),
        F.min("batch_date").alias("first_batch"),
        F.max("batch_date").alias("last_batch"),
        F.min_by("qty", "batch_date").alias("first_qty"),
        F.max_by("qty", "batch_date").alias("last_qty"),
    )
    return lines.filter(F.col("batches") > 1).withColumn("changed", ~F.col("first_qty").eqNullSafe(F.col("last_qty")))


def late_arrival_report(outpatient_auth: DataFrame, pharmacy_auth: DataFrame,
                        lag_days: int = DEFAULT_LATE_DAYS) -> DataFrame:
    """Per source and extract day: rows, rows a week or more late, oldest date, null dates."""
    def per_batch(df: DataFrame, source: str) -> DataFrame:
        late = F.col("process_date") <= F.date_sub("batch_date", lag_days)
        return df.groupBy("batch_date").agg(
            F.count("*").alias("rows"),
            F.count_if(late).alias("late_rows"),
            F.min("process_date").alias("oldest_date"),
            F.count_if(F.col("process_date").isNull()).alias("null_dates"),
        ).select(F.lit(source).alias("source"), "*")

    return per_batch(outpatient_auth, "outpatient").unionByName(per_batch(pharmacy_auth, "pharmacy"))


def replayed_closes(tables: Tables, lo: dt.date, hi: dt.date) -> DataFrame:
    """Month-end close per (as_of, subcategory) for every as-of day in ``[lo, hi]``, data as known then."""
    hist = replay.visible_daily_totals(tables["outpatient_auth"], tables["code_maps"], lo, hi)
    daily = replay.replay_daily(
        hist, holiday_calendar(tables["special_days"]), replay.budget_by_period(tables["budget_sheet"])
    )
    return replay.replay_month_end(daily)


def projection_drift(tables: Tables, lo: dt.date, hi: dt.date) -> DataFrame:
    """Close per run day and subcategory, and its change from the day before."""
    closes = replayed_closes(tables, lo, hi)
    before = closes.select(
        F.date_add("as_of", 1).alias("as_of"), "subcategory", F.col("close").alias("_prev")
    )
    return closes.join(before, ["as_of", "subcategory"], "left").select(
        "as_of", "subcategory", "close", (F.col("close") - F.col("_prev")).cast("long").alias("change")
    )


def forecast_backtest(tables: Tables, lo_period: str, hi_period: str,
                      final_as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Replay the month-close projection on every day of past months against what each month reached."""
    lo = dt.date(int(lo_period[:4]), int(lo_period[4:]), 1)
    hi_first = dt.date(int(hi_period[:4]), int(hi_period[4:]), 1)
    hi = (hi_first.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
    closes = replayed_closes(tables, lo, hi)
    run = OutpatientRun(tables, final_as_of)
    final = run.series.groupBy(F.trunc("date", "month").alias("_month"), "subcategory").agg(
        F.sum("qty").alias("_final")
    )
    joined = closes.withColumn("_month", F.trunc("as_of", "month")).join(final, ["_month", "subcategory"], "left")
    fin = F.coalesce(F.col("_final"), F.lit(0.0)).cast("long")
    error = (F.col("close") - fin).cast("long")
    return joined.select(
        "as_of", "subcategory", "close", fin.alias("final"), error.alias("error"),
        F.try_divide(F.abs(error).cast("double"), F.when(fin != 0, fin.cast("double"))).alias("ape"),
    )


# Sketch size: 2^14 buckets, about 0.8 % relative standard error once the sketch leaves
# its exact small-count modes.
HLL_LG_K = 14


def approx_distinct_services(tables: Tables, as_of: dt.date = DEFAULT_AS_OF, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct services per zone, subzone and period from mergeable HLL sketches.

    Each group keeps one fixed-size sketch, so memory does not grow with the
    number of services; small groups are counted exactly by the sketch's
    list and set modes. The sketches can be unioned to roll periods up.
    """
    cur = facts.current_lines(tables["outpatient_auth"], as_of).withColumn("period", trim_ws("period"))
    rows = cur.dropna(subset=["zone", "subzone", "period", "item_id"])
    return rows.groupBy("zone", "subzone", "period").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("item_id", lg_k)).cast("long").alias("services")
    )


# -- query entry points -----------------------------------------------------------

def budget_execution_overview_report(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Budget, actual and projection per line, measure and period."""
    return budget_execution_overview(Tables(spark, tables_dir), as_of)


def zone_coverage_audit_report(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Zones with activity but no budget, for outpatient and pharmacy."""
    return zone_coverage_audit(Tables(spark, tables_dir), as_of)


def revision_audit_report(spark, tables_dir):
    """Outpatient lines delivered again in later extracts."""
    return revision_audit(Tables(spark, tables_dir)["outpatient_auth"])


def late_arrival_by_batch(spark, tables_dir, lag_days=DEFAULT_LATE_DAYS):
    """Late delivery per source and extract day."""
    t = Tables(spark, tables_dir)
    return late_arrival_report(t["outpatient_auth"], t["pharmacy_auth"], lag_days)


def projection_drift_report(spark, tables_dir, lo=dt.date(2026, 9, 1), hi=dt.date(2026, 9, 15)):
    """Day-to-day movement of each subcategory's projected month close."""
    return projection_drift(Tables(spark, tables_dir), lo, hi)


def forecast_backtest_report(spark, tables_dir, lo="202501", hi="202608"):
    """Accuracy of the replayed daily month-close projection over past months."""
    return forecast_backtest(Tables(spark, tables_dir), lo, hi)


def approx_distinct_services_report(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Approximate distinct services per zone, subzone and period."""
    return approx_distinct_services(Tables(spark, tables_dir), as_of)



# Share over budget from which a projected close is flagged.
DEFAULT_OVERRUN_TOLERANCE = 0.05


def budget_overrun_watch(tables: Tables, as_of: dt.date = DEFAULT_AS_OF,
                         tolerance: float = DEFAULT_OVERRUN_TOLERANCE) -> DataFrame:
    """Projected month close against the period budget for every daily-projected series.

    One row per outpatient subcategory and for the pharmacy series: the close
    of the daily projection, the truncated period budget, the overrun (close -
    budget), their ratio (null without a positive budget) and whether the close
    exceeds the budget by more than ``tolerance``.
    """
    out = OutpatientRun(tables, as_of)
    out_rows = out.month_end.join(
        out.outpatient_daily.select("subcategory", "budget").distinct(), "subcategory", "left"
    ).select(F.lit("outpatient").alias("line"), "subcategory", "close", "budget")
    ph = PharmacyRun(tables, as_of)
    ph_rows = ph.pharmacy_daily.groupBy("subcategory").agg(
        F.max_by("cum_projected", "date").alias("close"), F.max("budget").alias("budget")
    ).select(F.lit("pharmacy").alias("line"), "subcategory", "close", "budget")
    rows = out_rows.unionByName(ph_rows)
    ratio = F.when(F.col("budget") > 0, F.col("close") / F.col("budget"))
    return rows.select(
        "line", "subcategory", F.col("close").cast("long").alias("close"), F.col("budget").cast("long").alias("budget"),
        (F.col("close") - F.col("budget")).cast("long").alias("overrun"),
        F.round(ratio, 4).alias("close_to_budget"),
        F.coalesce(ratio > F.lit(1.0 + tolerance), F.lit(False)).alias("over_budget"),
    )


def budget_overrun_watch_report(spark, tables_dir, as_of=DEFAULT_AS_OF, tolerance=DEFAULT_OVERRUN_TOLERANCE):
    """Series whose projected month close runs over the period budget."""
    return budget_overrun_watch(Tables(spark, tables_dir), as_of, tolerance)


def zone_reference_audit_report(spark, tables_dir, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Zones with activity that a reference table of their reports lacks, with the quantity at stake."""
    tables = Tables(spark, tables_dir)
    outpatient, pharmacy = OutpatientRun(tables, as_of).fine, PharmacyRun(tables, as_of).fine
    budget, rates = tables["budget_sheet"], tables["rate_sheets_wide"]
    checks = [
        ("outpatient", "budget", outpatient, budget.filter(F.col("sheet") == "outpatient")),
        ("outpatient", "rate_card", outpatient, rates.filter(F.col("sheet") == "unit_value")),
        ("pharmacy", "quantity_budget", pharmacy, budget.filter(F.col("sheet") == "pharmacy_qty")),
        ("pharmacy", "amount_budget", pharmacy, budget.filter(F.col("sheet") == "pharmacy_amount")),
    ]
    found = [
        quality.unreferenced_zones(facts, known).select(F.lit(line).alias("line"), F.lit(name).alias("reference"), "zone", "subzone", "qty")
        for line, name, facts, known in checks
    ]
    return reduce(DataFrame.unionByName, found)
