"""Runs of the staging and publishing operations as queries over the input tables.

Each function writes into a warehouse folder (by default a new scratch
folder under the session's shared checkpoint folder) and returns what the
operation left there, read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.functions.columns import trim_ws
from spendcast.operators import facts
from spendcast.plans import jobs
from spendcast.plans.outpatient import DEFAULT_AS_OF, OutpatientRun, outpatient_other
from spendcast.plans.pharmacy import PharmacyRun, union_feeds
from spendcast.plans.supplies import SuppliesRun
from spendcast.session import scratch_warehouse
from spendcast.sinks import store
from spendcast.sources.tables import Tables, scan_extract

OTHER_KEYS = ["source_category", "source_subcategory", "zone", "subzone", "period", "item_id", "item_desc"]


def scan_extract_report(spark: SparkSession, tables_dir: str, name: str = "outpatient_auth",
                        mode: str = "recent", as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """A named extract with its declared schema, complete or the last six months."""
    return scan_extract(spark, tables_dir, name, mode, as_of)


def stage_replace_report(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Stage the complete supplies extract (replacing any earlier one) and read it back."""
    warehouse = warehouse or scratch_warehouse(spark, "stage")
    staged, _ = store.stage_replace(Tables(spark, tables_dir)["supply_auth"], warehouse, "supplies")
    return staged


def backfill_period_range(spark: SparkSession, tables_dir: str, lo: str = "202607", hi: str = "202609",
                          as_of: dt.date = DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Reload billing periods ``lo``..``hi`` of the current outpatient lines into the staged facts."""
    warehouse = warehouse or scratch_warehouse(spark, "backfill")
    if lo > hi:
        return Tables(spark, tables_dir)["outpatient_auth"].filter(F.lit(False))
    current = facts.current_lines(Tables(spark, tables_dir)["outpatient_auth"], as_of).withColumn(
        "period", trim_ws("period")
    )
    batch = current.filter((F.col("period") >= F.lit(lo)) & (F.col("period") <= F.lit(hi)))
    return store.stage_period_range(batch, warehouse, "outpatient_facts", lo, hi)


def backfill_pharmacy_supplies(spark: SparkSession, tables_dir: str, lo: str = "202607", hi: str = "202608",
                               staged_on: dt.date = dt.date(2026, 8, 31), as_of: dt.date = DEFAULT_AS_OF,
                               warehouse: str | None = None) -> DataFrame:
    """Reload billing periods ``lo``..``hi`` of both pharmacy feeds and of supplies into what was staged on ``staged_on``.

    Returns every row of both staged tables afterwards: the feed or
    ``supplies`` as source, with line, date, trimmed period, quantity and amount.
    """
    warehouse = warehouse or scratch_warehouse(spark, "backfill-pharmacy")
    tables = Tables(spark, tables_dir)
    store.stage_initial(store.materialize(union_feeds(tables["pharmacy_auth"], staged_on)), warehouse, "pharmacy_facts")
    store.stage_replace(tables["supply_auth"], warehouse, "supplies")
    jobs.reload_periods(tables, warehouse, lo, hi, as_of)
    columns = ["line_id", "process_date", trim_ws("period").alias("period"), "qty", "amount"]
    feeds = store.stage_read(spark, warehouse, "pharmacy_facts").select(F.col("feed").alias("source"), *columns)
    return feeds.union(store.stage_read(spark, warehouse, "supplies").select(F.lit("supplies"), *columns))


def reports_from_staged(spark: SparkSession, tables_dir: str, staged_on: dt.date = dt.date(2026, 9, 14),
                        as_of: dt.date = DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Publish all reports at ``as_of`` from extracts staged on ``staged_on``; later batches are not read."""
    warehouse = warehouse or scratch_warehouse(spark, "from-staged")
    jobs.stage_extracts(spark, tables_dir, warehouse, staged_on)
    return jobs.publish_from_staged(spark, tables_dir, warehouse, as_of)


def snapshot_write_report(spark: SparkSession, tables_dir: str,
                          dates: Sequence[dt.date] = (DEFAULT_AS_OF,),
                          warehouse: str | None = None) -> DataFrame:
    """Snapshot the daily outpatient report for each date in order; return every kept snapshot."""
    warehouse = warehouse or scratch_warehouse(spark, "snapshot")
    tables = Tables(spark, tables_dir)
    for d in dates:
        store.snapshot_write(OutpatientRun(tables, d).outpatient_daily, warehouse, "outpatient_daily", d)
    return store.snapshot_read(spark, warehouse, "outpatient_daily")


def history_upsert_report(spark: SparkSession, tables_dir: str,
                          dates: Sequence[dt.date] = (DEFAULT_AS_OF,),
                          warehouse: str | None = None) -> DataFrame:
    """Merge the pharmacy tracker row of each date into its history; return the history."""
    warehouse = warehouse or scratch_warehouse(spark, "history")
    tables = Tables(spark, tables_dir)
    for d in dates:
        row = store.materialize(PharmacyRun(tables, d).pharmacy_amount_tracker)
        store.history_upsert(row, warehouse, "pharmacy_amount_tracker", "date", d)
    return store.history_read(spark, warehouse, "pharmacy_amount_tracker", "date").select(
        "date", "amount", "projected_amount", "budget"
    )


def pharmacy_amount_tracker_report(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                                   warehouse: str | None = None) -> DataFrame:
    """The tracker row of the as-of date merged into the accumulated tracker history."""
    return history_upsert_report(spark, tables_dir, (as_of,), warehouse)


def inpatient_history_report(spark: SparkSession, tables_dir: str,
                             dates: Sequence[dt.date] = (DEFAULT_AS_OF,),
                             warehouse: str | None = None) -> DataFrame:
    """Both inpatient reports as seen on each load date, accumulated."""
    warehouse = warehouse or scratch_warehouse(spark, "inpatient-history")
    monthly = Tables(spark, tables_dir)["inpatient_monthly"]
    for d in dates:
        jobs.inpatient_history_upsert(monthly, warehouse, d)
    hist = store.history_read(spark, warehouse, jobs.INPATIENT_HISTORY, "load_date")
    measures = ["bed_days", "admissions", "expected_bed_days", "expected_admissions",
                "events", "valued_amount", "expected_events", "budget_amount"]
    return hist.select("load_date", "history", F.col("period").cast("long").alias("period"),
                       *[F.col(m).cast("double").alias(m) for m in measures])


def export_text_report(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                       header: bool = True, warehouse: str | None = None) -> DataFrame:
    """Export the outpatient variance report as text and read the export back."""
    warehouse = warehouse or scratch_warehouse(spark, "export-text")
    path = store.export_text(OutpatientRun(Tables(spark, tables_dir), as_of).outpatient_variance,
                             warehouse, "outpatient_variance", header)
    return store.read_text_export(spark, path, header)


def export_typed_report(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                        warehouse: str | None = None) -> DataFrame:
    """Export the daily supplies report with BI types and read the export back."""
    warehouse = warehouse or scratch_warehouse(spark, "export-typed")
    path = store.export_typed(SuppliesRun(Tables(spark, tables_dir), as_of).supplies_daily,
                              warehouse, "supplies_daily")
    return spark.read.parquet(path)


def publish_merge_report(spark: SparkSession, tables_dir: str,
                         policies: Sequence[str] = store.POLICIES,
                         t0: dt.date = dt.date(2026, 8, 31), t: dt.date = DEFAULT_AS_OF,
                         warehouse: str | None = None) -> DataFrame:
    """For each policy: a target holding the service detail at ``t0``, merged with the detail at ``t``."""
    warehouse = warehouse or scratch_warehouse(spark, "merge")
    raw = Tables(spark, tables_dir)["outpatient_auth"]
    old = store.materialize(outpatient_other(facts.current_lines(raw, t0)))
    new = store.materialize(outpatient_other(facts.current_lines(raw, t)))
    out = None
    for policy in policies:
        name = f"outpatient_other_{policy}"
        store.publish_merge(old, warehouse, name, OTHER_KEYS, "replace")
        merged = store.publish_merge(new, warehouse, name, OTHER_KEYS, policy)
        part = merged.select(F.lit(policy).alias("policy"), *OTHER_KEYS, "qty")
        out = part if out is None else out.unionByName(part)
    return out


def publish_report_report(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                          warehouse: str | None = None) -> DataFrame:
    """Publish the daily supplies report (month close kept only in the snapshot)."""
    warehouse = warehouse or scratch_warehouse(spark, "publish")
    daily = SuppliesRun(Tables(spark, tables_dir), as_of).supplies_daily
    return store.publish_report(daily, warehouse, "supplies_daily", as_of, withheld=("month_close",))
