"""Daily and monthly jobs, one per business line, and the run of all six.

Each job stages its extracts, records its coverage findings, computes its
reports and publishes them (text export, snapshot stamped with the as-of
date, typed export), then returns a manifest of row counts. A journal keeps
the finished steps of each job and date: a run that stopped part-way is simply
started again and continues there. Running a job twice for the same as-of date
leaves the same published state as running it once.

Reports are computed from the raw extracts made current at the as-of date,
with the shared daily aggregate checkpointed once per run so all reports of
a line reuse it instead of re-reading the facts. They can also be published
again from what is staged, without an extraction.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Sequence
from functools import cached_property, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.functions.columns import period_of, trim_ws
from spendcast.operators import facts
from spendcast.plans import benefits, inpatient, pharmacy, quality, supplies
from spendcast.plans.outpatient import DEFAULT_AS_OF, OutpatientRun
from spendcast.session import run_tables, scratch_warehouse
from spendcast.sinks import store
from spendcast.sinks.journal import Journal, files_version
from spendcast.sources.tables import Tables, table_path

log = logging.getLogger(__name__)

MANIFEST = "report string, row_count bigint"

# A report's name, how to compute it, and the columns its exports leave out.
Report = tuple[str, Callable[[], DataFrame], Sequence[str]]


def _publish(report: str, compute: Callable[[], DataFrame], warehouse: str, as_of: dt.date,
             withheld: Sequence[str] = ()) -> int:
    """Compute and publish one report and count its rows; an error names it, and reports published before stay."""
    try:
        row = store.publish_report(compute(), warehouse, report, as_of, withheld).first()
    except Exception as e:
        raise RuntimeError(f"report {report} failed: {e}") from e
    return int(row["row_count"])


def refresh_staged_facts(lines: DataFrame, warehouse: str, name: str, as_of: dt.date) -> None:
    """Load a fact table the first time, or refresh its six-month window afterwards.

    Rows without a date are never staged, so a first load and a refresh leave
    the same table; how many there were is logged.
    """
    dated = lines.filter(F.col("process_date").isNotNull())
    if undated := lines.filter(F.col("process_date").isNull()).count():
        log.warning("%s: %d rows without a date are not staged", name, undated)
    if store.stage_exists(lines.sparkSession, warehouse, name):
        dropped = store.stage_refresh_window(dated, warehouse, name, as_of)["null_date_rows_dropped"]
        if dropped:
            log.warning("%s: %d stored rows without a date were dropped", name, dropped)
    else:
        store.stage_initial(dated, warehouse, name)


# -- reports of each line, whatever their facts are read from --------------------

class StoredOutpatientRun(OutpatientRun):
    """An outpatient run that writes the current lines once, for staging and for all reports."""

    @cached_property
    def current(self) -> DataFrame:
        # Lines are made current over the whole extract before the refresh keeps its window:
        # a revision may move a line's date out of the window, and its older version must not
        # come back.
        return store.materialize(super().current.withColumn("period", trim_ws("period")))


class StoredPharmacyRun(pharmacy.PharmacyRun):
    """A pharmacy run that writes the current lines of both feeds once."""

    @cached_property
    def feeds(self) -> DataFrame:
        return store.materialize(super().feeds)


def outpatient_reports(run: OutpatientRun) -> list[Report]:
    return [
        ("outpatient_daily", lambda: run.outpatient_daily, ()),
        ("outpatient_variance", lambda: run.outpatient_variance, ()),
        ("outpatient_valuation", run.outpatient_valuation, ()),
        ("outpatient_other", lambda: run.outpatient_other, ()),
    ]


def pharmacy_reports(run: pharmacy.PharmacyRun) -> list[Report]:
    return [
        ("pharmacy_daily", lambda: run.pharmacy_daily, ()),
        ("pharmacy_quantity", lambda: run.pharmacy_quantity, ()),
        ("pharmacy_amount", lambda: run.pharmacy_amount, ()),
    ]


def supplies_reports(run: supplies.SuppliesRun) -> list[Report]:
    return [
        ("supplies_daily", lambda: run.supplies_daily, ("month_close",)),
        ("supplies_summary", lambda: run.supplies_summary, ()),
        ("supplies_wholesale", lambda: run.supplies_wholesale, ()),
        ("supplies_credit_notes", lambda: run.credit_notes, ()),
    ]


def benefit_report(line: str, orders: DataFrame, tables: Tables, as_of: dt.date) -> list[Report]:
    rows = benefits.benefit_rows(orders, line)
    if line == "disability":
        return [("disability_summary", lambda: benefits.disability_summary(rows, tables["code_maps"], as_of), ())]
    return [("prosthetics_summary", lambda: benefits.prosthetics_summary(rows, as_of), ())]


def inpatient_reports(monthly: DataFrame) -> list[Report]:
    return [
        ("inpatient_stays", lambda: inpatient.inpatient_stays(monthly), ()),
        ("inpatient_surgeries", lambda: inpatient.inpatient_surgeries(monthly), ()),
    ]


PHARMACY_TRACKER = "pharmacy_amount_tracker"
INPATIENT_HISTORY = "inpatient_history"


def pharmacy_tracker_upsert(run: pharmacy.PharmacyRun, warehouse: str) -> int:
    """Replace the run day's row in the tracker history; returns the number of rows written."""
    tracker = store.materialize(run.pharmacy_amount_tracker)
    store.history_upsert(tracker, warehouse, PHARMACY_TRACKER, "date", run.as_of)
    return tracker.count()


def inpatient_history_upsert(monthly: DataFrame, warehouse: str, load_date: dt.date) -> None:
    """Replace load date ``load_date`` in the inpatient history with both reports of that day."""
    stays = inpatient.inpatient_stays(monthly).withColumn("history", F.lit("stays"))
    surgeries = inpatient.inpatient_surgeries(monthly).withColumn("history", F.lit("surgeries"))
    rows = stays.unionByName(surgeries, allowMissingColumns=True)
    ordered = rows.select("history", "period", *[c for c in rows.columns if c not in ("history", "period")])
    store.history_upsert(store.materialize(ordered), warehouse, INPATIENT_HISTORY, "load_date", load_date)


# -- the jobs ------------------------------------------------------------------------

class JobRun:
    """What the steps of one job share: its inputs, warehouse, as-of date and journal."""

    def __init__(self, tables: Tables, warehouse: str, as_of: dt.date, journal: Journal):
        self.tables, self.warehouse, self.as_of = tables, warehouse, as_of
        self.step = journal.step
        self.published: list[tuple[str, int]] = []

    def stage(self, name: str, rows: DataFrame, partition_col: str | None = "period") -> DataFrame:
        """Replace a staged table with ``rows`` and read it back."""
        self.step(f"stage {name}", lambda: store.stage_replace(rows, self.warehouse, name, partition_col)[1])
        return store.stage_read(self.tables.spark, self.warehouse, name, columns=rows.columns)

    def publish(self, reports: Sequence[Report]) -> None:
        for name, compute, withheld in reports:
            count = self.step(f"publish {name}", lambda: _publish(name, compute, self.warehouse, self.as_of, withheld))
            self.published.append((name, count))


def _job(name: str, *inputs: str) -> Callable[[Callable[[JobRun], None]], Callable[..., DataFrame]]:
    """Make a job of a function that does its steps; ``inputs`` are the tables it reads."""

    def decorate(steps: Callable[[JobRun], None]) -> Callable[..., DataFrame]:
        @wraps(steps)
        def run(spark: SparkSession, tables_dir: str, warehouse: str | None = None, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
            warehouse = warehouse or scratch_warehouse(spark, name)
            version = files_version(spark, [table_path(tables_dir, t) for t in inputs])
            with run_tables(spark):
                journal = Journal(spark, warehouse, name, as_of, version)
                job = JobRun(Tables(spark, tables_dir), warehouse, as_of, journal)
                steps(job)
                journal.finish()
            return spark.createDataFrame(job.published, MANIFEST)

        run.inputs = inputs
        return run

    return decorate


@_job("outpatient", "outpatient_auth", "code_maps", "budget_sheet", "rate_sheets_wide", "rate_factors", "special_days")
def outpatient_job(job: JobRun) -> None:
    """Refresh staged facts, record coverage findings, publish the four outpatient reports."""
    run = StoredOutpatientRun(job.tables, job.as_of)
    job.step("stage outpatient_facts", lambda: refresh_staged_facts(run.current, job.warehouse, "outpatient_facts", job.as_of))
    job.step("findings", lambda: store.snapshot_write(quality.finding_digest(run), job.warehouse, "outpatient_findings", job.as_of))
    job.publish(outpatient_reports(run))


@_job("pharmacy", "pharmacy_auth", "budget_sheet", "special_days")
def pharmacy_job(job: JobRun) -> None:
    """Stage both feeds, check zones, publish three pharmacy reports and append the tracker."""
    run = StoredPharmacyRun(job.tables, job.as_of)
    job.step("stage pharmacy_facts", lambda: refresh_staged_facts(run.feeds, job.warehouse, "pharmacy_facts", job.as_of))

    def findings() -> None:
        budget = job.tables["budget_sheet"].filter(F.col("sheet") == "pharmacy_qty")
        zones = quality.unreferenced_zones(run.feeds, budget)
        digest = quality.digest("unreferenced_zones", zones, ["zone", "subzone"], "qty")
        store.snapshot_write(digest, job.warehouse, "pharmacy_findings", job.as_of)

    job.step("findings", findings)
    job.publish(pharmacy_reports(run))
    job.published.append((PHARMACY_TRACKER, job.step("tracker", lambda: pharmacy_tracker_upsert(run, job.warehouse))))


@_job("supplies", "supply_auth", "credit_notes", "budget_sheet", "special_days")
def supplies_job(job: JobRun) -> None:
    """Replace three staged tables, then publish the supplies reports in order."""
    lines = job.tables["supply_auth"]
    job.publish(supplies_reports(supplies.SuppliesRun(
        job.tables, job.as_of,
        supplies=job.stage("supplies", lines),
        daily_supplies=job.stage("supplies_daily", lines.filter(trim_ws("period") == F.lit(period_of(job.as_of)))),
        credit_notes=job.stage("credit_notes", job.tables["credit_notes"]),
    )))


@_job("disability", "benefit_orders", "code_maps")
def disability_job(job: JobRun) -> None:
    """Stage disability orders and publish their summary with trailing means."""
    orders = job.tables["benefit_orders"].filter(F.col("benefit_line") == "disability")
    job.publish(benefit_report("disability", job.stage("disability_orders", orders), job.tables, job.as_of))


@_job("prosthetics", "benefit_orders")
def prosthetics_job(job: JobRun) -> None:
    """Stage prosthetics orders and publish their summary with trailing means."""
    orders = job.tables["benefit_orders"].filter(F.col("benefit_line") == "prosthetics")
    job.publish(benefit_report("prosthetics", job.stage("prosthetics_orders", orders), job.tables, job.as_of))


@_job("inpatient", "inpatient_monthly")
def inpatient_job(job: JobRun) -> None:
    """Stage the monthly report, publish stays and surgeries, and append both histories."""
    monthly = job.stage("inpatient_monthly", job.tables["inpatient_monthly"], partition_col=None)
    job.publish(inpatient_reports(monthly))
    job.step("history", lambda: inpatient_history_upsert(monthly, job.warehouse, job.as_of))


JOBS: dict[str, Callable[..., DataFrame]] = {
    "outpatient": outpatient_job,
    "pharmacy": pharmacy_job,
    "supplies": supplies_job,
    "disability": disability_job,
    "prosthetics": prosthetics_job,
    "inpatient": inpatient_job,
}


def all_lines_daily_run(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                        as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Run the six jobs for one as-of date; a failing job is reported and the others still run.

    A run that was stopped continues with the job and step at which it stopped.
    """
    warehouse = warehouse or scratch_warehouse(spark, "all-lines")
    inputs = sorted({t for job in JOBS.values() for t in job.inputs})
    journal = Journal(spark, warehouse, "all_lines", as_of, files_version(spark, [table_path(tables_dir, t) for t in inputs]))
    rows: list[tuple[str, str, int | None]] = []
    for name, job in JOBS.items():
        try:
            found = journal.step(name, lambda: [tuple(r) for r in job(spark, tables_dir, warehouse, as_of).collect()])
            rows += [(name, report, count) for report, count in found]
        except Exception as e:
            log.error("job %s failed: %s", name, e)
            rows.append((name, f"{name}_job failed: {e}", None))
    journal.finish()
    return spark.createDataFrame(rows, "job string, report string, row_count bigint")


# -- reports from what is staged ------------------------------------------------------

# Where the rows of each extract are staged.
STAGED = {
    "outpatient_auth": ("outpatient_facts",),
    "pharmacy_auth": ("pharmacy_facts",),
    "supply_auth": ("supplies",),
    "credit_notes": ("credit_notes",),
    "benefit_orders": ("disability_orders", "prosthetics_orders"),
    "inpatient_monthly": ("inpatient_monthly",),
}


class StagedTables(Tables):
    """The inputs of the reports, with every extract read from its staged table; sheets are read as ever."""

    def __init__(self, spark: SparkSession, tables_dir: str, warehouse: str):
        super().__init__(spark, tables_dir)
        for extract, names in STAGED.items():
            staged = [store.stage_read(spark, warehouse, n) for n in names]
            self._cache[extract] = staged[0] if len(staged) == 1 else staged[0].unionByName(staged[1])


def stage_extracts(spark: SparkSession, tables_dir: str, warehouse: str, as_of: dt.date) -> None:
    """Stage every extract whole, as delivered by ``as_of``: all versions of a line, and rows without a date."""
    tables = Tables(spark, tables_dir)
    for extract, name in (("outpatient_auth", "outpatient_facts"), ("pharmacy_auth", "pharmacy_facts")):
        store.stage_initial(tables[extract].filter(F.col("batch_date") <= F.lit(as_of)), warehouse, name)
    for extract in ("supply_auth", "credit_notes"):
        store.stage_replace(tables[extract], warehouse, STAGED[extract][0])
    for line in ("disability", "prosthetics"):
        store.stage_replace(tables["benefit_orders"].filter(F.col("benefit_line") == line), warehouse, f"{line}_orders")
    store.stage_replace(tables["inpatient_monthly"], warehouse, "inpatient_monthly", partition_col=None)


def reload_periods(tables: Tables, warehouse: str, lo: str, hi: str, as_of: dt.date) -> None:
    """Replace what is staged of pharmacy, vaccines and supplies for billing periods ``lo``..``hi`` (``YYYYMM``).

    Both tables must be staged. Rows of other periods, or without one, stay;
    nothing changes if ``lo`` is after ``hi``.
    """
    fresh = {"pharmacy_facts": pharmacy.union_feeds(tables["pharmacy_auth"], as_of), "supplies": tables["supply_auth"]}
    for name in fresh:
        store.stage_read(tables.spark, warehouse, name)
    if lo <= hi:
        for name, rows in fresh.items():
            store.stage_period_range(rows.filter(trim_ws("period").between(lo, hi)), warehouse, name, lo, hi)


# The figure that sums up a report is the first of these columns that it has.
TOTALS = ("actual", "actual_value", "amount", "qty", "bed_days", "events")


def report_total(rows: DataFrame) -> float:
    """Sum over a report of its main figure, nulls as 0."""
    figure = next(c for c in TOTALS if c in rows.columns)
    return float(rows.agg(F.coalesce(F.sum(F.col(figure).cast("double")), F.lit(0.0))).first()[0])


def publish_from_staged(spark: SparkSession, tables_dir: str, warehouse: str, as_of: dt.date) -> DataFrame:
    """Publish every report again from the staged tables, which stay as they are; extracts are not read.

    Returns job, report, row_count and total per published report. A failing
    report is reported and stops only its own job. A table that was never
    staged is an error that names it, before anything is published.
    """
    tables = StagedTables(spark, tables_dir, warehouse)
    monthly = tables["inpatient_monthly"]
    rows: list[tuple[str, str, int | None, float | None]] = []

    def publish(job: str, reports: Sequence[Report]) -> None:
        for name, compute, withheld in reports:
            count = _publish(name, compute, warehouse, as_of, withheld)
            today = store.snapshot_read(spark, warehouse, name).where(F.col("load_date") == F.lit(as_of))
            rows.append((job, name, count, report_total(today)))

    def pharmacy_line() -> None:
        run = StoredPharmacyRun(tables, as_of)
        publish("pharmacy", pharmacy_reports(run))
        count = pharmacy_tracker_upsert(run, warehouse)
        today = store.history_read(spark, warehouse, PHARMACY_TRACKER, "date").where(F.col("date") == F.lit(as_of))
        rows.append(("pharmacy", PHARMACY_TRACKER, count, report_total(today)))

    def inpatient_line() -> None:
        publish("inpatient", inpatient_reports(monthly))
        inpatient_history_upsert(monthly, warehouse, as_of)

    lines: dict[str, Callable[[], None]] = {
        "outpatient": lambda: publish("outpatient", outpatient_reports(StoredOutpatientRun(tables, as_of))),
        "pharmacy": pharmacy_line,
        "supplies": lambda: publish("supplies", supplies_reports(supplies.SuppliesRun(tables, as_of))),
        "disability": lambda: publish("disability", benefit_report("disability", tables["benefit_orders"], tables, as_of)),
        "prosthetics": lambda: publish("prosthetics", benefit_report("prosthetics", tables["benefit_orders"], tables, as_of)),
        "inpatient": inpatient_line,
    }
    with run_tables(spark):
        for job, line in lines.items():
            try:
                line()
            except Exception as e:
                log.error("reports of %s failed: %s", job, e)
                rows.append((job, f"{job}_job failed: {e}", None, None))
    return spark.createDataFrame(rows, "job string, report string, row_count bigint, total double")
