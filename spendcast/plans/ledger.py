"""Daily outpatient totals that are stored, and corrected by each new batch of lines.

A full run makes all lines current by shuffling them, however few are new. The
ledger keeps the lines it has counted, reduced to the columns that totals need,
the daily totals themselves, and the date of the latest batch read. A refresh
reads later batches only, looks up earlier versions of the lines in them, and
moves the difference into the months concerned. Lines, totals and date change
together, so a refresh that stops is simply run again.

Batches must be delivered whole and in the order of their dates.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.functions.columns import trim_ws
from spendcast.operators import facts
from spendcast.operators.recurring import split_by_keys
from spendcast.plans.outpatient import DEFAULT_AS_OF, OutpatientRun
from spendcast.session import materialize, run_tables, scratch_warehouse
from spendcast.sinks.parts import member, part_values, read_parts, write_parts
from spendcast.sinks.records import read_record, write_record
from spendcast.sources.tables import Tables

KEYS = ["process_date", "period", "source_category", "source_subcategory", "zone", "subzone"]
LINE = ["line_id", "batch_date", *KEYS, "qty"]


def _paths(warehouse: str) -> tuple[str, str, str]:
    root = warehouse.rstrip("/")
    return f"{root}/records/ledger/outpatient", f"{root}/ledger/outpatient_lines", f"{root}/ledger/outpatient_totals"


def _totals(lines: DataFrame, sign: int) -> DataFrame:
    """What lines add to the daily totals, or take from them."""
    qty = F.coalesce("qty", F.lit(0.0)) * F.col("lines") * sign
    return lines.select(*KEYS, qty.alias("qty"), (F.col("lines") * sign).alias("lines"))


def refresh_ledger(tables: Tables, warehouse: str, as_of: dt.date) -> int:
    """Count the batches delivered since the last refresh, up to ``as_of``; returns the number of lines in them.

    The first refresh counts everything. A date before the latest batch
    counted is an error, because the ledger can't forget what it has counted.
    """
    record, lines_path, totals_path = _paths(warehouse)
    spark = tables.spark
    book = read_record(spark, record) or {"latest_batch": None, "lines": None, "totals": None}
    raw = tables["outpatient_auth"]
    if book["latest_batch"]:
        latest = dt.date.fromisoformat(book["latest_batch"])
        if as_of < latest:
            raise ValueError(f"the ledger holds batches up to {latest}, so it has no totals as of {as_of}")
        raw = raw.filter(F.col("batch_date") > F.lit(latest))
    with run_tables(spark):
        # Rows that differ only in columns left out here count as often as they occur.
        several, single = facts.current_parts(raw, as_of)
        new = several.groupBy(*LINE).agg(F.count("*").alias("lines"))
        if single is not None:
            new = new.union(single.select(*LINE, F.lit(1).cast("long")))
        new = materialize(new)
        known = new.agg(F.max("batch_date"), F.min("line_id"), F.max("line_id")).first()
        if known[0] is None:
            return 0
        ids = new.select("line_id").distinct()
        change = _totals(new, 1)
        if book["lines"]:
            # Stored lines are sorted by id, so the range skips most of them where new lines have near ids.
            stored = read_parts(spark, lines_path, book["lines"]).filter(F.col("line_id").between(known[1], known[2]))
            earlier = materialize(split_by_keys(stored, ids, ["line_id"])[0].join(ids, "line_id", "left_semi"))
            change = change.union(_totals(facts.current_lines(earlier, as_of), -1))
        month = F.date_format("process_date", "yyyyMM")
        sums = [F.sum("qty").alias("qty"), F.sum("lines").alias("lines")]
        change = materialize(change.groupBy(*KEYS).agg(*sums).withColumn("part_month", month))
        touched = {r[0] for r in change.select("part_month").distinct().collect()}
        if book["totals"]:
            change = change.unionByName(read_parts(spark, totals_path, book["totals"]).filter(member("part_month", touched)))
        totals = materialize(change.groupBy(*KEYS, "part_month").agg(*sums).filter("lines != 0"))
        batch = known[0].isoformat()
        rows = new.withColumn("part_batch", F.lit(batch))
        write_record(spark, record, {
            "latest_batch": batch,
            "lines": write_parts(rows, lines_path, "part_batch", book["lines"], part_values(book["lines"]), sort="line_id"),
            "totals": write_parts(totals, totals_path, "part_month", book["totals"], part_values(book["totals"]) - touched),
        })
        return ids.count()


class LedgerRun(OutpatientRun):
    """An outpatient run whose daily totals come from the ledger instead of from all lines."""

    def __init__(self, tables: Tables, warehouse: str, as_of: dt.date = DEFAULT_AS_OF):
        super().__init__(tables, as_of)
        record, _, path = _paths(warehouse)
        book = read_record(self.spark, record)
        if book is None:
            raise LookupError("the outpatient ledger is empty: refresh it before running reports from it")
        self._stored = read_parts(self.spark, path, book["totals"])

    @cached_property
    def fine(self) -> DataFrame:
        rows = self._stored.withColumns({"line_id": F.lit(None).cast("long"), "batch_date": F.lit(None).cast("date")})
        mapped = facts.map_taxonomy(rows, self.tables["code_maps"], keep=("lines",))
        keys = [F.col("process_date").alias("date"), trim_ws("period").alias("period"), "category", "subcategory", "zone", "subzone"]
        return materialize(mapped.groupBy(*keys).agg(F.sum("qty").alias("qty"), F.sum("lines").alias("lines")))


def outpatient_daily_refreshed(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                               earlier: dt.date | None = None, warehouse: str | None = None) -> DataFrame:
    """The daily outpatient report from stored totals: counted first a week before, then corrected by newer batches."""
    warehouse = warehouse or scratch_warehouse(spark, "ledger")
    tables = Tables(spark, tables_dir)
    for day in (earlier or as_of - dt.timedelta(days=7), as_of):
        refresh_ledger(tables, warehouse, day)
    return LedgerRun(tables, warehouse, as_of).outpatient_daily
