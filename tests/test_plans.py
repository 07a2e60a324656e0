"""Physical-plan properties: JVM-only expressions, partitioned windows, pushed filters, pruned reads."""

from __future__ import annotations

import re

import pytest

from spendcast.plans import audits


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_lines_filter_reaches_the_scan(spark, sf001):
    from spendcast.operators.facts import current_lines
    from spendcast.sources.tables import Tables
    import datetime as dt

    plan = _plan(current_lines(Tables(spark, sf001)["outpatient_auth"], dt.date(2026, 9, 15)))
    assert "LessThanOrEqual(batch_date,2026-09-15)" in plan
    assert plan.count("Exchange") == 1


def test_late_arrival_reads_only_its_columns(spark, sf001):
    plan = _plan(audits.late_arrival_by_batch(spark, sf001))
    reads = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert reads and all(set(r.split(",")) == {"batch_date:date", "process_date:date"} for r in reads), reads
