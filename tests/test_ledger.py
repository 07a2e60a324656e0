"""Stored daily totals, refreshed batch by batch, equal those of a full run."""

from __future__ import annotations

import datetime as dt

import pytest

from spendcast.plans import ledger
from spendcast.plans.outpatient import OutpatientRun
from spendcast.sources.tables import Tables
from tests.compare import assert_same_rows
from tests.minidata import write_tables

D = dt.date


def rows_of(df):
    return [tuple(r) for r in df.collect()], df.columns


def test_totals_after_refreshes_equal_a_full_run(spark, sf001, warehouse):
    tables = Tables(spark, sf001)
    for day in (D(2026, 5, 3), D(2026, 9, 8), D(2026, 9, 15)):
        assert ledger.refresh_ledger(tables, warehouse, day) > 0
        ours, full = ledger.LedgerRun(tables, warehouse, day), OutpatientRun(tables, day)
        (got, names), (want, _) = rows_of(ours.fine.select(full.fine.columns)), rows_of(full.fine)
        assert_same_rows(got, want, names)
    assert_same_rows(*(rows_of(r.outpatient_daily)[0] for r in (ours, full)), full.outpatient_daily.columns)
    assert ledger.refresh_ledger(tables, warehouse, D(2026, 9, 15)) == 0
    with pytest.raises(ValueError, match="2026"):
        ledger.refresh_ledger(tables, warehouse, D(2026, 5, 3))


def test_revisions_move_quantities_and_empty_days_go(spark, tmp_path):
    def line(i, batch, day, qty, item="I1"):
        return (i, batch, day, f"{day:%Y%m}", "SRC", "SUB", "Z", "Z1", item, "made-up service", qty)

    a, b = D(2026, 8, 1), D(2026, 8, 8)
    maps = [(1, "category", "SRC", "C", "S", None)]
    lines = [line(1, a, D(2026, 7, 1), 5.0), line(1, b, D(2026, 8, 2), 4.0), line(2, a, D(2026, 7, 2), None), line(2, a, D(2026, 7, 2), None),
             line(3, a, D(2026, 7, 2), 1.0), line(3, a, D(2026, 7, 2), 1.0, "I2"), line(4, b, D(2026, 7, 2), 2.0)]
    tables = Tables(spark, write_tables(spark, str(tmp_path / "in"), {"outpatient_auth": lines, "code_maps": maps}))
    wh, got = str(tmp_path / "wh"), []
    for day, new in ((a, 3), (b, 2)):
        assert ledger.refresh_ledger(tables, wh, day) == new
        got.append(sorted((r["date"], r["qty"], r["lines"]) for r in ledger.LedgerRun(tables, wh, day).fine.collect()))
    assert got == [[(D(2026, 7, 1), 5.0, 1), (D(2026, 7, 2), 2.0, 3)], [(D(2026, 7, 2), 4.0, 4), (D(2026, 8, 2), 4.0, 1)]]
    with pytest.raises(LookupError):
        ledger.LedgerRun(tables, str(tmp_path / "none"))
