"""Smaller reports on hand-worked rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from spendcast.operators import rates
from spendcast.plans import audits, outpatient, publishing
from spendcast.sources.tables import SCHEMAS, Tables
from tests.minidata import write_tables

D = dt.date


def test_stock_readings_become_columns_with_repeats_averaged(spark):
    """Figures that can't be read, such as those with a comma, don't enter the mean."""
    rows = [("stock", None, None, "Z", "A", "202601", "10"), ("stock", None, None, "Z", "A", "202601", "20"), ("stock", None, None, "Z", "A", "202602", "7.5"), ("stock", None, None, "Z", "A", "202602", "9,9"),
            ("stock", None, None, "Z", "B", "202602", "1"), ("multiplier", "C", None, "Z", None, "202603", "9")]
    got = rates.pivot_periods(spark.createDataFrame(rows, SCHEMAS["rate_factors"]))
    assert got.columns == ["zone", "subzone", "202601", "202602"]
    assert sorted(map(tuple, got.collect())) == [("Z", "A", 15.0, 7.5), ("Z", "B", None, 1.0)]


def test_ordered_report_sorts_by_all_keys(spark, sf001):
    rows = [tuple(r)[:5] for r in outpatient.ordered_report(spark, sf001).collect()]
    assert len(rows) > 100 and rows == sorted(rows, key=lambda r: [(x is not None, (x or "").encode()) for x in r])


def test_inpatient_history_holds_both_reports_of_each_load_date(spark, tmp_path):
    empty = (None,) * 8
    monthly = [(202601, "stays_actual", 10.0, 2.0, *empty[:6]), (202602, "stays_target", None, None, 11.0, 3.0, *empty[:4]),
               (202601, "surgeries_actual", *empty[:4], 5.0, 50.0, None, None), (202601, "surgeries_target", *empty[:6], 6.0, 60.0)]
    folder = write_tables(spark, str(tmp_path / "in"), {"inpatient_monthly": monthly})
    days = [D(2026, 9, 14), D(2026, 9, 15), D(2026, 9, 15)]
    got = sorted((tuple(r) for r in publishing.inpatient_history_report(spark, folder, days, str(tmp_path / "wh")).collect()), key=str)
    each = [("stays", 202601, 10.0, 2.0, *empty[:6]), ("stays", 202602, None, None, 11.0, 3.0, *empty[:4]), ("surgeries", 202601, *empty[:4], 5.0, 50.0, 6.0, 60.0)]
    assert got == sorted(((d, *r) for d in set(days) for r in each), key=str)


def test_drift_and_backtest_compare_closes(spark, tmp_path, monkeypatch):
    closes = [(D(2026, 7, 30), "S", 90), (D(2026, 7, 31), "S", 120), (D(2026, 7, 31), "T", 5)]
    monkeypatch.setattr(audits, "replayed_closes", lambda *_: spark.createDataFrame(closes, "as_of date, subcategory string, close bigint"))
    lines = [(1, D(2026, 8, 1), D(2026, 7, 9), "202607", "SRC", "SUB", "Z", "Z1", "I1", "made-up service", 100.0)]
    tables = Tables(spark, write_tables(spark, str(tmp_path / "in"), {"outpatient_auth": lines, "code_maps": [(1, "category", "SRC", "C", "S", None)]}))
    drift = audits.projection_drift(tables, D(2026, 7, 30), D(2026, 7, 31)).orderBy("subcategory", "as_of").collect()
    assert [r["change"] for r in drift] == [None, 30, None]
    tested = audits.forecast_backtest(tables, "202607", "202607").orderBy(F.col("subcategory"), "as_of").collect()
    assert [tuple(r)[2:] for r in tested] == [(90, 100, -10, 0.1), (120, 100, 20, 0.2), (5, 0, 5, None)]
