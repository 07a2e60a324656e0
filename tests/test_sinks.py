"""Staging, snapshots, histories, exports and keyed merges on small built tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from spendcast.sinks import store
from spendcast.sources.tables import SCHEMAS

D = dt.date
FACT_COLS = SCHEMAS["outpatient_auth"]


def _fact(line_id, day, qty=1.0, batch=D(2026, 8, 31)):
    period = None if day is None else f"{day.year}{day.month:02d}"
    return (line_id, batch, day, period, "SRC", "SUB", "Z", "Z1", "I1", "made-up service", qty)


def test_refresh_window_keeps_old_rows_and_replaces_recent_months(spark, warehouse):
    as_of = D(2026, 8, 31)
    stored = spark.createDataFrame(
        [_fact(1, D(2026, 2, 27)), _fact(2, D(2026, 2, 28)), _fact(3, D(2026, 5, 10)), _fact(4, None)], FACT_COLS
    )
    store.stage_initial(stored, warehouse, "facts")
    batch = spark.createDataFrame([_fact(5, D(2026, 2, 28)), _fact(6, D(2026, 8, 30))], FACT_COLS)
    report = store.stage_refresh_window(batch, warehouse, "facts", as_of)
    got = sorted(r["line_id"] for r in store.stage_read(spark, warehouse, "facts").collect())
    assert got == [1, 5, 6]
    assert report["null_date_rows_dropped"] == 1
    may = store.stage_read(spark, warehouse, "facts", columns=["line_id", "part_month"]).filter(
        F.col("part_month").cast("string") == "202605"
    )
    assert may.count() == 0
    # A batch inside the window changes nothing when run again.
    store.stage_refresh_window(batch, warehouse, "facts", as_of)
    assert sorted(r["line_id"] for r in store.stage_read(spark, warehouse, "facts").collect()) == [1, 5, 6]


def test_refresh_requires_a_staged_table(spark, warehouse):
    batch = spark.createDataFrame([_fact(1, D(2026, 8, 30))], FACT_COLS)
    with pytest.raises(store.StageNotLoadedError, match="facts"):
        store.stage_refresh_window(batch, warehouse, "facts", D(2026, 8, 31))


def test_stage_replace_removes_absent_periods(spark, warehouse):
    first = spark.createDataFrame([_fact(1, D(2026, 5, 10)), _fact(2, D(2026, 6, 1))], FACT_COLS)
    second = spark.createDataFrame([_fact(3, D(2026, 6, 2)), _fact(3, D(2026, 6, 2))], FACT_COLS)
    store.stage_replace(first, warehouse, "facts")
    back, count = store.stage_replace(second, warehouse, "facts")
    assert count == 2 and back.columns == first.columns
    assert [r["line_id"] for r in back.collect()] == [3, 3]
    again, _ = store.stage_replace(second, warehouse, "facts")
    assert again.count() == 2


def test_stage_read_names_a_missing_table(spark, warehouse):
    with pytest.raises(store.StageNotLoadedError, match="'credit_notes'.*loaded"):
        store.stage_read(spark, warehouse, "credit_notes")


def test_period_range_reload_leaves_other_periods(spark, warehouse):
    base = spark.createDataFrame([_fact(1, D(2026, 5, 10)), _fact(2, D(2026, 6, 1)), _fact(3, D(2026, 7, 1))], FACT_COLS)
    store.stage_period_range(base, warehouse, "facts", "202605", "202607")
    reload = spark.createDataFrame([_fact(9, D(2026, 6, 5))], FACT_COLS)
    store.stage_period_range(reload, warehouse, "facts", "202606", "202607")
    assert sorted(r["line_id"] for r in store.stage_read(spark, warehouse, "facts").collect()) == [1, 9]


def test_snapshot_replaces_its_date_and_admits_columns(spark, warehouse):
    d1, d2 = D(2026, 9, 14), D(2026, 9, 15)
    store.snapshot_write(spark.createDataFrame([(1, 10)], "k int, v int"), warehouse, "r", d1)
    store.snapshot_write(spark.createDataFrame([(1, 11), (2, 12)], "k int, v int"), warehouse, "r", d2)
    store.snapshot_write(spark.createDataFrame([(3, 13, "new")], "k int, v int, extra string"), warehouse, "r", d2)
    rows = sorted(tuple(r) for r in store.snapshot_read(spark, warehouse, "r").select("load_date", "k", "v", "extra").collect())
    assert rows == [(d1, 1, 10, None), (d2, 3, 13, "new")]
    store.snapshot_write(spark.createDataFrame([], "k int, v int"), warehouse, "r", d2)
    assert [r["load_date"] for r in store.snapshot_read(spark, warehouse, "r").collect()] == [d1]


def test_history_upsert_replaces_run_day_and_checks_columns(spark, warehouse):
    d1, d2 = D(2026, 9, 14), D(2026, 9, 15)
    row = "date date, amount double"
    store.history_upsert(spark.createDataFrame([(d1, 1.0)], row), warehouse, "h", "date", d1)
    store.history_upsert(spark.createDataFrame([(d2, 2.0)], row), warehouse, "h", "date", d2)
    store.history_upsert(spark.createDataFrame([(d2, 3.0)], row), warehouse, "h", "date", d2)
    got = sorted(tuple(r) for r in store.history_read(spark, warehouse, "h", "date").collect())
    assert got == [(d1, 1.0), (d2, 3.0)]
    wider = spark.createDataFrame([(d2, 4.0, 1.0)], "date date, amount double, budget double")
    with pytest.raises(store.SchemaMismatchError, match="budget"):
        store.history_upsert(wider, warehouse, "h", "date", d2)
    assert sorted(tuple(r) for r in store.history_read(spark, warehouse, "h", "date").collect()) == got


def test_export_text_round_trip(spark, warehouse):
    df = spark.createDataFrame(
        [(D(2026, 9, 1), "a, \"quoted\"", None, 1.5, 10), (None, None, "x", None, None)],
        "d date, s string, t string, x double, n bigint",
    )
    path = store.export_text(df, warehouse, "r", header=True)
    back = store.read_text_export(spark, path)
    assert back.columns == ["d", "s", "t", "x", "n"]
    rows = sorted((tuple(r) for r in back.collect()), key=str)
    assert ("2026-09-01", "a, \"quoted\"", None, "1.5", "10") in rows
    assert (None, None, "x", None, None) in rows
    assert any(f.endswith(".csv") for f in os.listdir(path))


def test_typed_frame(spark):
    df = spark.createDataFrame([(D(2026, 9, 1), 202609, 3, True, "o")], "date date, period int, n int, b boolean, s string")
    types = dict(store.typed_frame(df).dtypes)
    assert types == {"date": "timestamp", "period": "string", "n": "double", "b": "boolean", "s": "string"}


@pytest.mark.parametrize(
    "policy, expected",
    [
        ("replace", [(None, 20), ("b", 21), ("c", 30)]),
        ("add", [(None, 10), ("a", 11), ("b", 12), ("c", 30)]),
        ("update", [(None, 20), ("a", 11), ("b", 21)]),
        ("upsert", [(None, 20), ("a", 11), ("b", 21), ("c", 30)]),
    ],
)
def test_merge_policies_with_null_safe_keys(spark, policy, expected):
    old = spark.createDataFrame([(None, 10), ("a", 11), ("b", 12)], "k string, v int")
    new = spark.createDataFrame([(None, 20), ("b", 21), ("c", 30)], "k string, v int")
    got = sorted((tuple(r) for r in store.merge_by_policy(old, new, ["k"], policy).collect()), key=str)
    assert got == sorted(expected, key=str)


def test_publish_report_keeps_withheld_column_in_snapshot(spark, warehouse):
    df = spark.createDataFrame([(D(2026, 9, 1), 1.0, 2.0)], "date date, amount double, month_close double")
    out = store.publish_report(df, warehouse, "daily", D(2026, 9, 15), withheld=("month_close",)).first()
    assert (out["report"], out["row_count"], out["typed_ok"]) == ("daily", 1, True)
    assert "month_close" in store.snapshot_read(spark, warehouse, "daily").columns
    assert "month_close" not in spark.read.parquet(store.export_path(spark, warehouse, "typed", "daily")).columns
    assert "month_close" not in store.read_text_export(spark, store.export_path(spark, warehouse, "text", "daily")).columns
