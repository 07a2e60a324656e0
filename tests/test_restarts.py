"""Stored data after second runs, stops and failures, on hand-worked rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spendcast import session
from spendcast.operators import replay
from spendcast.plans import audits, jobs
from spendcast.plans.outpatient import OutpatientRun
from spendcast.plans.supplies import SuppliesRun
from spendcast.sinks import store
from spendcast.sources.tables import SCHEMAS, Tables
from spendcast.streaming.authorizations import AuthorizationStreamSink
from tests.minidata import write_tables

D = dt.date
FACTS = SCHEMAS["outpatient_auth"]


def fact(line_id, day, qty=1.0, batch=D(2026, 8, 31), period=None):
    period = period or (day and f"{day:%Y%m}")
    return (line_id, batch, day, period, "SRC", "SUB", "Z", "Z1", "I1", "made-up service", qty)


def test_first_load_and_refresh_leave_the_same_table(spark, warehouse):
    lines = spark.createDataFrame([fact(1, D(2025, 3, 1)), fact(2, D(2026, 8, 2)), fact(3, None)], FACTS)
    states = []
    for _ in range(3):
        jobs.refresh_staged_facts(lines, warehouse, "facts", D(2026, 8, 31))
        states.append(sorted(map(str, store.stage_read(spark, warehouse, "facts").collect())))
    assert states[0] == states[1] == states[2] and len(states[0]) == 2


def test_refresh_removes_emptied_months(spark, warehouse):
    as_of = D(2026, 8, 31)
    store.stage_initial(spark.createDataFrame([fact(1, D(2026, 5, 1)), fact(2, D(2026, 6, 1))], FACTS), warehouse, "facts")
    store.stage_refresh_window(spark.createDataFrame([fact(2, D(2026, 6, 1))], FACTS), warehouse, "facts", as_of)
    assert [tuple(r) for r in store.stage_read(spark, warehouse, "facts", ["line_id", "part_month"]).collect()] == [(2, "202606")]


def test_backfill_changes_the_table_of_the_daily_refresh(spark, warehouse):
    old = [fact(1, D(2026, 5, 1)), fact(2, D(2026, 6, 1)), fact(3, D(2026, 6, 2), period="202605"), fact(4, D(2026, 7, 1))]
    store.stage_initial(spark.createDataFrame(old, FACTS), warehouse, "facts")
    new = spark.createDataFrame([fact(9, D(2026, 6, 9), period="202605")], FACTS)
    for _ in range(2):
        store.stage_period_range(new, warehouse, "facts", "202605", "202605")
        assert sorted(r["line_id"] for r in store.stage_read(spark, warehouse, "facts").collect()) == [2, 4, 9]


def test_replacing_a_stage_ignores_the_overwrite_mode_of_the_session(spark, warehouse):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        store.stage_replace(spark.createDataFrame([fact(1, D(2026, 5, 1))], FACTS), warehouse, "facts")
        back, _ = store.stage_replace(spark.createDataFrame([fact(2, D(2026, 6, 1))], FACTS), warehouse, "facts")
        assert [r["line_id"] for r in back.collect()] == [2]
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_text_export_keeps_spaces_has_one_header_and_survives_a_failure(spark, warehouse):
    rows = [(" a ", 1), ("b\t", 2), ("key", 3), ("d", None)]
    path = store.export_text(spark.createDataFrame(rows, "key string, n int").repartition(3), warehouse, "r")
    expected = {(k, None if n is None else str(n)) for k, n in rows}
    assert {tuple(r) for r in store.read_text_export(spark, path).collect()} == expected
    assert spark.read.text(path).where("value = 'key,n'").count() == 1
    broken = spark.createDataFrame([("x", 0)], "key string, n int").withColumn("n", F.raise_error(F.lit("made to fail")).cast("int"))
    with pytest.raises(Exception, match="made to fail"):
        store.export_text(broken, warehouse, "r")
    assert {tuple(r) for r in store.read_text_export(spark, path).collect()} == expected


def test_stream_batch_replayed_after_a_stop_moves_quantity_between_days(spark, warehouse, monkeypatch):
    maps = spark.createDataFrame([(1, "category", "SRC", "C", "S", None)], "row_no long, map_kind string, source_key string, category string, subcategory string, item_desc string")
    sink = AuthorizationStreamSink(warehouse, code_maps=maps)
    sink(spark.createDataFrame([fact(1, D(2026, 9, 1), 10.0)], FACTS), 0)
    revised = spark.createDataFrame([fact(1, D(2026, 9, 2), 7.0, batch=D(2026, 9, 5))], FACTS)
    with monkeypatch.context() as stop:
        stop.setattr(AuthorizationStreamSink, "_write_changes", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            sink(revised, 1)
    sink(revised, 1)
    assert [tuple(r) for r in sink.daily_totals(spark).collect()] == [(D(2026, 9, 2), "C", "S", 7.0)]


def test_small_stream_batch_writes_only_its_own_rows(spark, warehouse):
    maps = spark.createDataFrame([(1, "category", "SRC", "C", "S", None)], "row_no long, map_kind string, source_key string, category string, subcategory string, item_desc string")
    sink = AuthorizationStreamSink(warehouse, code_maps=maps)
    sink(spark.createDataFrame([fact(i, D(2026, 9, 1 + i % 9)) for i in range(500)] + [fact(None, D(2026, 9, 1)), fact(600, None)], FACTS), 0)
    revised = spark.createDataFrame([fact(7, D(2026, 9, 20), 5.0, batch=D(2026, 9, 20)), fact(None, D(2026, 9, 21), 2.0, batch=D(2026, 9, 20))], FACTS)
    states = []
    for _ in range(2):
        sink(revised, 1)
        totals = {r["date"].day: r["qty"] for r in sink.daily_totals(spark).collect()}
        states.append((totals, sorted(map(str, sink.staged(spark).collect()))))
        sink.compact(spark)
    assert states[0] == states[1] and len(states[0][1]) == 502
    assert totals[20] == 5 and totals[21] == 2 and totals[8] == 54 and totals[1] == 56
    assert spark.read.parquet(f"{sink.log_path}/micro_batch=1").count() == 2
    assert spark.read.parquet(f"{sink.changes_path}/micro_batch=1").count() == 4


def test_supplies_of_the_period_count_whatever_month_they_are_dated_in(spark, tmp_path):
    supply = [(i, day, "202609", "OTHER", "Outpatient", "1", "made-up supplier", 1.0, Decimal(100)) for i, day in enumerate([D(2026, 8, 31), D(2026, 9, 1), D(2026, 9, 2)])]
    run = SuppliesRun(Tables(spark, write_tables(spark, str(tmp_path), {"supply_auth": supply})), D(2026, 9, 15))
    daily = {r["date"]: r["amount"] for r in run.supplies_daily.where("amount > 0").collect()}
    assert daily == {D(2026, 8, 31): 100, D(2026, 9, 1): 100, D(2026, 9, 2): 100}


def test_revised_quantities_keep_nulls(spark):
    a, b = D(2026, 8, 1), D(2026, 8, 8)
    rows = [fact(1, a, None, a), fact(1, a, 5.0, b), fact(2, a, 2.0, a), fact(2, a, 2.0, b), fact(3, a, 1.0, a), fact(4, a, 1.0, a), fact(4, a, None, b), fact(4, b, 3.0, b)]
    got = {r["line_id"]: (r["first_qty"], r["last_qty"], r["changed"]) for r in audits.revision_audit(spark.createDataFrame(rows, FACTS)).collect()}
    assert got == {1: (None, 5.0, True), 2: (2.0, 2.0, False), 4: (1.0, 3.0, True)}


def test_replay_shuffles_the_facts_once(spark, sf001):
    t = Tables(spark, sf001)
    plan = replay.visible_daily_totals(t["outpatient_auth"], t["code_maps"], D(2026, 9, 1), D(2026, 9, 15))._jdf.queryExecution().executedPlan().toString()
    assert sum("Exchange hashpartitioning" in line and "item_desc" in line for line in plan.splitlines()) == 0
    assert plan.count("Exchange hashpartitioning(line_id") == 1


def test_a_failing_report_is_named_and_earlier_ones_stay(spark, sf001, warehouse, monkeypatch):
    monkeypatch.setattr(OutpatientRun, "outpatient_variance", property(lambda self: 1 / 0))
    with pytest.raises(RuntimeError, match="outpatient_variance"):
        jobs.outpatient_job(spark, sf001, warehouse)
    assert store.snapshot_read(spark, warehouse, "outpatient_daily").count() > 0


def test_tables_of_a_run_go_with_it(spark):
    with session.run_tables(spark):
        path = session.materialize(spark.range(3)).inputFiles()[0]
        assert store._path_exists(spark, path)
    assert not store._path_exists(spark, path)
