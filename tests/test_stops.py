"""Runs that stop inside or after any step end like runs that never stopped."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from spendcast.plans import jobs
from spendcast.sinks import parts, store
from spendcast.sinks.records import read_record, write_record
from spendcast.sources.tables import SCHEMAS

D = dt.date
AS_OF = D(2026, 9, 15)


class Stopped(BaseException):
    """Stands for a killed run: nothing in the library catches it."""


def state(spark, warehouse):
    """Every row that readers find in a warehouse, by table."""
    found = {}
    for kind in ("staged", "history", "reports"):
        for name in sorted(os.listdir(f"{warehouse}/records/{kind}")) if os.path.isdir(f"{warehouse}/records/{kind}") else []:
            if kind == "staged":
                tables = {"rows": store.stage_read(spark, warehouse, name)}
            elif kind == "history":
                tables = {"rows": store.history_read(spark, warehouse, name, read_record(spark, f"{warehouse}/records/history/{name}")["column"])}
            else:
                text, typed = (store.export_path(spark, warehouse, k, name) for k in ("text", "typed"))
                tables = {"snapshot": store.snapshot_read(spark, warehouse, name)}
                tables |= {"text": store.read_text_export(spark, text)} if text else {}
                tables |= {"typed": spark.read.parquet(typed)} if typed else {}
            for part, df in tables.items():
                found[kind, name, part] = (df.columns, sorted(map(str, df.collect())))
    return found


def test_a_first_load_that_stops_is_loaded_anew(spark, warehouse, monkeypatch):
    rows = [(i, D(2026, 8, 31), D(2026, m, 2), f"2026{m:02d}", "SRC", "SUB", "Z", "Z1", "I1", "made-up service", 1.0) for i, m in enumerate((2, 7, 8))]
    lines = spark.createDataFrame(rows, SCHEMAS["outpatient_auth"])
    with monkeypatch.context() as stop:
        stop.setattr(store, "write_record", lambda *_: (_ for _ in ()).throw(Stopped()))
        with pytest.raises(Stopped):  # two of three months were written, and nothing says that the table is complete
            jobs.refresh_staged_facts(lines.where("line_id > 0"), warehouse, "facts", D(2026, 8, 31))
    assert not store.stage_exists(spark, warehouse, "facts")
    jobs.refresh_staged_facts(lines, warehouse, "facts", D(2026, 8, 31))
    assert store.stage_read(spark, warehouse, "facts").count() == 3


@pytest.mark.parametrize("fails", ["_write_text", "_dated", "write_record"])
def test_outputs_of_a_report_change_together(spark, warehouse, monkeypatch, fails):
    def publish(n):
        return store.publish_report(spark.createDataFrame([(n, None)], "n int, t string"), warehouse, "r", AS_OF)

    publish(1)
    publish(2)
    before = state(spark, warehouse)
    with monkeypatch.context() as stop:
        stop.setattr(store, fails, lambda *a, **k: (_ for _ in ()).throw(Stopped()))
        with pytest.raises(Stopped):
            publish(3)
    assert state(spark, warehouse) == before
    publish(4)
    after = state(spark, warehouse)
    assert [after["reports", "r", part][1] for part in ("snapshot", "text", "typed")] == [
        ["Row(load_date=datetime.date(2026, 9, 15), n=4, t=None)"], ["Row(n='4', t=None)"], ["Row(n=4.0, t=None)"]]


def test_a_failed_typed_export_leaves_none_of_an_earlier_run(spark, warehouse, monkeypatch):
    rows = spark.createDataFrame([(1,)], "n int")
    store.publish_report(rows, warehouse, "r", AS_OF)
    monkeypatch.setattr(store, "typed_frame", lambda df: 1 / 0)
    assert store.publish_report(rows, warehouse, "r", AS_OF).first()["typed_ok"] is False
    assert store.export_path(spark, warehouse, "typed", "r") is None
    assert store.read_text_export(spark, store.export_path(spark, warehouse, "text", "r")).count() == 1


def test_records_count_up_and_ignore_unfinished_ones(spark, tmp_path):
    folder = str(tmp_path / "record")
    assert read_record(spark, folder) is None
    for value in ({"a": "é\n"}, [1, None], "last"):
        write_record(spark, folder, value)
        assert read_record(spark, folder) == value
    (tmp_path / "record" / "unfinished-1").write_text("{")
    assert read_record(spark, folder) == "last"


def test_a_part_with_a_null_or_odd_name_is_replaced(spark, tmp_path):
    path, table = str(tmp_path / "t"), None
    for n in range(3):
        rows = spark.createDataFrame([(None, n), ("a/b c%", n), ("0012", n)], "part string, n int")
        table = parts.write_parts(rows.where("n < 2 or part is null"), path, "part", table, keep={"a/b c%", None})
    got = sorted((tuple(r) for r in parts.read_parts(spark, path, table).select("part", "n").collect()), key=str)
    assert got == [("a/b c%", 1), (None, 2)]
    with pytest.raises(parts.SchemaMismatchError, match="n"):
        parts.write_parts(spark.createDataFrame([("z", "text")], "part string, n string"), path, "part", table, keep={None})
