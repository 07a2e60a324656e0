"""Lines of a single row are current without being shuffled; the others are found whatever their keys."""

from __future__ import annotations

import datetime as dt

import pytest

from spendcast.operators import facts, recurring
from spendcast.operators.replay import visible_daily_totals
from spendcast.plans.ledger import LedgerRun, refresh_ledger
from spendcast.plans.outpatient import OutpatientRun
from spendcast.sinks import parts, store
from spendcast.sources.tables import Tables
from spendcast.streaming.authorizations import AuthorizationStreamSink

DAY = dt.date(2026, 9, 1)


@pytest.fixture()
def lines(spark, tmp_path):
    """Made-up lines: most delivered once, some revised, repeated or without an id."""
    rows = [(i, DAY, f"first {i}") for i in range(2000)]
    rows += [(i, DAY + dt.timedelta(days=1), f"revised {i}") for i in range(0, 2000, 50)]
    rows += [(i, DAY, f"first {i}") for i in range(7, 2000, 50)] + [(None, DAY, "no id"), (None, DAY, "no id")]
    path = str(tmp_path / "lines")
    spark.createDataFrame(rows, "line_id bigint, batch_date date, item_desc string").write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("slots", [recurring.SLOTS, 64, 1024])
def test_large_extracts_are_made_current_like_small_ones(lines, monkeypatch, slots):
    as_of = DAY + dt.timedelta(days=1)
    expected = sorted(map(str, facts.current_lines(lines, as_of).collect()))
    assert len(expected) == 2001
    monkeypatch.setattr(recurring, "LARGE_TABLE", 0)
    monkeypatch.setattr(recurring, "SLOTS", slots)
    assert sorted(map(str, facts.current_lines(lines, as_of).collect())) == expected


def test_only_lines_with_several_rows_are_brought_together(lines, monkeypatch):
    monkeypatch.setattr(recurring, "LARGE_TABLE", 0)
    several, single = facts.current_parts(lines, DAY + dt.timedelta(days=1))
    assert several.count() == 81 and single.count() == 1920


def _rows(df):
    return sorted(map(str, df.collect()))


def test_totals_of_a_large_extract_equal_those_of_a_small_one(spark, sf001, warehouse, monkeypatch):
    tables, early, late = Tables(spark, sf001), dt.date(2026, 8, 31), dt.date(2026, 9, 15)
    raw, maps = tables["outpatient_auth"], tables["code_maps"]
    replayed = _rows(visible_daily_totals(raw, maps, early, late))
    run = OutpatientRun(tables, late)
    daily, series = _rows(run.outpatient_daily), _rows(run.series)

    monkeypatch.setattr(recurring, "LARGE_TABLE", 0)
    assert _rows(visible_daily_totals(raw, maps, early, late)) == replayed
    for day in (early, late):
        refresh_ledger(tables, warehouse, day)
    assert _rows(LedgerRun(tables, warehouse, late).outpatient_daily) == daily
    sink, day = AuthorizationStreamSink(warehouse, code_maps=maps), raw["batch_date"]
    for number, batch in enumerate([raw.where(day <= early), raw.where((day > early) & (day <= late))]):
        sink(batch, number)
    assert _rows(sink.daily_totals(spark)) == series


def test_large_tables_are_written_to_their_parts_without_a_shuffle(lines, spark, warehouse, monkeypatch):
    monkeypatch.setattr(parts, "LARGE_TABLE", 0)
    plans = []
    write = parts.DataFrame.hint
    monkeypatch.setattr(type(lines), "hint", lambda self, *a: plans.append(a) or write(self, *a))
    store.stage_initial(lines, warehouse, "lines", date_col="batch_date")
    assert not plans
    assert _rows(store.stage_read(spark, warehouse, "lines")) == _rows(lines)
    assert spark.conf.get(parts.OPEN_FILES) == "0"


def test_few_single_lines_are_brought_together_when_millions_recur(spark):
    recurring_ids = spark.range(4_000_000).withColumnRenamed("id", "line_id")
    others = spark.range(4_000_000, 4_200_000).withColumnRenamed("id", "line_id")
    together, apart = recurring.split_by_keys(others, recurring_ids, ["line_id"])
    found = together.count()
    assert found < 0.03 * 200_000
    assert found + apart.count() == 200_000
