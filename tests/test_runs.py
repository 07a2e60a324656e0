"""Whole runs on the smallest data folder: stream merge, replay, jobs, model and sketch."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spendcast.operators import facts
from spendcast.plans import audits, jobs, learned, publishing
from spendcast.plans.outpatient import OutpatientRun
from spendcast.sinks import store
from spendcast.sources.tables import SCHEMAS, Tables, schema_of
from spendcast.streaming.authorizations import AuthorizationStreamSink, start
from tests.compare import assert_same_rows
from tests.minidata import write_tables

D = dt.date


def test_stream_merge_equals_batch_current_lines(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    raw = t["outpatient_auth"]
    dates = sorted(r[0] for r in raw.select("batch_date").distinct().collect())
    cut = dates[len(dates) // 2]
    src, wh = str(tmp_path / "source"), str(tmp_path / "wh")
    sink = AuthorizationStreamSink(wh, code_maps=t["code_maps"])
    for part in (raw.filter(F.col("batch_date") <= cut), raw.filter(F.col("batch_date") > cut)):
        part.repartition(3).write.mode("append").parquet(src)
        stream = spark.readStream.schema(schema_of("outpatient_auth")).option("maxFilesPerTrigger", 2).parquet(src)
        start(stream, sink, str(tmp_path / "ckpt")).awaitTermination()
        sink.compact(spark)
    expected = facts.current_lines(raw, dates[-1])
    assert_same_rows([tuple(r) for r in sink.staged(spark).collect()],
                     [tuple(r) for r in expected.collect()], raw.columns)
    want = facts.series_daily(facts.fine_daily(facts.map_taxonomy(expected, t["code_maps"])))
    assert_same_rows([tuple(r) for r in sink.daily_totals(spark).collect()],
                     [tuple(r) for r in want.select("date", "category", "subcategory", "qty").collect()],
                     ["date", "category", "subcategory", "qty"])


@pytest.mark.parametrize("day", [D(2026, 9, 1), D(2026, 9, 11), D(2026, 4, 30)])
def test_replay_matches_a_run_on_data_known_that_day(spark, sf001, day):
    t = Tables(spark, sf001)
    known = t["outpatient_auth"].filter((F.col("batch_date") <= day) & (F.col("process_date") <= day))
    direct = OutpatientRun(t, day, facts_override=known).month_end.select("subcategory", "close")
    replayed = audits.replayed_closes(t, day, day).select("subcategory", "close")
    assert sorted(map(tuple, direct.collect())) == sorted(map(tuple, replayed.collect()))


def test_jobs_are_idempotent(spark, sf001, warehouse):
    first = sorted(map(tuple, jobs.all_lines_daily_run(spark, sf001, warehouse).collect()))
    second = sorted(map(tuple, jobs.all_lines_daily_run(spark, sf001, warehouse).collect()))
    assert first == second
    assert not [r for r in first if r[2] is None], first
    daily = store.snapshot_read(spark, warehouse, "outpatient_daily")
    assert daily.count() == OutpatientRun(Tables(spark, sf001)).outpatient_daily.count()
    tracker = store.history_read(spark, warehouse, "pharmacy_amount_tracker", "date")
    assert tracker.count() == 1


def test_learned_forecast_holds_out_better_than_nothing(spark, sf001):
    """Fit before 2026-08-15 and score the next 28 days against the weekday-mean forecast."""
    t = Tables(spark, sf001)
    cut = D(2026, 8, 15)
    run = OutpatientRun(t, cut)
    days = spark.createDataFrame([(cut + dt.timedelta(days=i),) for i in range(28)], "date date")
    model = learned.learned_forecast(run, days)
    truth = OutpatientRun(t, D(2026, 9, 15)).series
    scored = model.join(truth, ["date", "category", "subcategory"], "left").select(
        F.abs(F.col("forecast") - F.coalesce("qty", F.lit(0.0))).alias("err"),
        F.coalesce("qty", F.lit(0.0)).alias("qty"),
    ).agg(F.avg("err").alias("mae"), F.avg(F.abs("qty")).alias("zero_mae")).first()
    assert scored["mae"] < scored["zero_mae"]


def test_approx_distinct_services_within_five_percent(spark, sf001):
    t = Tables(spark, sf001)
    approx = audits.approx_distinct_services(t)
    cur = facts.current_lines(t["outpatient_auth"], D(2026, 9, 15)).withColumn(
        "period", F.regexp_replace("period", r"^\s+|\s+$", "")
    ).dropna(subset=["zone", "subzone", "period", "item_id"])
    exact = cur.groupBy("zone", "subzone", "period").agg(F.countDistinct("item_id").alias("exact"))
    joined = approx.join(exact, ["zone", "subzone", "period"], "full").collect()
    assert joined
    for r in joined:
        assert r["services"] is not None and r["exact"] is not None
        assert abs(r["services"] - r["exact"]) <= 0.05 * r["exact"]


def test_reports_from_staged_equal_a_run_over_the_same_rows(spark, sf001, tmp_path):
    """What is staged on a day gives the reports of that day's extracts, and stays as it is."""
    wh, known, day = str(tmp_path / "wh"), str(tmp_path / "known"), D(2026, 9, 10)
    for name in SCHEMAS | {"rate_sheets_wide": None}:
        rows = spark.read.parquet(f"{sf001}/{name}.parquet")
        (rows.filter(F.col("batch_date") <= day) if "batch_date" in rows.columns else rows).write.parquet(f"{known}/{name}.parquet")
    got = publishing.reports_from_staged(spark, sf001, day, D(2026, 9, 15), wh).collect()
    want = jobs.all_lines_daily_run(spark, known, str(tmp_path / "other"), D(2026, 9, 15)).collect()
    assert [tuple(r)[:3] for r in got] == [tuple(r) for r in want]
    for name in ("outpatient_variance", "supplies_daily"):
        ours, theirs = (store.snapshot_read(spark, w, name) for w in (wh, str(tmp_path / "other")))
        assert_same_rows([tuple(r) for r in ours.collect()], [tuple(r) for r in theirs.collect()], ours.columns)
    assert store.stage_read(spark, wh, "outpatient_facts").count() == spark.read.parquet(f"{known}/outpatient_auth.parquet").count()
    with pytest.raises(store.StageNotLoadedError, match="outpatient_facts"):
        jobs.publish_from_staged(spark, sf001, str(tmp_path / "empty"), day)


def test_backfill_replaces_only_the_range(spark, tmp_path):
    old, new, day = D(2026, 8, 30), D(2026, 9, 14), D(2026, 8, 3)

    def line(i, batch, period, qty, feed="pharmacy"):
        return (i, batch, day, period, feed, "C", "S", "Z", "Z1", qty, Decimal(1))

    pharmacy = [line(1, old, "202606", 1.0), line(2, old, " 202607", 1.0), line(2, new, "202607 ", 5.0), line(3, old, None, 1.0),
                line(4, old, "202608", 1.0, "vaccine"), line(4, new, "202609", 2.0, "vaccine"), line(5, new, "202609", 1.0), line(6, new, "202608", 1.0)]
    supply = [(7, day, p, "T", "O", "1", "made-up supplier", 1.0, Decimal(1)) for p in ("202607", "202607", None)]
    folder = write_tables(spark, str(tmp_path / "in"), {"pharmacy_auth": pharmacy, "supply_auth": supply})
    got = sorted((r["source"], r["line_id"], str(r["period"]), r["qty"]) for r in publishing.backfill_pharmacy_supplies(spark, folder).collect())
    assert got == [("pharmacy", 1, "202606", 1.0), ("pharmacy", 2, "202607", 5.0), ("pharmacy", 3, "None", 1.0), ("pharmacy", 6, "202608", 1.0),
                   ("supplies", 7, "202607", 1.0), ("supplies", 7, "202607", 1.0), ("supplies", 7, "None", 1.0)]
    assert publishing.backfill_pharmacy_supplies(spark, folder, "202608", "202607").count() == 7
