"""Pharmacy unit cost, supplies run rate, trailing means and column rules on small built inputs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from spendcast.functions import columns as C
from spendcast.plans import pharmacy, supplies
from spendcast.sources.tables import Tables, scan_extract
from tests.minidata import write_tables

D = dt.date
AS_OF = D(2026, 9, 15)


def _pharmacy_line(line_id, day, qty, amount, batch=None, feed="pharmacy", sub="Pharmacy", period="202609"):
    return (line_id, batch or day, day, period, feed, sub, sub, "Z", "Z1", qty, Decimal(amount))


def test_mean_daily_unit_cost_and_amount(spark, tmp_path):
    lines = [
        _pharmacy_line(1, D(2026, 9, 1), 10.0, "100.00"),
        _pharmacy_line(2, D(2026, 9, 2), 30.0, "600.00"),
        _pharmacy_line(3, D(2026, 9, 3), 0.0, "50.00"),
        _pharmacy_line(3, D(2026, 9, 3), 0.0, "50.00"),            # repeated row counts once
        _pharmacy_line(4, D(2026, 9, 15), 99.0, "999.00"),          # the as-of day itself is left out
        _pharmacy_line(5, D(2026, 9, 2), 5.0, "5.00", sub="Vaccines", feed="vaccine"),
    ]
    folder = write_tables(spark, str(tmp_path / "t"), {"pharmacy_auth": lines})
    run = pharmacy.PharmacyRun(Tables(spark, folder), AS_OF)
    assert run.mean_daily_unit_cost.first()["unit_cost"] == pytest.approx(15.0)
    pa = run.project_amount.first()
    assert pa["amount_so_far"] == pytest.approx(750.0)
    assert pa["projected_amount"] == pytest.approx(15.0 * pa["to_come"] + 750.0)


def test_unit_cost_zero_without_positive_quantity(spark, tmp_path):
    lines = [_pharmacy_line(1, D(2026, 9, 1), 0.0, "10.00"), _pharmacy_line(2, D(2026, 9, 2), None, "5.00")]
    folder = write_tables(spark, str(tmp_path / "t"), {"pharmacy_auth": lines})
    assert pharmacy.PharmacyRun(Tables(spark, folder), AS_OF).mean_daily_unit_cost.first()["unit_cost"] == 0.0


def _supply(line_id, day, amount, origin="Outpatient"):
    return (line_id, day, "202609 ", "WOUND CARE", origin, " 700001 ", "made-up supplier", 1.0, Decimal(amount))


def _business_days(lo, hi):
    d = lo
    while d <= hi:
        if d.weekday() < 5:
            yield d
        d += dt.timedelta(days=1)


@pytest.mark.parametrize("with_as_of_day, elapsed, close", [(False, 10, 2200.0), (True, 11, 2300.0)])
def test_business_day_run_rate(spark, tmp_path, with_as_of_day, elapsed, close):
    rows = [_supply(i, d, "100.00") for i, d in enumerate(_business_days(D(2026, 9, 1), D(2026, 9, 14)))]
    if with_as_of_day:
        rows.append(_supply(99, AS_OF, "100.00"))
    folder = write_tables(spark, str(tmp_path / "t"), {"supply_auth": rows})
    run = supplies.SuppliesRun(Tables(spark, folder), AS_OF)
    rate = {r["origin"]: r for r in run.business_day_run_rate.collect()}
    assert rate["Outpatient"]["elapsed"] == elapsed
    assert rate["Outpatient"]["rate"] == pytest.approx(100.0)
    assert rate["Outpatient"]["month_close"] == pytest.approx(close)
    assert rate["Inpatient"]["rate"] == 0.0
    daily = run.supplies_daily.collect()
    assert {r["date"] for r in daily} == set(dt.date(2026, 9, d) for d in range(1, 31))
    weekend = [r for r in daily if r["date"] == D(2026, 9, 19)]
    assert {r["origin"] for r in weekend} == {"Outpatient", "Inpatient"}
    assert all(r["forecast"] == (100.0 if r["origin"] == "Outpatient" else 0.0) for r in weekend)


def test_number_and_text_rules(spark):
    df = spark.createDataFrame(
        [(" 12 ",), ("1234,5",), ("1.234,50",), ("n/a",), ("NaN",), ("",), (None,), ("-1e3",), ("\t7.5\n",)],
        "v string",
    )
    got = df.select(
        C.parse_number("v").alias("p"), C.parse_number_comma("v").alias("c"), C.trim_ws("v").alias("t")
    ).collect()
    assert [r["p"] for r in got] == [12.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, -1000.0, 7.5]
    assert [r["c"] for r in got] == [12.0, 1234.5, 0.0, 0.0, 0.0, 0.0, 0.0, -1000.0, 7.5]
    assert [r["t"] for r in got][-1] == "7.5"
    assert got[6]["t"] is None


def test_day_first_dates_and_rounding(spark):
    df = spark.createDataFrame([("1/5/2026",), ("31/02/2026",), ("2026-05-01",), (" 25/12/2026 ",), ("",)], "v string")
    assert [r[0] for r in df.select(C.parse_day_first("v")).collect()] == [D(2026, 5, 1), None, None, D(2026, 12, 25), None]
    halves = spark.createDataFrame([(0.5,), (1.5,), (2.5,), (-2.5,)], "x double")
    assert [r[0] for r in halves.select(C.rint_long("x")).collect()] == [0, 2, 2, -2]
    assert C.add_months(D(2026, 8, 31), -6) == D(2026, 2, 28)
    assert C.previous_period(D(2026, 1, 15)) == "202512"


def test_period_helpers(spark):
    from spendcast.functions.columns import run_periods
    from spendcast.operators.periods import lookback_filter, period_filter

    assert run_periods(AS_OF) == {"current": "202609", "previous": "202608", "closed": "202604"}
    df = spark.createDataFrame(
        [(" 202609", D(2026, 9, 14)), ("202608", D(2026, 8, 16)), ("202604 ", D(2026, 8, 15)), (None, None)],
        "period string, process_date date",
    )
    assert period_filter(df, AS_OF, "current").count() == 1
    assert period_filter(df, AS_OF, "from_closed").count() == 3
    assert lookback_filter(df, AS_OF, 30).count() == 2


def test_header_table_edge_files(spark, tmp_path):
    from spendcast.sources.tables import read_header_table

    only_header = tmp_path / "h"
    only_header.mkdir()
    (only_header / "part.csv").write_text("row_no,sheet,value_text\n")
    df = read_header_table(spark, str(only_header))
    assert df.count() == 0
    empty = tmp_path / "e"
    empty.mkdir()
    (empty / "part.csv").write_text("")
    assert read_header_table(spark, str(empty)).count() == 0
    rows = tmp_path / "r"
    rows.mkdir()
    (rows / "part.csv").write_text('row_no,sheet,value_text\n7,outpatient,"1,5"\n8,,\n')
    got = [tuple(r) for r in read_header_table(spark, str(rows)).collect()]
    assert got[0] == ("7", "outpatient", "1,5") and got[1][0] == "8" and got[1][1] in (None, "")


def test_recent_extract_keeps_six_months_known_by_the_date(spark, tmp_path):
    def line(line_id, day, batch=D(2026, 9, 15)):
        return (line_id, batch, day, "202609", "SRC", "SUB", "Z", "Z1", "I1", "made-up service", 1.0)

    lines = [line(1, D(2026, 3, 14)), line(2, D(2026, 3, 15)), line(3, None), line(4, D(2026, 9, 1), D(2026, 9, 16)), line(5, D(2026, 9, 20))]
    folder = write_tables(spark, str(tmp_path), {"outpatient_auth": lines})
    recent = scan_extract(spark, folder, mode="recent", as_of=D(2026, 9, 15))
    assert sorted(r["line_id"] for r in recent.collect()) == [2, 5]
    assert scan_extract(spark, folder, mode="complete").count() == 5
