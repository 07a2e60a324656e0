"""Worked examples of the business rules, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spendcast.operators import forecast, rates
from spendcast.operators.calendar import holiday_calendar
from spendcast.plans import outpatient

D = dt.date
AS_OF = D(2026, 9, 15)  # a Tuesday


def _days(lo, hi):
    d = lo
    while d <= hi:
        yield d
        d += dt.timedelta(days=1)


def _series_rows():
    """Four series of the daily-projection example (made-up quantities)."""
    rows = []
    for d in _days(D(2026, 8, 16), D(2026, 9, 14)):
        wd = d.weekday()
        if wd < 5:
            rows += [(d, "X", "A", 100.0), (d, "X", "A2", 100.0)]
        elif wd == 5:
            rows += [(d, "X", "A", 25.0), (d, "X", "A2", 25.0)]
    rows.append((D(2026, 9, 15), "X", "A2", 40.0))
    rows += [(d, "X", "B", 10.0) for d in _days(D(2026, 8, 16), D(2026, 9, 12))]
    rows += [(d, "X", "C", 10.0) for d in _days(D(2026, 8, 16), D(2026, 8, 31))]
    return rows


@pytest.fixture(scope="module")
def calendar(spark):
    special = spark.createDataFrame(
        [
            ("19/9/2026", "x", "holiday"),
            ("21/9/2026", "x", "non-working"),
            ("25/9/2026", "x", "Non-Working "),
            ("25/9/2026", "x", " tourist"),
            ("31/02/2026", "impossible date", "holiday"),
            ("2026-09-22", "ISO text", "holiday"),
            ("", "blank", "holiday"),
            ("7/9/2026", "unknown type", "bridge"),
        ],
        "date_text string, day_name string, day_type string",
    )
    return holiday_calendar(special)


@pytest.fixture(scope="module")
def daily(spark, calendar):
    series = spark.createDataFrame(_series_rows(), "date date, category string, subcategory string, qty double")
    profile = forecast.weekday_profile(series, calendar, AS_OF)
    spine = forecast.month_spine(series, profile, AS_OF)
    budget = spark.createDataFrame([("A", 2000)], "subcategory string, budget bigint")
    return outpatient.daily_projection(spine, calendar, budget).cache()


def test_calendar_keeps_valid_typed_dates_only(calendar):
    got = {r["date"]: (r["holiday"], r["non_working"], r["tourist"]) for r in calendar.collect()}
    assert got == {
        D(2026, 9, 19): (True, False, False),
        D(2026, 9, 21): (False, True, False),
        D(2026, 9, 25): (False, True, True),
    }


def test_special_day_forecasts(daily):
    a = {r["date"]: r["forecast"] for r in daily.filter("subcategory = 'A'").collect()}
    assert a[D(2026, 9, 19)] == 2      # Saturday mean 25 on a holiday: 2.5 rounds to even
    assert a[D(2026, 9, 21)] == 50     # Monday 100 on a non-working day
    assert a[D(2026, 9, 25)] == 12     # Friday 100 -> 50 -> 12.5 -> 12
    assert a[D(2026, 9, 20)] == 0      # Sundays have no rows, hence no mean


def test_running_actual_and_splice_after_last_actual(daily):
    report = forecast.finish_daily(daily, AS_OF)
    on_14 = {r["subcategory"]: r["cum_actual"] for r in report.filter(F.col("date") == D(2026, 9, 14)).collect()}
    assert on_14 == {"A": 1050, "A2": 1050, "B": 120, "C": 0}
    close = {r["subcategory"]: r["close"] for r in forecast.month_end_value(report, AS_OF).collect()}
    assert close == {"A": 2139, "A2": 2079, "B": 277, "C": 277}


def test_splice_at_as_of(daily):
    spliced = forecast.splice_at_as_of(daily.drop("running_actual", "projected"), AS_OF)
    end = {r["subcategory"]: r["projected"] for r in spliced.filter(F.col("date") == D(2026, 9, 30)).collect()}
    assert end == {"A": 2139, "A2": 2139, "B": 257, "C": 137}


def test_budget_is_attached_to_its_subcategory_only(daily):
    budgets = {r["subcategory"]: r["budget"] for r in daily.select("subcategory", "budget").distinct().collect()}
    assert budgets == {"A": 2000, "A2": None, "B": None, "C": None}


def _alloc_inputs(spark):
    bva = spark.createDataFrame(
        [
            (1, "X", "A", "Z", "Z1", "202609", 1000.0, 600),
            (2, "X", "A", "Z", "Z2", "202609", 1000.0, 450),
            (3, "X", "A", "Z", "Z1", "202608", 900.0, 800),
        ],
        "row_no long, category string, subcategory string, zone string, subzone string, period string, "
        "budget double, actual long",
    )
    shares = spark.createDataFrame(
        [("X", "A", "Z", "Z1", 0.5), ("X", "A", "Z", "Z2", 0.5)],
        "category string, subcategory string, zone string, subzone string, share double",
    )
    closes = spark.createDataFrame([("A", 2139)], "subcategory string, total long")
    return bva, shares, closes


def test_allocation_after_day_ten(spark):
    got = {
        (r["subzone"], r["period"]): r["projected"]
        for r in outpatient.allocate_projection(*_alloc_inputs(spark), AS_OF).collect()
    }
    assert got == {("Z1", "202609"): 1070, ("Z2", "202609"): 1070, ("Z1", "202608"): 800}


def test_allocation_before_day_eleven(spark):
    got = {
        (r["subzone"], r["period"]): r["projected"]
        for r in outpatient.allocate_projection(*_alloc_inputs(spark), D(2026, 9, 10)).collect()
    }
    assert got == {("Z1", "202609"): 0, ("Z2", "202609"): 0, ("Z1", "202608"): 800}


def _card(spark, with_august=True):
    card_rows = [("X", "A", "Z", "Z1", "202609", 20.0, 0.5, 2.0)]
    if with_august:
        card_rows.append(("X", "A", "Z", "Z1", "202608", 20.0, 0.5, 1.5))
    return spark.createDataFrame(
        card_rows,
        "category string, subcategory string, zone string, subzone string, period string, "
        "unit_value double, multiplier double, conversion double",
    )


def _alloc_row(spark):
    return spark.createDataFrame(
        [("X", "A", "Z", "Z1", "202609", 1000.0, 525, 1070)],
        "category string, subcategory string, zone string, subzone string, period string, "
        "budget double, actual long, projected long",
    )


def test_valuation_uses_previous_month_conversion(spark):
    alloc = _alloc_row(spark)
    lagged = rates.lagged_rate_lookup(alloc, _card(spark))
    v = outpatient.variance_detail(alloc, lagged, AS_OF).first()
    assert (v["remaining"], v["gap_total"], v["gap"]) == (545, 2100.0, 1050.0)
    assert v["deviation"] == pytest.approx(0.07)
    val = outpatient.valuation(alloc, lagged, "202607", "202609").first()
    assert (val["actual_value"], val["projected_value"], val["budget_value"]) == (7875.0, 16050.0, 15000.0)


def test_conversion_falls_back_to_own_month(spark):
    alloc = _alloc_row(spark)
    lagged = rates.lagged_rate_lookup(alloc, _card(spark, with_august=False))
    assert outpatient.variance_detail(alloc, lagged, AS_OF).first()["gap_total"] == 2800.0


def test_gaps_hidden_before_day_eleven(spark):
    alloc = _alloc_row(spark)
    lagged = rates.lagged_rate_lookup(alloc, _card(spark))
    v = outpatient.variance_detail(alloc, lagged, D(2026, 9, 10)).first()
    assert (v["remaining"], v["gap"], v["gap_total"]) == (0, 0.0, 0.0)
    assert v["deviation"] == pytest.approx(0.07)


def test_repeated_rate_keys_are_refused(spark):
    wide = spark.createDataFrame(
        [("unit_value", "X", "A", "Z", "Z1", "20"), ("unit_value", "X", "A", "Z", "Z1", "21")],
        "sheet string, category string, subcategory string, zone string, subzone string, p_202609 string",
    )
    factors = spark.createDataFrame(
        [("multiplier", "X", None, "Z", None, "202609", "0,5")],
        "kind string, category string, subcategory string, zone string, subzone string, period string, value_text string",
    )
    with pytest.raises(rates.RateCardError, match="unit value"):
        rates.build_rate_card(wide, factors)


def test_rate_card_text_rules(spark):
    wide = spark.createDataFrame(
        [("unit_value", "X", "A", "Z", "Z1", "20.5", "12,5", None)],
        "sheet string, category string, subcategory string, zone string, subzone string, "
        "p_202607 string, p_202608 string, p_202609 string",
    )
    factors = spark.createDataFrame(
        [
            ("multiplier", "X", None, "Z", None, "202607", "0,5"),
            ("multiplier", "X", None, "Z", None, "202608", "n/a"),
            ("conversion", "X", "A", "Z", None, "202607", ""),
        ],
        "kind string, category string, subcategory string, zone string, subzone string, period string, value_text string",
    )
    card = {r["period"]: (r["unit_value"], r["multiplier"], r["conversion"]) for r in rates.build_rate_card(wide, factors).collect()}
    assert card == {
        "202607": (20.5, 0.5, 1.0),   # blank factor reads as 1
        "202608": (0.0, 1.0, None),   # comma unit value reads as 0; junk factor as 1; missing factor null
        "202609": (0.0, None, None),
    }
