"""Creditor shares on hand-worked rows, and zone findings against every reference."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from spendcast.plans import audits, supplies
from spendcast.sources.tables import SCHEMAS


def test_shares_and_positions(spark):
    amounts = [("202608", " a ", 50), ("202608", "a", 10), ("202608", "b", 20), ("202608", "c", 20), ("202608 ", None, None), ("202609", "a", -5), (None, "a", 99)]
    rows = [(i, dt.date(2026, 8, 1), p, "OTHER", "Outpatient", c, "made-up supplier", 1.0, None if a is None else Decimal(a)) for i, (p, c, a) in enumerate(amounts)]
    got = {(r["period"], r["creditor_id"]): (r["amount"], r["share"], r["position"], r["cum_share"]) for r in supplies.creditor_concentration(spark.createDataFrame(rows + rows[:1], SCHEMAS["supply_auth"])).collect()}
    assert got == {
        ("202608", "a"): (60, 0.6, 1, 0.6),
        ("202608", "b"): (20, 0.2, 2, 1.0),
        ("202608", "c"): (20, 0.2, 2, 1.0),
        ("202608", None): (0, 0, 4, 1.0),
        ("202609", "a"): (-5, None, 1, None),
    }


def test_zone_findings_include_those_of_the_coverage_audit(spark, sf001):
    found = {(r["line"], r["reference"], r["zone"], r["subzone"]): r["qty"] for r in audits.zone_reference_audit_report(spark, sf001).collect()}
    names = {"outpatient": "budget", "pharmacy": "quantity_budget"}
    for r in audits.zone_coverage_audit_report(spark, sf001).collect():
        assert found[r["line"], names[r["line"]], r["zone"], r["subzone"]] == pytest.approx(r["qty"])
