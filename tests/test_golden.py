"""Hand-worked results on rows that sit on every threshold (as_of 2024-06-30)."""

import datetime as dt
from decimal import Decimal as D

import pytest

from costwatch import Settings
from costwatch.operators import model, summary
from tests.builders import cr, golden

S = Settings(as_of=dt.date(2024, 6, 30))


@pytest.fixture(scope="module")
def t(spark):
    return golden(spark)


def by_key(df, *key):
    return {tuple(r[k] for k in key): r for r in df.collect()}


def test_unified_cost(t):
    rows = by_key(model.unified_cost(t, S), "project_id", "cost_code")
    assert len(rows) == 5
    want = {
        ("P1", "C1"): (70, "116.67", 70, 40, 30, 10, 20, 3, 73),
        ("P1", "C2"): (30, "100.00", 30, -2, 32, 0, 32, 1.005, 31.005),
        ("P2", "C1"): (95, "95.00", 105, 12, 93, 85, 6, 0.004, 105.004),
        ("P4", "C1"): (0, None, 0, 0, 0, 0, 0, 0, 0),
        ("P5", "C1"): (6, "60.00", 1.005, 1.005, 0, 0, 0, 0.5, 1.505),
    }
    cols = ["total_contract", "contract_utilisation_pct", "total_po", "remaining_po_balance", "total_invoiced",
            "total_paid", "total_unpaid", "total_accrued", "forecast_cost"]
    for key, values in want.items():
        r = rows[key]
        for c, v in zip(cols, values):
            expected = (D(v) if v is not None else None) if c == "contract_utilisation_pct" else cr(v)
            assert r[c] == expected, (key, c, r[c], expected)


def test_cashflow_projection(t):
    rows = by_key(model.cashflow_projection(t, S), "project_id")
    want = {"P1": ("10.00", "52.00", "52.00", "38.00", "3.00", "93.00", "High"),
            "P2": ("85.00", "6.00", "0.00", "12.00", "0.00", "18.00", "Low"),
            "P3": ("0.00", "0.00", "0.00", "2.00", "0.00", "2.00", "Low"),
            "P4": ("0.00", "0.00", "0.00", "0.00", "0.00", "0.00", "Low"),
            "P5": ("0.00", "0.00", "0.00", "1.01", "0.00", "1.01", "Low")}
    cols = ["cash_spent_cr", "unpaid_invoices_cr", "overdue_unpaid_cr", "open_po_balance_cr", "open_accruals_cr",
            "projected_cash_need_cr", "cash_risk"]
    for key, values in want.items():
        got = tuple(rows[(key,)][c] for c in cols)
        assert got == tuple(D(v) for v in values[:-1]) + (values[-1],), key


def test_portfolio_risk(t):
    rows = by_key(model.portfolio_risk(t, S), "project_id")
    assert set(rows) == {("P1",), ("P2",), ("P4",), ("P5",)}  # P3 has no budget line
    want = {"P1": ("90.00", "104.01", "14.01", "15.56", "High", "Critical", "114.41", "24.41", 1),
            "P2": ("100.00", "105.00", "5.00", "5.00", "Medium", "Low", "115.50", "15.50", 2),
            "P5": ("10.00", "1.51", "-8.50", "-84.95", "Low", "Low", "1.66", "-8.34", 3),
            "P4": ("0.00", "0.00", "0.00", None, "High", "Low", "0.00", "0.00", 4)}
    cols = ["revised_budget_cr", "forecast_cost_cr", "variance_cr", "variance_pct", "cost_risk", "combined_risk",
            "stressed_forecast_cr", "stressed_variance_cr", "risk_rank"]
    for key, v in want.items():
        r = rows[(key,)]
        expected = [D(x) if isinstance(x, str) and x[0] in "-0123456789" else x for x in v]
        assert [r[c] for c in cols] == expected, key


def test_invoice_aging(t):
    rows = by_key(model.invoice_aging(t, S), "invoice_number")
    assert {k[0]: (r.days_overdue, r.aging_bucket) for k, r in rows.items()} == {
        "N2": (30, "0-30 Days"), "N3": (31, "31-60 Days"), "N5": (0, "Not Yet Due"), "N6": (None, "90+ Days")}


def test_exceptions_summary(t):
    rows = summary.exceptions_summary(t, S).orderBy("id").collect()
    got = [(r.rule, r.violation_count, r.exposure_cr_inr, r.status) for r in rows]
    assert got == [
        ("budget_contract_exceeds_budget", 1, D("10.00"), "FAIL"),
        ("budget_near_exhaustion", 2, D("125.00"), "FAIL"),
        ("budget_high_variation_pct", 1, D("-10.00"), "FAIL"),
        ("contract_amendment_spike", 1, D("10.00"), "FAIL"),
        ("po_open_no_invoice", 1, D("1.01"), "FAIL"),
        ("po_over_invoiced", 1, D("2.00"), "FAIL"),
        ("invoice_overdue_unpaid", 2, D("52.00"), "FAIL"),
        ("invoice_before_po_date", 1, D("32.00"), "FAIL"),
        ("accrual_unreversed_open", 1, D("1.00"), "FAIL"),
    ]
    assert all(r.run_date == S.as_of for r in rows)
    totals = summary.run_totals(summary.exceptions_summary(t, S)).collect()[0]
    assert (totals.passed, totals.failed, totals.total_exposure_cr) == (0, 9, D("223.01"))


def test_empty_inputs_pass_every_rule(spark):
    from tests.builders import tables

    rows = summary.exceptions_summary(tables(spark), S).collect()
    assert len(rows) == 9
    assert all((r.violation_count, r.exposure_cr_inr, r.status) == (0, D("0.00"), "PASS") for r in rows)
