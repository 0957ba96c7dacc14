"""Cost totals, reports and opt-in rules on the worked example; its amounts are in crore."""

import datetime as dt

import pytest

from costwatch import Settings
from costwatch.operators import controls, model, quality, reports, summary
from tests.builders import cr, golden, tables

S = Settings(as_of=dt.date(2024, 6, 30))


@pytest.fixture(scope="module")
def t(spark):
    return golden(spark)


def by(df, key, *columns):
    """Rows as {key: values}, with decimals as text."""
    return {tuple(r[k] for k in key) if len(key) > 1 else r[key[0]]: tuple(str(r[c]) if r[c] is not None else None for c in columns) for r in df.collect()}


LINE = ("project_id", "cost_code")


def test_totals_per_line(t):
    contracts = by(model.contract_totals(t), LINE, "contract_count", "total_original_contract", "total_amendments", "total_revised_contract")
    assert contracts == {("P1", "C1"): ("2", "600000000.00", "100000000.00", "700000000.00"), ("P1", "C2"): ("1", "300000000.00", "0.00", "300000000.00"),
                         ("P2", "C1"): ("1", "950000000.00", "0.00", "950000000.00"), ("P5", "C1"): ("1", "50000000.00", "10000000.00", "60000000.00")}
    # 32 crore were invoiced against a PO of 30, and one PO has no budget line.
    orders = by(model.po_totals(t, S), LINE, "po_count", "total_po", "total_invoiced_against_po", "remaining_po_balance")
    assert orders["P1", "C1"] == ("1", "700000000.00", "300000000.00", "400000000.00")
    assert orders["P1", "C2"] == ("1", "300000000.00", "320000000.00", "-20000000.00")
    assert orders["P3", "C9"] == ("1", "20000000.00", "0.00", "20000000.00") and len(orders) == 5
    assert by(model.accrual_totals(t), LINE, "accrual_count", "total_accrued") == {
        ("P1", "C1"): ("1", "30000000.00"), ("P1", "C2"): ("1", "10050000.00"), ("P2", "C1"): ("1", "40000.00"), ("P5", "C1"): ("1", "5000000.00")}


def test_forecast_per_project(t):
    # Invoiced + accrued + what POs still leave open: 62 + 4.005 + 38 for P1, and 93 + 0.004 + 12, just over 5%, for P2.
    want = {"P1": ("90.00", "104.01", "14.01", "15.56", "High"), "P2": ("100.00", "105.00", "5.00", "5.00", "Medium"),
            "P4": ("0.00", "0.00", "0.00", None, "High"), "P5": ("10.00", "1.51", "-8.50", "-84.95", "Low")}
    columns = ("revised_budget_cr", "forecast_cost_cr", "variance_cr", "variance_pct", "cost_risk")
    assert by(model.forecast_summary(t, S), ["project_id"], *columns) == want
    assert by(reports.budget_vs_forecast(t, S), ["project_id"], *columns) == want
    assert by(reports.portfolio_kpis(t, S), ["project_count"], "total_budget_cr", "total_forecast_cr", "variance_cr", "variance_pct") == {4: ("200.00", "210.51", "10.51", "5.26")}


def test_cost_reports(spark, t):
    detail = by(reports.cost_detail(t, S), LINE, "revised_budget_cr", "total_contract_cr", "total_invoiced_cr", "forecast_cost_cr", "total_paid_cr", "total_unpaid_cr")
    assert detail == {("P1", "C1"): ("60.00", "70.00", "30.00", "73.00", "10.00", "20.00"), ("P1", "C2"): ("30.00", "30.00", "32.00", "31.01", "0.00", "32.00"),
                      ("P2", "C1"): ("100.00", "95.00", "93.00", "105.00", "85.00", "6.00"), ("P4", "C1"): ("0.00",) * 6, ("P5", "C1"): ("10.00", "6.00", "0.00", "1.51", "0.00", "0.00")}
    lines = [("1", "Civil", 3), ("2", "Civil", None), ("3", "MEP", 1)]
    small = tables(spark, project_master=[{"project_id": "P"}], budget_cost_codes=[{"project_id": "P", "cost_code": c, "cost_category": k, "revised_budget": cr(9)} for c, k, _ in lines],
                   accruals=[{"accrual_id": c, "project_id": "P", "cost_code": c, "accrued_amount": a and cr(a)} for c, _, a in lines])
    assert by(reports.cost_by_category(small, S), ["cost_category"], "line_count", "revised_budget_cr", "forecast_cost_cr", "share_pct") == {
        "Civil": ("2", "18.00", "3.00", "75.00"), "MEP": ("1", "9.00", "1.00", "25.00")}


def test_rule_summary_counts_only_what_is_past_due(t):
    rule = controls.RULES["invoice_overdue_unpaid"]
    found = summary.rule_summary(rule.rows(t, S), rule.name, rule.category, rule.exposure, S)
    assert by(found, ["rule"], "violation_count", "exposure_cr_inr", "status") == {"invoice_overdue_unpaid": ("2", "52.00", "FAIL")}
    none = summary.rule_summary(rule.rows(t, S).limit(0), rule.name, rule.category, rule.exposure, S)
    assert by(none, ["rule"], "violation_count", "exposure_cr_inr", "status") == {"invoice_overdue_unpaid": ("0", "0.00", "PASS")}


def test_orders_must_exceed_their_contract(spark):
    contracts = [("exact", 10), ("over", 10), ("unknown", None), ("unused", 10)]
    orders = [("1", "exact", 4), ("2", "exact", 6), ("3", "exact", None), ("4", "over", 10), ("5", "over", "0.5"), ("6", "unknown", 99), ("7", None, 99), ("8", "elsewhere", 99)]
    t = tables(spark, vendor_contracts=[{"contract_id": c, "revised_contract_value": v and cr(v)} for c, v in contracts],
               purchase_orders=[{"po_number": p, "contract_id": c, "po_amount": a and cr(a)} for p, c, a in orders])
    assert by(controls.RULES["po_exceeds_contract"].rows(t, S), ["contract_id"], "total_po_cr", "excess_cr") == {"over": ("10.50", "0.50")}


def test_projects_must_exceed_their_budget(spark):
    budgets = [("exact", 10), ("over", 10), ("unknown", None)]
    t = tables(spark, project_master=[{"project_id": p} for p, _ in budgets], budget_cost_codes=[{"project_id": p, "cost_code": "1", "revised_budget": b and cr(b)} for p, b in budgets],
               accruals=[{"accrual_id": p, "project_id": p, "cost_code": "1", "accrued_amount": cr(10 if p == "exact" else 12)} for p, _ in budgets])
    assert by(controls.RULES["budget_overrun"].rows(t, S), ["project_id"], "forecast_cost_cr", "excess_cr") == {"over": ("12.00", "2.00")}


def test_invalid_records_name_each_column_once_per_record(spark):
    t = tables(spark, project_master=[{"project_id": "P"}, {"project_id": None}], budget_cost_codes=[{"project_id": "P", "cost_code": "1"}, {"project_id": "Q", "cost_code": "1"}],
               vendor_contracts=[{"contract_id": "C", "project_id": "P", "cost_code": "1"}, {"contract_id": "D", "project_id": "P", "cost_code": "2"}],
               purchase_orders=[{"po_number": "O", "contract_id": "C"}, {"po_number": None, "contract_id": "X"}],
               vendor_invoices=[{"invoice_number": "N", "po_number": "O"}, {"invoice_number": "M", "po_number": "Z"}, {"invoice_number": "M", "po_number": "Z"}, {"invoice_number": "L"}])
    assert {tuple(r) for r in quality.invalid_records(t).collect()} == {
        ("project_master", None, "project_id", "missing_key", 1), ("budget_cost_codes", "Q|1", "project_id", "orphan_reference", 1),
        ("vendor_contracts", "D", "project_id,cost_code", "orphan_reference", 1), ("purchase_orders", None, "po_number", "missing_key", 1),
        ("purchase_orders", None, "contract_id", "orphan_reference", 1), ("vendor_invoices", "M", "po_number", "orphan_reference", 2)}
