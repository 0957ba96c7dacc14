"""Edges of the bands and rules, and invariants across views."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from costwatch import Settings
from costwatch.operators import controls, model
from costwatch.plans import jobs
from tests.builders import cr, d, tables

S = Settings(as_of=dt.date(2024, 6, 30))


def test_cash_bands_are_strict(spark):
    # Unpaid invoices making the cash need exactly 20 Cr, just above 20 Cr, exactly 50 Cr, just above.
    needs = {"A": cr(20), "B": cr(20) + D("0.01"), "C": cr(50), "D": cr(50) + D("0.01")}
    t = tables(spark,
               project_master=[{"project_id": p} for p in needs],
               vendor_invoices=[{"invoice_number": f"N{p}", "project_id": p, "payment_status": "Unpaid",
                                 "invoice_amount": v} for p, v in needs.items()])
    risk = {r.project_id: r.cash_risk for r in model.cashflow_projection(t, S).collect()}
    assert risk == {"A": "Low", "B": "Medium", "C": "Medium", "D": "High"}
    high = [r.project_id for r in controls.high_cash_exposure(t, S).collect()]
    assert high == ["D"]


def test_aging_bucket_edges(spark):
    due = {"N60": "2024-05-01", "N61": "2024-04-30", "N90": "2024-04-01", "N91": "2024-03-31"}
    t = tables(spark, project_master=[{"project_id": "P"}],
               vendor_invoices=[{"invoice_number": n, "project_id": "P", "payment_status": "Unpaid",
                                 "invoice_amount": D("1.00"), "due_date": d(v)} for n, v in due.items()])
    aging = {r.invoice_number: (r.days_overdue, r.aging_bucket) for r in model.invoice_aging(t, S).collect()}
    assert aging == {"N60": (60, "31-60 Days"), "N61": (61, "61-90 Days"), "N90": (90, "61-90 Days"),
                     "N91": (91, "90+ Days")}
    rule = {r.invoice_number: r.aging_bucket for r in controls.invoice_overdue_unpaid(t, S).collect()}
    assert rule == {"N60": "31-60 days", "N61": "61-90 days", "N90": "61-90 days", "N91": "90+ days"}


def test_negative_budget_near_exhaustion(spark):
    # Budget -100: contracts of -96 give a ratio of 0.96 (flagged); -90 gives 0.90 (not flagged).
    t = tables(spark,
               budget_cost_codes=[{"project_id": "P", "cost_code": c, "revised_budget": D("-100.00")} for c in "XY"],
               vendor_contracts=[{"contract_id": "K1", "project_id": "P", "cost_code": "X",
                                  "revised_contract_value": D("-96.00")},
                                 {"contract_id": "K2", "project_id": "P", "cost_code": "Y",
                                  "revised_contract_value": D("-90.00")}])
    near = [(r.cost_code, r.utilisation_pct) for r in controls.budget_near_exhaustion(t, S).collect()]
    assert near == [("X", D("96.0"))]


def test_aging_sums_to_unpaid_of_known_projects(spark, data_root):
    dd = f"{data_root}/sf0.01"
    aging = jobs.invoice_aging(spark, dd).agg(F.sum("invoice_amount")).collect()[0][0]
    cash = jobs.cashflow_projection(spark, dd).agg(F.sum("unpaid_invoices_cr")).collect()[0][0]
    assert abs(aging / D(10) ** 7 - cash) <= D("0.005") * jobs.cashflow_projection(spark, dd).count()


def test_no_positive_budget_line_is_in_both_budget_rules(spark, data_root):
    dd = f"{data_root}/sf0.01"
    over = jobs.budget_contract_exceeds_budget(spark, dd).select("project_id", "cost_code", "revised_budget_cr")
    near = jobs.budget_near_exhaustion(spark, dd).select("project_id", "cost_code")
    both = over.where("revised_budget_cr > 0").join(near, ["project_id", "cost_code"])
    assert both.count() == 0
