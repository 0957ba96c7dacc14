"""Reports whose expected rows are worked out by hand."""

import datetime as dt
from decimal import Decimal as D

from costwatch import Settings
from costwatch.operators import analytics, reports
from tests.builders import tables

AS_OF = dt.date(2024, 6, 30)


def test_aging_waterfall_follows_the_edges_of_the_settings(spark):
    t = tables(spark, project_master=[{"project_id": "P1"}], vendor_invoices=[
        {"project_id": "P1", "payment_status": "Unpaid", "invoice_amount": D("10000000.00"), "due_date": dt.date(2024, 6, 10)}])
    rows = reports.aging_waterfall(t, Settings(as_of=AS_OF, aging_edges=(15, 45, 90))).orderBy("bucket_order").collect()
    assert [(r.aging_bucket, r.invoice_count) for r in rows] == [
        ("Not Yet Due", 0), ("0-15 Days", 0), ("16-45 Days", 1), ("46-90 Days", 0), ("90+ Days", 0)]


def test_vendor_share_is_of_all_invoicing(spark):
    rows = [("P1", 7, "40.00"), ("P1", None, "60.00"), ("P2", 3, "5.00"), ("P2", 2, "5.00"), ("P3", None, "1.00"), ("P4", 9, None)]
    t = tables(spark, vendor_invoices=[{"project_id": p, "vendor_id": v, "invoice_amount": a and D(a)} for p, v, a in rows])
    got = {r.project_id: (r.top_vendor_id, r.top_vendor_share_pct, r.vendor_count) for r in analytics.vendor_concentration(t, Settings(as_of=AS_OF)).collect()}
    assert got == {"P1": (7, D("40.00"), 1), "P2": (2, D("50.00"), 2), "P4": (9, None, 1)}


def test_open_accruals_without_month_or_project_are_reported(spark):
    rows = [("A1", "P1", None, None), ("A2", None, dt.date(2024, 5, 1), None), ("A3", "P1", dt.date(2024, 1, 1), AS_OF)]
    t = tables(spark, accruals=[{"accrual_id": i, "project_id": p, "accrual_month": m, "reversal_month": r, "accrued_amount": D("2.00")} for i, p, m, r in rows])
    got = {(r.project_id, r.age_band, r.accrual_count) for r in analytics.accrual_aging(t, Settings(as_of=AS_OF)).collect()}
    assert got == {("P1", "unknown", 1), (None, "0-2 months", 1)}


def test_risk_reports_agree_with_the_worked_example(spark):
    from costwatch.operators import model
    from tests.builders import golden

    t, s = golden(spark), Settings(as_of=AS_OF)
    risk = {r.project_id: r for r in model.portfolio_risk(t, s).collect()}
    matrix = {r.project_id: r for r in reports.risk_matrix(t, s).collect()}
    assert {p: r.combined_risk for p, r in matrix.items()} == {p: r.combined_risk for p, r in risk.items()}
    # All projects of the example share one location, so ranks within it are ranks by variance.
    ranks = {r.project_id: r.variance_pct for r in analytics.risk_rank_by_location(t, s).collect()}
    assert ranks == {p: r.variance_pct for p, r in risk.items()}
