"""Month-end positions, vendors registered twice, late payments and changes between runs, worked by hand."""

import datetime as dt
from dataclasses import replace
from decimal import Decimal as D

from costwatch import Settings
from costwatch.operators.late_payments import late_payment_prediction
from costwatch.operators.month_end import month_end_position
from costwatch.operators.summary import exception_changes, rule_violation_detail
from costwatch.operators.vendors import duplicate_vendors
from tests.builders import d, golden, tables


def test_month_end_position_fills_quiet_months(spark):
    t = tables(
        spark,
        purchase_orders=[{"po_number": "PO1", "project_id": " P1", "po_amount": D("100.00"), "po_date": d("2024-01-31")},
                         {"po_number": "PO2", "project_id": None, "po_amount": D("9.00"), "po_date": d("2024-01-31")},
                         {"po_number": "PO3", "project_id": "P2", "po_amount": D("9.00"), "po_date": d("2024-05-01")}],
        vendor_invoices=[{"project_id": "P1", "invoice_amount": D("40.00"), "invoice_date": d("2024-03-01"),
                          "payment_status": "Paid", "payment_date": d("2024-04-30")}] * 2,
        # Open over one month end, over none, and without a reversal.
        accruals=[{"accrual_id": "A1", "project_id": "P1", "accrued_amount": D("5.00"), "accrual_month": d("2024-02-01"), "reversal_month": d("2024-03-31")},
                  {"accrual_id": "A2", "project_id": "P1", "accrued_amount": D("7.00"), "accrual_month": d("2024-02-01"), "reversal_month": d("2024-02-29")},
                  {"accrual_id": "A3", "project_id": "P3", "accrued_amount": D("7.00"), "accrual_month": d("2024-04-01"), "reversal_month": None}])
    got = sorted((r.project_id, str(r.month_end), *map(int, tuple(r)[2:]))
                 for r in month_end_position(t, Settings(as_of=dt.date(2024, 4, 15))).collect())
    assert got == [("P1", "2024-01-31", 100, 0, 0, 0, 0), ("P1", "2024-02-29", 100, 0, 0, 5, 5),
                   ("P1", "2024-03-31", 100, 80, 0, 0, 80), ("P1", "2024-04-30", 100, 80, 80, 0, 80),
                   ("P3", "2024-04-30", 0, 0, 0, 0, 0)]


def test_duplicate_vendors(spark):
    # Made-up company names.
    names = ["Acme Steel Pvt. Ltd.", "ACME-STEEL", "Acme Steal Limited", "Acme Stea", "Açme Steel", "Abc Ltd", "ABC", None, "Beta Glass", "Beta Glas s"]
    vendors = spark.createDataFrame(list(enumerate(names)), "vendor_id bigint, vendor_name string")
    invoices = spark.createDataFrame([(0, D("5.00")), (0, D("5.00")), (2, None)], "vendor_id int, invoice_amount decimal(18,2)")
    got = {(r.vendor_id_a, r.vendor_id_b, r.edits): (r.invoiced_a, r.invoiced_b) for r in duplicate_vendors(vendors, invoices).collect()}
    assert set(got) == {(0, 1, 0), (0, 2, 1), (1, 2, 1), (2, 3, 1), (0, 4, 1), (1, 4, 1), (8, 9, 0)}
    assert got[0, 2, 1] == (D("10.00"), D("0.00"))


def test_late_payments_are_learnt_from_the_past_only(spark):
    def row(n, invoiced, due, status, paid):
        return (n, None, 1, D("1.00"), d(invoiced), d(due), status, d(paid))

    past = [row("L", "2024-01-01", "2024-01-31", "Paid", "2024-02-10")] * 20 + [row("E", "2024-01-01", "2024-03-01", "Paid", "2024-02-10")] * 20
    rows = [row("T", "2024-07-01", "2024-07-31", "Paid", "2024-07-10"), row("O", "2023-07-01", "2023-08-30", "Unpaid", None),
            row("new term", "2024-07-01", "2024-07-01", "Unpaid", None), row("no due date", "2024-07-01", None, "Unpaid", None),
            row("too new", "2024-12-01", "2024-12-31", "Paid", "2024-12-31"), row("disputed", "2024-07-01", "2024-07-31", "Disputed", None)]
    schema = ("invoice_number string, po_number string, vendor_id int, invoice_amount decimal(18,2), invoice_date date, due_date date, "
              "payment_status string, payment_date date")
    days = dt.date(2024, 7, 1), dt.date(2024, 12, 1)
    got = {r.invoice_number: (r.row_set, r.was_late, r.late_probability) for r in late_payment_prediction(spark.createDataFrame(past + rows, schema), *days).collect()}
    assert got == {"T": ("test", False, 0.75), "O": ("open", None, 0.25), "new term": ("open", None, 0.5)}
    alone = late_payment_prediction(spark.createDataFrame(rows[1:2], schema), *days).collect()
    assert [r.late_probability for r in alone] == [0.5]


def test_late_payment_prediction_beats_the_overall_share(spark, data_root):
    from costwatch.plans import jobs

    rows = [r for r in jobs.late_payment_prediction(spark, f"{data_root}/sf0.01").collect() if r.row_set == "test"]
    share = sum(r.was_late for r in rows) / len(rows)  # the best that one figure for all can do
    assert sum((r.late_probability - r.was_late) ** 2 for r in rows) <= 0.95 * sum((share - r.was_late) ** 2 for r in rows)


def test_exception_changes(spark):
    t, s = golden(spark), Settings(as_of=dt.date(2024, 6, 30))
    now = rule_violation_detail(t, s)
    same = exception_changes(now, now).collect()
    assert same and all(r.change == "ongoing" and r.exposure_before_cr == r.exposure_now_cr for r in same)
    fewer = rule_violation_detail(replace(t, accruals=t.accruals.limit(0)), s)
    for before, after, change in ((fewer, now, "new"), (now, fewer, "resolved")):
        changed = [r for r in exception_changes(before, after).collect() if r.change != "ongoing"]
        assert {(r.rule, r.change) for r in changed} == {("accrual_unreversed_open", change)}
        assert all((r.exposure_now_cr > 0) == (change == "new") for r in changed)
