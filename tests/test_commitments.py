"""Part payments, retention and scope changes: worked rows, and totals over the given tables."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from costwatch import Settings
from costwatch.operators import commitments
from costwatch.plans import jobs


def test_open_payables(spark):
    day = dt.date(2026, 3, 1)
    invoices = spark.createDataFrame([(1, " N1", D("10.00"), "Unpaid", day), (1, "N1", D("5.00"), "Unpaid", None), (1, "N2", D("7.00"), "Paid", day)],
                                     "vendor_id int, invoice_number string, invoice_amount decimal(18,2), payment_status string, due_date date")
    payments = spark.createDataFrame([(1, "N1", D("4.00"), day), (1, "N1", D("-1.00"), day), (1, "N1", D("9.00"), dt.date(2026, 4, 1)), (None, None, D("2.00"), day)],
                                     "vendor_id bigint, invoice_number string, paid_amount decimal(18,2), payment_date date")
    rows = commitments.open_payables(invoices, payments, Settings(as_of=dt.date(2026, 3, 31))).collect()
    assert {tuple(r) for r in rows} == {(1, "N1", D("15.00"), D("3.00"), D("12.00"), day), (None, None, D("0.00"), D("2.00"), D("-2.00"), None)}


def test_retention_outstanding(spark):
    terms = spark.createDataFrame([("C1", 5, None, D("1.00")), ("C2", None, None, None), ("C3", 10, None, None)],
                                  "contract_id string, retention_pct int, retention_due_date date, released_amount decimal(18,2)")
    orders = spark.createDataFrame([("P1", "C1 "), ("P2", "C2")], "po_number string, contract_id string")
    invoices = spark.createDataFrame([("P1", D("100.10"), "Paid"), ("P1", D("50.00"), "Unpaid"), ("P2", D("9.00"), "Paid")],
                                     "po_number string, invoice_amount decimal(18,2), payment_status string")
    got = {r.contract_id: tuple(r)[2:] for r in commitments.retention_outstanding(terms, orders, invoices).collect()}
    zero = D("0.00")
    assert got == {"C1": (D("100.10"), D("5.01"), D("1.00"), D("4.01")), "C2": (D("9.00"), None, zero, None), "C3": (zero, zero, zero, zero)}


def test_scope_growth_loses_no_change(spark, data_root):
    d = f"{data_root}/sf0.001"
    rows = jobs.scope_growth_by_month(spark, d)
    total = rows.agg(F.sum("budget_variations"), F.sum("amendments")).first()
    assert total[0] == spark.read.parquet(f"{d}/budget_cost_codes.parquet").agg(F.sum("approved_variations")).first()[0]
    assert total[1] == spark.read.parquet(f"{d}/contract_amendments.parquet").agg(F.sum("amendment_amount")).first()[0]
    last = {r.project_id: r for r in rows.where("month IS NOT NULL").orderBy("month").collect()}
    sums = {r[0]: r[1] for r in rows.where("month IS NOT NULL").groupBy("project_id").agg(F.sum("amendments")).collect()}
    assert {p: r.cumulative_amendments for p, r in last.items()} == sums
