"""Credits set against debts, contract values on the day of an order, and split orders: worked rows."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from costwatch.operators import allocation, order_checks
from costwatch.plans import jobs


def day(n):
    return dt.date(2026, 1, n)


def test_credits_settle_the_oldest_debts_first(spark):
    rows = [(1, "C1", "-5.00", None), (1, "C2", "-4.00", day(1)), (1, None, "-9.00", None), (1, "B", "3.00", day(2)), (1, "A", "3.00", day(2)), (1, "Z", "2.00", day(1)),
            (1, "N", "4.00", None), (1, "even", "0.00", day(1)), (2, "only", "7.00", day(1)), (3, "x", "-7.00", None), (3, "y", "7.00", None), (None, "x", "-7.00", None)]
    df = spark.createDataFrame([(v, n, D(b), d) for v, n, b, d in rows], "vendor_id int, invoice_number string, open_balance decimal(38,2), due_date date")
    got = {(r.vendor_id, r.credit_invoice_number, r.debt_invoice_number): r.applied_amount for r in allocation.payment_allocation(df).collect()}
    assert got == {(1, "C1", "Z"): D("2.00"), (1, "C1", "A"): D("3.00"), (1, "C2", "B"): D("3.00"), (1, "C2", "N"): D("1.00"), (1, None, "N"): D("3.00"), (3, "x", "y"): D("7.00")}


def test_a_vendor_spread_over_many_tasks_is_settled_alike(spark):
    rows = spark.range(20_000).select(F.lit(7).alias("vendor_id"), F.format_string("N%06d", "id").alias("invoice_number"),
                                      F.when(F.col("id") % 3 == 0, -(F.col("id") % 11 + 1)).otherwise(F.col("id") % 5 + 1).cast("decimal(38,2)").alias("open_balance"),
                                      F.date_add(F.lit(day(1)), (F.col("id") % 400).cast("int")).alias("due_date"))
    found = allocation.payment_allocation(rows)
    credits = {r.invoice_number: -r.open_balance for r in rows.where("open_balance < 0").collect()}
    debts = {r.invoice_number: r.open_balance for r in rows.where("open_balance > 0").collect()}
    used, settled = ({r[0]: r[1] for r in found.groupBy(c).agg(F.sum("applied_amount")).collect()} for c in ("credit_invoice_number", "debt_invoice_number"))
    assert sum(used.values()) == sum(settled.values()) == min(sum(credits.values()), sum(debts.values()))
    assert all(v <= credits[k] for k, v in used.items()) and all(v <= debts[k] for k, v in settled.items())
    assert sum(v < debts[k] for k, v in settled.items()) <= 1  # only the last debt stays open in part


def test_later_amendments_do_not_cover_earlier_orders(spark):
    orders = spark.createDataFrame([("P1", "C1 ", day(5), D("60.00")), ("P2", "C1", day(5), D("50.00")), ("P3", "C1", day(9), D("5.00")), ("P4", "C1", None, D("900.00")),
                                    ("P5", "C2", day(5), D("9.00")), ("P6", "C9", day(5), D("9.00")), ("P7", "C3", day(1), D("100.00"))],
                                   "po_number string, contract_id string, po_date date, po_amount decimal(18,2)")
    contracts = spark.createDataFrame([("C1", D("100.00")), ("C2", None), ("C3", D("100.00"))], "contract_id string, original_contract_value decimal(18,2)")
    amendments = spark.createDataFrame([("C1", day(6), D("20.00")), ("C1", None, D("500.00")), ("C1", day(2), None)], "contract_id string, approval_date date, amendment_amount decimal(18,2)")
    got = {r.po_number: (r.value_at_order, r.ordered_to_date, r.excess) for r in order_checks.contract_value_at_order(orders, contracts, amendments).collect()}
    over = (D("100.00"), D("110.00"), D("10.00"))
    assert got == {"P1": over, "P2": over}  # on day 9 the contract is worth 120


def test_split_orders_within_a_week(spark):
    million = D(1_000_000)
    rows = [("A", 1, 6), ("B", 7, 5), ("C", 8, 6), ("D", 20, 9), ("E", 20, 1), ("F", 28, 10), ("G", 28, 9), ("H", 29, D("1.5")), ("I", 30, -3)]
    df = spark.createDataFrame([(p, 1, "P", "1-1", day(n), D(m) * million) for p, n, m in rows], "po_number string, vendor_id int, project_id string, cost_code string, po_date date, po_amount decimal(18,2)")
    got = {tuple(r.po_numbers): (r.first_date.day, r.last_date.day, r.order_count, r.total_amount / million) for r in order_checks.split_orders(df).collect()}
    assert got == {("A", "B"): (1, 7, 2, 11), ("B", "C"): (7, 8, 2, 11), ("G", "H"): (28, 29, 2, D("10.5"))}


def test_allocations_use_up_the_smaller_side_of_every_vendor(spark, data_root):
    d = f"{data_root}/sf0.001"
    sides = jobs.open_payables(spark, d).where("vendor_id IS NOT NULL").groupBy("vendor_id").agg(
        F.sum(F.greatest("open_balance", F.lit(0))).alias("debts"), F.sum(F.greatest(-F.col("open_balance"), F.lit(0))).alias("credits"))
    want = {r.vendor_id: min(r.debts, r.credits) for r in sides.collect() if min(r.debts, r.credits)}
    assert {r[0]: r[1] for r in jobs.payment_allocation(spark, d).groupBy("vendor_id").agg(F.sum("applied_amount")).collect()} == want
