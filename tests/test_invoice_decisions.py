"""Unusual amounts, likely orders, payment runs and alerts after due dates: worked rows and comparisons with plain loops."""

import datetime as dt
import glob
import math
from decimal import Decimal as D

from pyspark.sql import functions as F

from costwatch import Settings
from costwatch.operators import order_matching, outliers
from costwatch.plans import jobs
from costwatch.plans.run import HELD, TO_PAY, store_payment_run
from costwatch.sources.staging import StagingStore
from costwatch.streaming import due_dates
from tests.builders import tables
from tests.compare import rows_of


def day(n):
    return dt.date(2026, 1, n)


def invoice(number, amount, vendor=1, **more):
    return {"invoice_number": number, "invoice_amount": None if amount is None else D(amount), "vendor_id": vendor, **more}


def test_amounts_far_from_the_usual_in_either_direction(spark):
    usual = [invoice(f"N{k}", 100 + k) for k in range(19)]
    odd = [invoice("high", 100_000), invoice("low", "0.10"), invoice("credit", -5), invoice(None, None)]
    flat = [invoice(f"F{k}", 50, 2) for k in range(25)] + [invoice("other", "50.01", 2)]
    few = [invoice(f"S{k}", 10 ** k, 3) for k in range(10)]
    t = tables(spark, vendor_invoices=usual + odd + flat + few)
    got = {r.invoice_number: (r.usual_amount, r.times_usual) for r in outliers.unusual_invoices(t, Settings()).collect()}
    assert set(got) == {"high", "low", "other"}
    assert got["high"][0] == D("109.00") and math.isclose(got["high"][1], 100_000 / 109)


def test_medians_of_a_group_spread_over_many_tasks(spark):
    rows = spark.range(30_001).select(F.lit(1).alias("g"), ((F.col("id") * 7919) % 30_011).cast("double").alias("v"), (F.col("id") % 3 + 1).alias("n"))
    values = sorted(v for r in rows.collect() for v in [r.v] * r.n)
    assert outliers.medians(rows, "g", "v").collect()[0].median == values[math.ceil(len(values) / 2) - 1]


def _likely(orders, inv, most=3):
    """Suggestions by looking at every order of the vendor."""
    on, out = inv["invoice_date"] or dt.date.max, []
    for group in order_matching.LEVELS:
        if any(inv.get(g) is None for g in group):
            continue
        same = [(o["po_date"] or dt.date.min, o["po_number"]) for o in orders if all(o.get(g) == inv[g] for g in group)]
        past = sorted((x for x in same if x[0] <= on), key=lambda x: (-x[0].toordinal(), x[1]))
        found = [n for _, n in (past + sorted(x for x in same if x[0] > on))[:most]]
        out += [n for n in found if n not in out]
    return out[:most]


def test_suggestions_equal_a_search_of_all_orders(spark):
    orders = [{"po_number": f"P{k:03d}", "vendor_id": k % 4 or None, "project_id": f"J{k % 3}" if k % 11 else None, "cost_code": f"C{k % 5}",
               "po_date": day(k * 7 % 31 + 1) if k % 13 else None} for k in range(90)]
    bills = [invoice(f"N{k}", k, k % 6 or None, project_id=f"J{k % 4}", cost_code=f"C{k % 7}" if k % 5 else None,
                     invoice_date=day(k % 31 + 1) if k % 17 else None, po_number=("P001", "gone", None)[k % 3]) for k in range(120)]
    got = {r.invoice_number: r for r in order_matching.suggested_orders(tables(spark, purchase_orders=orders, vendor_invoices=bills), day(1), day(20)).collect()}
    want = {b["invoice_number"]: b for b in bills if b["po_number"] != "P001" or (b["invoice_date"] and b["invoice_date"] <= day(20))}
    assert set(got) == set(want)
    for n, b in want.items():
        assert got[n].row_set == ("test" if b["po_number"] == "P001" else "open")
        assert got[n].suggested_orders == _likely(orders, b), n


def test_most_known_orders_are_among_the_suggestions(spark, data_root):
    tested = jobs.suggested_orders(spark, f"{data_root}/sf0.01").where("row_set = 'test'")
    rows, hits = tested.agg(F.count(F.lit(1)), F.count_if(F.array_contains("suggested_orders", F.col("po_number")))).first()
    assert rows >= 1000 and hits >= 0.7 * rows


def test_payment_run_says_why_it_holds_an_invoice(spark, scratch):
    def bill(number, amount, po="P1", vendor=1, **more):
        return invoice(number, amount, vendor, **{"po_number": po, "payment_status": "Unpaid", "invoice_date": day(10), "due_date": day(20), **more})

    orders = [{"po_number": "P1", "vendor_id": 1, "po_amount": D(1000), "po_date": day(5)}, {"po_number": "P2", "vendor_id": 1, "po_amount": D(10), "po_date": day(5)}]
    bills = [bill("ok", 100), bill("ok", 100), bill("credit", -30), bill("part", 50), bill("full", 50), bill("early", 10, invoice_date=day(4)), bill("twice", 5),
             bill("twice", 5, payment_status="Paid"), bill("none", 5, None), bill(None, 5), bill("other", 5, vendor=2), bill("over", 50, "P2"), bill("later", 5, due_date=day(31)), bill("empty", None)]
    paid = spark.createDataFrame([(1, "part ", D(20), day(15)), (1, "full", D(50), day(15)), (1, "ok", D(9), day(30)), (None, None, D(5), day(1))],
                                 "vendor_id int, invoice_number string, paid_amount decimal(18,2), payment_date date")
    t, store = tables(spark, purchase_orders=orders, vendor_invoices=bills), StagingStore(spark, scratch)
    for _ in range(2):  # a second run replaces the lists of the first
        got = sorted((r.invoice_number or "", r.open_amount, r.hold_reasons, r.pay_amount) for r in store_payment_run(store, t, paid, Settings(as_of=day(25))).collect())
    assert got == [("", D(5), ["incomplete"], D(0)), ("credit", D(-30), [], D(-30)), ("early", D(10), ["before_order"], D(0)), ("empty", None, ["incomplete"], D(0)),
                   ("full", D(0), ["settled"], D(0)), ("none", D(5), ["no_order"], D(0)), ("ok", D(100), [], D(100)), ("other", D(5), ["other_vendor"], D(0)),
                   ("over", D(50), ["over_invoiced"], D(0)), ("part", D(30), [], D(30)), ("twice", D(5), ["duplicate"], D(0))]
    assert (store.read(TO_PAY).count(), store.read(HELD).count()) == (3, 8)


def test_alerts_follow_late_invoices_and_payments(spark, scratch):
    def arrive(k, bills, paid):
        tables(spark, vendor_invoices=bills).vendor_invoices.write.parquet(f"{scratch}/in/{k}/invoices")
        spark.createDataFrame(paid, due_dates.PAYMENTS).write.parquet(f"{scratch}/in/{k}/payments")
        found = due_dates.run_unpaid_after_due(spark, f"{scratch}/in/*/invoices", f"{scratch}/in/*/payments", f"{scratch}/work", day(25))
        return {r.invoice_number: (r.due_date.day, r.billed, r.paid_by_due) for r in found.collect()}

    def bill(number, amount, due, **more):
        return invoice(number, amount, due_date=day(due), **more)

    first = arrive(1, [bill("A", 100, 20), bill("B", 100, 20), bill("C", 10, 25), bill("D", 70, 10)], [(1, "A", day(19), D(60)), (1, "D", day(12), D(70)), (1, "unbilled", day(1), D(5))])
    assert first == {"A": (20, 100, 60), "B": (20, 100, 0), "D": (10, 70, 0)}
    # A was paid in time after all, B has an earlier due date, and D stays since its payment came late.
    then = arrive(2, [bill("B", 20, 15, payment_status="Paid", payment_date=day(14)), bill("E", 5, 1, payment_status="Paid", payment_date=day(1))], [(1, "A", day(20), D(40)), (1, "B", day(18), D(80))])
    assert then == {"B": (15, 120, 20), "D": (10, 70, 0)}
    again = due_dates.run_unpaid_after_due(spark, f"{scratch}/in/*/invoices", f"{scratch}/in/*/payments", f"{scratch}/work", day(25))
    assert len(rows_of(again)[1]) == 2
    assert not glob.glob(f"{scratch}/work/*/checkpoint/state")  # progress is kept, but no state that grows with the invoices
