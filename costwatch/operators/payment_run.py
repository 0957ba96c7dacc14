"""Deciding which invoices that have fallen due to pay, and which to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costwatch.functions.dates import as_date
from costwatch.functions.text import normalise_identifiers
from costwatch.operators.controls import po_over_invoiced
from costwatch.operators.model import UNPAID
from costwatch.schemas import Tables
from costwatch.settings import Settings

MONEY = "decimal(38,2)"


def payment_run(t: Tables, payments: DataFrame, s: Settings) -> DataFrame:
    """Every unpaid invoice due by ``as_of`` with what is open, the reasons to hold it, and the amount to pay now.

    Exact repeats of an invoice row are one invoice; different rows with one vendor
    and number are held as duplicates. Held invoices have a ``pay_amount`` of 0.
    Credit notes keep their negative amounts, so that they lower what the vendor gets.
    """
    invoices = t.vendor_invoices.distinct()
    paid = normalise_identifiers(payments.where(F.col("payment_date") <= as_date(s.as_of))
                                 .select(F.col("vendor_id").cast("int").alias("vendor_id"), "invoice_number", F.col("paid_amount").alias("paid")))
    number = ["vendor_id", "invoice_number"]
    numbers = invoices.select(*number, F.lit(1).alias("row")).unionByName(paid, allowMissingColumns=True).dropna(subset=number) \
        .groupBy(*number).agg(F.count("row").alias("rows"), F.sum("paid").alias("paid"))
    over = po_over_invoiced(t, s).select("po_number", F.lit(True).alias("over"))
    orders = t.purchase_orders.select("po_number", "po_date", F.col("vendor_id").alias("po_vendor"), F.lit(True).alias("ordered")).join(over, "po_number", "left")
    due = invoices.where((F.col("payment_status") == UNPAID) & (F.col("due_date") <= as_date(s.as_of))) \
        .join(numbers, number, "left").join(orders, "po_number", "left") \
        .withColumn("open_amount", (F.col("invoice_amount") - F.coalesce("paid", F.lit(0))).cast(MONEY))
    reasons = {
        "before_order": F.col("invoice_date") < F.col("po_date"),
        "duplicate": F.col("rows") > 1,
        "incomplete": F.col("vendor_id").isNull() | F.col("invoice_number").isNull() | F.col("invoice_amount").isNull(),
        "no_order": F.col("ordered").isNull(),
        "other_vendor": F.col("vendor_id") != F.col("po_vendor"),
        "over_invoiced": F.col("over"),
        "settled": (F.col("invoice_amount") >= 0) & (F.col("open_amount") <= 0),
    }
    held = due.withColumn("hold_reasons", F.array_compact(F.array(*[F.when(test, reason) for reason, test in reasons.items()])))
    pay = F.when(F.size("hold_reasons") == 0, F.col("open_amount")).otherwise(0).cast(MONEY)
    return held.select("invoice_number", "po_number", "vendor_id", "invoice_amount", "due_date", "open_amount", "hold_reasons", pay.alias("pay_amount"))
