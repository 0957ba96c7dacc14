"""Invoices whose amount is far from what their vendor usually bills."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costwatch.operators.allocation import running_total
from costwatch.schemas import Tables
from costwatch.settings import Settings


def medians(values: DataFrame, group: str, value: str) -> DataFrame:
    """Per group the value at position ceil(n / 2) in ascending order; each row of ``values`` counts ``n`` times.

    Exact, and no group has to fit in a task.
    """
    ranked = running_total(values, [group], [F.col(value).asc()], "n")
    half = values.groupBy(group).agg(F.ceil(F.sum("n") / 2).alias("half"))
    return ranked.join(half, group).where("upto >= half").groupBy(group).agg(F.min(value).alias("median"))


def unusual_invoices(t: Tables, s: Settings, times: float = 5.0, least: int = 20) -> DataFrame:
    """Invoices further from their vendor's median amount than ``times`` the median distance.

    Distances are ratios (absolute logarithms), so an amount ten times too small
    stands out like one ten times too large. Only amounts above 0 count, and only
    vendors with ``least`` such invoices. Where half of a vendor's amounts or more are
    equal, every other amount is reported.
    """
    billed = t.vendor_invoices.where("vendor_id IS NOT NULL AND invoice_amount > 0")
    # Invoices of one amount count together from here on.
    amounts = billed.groupBy("vendor_id", "invoice_amount").agg(F.count(F.lit(1)).alias("n"))
    known = amounts.groupBy("vendor_id").agg(F.sum("n").alias("rows")).where(F.col("rows") >= least).select("vendor_id")
    amounts = amounts.join(known, "vendor_id")
    usual = medians(amounts, "vendor_id", "invoice_amount").withColumnRenamed("median", "usual_amount")
    times_usual = F.col("invoice_amount").cast("double") / F.col("usual_amount").cast("double")
    distance = F.abs(F.ln(times_usual))
    spread = medians(amounts.join(usual, "vendor_id").select("vendor_id", "n", distance.alias("distance")), "vendor_id", "distance")
    return billed.join(usual.join(spread, "vendor_id"), "vendor_id").where(distance > times * F.col("median")).select(
        "vendor_id", "invoice_number", "po_number", "invoice_date", "invoice_amount", "usual_amount", times_usual.alias("times_usual"))
