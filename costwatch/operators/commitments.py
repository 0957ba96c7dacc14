"""Reports on part payments, retention and scope changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costwatch.functions.text import normalise_identifiers
from costwatch.settings import Settings

MONEY = "decimal(38,2)"


def _sum(amount) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY)


def open_payables(invoices: DataFrame, payments: DataFrame, s: Settings) -> DataFrame:
    """What is still owed per vendor and invoice number after the part payments made by ``as_of``.

    Unpaid invoice rows and payments are added up side by side, so a payment
    counts once however many rows share its number. A negative balance marks an
    overpaid invoice or payments that match no unpaid one. NULLs are a group too.
    """
    debts = invoices.where("payment_status = 'Unpaid'").select("vendor_id", "invoice_number", F.col("invoice_amount").alias("unpaid"), "due_date")
    paid = payments.where(F.col("payment_date") <= F.lit(s.as_of)) \
        .select(F.col("vendor_id").cast("int").alias("vendor_id"), "invoice_number", F.col("paid_amount").alias("paid"))
    both = normalise_identifiers(debts.unionByName(paid, allowMissingColumns=True))
    found = both.groupBy("vendor_id", "invoice_number").agg(
        _sum("unpaid").alias("unpaid_amount"), _sum("paid").alias("part_paid"), F.min("due_date").alias("due_date"))
    return found.select("vendor_id", "invoice_number", "unpaid_amount", "part_paid",
                        (F.col("unpaid_amount") - F.col("part_paid")).cast(MONEY).alias("open_balance"), "due_date")


def retention_outstanding(terms: DataFrame, orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """Retention held on each contract's paid invoices, what was released, and the rest with its due date."""
    paid = normalise_identifiers(invoices.where("payment_status = 'Paid'").select("po_number", "invoice_amount")) \
        .groupBy("po_number").agg(F.sum("invoice_amount").alias("paid"))
    by_contract = normalise_identifiers(orders.select("po_number", "contract_id")).join(paid, "po_number") \
        .groupBy("contract_id").agg(F.sum("paid").alias("paid"))
    held = normalise_identifiers(terms).join(by_contract, "contract_id", "left").select(
        "contract_id", "retention_due_date", F.coalesce("paid", F.lit(0)).cast(MONEY).alias("paid_amount"), "retention_pct",
        F.coalesce("released_amount", F.lit(0)).cast(MONEY).alias("retention_released"))
    share = F.round(F.col("paid_amount").cast("decimal(30,2)") * F.col("retention_pct").cast("decimal(3,0)") * F.lit("0.01").cast("decimal(3,2)"), 2)
    held = held.withColumn("retention_held", share.cast(MONEY))
    return held.select("contract_id", "retention_due_date", "paid_amount", "retention_held", "retention_released",
                       (F.col("retention_held") - F.col("retention_released")).cast(MONEY).alias("retention_outstanding"))


def scope_growth_by_month(budget: DataFrame, contracts: DataFrame, amendments: DataFrame) -> DataFrame:
    """Budget variations and contract amendments per project and month of approval, with running totals.

    Changes without a date form a row without a month and without running totals;
    amendments of unknown contracts belong to no project.
    """
    zero = F.lit(0).cast("decimal(18,2)")
    varied = normalise_identifiers(budget.select("project_id", F.col("revision_date").alias("on"), F.col("approved_variations").alias("varied"), zero.alias("amended")))
    owner = normalise_identifiers(contracts.select("contract_id", "project_id"))
    amended = normalise_identifiers(amendments.select("contract_id", F.col("approval_date").alias("on"), F.col("amendment_amount").alias("amended"))) \
        .join(owner, "contract_id", "left").select("project_id", "on", zero.alias("varied"), "amended")
    changes = varied.unionByName(amended).where("varied <> 0 OR amended <> 0")
    months = changes.groupBy("project_id", F.trunc("on", "month").alias("month")).agg(
        _sum("varied").alias("budget_variations"), _sum("amended").alias("amendments"))
    # One row per month of a project, so a project's window is small.
    so_far = Window.partitionBy("project_id", F.col("month").isNull()).orderBy("month")

    def running(c: str) -> Column:
        return F.when(F.col("month").isNotNull(), F.sum(c).over(so_far)).cast(MONEY)

    return months.select("*", running("budget_variations").alias("cumulative_variations"), running("amendments").alias("cumulative_amendments"))
