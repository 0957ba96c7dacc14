"""Setting vendors' credits against their oldest unpaid invoices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costwatch.session import materialize

MONEY = "decimal(38,2)"


def in_order(df: DataFrame, group: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """``df`` with ``bucket``: rows dealt in order over all tasks, so that a large group spans several buckets, each after the last."""
    return materialize(df.repartitionByRange(*group, *order).withColumn("bucket", F.spark_partition_id()))


def running_total(df: DataFrame, group: Sequence[str], order: Sequence[Column], amount: str) -> DataFrame:
    """``df`` with ``upto``, the sum of ``amount`` over the group's rows up to each one, whatever the group's size."""
    dealt = in_order(df, group, order)
    key = [*group, "bucket"]
    earlier = Window.partitionBy(*group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.groupBy(*key).agg(F.sum(amount).alias("total")).select(*key, F.coalesce(F.sum("total").over(earlier), F.lit(0)).cast(MONEY).alias("before"))
    inside = F.sum(amount).over(Window.partitionBy(*key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    return dealt.withColumn("inside", inside).join(before, key).withColumn("upto", (F.col("inside") + F.col("before")).cast(MONEY)).drop("inside", "before", "bucket")


def payment_allocation(payables: DataFrame) -> DataFrame:
    """Which unpaid invoice each credit of a vendor settles, and with how much.

    ``payables`` has one row per vendor and invoice number with its ``open_balance``
    and ``due_date``; balances below 0 are credits. Credits are used in the order of their
    invoice numbers and settle the earliest due invoices first. Rows without a vendor are left out.

    Laid end to end, a vendor's credits and debts form two rulers. Every mark on
    either one ends a stretch that belongs to one credit and one debt, so the result has
    at most one row per mark and no credit is compared with every debt.
    """
    rows = payables.where("vendor_id IS NOT NULL AND open_balance <> 0").select(
        "vendor_id", "invoice_number", (F.col("open_balance") < 0).alias("is_credit"), F.abs("open_balance").cast(MONEY).alias("amount"),
        F.when(F.col("open_balance") > 0, F.col("due_date")).alias("due_date"))
    laid = running_total(rows, ["vendor_id", "is_credit"], [F.asc_nulls_last("due_date"), F.asc_nulls_last("invoice_number")], "amount")
    invoice = F.struct("invoice_number", "due_date")
    marks = laid.groupBy("vendor_id", "upto").agg(F.max(F.when(F.col("is_credit"), invoice)).alias("credit"), F.max(F.when(~F.col("is_credit"), invoice)).alias("debt"))

    # A stretch belongs to the next credit and debt that end; for the last ones of a bucket these are in a later bucket.
    dealt, key = in_order(marks, ["vendor_id"], [F.col("upto").asc()]), ["vendor_id", "bucket"]
    # Read backwards, since Spark goes over the rest of a window again for every row of one that is open ahead.
    ahead = Window.partitionBy(*key).orderBy(F.desc("upto")).rowsBetween(Window.unboundedPreceding, 0)
    buckets = dealt.groupBy(*key).agg(F.max("upto").alias("last"), *[F.min_by(c, F.when(F.col(c).isNotNull(), F.col("upto"))).alias(f"first_{c}") for c in ("credit", "debt")])
    by_bucket = Window.partitionBy("vendor_id").orderBy("bucket")
    later = by_bucket.rowsBetween(1, Window.unboundedFollowing)
    around = buckets.select(*key, F.lag("last").over(by_bucket).alias("before"), *[F.first(f"first_{c}", ignorenulls=True).over(later).alias(f"later_{c}") for c in ("credit", "debt")])
    stretches = dealt.select(*key, "upto", F.lag("upto").over(Window.partitionBy(*key).orderBy("upto")).alias("previous"),
                             *[F.last(c, ignorenulls=True).over(ahead).alias(c) for c in ("credit", "debt")]).join(around, key)
    start = F.coalesce("previous", "before", F.lit(0).cast(MONEY))
    owned = stretches.select("vendor_id", (F.col("upto") - start).cast(MONEY).alias("applied_amount"), *[F.coalesce(c, f"later_{c}").alias(c) for c in ("credit", "debt")])
    return owned.where("credit IS NOT NULL AND debt IS NOT NULL").select(
        "vendor_id", F.col("credit.invoice_number").alias("credit_invoice_number"), F.col("debt.invoice_number").alias("debt_invoice_number"),
        F.col("debt.due_date").alias("due_date"), "applied_amount")
