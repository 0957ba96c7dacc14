"""Alerts for invoices that were not paid in full by their due date, from streams of invoices and payments.

Each batch of both streams is stored as its totals per invoice and payment day: the
amount billed, the earliest due date and the amount paid. Totals of several batches
add up, so no state is kept in memory and rows may come in any order: a late invoice
row that moves the due date, or a late record of a payment, changes the alerts when
they are next read. Alerts are read for a day; those of invoices not yet due by then
are left out.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costwatch.functions.dates import as_date
from costwatch.functions.text import normalise_identifiers
from costwatch.operators.model import PAID
from costwatch.session import path_exists
from costwatch.streaming.invoices import _source, _work, invoice_stream

INVOICE = ["vendor_id", "invoice_number"]
MONEY = "decimal(38,2)"
PAYMENTS = "vendor_id int, invoice_number string, payment_date date, paid_amount decimal(18,2)"
DAYS = "vendor_id int, invoice_number string, paid_on date, billed decimal(38,2), due_date date, paid decimal(38,2), invoice_rows bigint"
NAME = "invoice_days"


def payment_stream(spark: SparkSession, path: str, base_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Part payments arriving as Parquet files under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(PAYMENTS)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return normalise_identifiers(reader.parquet(path))


def entries(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Invoice rows and part payments as rows of one form; ``row`` is NULL for payments."""
    paid = F.col("payment_status") == PAID
    billed = invoices.select(*INVOICE, F.when(paid, F.col("payment_date")).alias("paid_on"), F.col("invoice_amount").alias("billed"), "due_date",
                             F.when(paid, F.col("invoice_amount")).alias("paid"), F.lit(1).alias("row"))
    parts = payments.select(*INVOICE, F.col("payment_date").alias("paid_on"), F.lit(None).cast("decimal(18,2)").alias("billed"), F.lit(None).cast("date").alias("due_date"),
                            F.col("paid_amount").alias("paid"), F.lit(None).cast("int").alias("row"))
    return billed.unionByName(parts).dropna(subset=INVOICE)


def daily_totals(rows: DataFrame) -> DataFrame:
    """Per invoice and payment day (NULL for none): billed, earliest due date, paid, and the number of invoice rows."""
    return rows.groupBy(*INVOICE, "paid_on").agg(
        F.sum("billed").cast(MONEY).alias("billed"), F.min("due_date").alias("due_date"), F.sum("paid").cast(MONEY).alias("paid"), F.count("row").alias("invoice_rows"))


def alerts(days: DataFrame, as_of: _dt.date) -> DataFrame:
    """Invoices due before ``as_of`` that were not paid in full by their due date, from their daily totals, in one or more rows a day."""
    due = days.groupBy(*INVOICE).agg(F.sum("billed").alias("billed"), F.min("due_date").alias("due_date"), F.sum("invoice_rows").alias("invoice_rows")) \
        .where((F.col("invoice_rows") > 0) & (F.col("due_date") < as_date(as_of)))
    in_time = days.select(*INVOICE, "paid_on", "paid").join(due.select(*INVOICE, "due_date"), INVOICE).where("paid_on <= due_date") \
        .groupBy(*INVOICE).agg(F.sum("paid").alias("paid"))
    return due.join(in_time, INVOICE, "left").select(
        *INVOICE, "due_date", *[F.coalesce(c, F.lit(0)).cast(MONEY).alias(name) for c, name in (("billed", "billed"), ("paid", "paid_by_due"))]).where("paid_by_due < billed")


def run_unpaid_after_due(spark: SparkSession, invoices: str, payments: str, work_dir: str, as_of: _dt.date, base_path: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in all invoices and payments that have arrived, then return the alerts of ``as_of``. A later run takes in only new files."""
    totals = f"{work_dir}/{NAME}/totals"

    def store(batch: DataFrame, batch_id: int) -> None:
        # A batch that is repeated after a stop replaces its own totals.
        daily_totals(batch).write.mode("overwrite").parquet(f"{totals}/batch_id={batch_id}")

    rows = entries(invoice_stream(spark, invoices, base_path, max_files_per_trigger), payment_stream(spark, payments, base_path, max_files_per_trigger))
    rows.writeStream.option("checkpointLocation", f"{work_dir}/{NAME}/checkpoint").foreachBatch(store).trigger(availableNow=True).start().awaitTermination()
    return alerts(spark.read.schema(DAYS).parquet(totals) if path_exists(spark, totals) else spark.createDataFrame([], DAYS), as_of)


def unpaid_after_due_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices not paid in full by their due date, from the invoice and payment files read as streams."""
    from costwatch.plans.jobs import settings_for

    invoices, base = _source(tables_dir)
    return run_unpaid_after_due(spark, invoices, f"{base}/part_payments.parque[t]", _work(spark, "unpaid_after_due_stream"), settings_for(spark).as_of, base_path=base)
