"""Data-quality findings: missing keys, orphans, duplicates and contradictions.

All of these are row filters, anti-joins or grouped counts; each scans its
inputs once. Repeated invoice rows are kept unless a check says otherwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costwatch.functions.text import strip_space
from costwatch.operators.model import LINE, PAID, UNPAID
from costwatch.schemas import SPECS, Tables

# How each dataset names one of its records in a finding.
RECORD_ID = {
    "project_master": lambda: F.col("project_id"),
    "budget_cost_codes": lambda: F.concat(F.col("project_id"), F.lit("|"), F.col("cost_code")),
    "vendor_contracts": lambda: F.col("contract_id"),
    "purchase_orders": lambda: F.col("po_number"),
    "vendor_invoices": lambda: F.col("invoice_number"),
    "accruals": lambda: F.col("accrual_id"),
}


def _finding(df: DataFrame, dataset: str, column: str, issue: str) -> DataFrame:
    return df.select(F.lit(dataset).alias("dataset"), RECORD_ID[dataset]().alias("record_id"),
                     F.lit(column).alias("column_name"), F.lit(issue).alias("issue"))


def _all_set(cols: list[str]):
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def invalid_records(t: Tables) -> DataFrame:
    """Missing keys and orphan references, one row per dataset, record, column and issue.

    A reference with a NULL part is not an orphan. ``issue_count`` is the
    number of rows behind a finding (invoice numbers can recur).
    """
    parts = []
    for name, spec in SPECS.items():
        df = getattr(t, name)
        for k in spec.key:
            parts.append(_finding(df.where(F.col(k).isNull()), name, k, "missing_key"))

    budget_lines = t.budget_cost_codes.select(*LINE)
    parts.append(_finding(
        t.budget_cost_codes.where(F.col("project_id").isNotNull())
        .join(t.project_master.select("project_id"), "project_id", "left_anti"),
        "budget_cost_codes", "project_id", "orphan_reference"))
    for name in ("vendor_contracts", "purchase_orders", "vendor_invoices", "accruals"):
        df = getattr(t, name)
        parts.append(_finding(
            df.where(_all_set(LINE)).join(budget_lines, LINE, "left_anti"),
            name, "project_id,cost_code", "orphan_reference"))
    parts.append(_finding(
        t.purchase_orders.where(F.col("contract_id").isNotNull())
        .join(t.vendor_contracts.select("contract_id"), "contract_id", "left_anti"),
        "purchase_orders", "contract_id", "orphan_reference"))
    parts.append(_finding(
        t.vendor_invoices.where(F.col("po_number").isNotNull())
        .join(t.purchase_orders.select("po_number"), "po_number", "left_anti"),
        "vendor_invoices", "po_number", "orphan_reference"))

    return (reduce(DataFrame.unionByName, parts)
            .groupBy("dataset", "record_id", "column_name", "issue")
            .agg(F.count(F.lit(1)).alias("issue_count")))


def duplicate_invoices(t: Tables) -> DataFrame:
    """(vendor_id, invoice_number) pairs held by two or more invoice rows.

    Numbers are counted first, and only rows of repeated ones are compared whole.
    Those are reduced to distinct rows with their multiplicity, so
    ``distinct_rows`` needs no distinct aggregate and exact repeats are
    combined map-side.
    """
    inv = t.vendor_invoices.where(F.col("vendor_id").isNotNull() & F.col("invoice_number").isNotNull())
    cols = inv.columns
    repeated = inv.groupBy("vendor_id", "invoice_number").agg(F.count(F.lit(1)).alias("c")).where("c > 1")
    distinct = inv.join(repeated, ["vendor_id", "invoice_number"], "left_semi").groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    g = distinct.groupBy("vendor_id", "invoice_number").agg(
        F.sum("copies").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.col("invoice_amount") * F.col("copies")).alias("total_amount"),
        F.min("invoice_date").alias("min_invoice_date"),
        F.max("invoice_date").alias("max_invoice_date"),
    )
    return g.where(F.col("row_count") >= 2).select(
        "vendor_id", "invoice_number", "row_count", "distinct_rows",
        F.col("total_amount").cast(T.DecimalType(38, 2)).alias("total_amount"),
        "min_invoice_date", "max_invoice_date",
    )


def _invoices_with_po(t: Tables, *po_cols: str) -> DataFrame:
    po = t.purchase_orders.select("po_number", *[F.col(c).alias(f"po_{c}") for c in po_cols])
    return t.vendor_invoices.join(po, "po_number", "inner")


def invoice_line_mismatch(t: Tables) -> DataFrame:
    """Invoice rows coded to another budget line than the PO they bill."""
    j = _invoices_with_po(t, "project_id", "cost_code")
    same = F.col("project_id").eqNullSafe(F.col("po_project_id")) & F.col("cost_code").eqNullSafe(
        F.col("po_cost_code"))
    return j.where(~same).select(
        "invoice_number", "po_number",
        F.col("project_id").alias("invoice_project_id"), F.col("cost_code").alias("invoice_cost_code"),
        "po_project_id", "po_cost_code", "invoice_amount")


def invoice_vendor_mismatch(t: Tables) -> DataFrame:
    """Invoice rows whose vendor differs from the vendor on their PO."""
    j = _invoices_with_po(t, "vendor_id")
    return j.where(~F.col("vendor_id").eqNullSafe(F.col("po_vendor_id"))).select(
        "invoice_number", "po_number", F.col("vendor_id").alias("invoice_vendor_id"),
        "po_vendor_id", "invoice_amount", "invoice_date")


def payment_record_anomalies(t: Tables) -> DataFrame:
    """One row per invoice row and each contradiction between status and dates."""
    status, paid_on = F.col("payment_status"), F.col("payment_date")
    is_paid = status == PAID
    folded = F.lower(strip_space(status))
    issues = F.array_compact(F.array(
        F.when(is_paid & paid_on.isNull(), F.lit("paid_without_date")),
        F.when(paid_on.isNotNull() & ~F.coalesce(is_paid, F.lit(False)), F.lit("date_without_paid")),
        F.when(paid_on < F.col("invoice_date"), F.lit("paid_before_invoice")),
        F.when(~status.isin(PAID, UNPAID) & folded.isin(PAID.lower(), UNPAID.lower()),
               F.lit("status_variant")),
    ))
    return t.vendor_invoices.select(
        "invoice_number", "vendor_id", "payment_status", "invoice_date", "payment_date",
        "invoice_amount", F.explode(issues).alias("issue"))


def budget_arithmetic_mismatch(t: Tables) -> DataFrame:
    """Budget lines whose revised budget is not original plus approved variations."""
    b = t.budget_cost_codes
    expected = F.col("original_budget") + F.col("approved_variations")
    return b.where(_all_set(["original_budget", "approved_variations", "revised_budget"])
                   & (F.col("revised_budget") != expected)).select(
        *LINE, "original_budget", "approved_variations", "revised_budget",
        (F.col("revised_budget") - expected).cast(T.DecimalType(38, 2)).alias("difference"))


def contract_arithmetic_mismatch(t: Tables) -> DataFrame:
    """Contracts whose revised value is not original value plus approved amendments."""
    c = t.vendor_contracts
    expected = F.col("original_contract_value") + F.col("approved_amendments")
    return c.where(_all_set(["original_contract_value", "approved_amendments", "revised_contract_value"])
                   & (F.col("revised_contract_value") != expected)).select(
        "contract_id", *LINE, "original_contract_value", "approved_amendments", "revised_contract_value",
        (F.col("revised_contract_value") - expected).cast(T.DecimalType(38, 2)).alias("difference"))
