"""Small hand-built tables for tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from costwatch.schemas import SPECS, Tables
from costwatch.sources.csv import CSV_OPTIONS

CRORE = Decimal("10000000")


def cr(x) -> Decimal:
    """An amount given in crore, as exact rupees."""
    return (Decimal(str(x)) * CRORE).quantize(Decimal("0.01"))


def d(s: str | None):
    return dt.date.fromisoformat(s) if s else None


def frame(spark, name: str, rows: list[dict]):
    spec = SPECS[name]
    data = [tuple(r.get(c) for c in spec.columns) for r in rows]
    return spark.createDataFrame(data, spec.schema)


def tables(spark, **rows) -> Tables:
    return Tables.from_frames({name: frame(spark, name, rows.get(name, [])) for name in SPECS})


def golden(spark) -> Tables:
    """Five projects on the rule thresholds; amounts in crore, as_of 2024-06-30."""
    b = [("P1", "C1", 50, 10, 60), ("P1", "C2", 40, -10, 30), ("P2", "C1", 100, 0, 100),
         ("P4", "C1", 0, 0, 0), ("P5", "C1", 10, 0, 10)]
    c = [("CT1", "P1", "C1", 40, 10, 50), ("CT2", "P1", "C1", 20, 0, 20), ("CT3", "P1", "C2", 30, 0, 30),
         ("CT4", "P2", "C1", 95, 0, 95), ("CT5", "P5", "C1", 5, 1, 6)]
    p = [("PO1", "CT1", "P1", "C1", 70, "2024-01-10", "Open"), ("PO2", "CT3", "P1", "C2", 30, "2024-01-10", "Closed"),
         ("PO3", "CT4", "P2", "C1", 105, "2024-02-01", "Open"), ("PO4", "CT5", "P5", "C1", 1.005, "2024-03-01", "Open"),
         ("PO5", "CT9", "P3", "C9", 2, "2024-03-01", "Closed")]
    i = [("N1", "PO1", "P1", "C1", 10, "2024-02-01", "Paid", "2024-03-02"),
         ("N2", "PO1", "P1", "C1", 20, "2024-05-01", "Unpaid", "2024-05-31"),
         ("N3", "PO2", "P1", "C2", 32, "2024-01-05", "Unpaid", "2024-05-30"),
         ("N4", "PO3", "P2", "C1", 85, "2024-02-01", "Paid", "2024-03-02"),
         ("N5", "PO3", "P2", "C1", 5, "2024-05-31", "Unpaid", "2024-06-30"),
         ("N6", "PO3", "P2", "C1", 1, "2024-05-31", "Unpaid", None),
         ("N7", "PO3", "P2", "C1", 2, "2024-04-01", "Disputed", "2024-05-01")]
    a = [("A1", "P1", "C1", 3, "2024-07-31"), ("A2", "P1", "C2", 1.005, "2024-05-31"),
         ("A3", "P2", "C1", 0.004, "2024-06-30"), ("A4", "P5", "C1", 0.5, None)]
    return tables(
        spark,
        project_master=[{"project_id": f"P{k}", "project_name": f"Project {k}", "location": "L"} for k in range(1, 6)],
        budget_cost_codes=[{"project_id": x[0], "cost_code": x[1], "original_budget": cr(x[2]),
                            "approved_variations": cr(x[3]), "revised_budget": cr(x[4])} for x in b],
        vendor_contracts=[{"contract_id": x[0], "project_id": x[1], "cost_code": x[2],
                           "original_contract_value": cr(x[3]), "approved_amendments": cr(x[4]),
                           "revised_contract_value": cr(x[5])} for x in c],
        purchase_orders=[{"po_number": x[0], "contract_id": x[1], "project_id": x[2], "cost_code": x[3],
                          "po_amount": cr(x[4]), "po_date": d(x[5]), "po_status": x[6]} for x in p],
        vendor_invoices=[{"invoice_number": x[0], "po_number": x[1], "project_id": x[2], "cost_code": x[3],
                          "invoice_amount": cr(x[4]), "invoice_date": d(x[5]), "payment_status": x[6],
                          "due_date": d(x[7])} for x in i],
        accruals=[{"accrual_id": x[0], "project_id": x[1], "cost_code": x[2], "accrued_amount": cr(x[3]),
                   "reversal_month": d(x[4])} for x in a],
    )


def write_csv(df, path: str) -> None:
    """``df`` as headed CSV text in one file under ``path``."""
    text = df.select(*[df[c].cast("string").alias(c) for c in df.columns])
    text.coalesce(1).write.options(**CSV_OPTIONS).csv(path)
