"""Multiset comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

import duckdb

DATASETS = ("project_master", "budget_cost_codes", "vendor_contracts",
            "purchase_orders", "vendor_invoices", "accruals", "contract_amendments", "part_payments")


def duck(directory: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in DATASETS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{directory}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v, places=6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def rows_of(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(spark_df, directory: str, sql: str, float_places: int = 6):
    s_cols, s_rows = rows_of(spark_df)
    d_cols, d_rows = duck(directory, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    s = Counter(tuple(_norm(v, float_places) for v in r) for r in s_rows)
    d = Counter(tuple(_norm(v, float_places) for v in r) for r in d_rows)
    only_s = list((s - d).elements())[:5]
    only_d = list((d - s).elements())[:5]
    assert not only_s and not only_d, f"spark only: {only_s}\nduckdb only: {only_d}"
    return len(s_rows)
