"""Approximate aggregates against exact computations on the same rows."""

import math
from collections import defaultdict

from costwatch.plans import jobs


def _paid_days(spark, d):
    inv = spark.read.parquet(f"{d}/vendor_invoices.parquet").collect()
    days = defaultdict(list)
    for r in inv:
        if r.payment_status == "Paid" and r.vendor_id is not None and r.invoice_date and r.payment_date:
            days[r.vendor_id].append((r.payment_date - r.invoice_date).days)
    return days


def test_payment_delay_quantiles_within_rank_error(spark, data_root):
    d = f"{data_root}/sf0.01"
    exact = _paid_days(spark, d)
    got = {r.vendor_id: r for r in jobs.payment_delay_quantiles(spark, d).collect()}
    assert set(got) == set(exact)
    for v, xs in exact.items():
        xs.sort()
        n = len(xs)
        r = got[v]
        assert r.paid_count == n
        tol = max(1, math.ceil(0.01 * n))
        for q, value in ((0.5, r.p50_days), (0.9, r.p90_days)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(xs) if x == value]
            assert positions and min(abs(p - target) for p in positions) <= tol, (v, q, value)


def test_distinct_vendor_estimates(spark, data_root):
    d = f"{data_root}/sf0.01"
    inv = spark.read.parquet(f"{d}/vendor_invoices.parquet").collect()
    vendors, rows = defaultdict(set), defaultdict(int)
    for r in inv:
        if r.project_id is not None and r.project_id.strip():
            p = r.project_id.strip()
            rows[p] += 1
            if r.vendor_id is not None:
                vendors[p].add(r.vendor_id)
    got = {r.project_id: r for r in jobs.distinct_vendors_approx(spark, d).collect()}
    assert set(got) == set(rows)
    close = 0
    for p, n in rows.items():
        exact = len(vendors[p])
        est = got[p].vendor_count
        assert got[p].invoice_rows == n
        assert abs(est - exact) <= 0.15 * exact
        close += abs(est - exact) <= 0.05 * exact
    assert close >= 0.95 * len(rows)
