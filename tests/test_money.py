"""Exact rounding: one rounding, half away from zero, no double detours."""

from decimal import ROUND_HALF_UP, Decimal as D

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from costwatch.functions.money import cr, pct, ratio_cmp


def exact_pct(n: D, d: D, places: int) -> D | None:
    if d == 0:
        return None
    return (D(100) * n / d).quantize(D(1).scaleb(-places), rounding=ROUND_HALF_UP) if False else \
        ((D(100) * n * D(10) ** places / d).to_integral_value(rounding=ROUND_HALF_UP) / D(10) ** places)


def test_crore_rounds_once(spark):
    df = spark.createDataFrame([(D("10049999.99"),), (D("10050000.00"),), (D("-10050000.00"),)], "x decimal(28,2)")
    assert [r[0] for r in df.select(cr("x")).collect()] == [D("1.00"), D("1.01"), D("-1.01")]


def test_pct_avoids_double_rounding(spark):
    # 100 * 12.49999 / 10000.00: digits beyond the 6th place decide the result.
    rows = [(D("1.2499999"), D("100.00")), (D("5.00"), D("8.00")), (D("-5.00"), D("8.00")), (D("1.00"), D("0.00"))]
    df = spark.createDataFrame(rows, "n decimal(28,7), d decimal(28,2)")
    got = [r[0] for r in df.select(pct("n", "d", 2)).collect()]
    assert got == [D("1.25"), D("62.50"), D("-62.50"), None]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**14, 10**14), st.integers(-10**14, 10**14)), min_size=1, max_size=40))
def test_pct_matches_exact_decimal(spark, pairs):
    rows = [(D(a).scaleb(-2), D(b).scaleb(-2)) for a, b in pairs]
    df = spark.createDataFrame(rows, "n decimal(28,2), d decimal(28,2)")
    got = [r[0] for r in df.select(pct("n", "d", 2)).collect()]
    want = [None if d == 0 else exact_pct(n, d, 2) for n, d in rows]
    assert got == want


def test_ratio_threshold_flips_for_negative_denominator(spark):
    rows = [(D("95"), D("100")), (D("94.99"), D("100")), (D("-95"), D("-100")), (D("-94"), D("-100")),
            (D("5"), D("0")), (None, D("1"))]
    df = spark.createDataFrame(rows, "n decimal(18,2), d decimal(18,2)")
    got = [r[0] for r in df.select(ratio_cmp("n", "d", ">=", D("0.95"))).collect()]
    assert got == [True, False, True, False, None, None]


def test_no_double_in_money_expressions(spark):
    df = spark.createDataFrame([(D("1.00"), D("3.00"))], "n decimal(18,2), d decimal(18,2)")
    out = df.select(cr("n").alias("a"), pct("n", "d", 2).alias("b"), (F.col("n") * F.lit(D("1.10"))).alias("c"))
    assert all(str(t).startswith("decimal") for _, t in out.dtypes)
