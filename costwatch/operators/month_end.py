"""Month-end cost position of every project."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costwatch.functions.dates import as_date
from costwatch.operators.model import PAID
from costwatch.schemas import Tables
from costwatch.settings import Settings

MONEY = "decimal(38,2)"
FIGURES = ("ordered", "invoiced", "paid", "open_accruals")


def month_end_position(t: Tables, s: Settings) -> DataFrame:
    """Ordered, invoiced, paid and accrued to date per project and month end, up to the month of ``as_of``.

    Every row moves one figure in one month; an accrual moves it back in the
    month of its reversal, and one without a reversal date never counts. Movements
    are added up per project and month first, so the running totals go over a few
    rows a year, and a month without any repeats the figures before it.
    """
    def moves(df: DataFrame, figure: str, on: str, amount: str | Column) -> DataFrame:
        amount = F.col(amount) if isinstance(amount, str) else amount
        return df.select("project_id", F.last_day(on).alias("month_end"), F.lit(figure).alias("figure"), amount.alias("amount"))

    a = t.accruals.where("accrual_month IS NOT NULL")
    reverses = F.last_day("reversal_month") > F.last_day("accrual_month")
    parts = [moves(t.purchase_orders, "ordered", "po_date", "po_amount"),
             moves(t.vendor_invoices, "invoiced", "invoice_date", "invoice_amount"),
             moves(t.vendor_invoices.where(F.col("payment_status") == PAID), "paid", "payment_date", "invoice_amount"),
             moves(a, "open_accruals", "accrual_month", F.when(reverses, F.col("accrued_amount"))),
             moves(a.where(reverses), "open_accruals", "reversal_month", -F.col("accrued_amount"))]
    last = F.last_day(as_date(s.as_of))
    moved = (reduce(DataFrame.unionByName, parts)
             .where(F.col("project_id").isNotNull() & (F.col("month_end") <= last))
             .groupBy("project_id", "month_end")
             .agg(*[F.sum(F.when(F.col("figure") == f, F.col("amount"))).alias(f) for f in FIGURES]))
    by_month = Window.partitionBy("project_id").orderBy("month_end")
    until = F.coalesce(F.add_months(F.lead("month_end").over(by_month), -1), last)
    months = F.sequence(F.trunc("month_end", "month"), F.trunc("until", "month"), F.expr("INTERVAL 1 MONTH"))
    return (moved.select("project_id", "month_end", until.alias("until"),
                         *[F.coalesce(F.sum(f).over(by_month), F.lit(0)).cast(MONEY).alias(f) for f in FIGURES])
            .withColumn("month_end", F.explode(months))
            .select("project_id", F.last_day("month_end").alias("month_end"), *FIGURES,
                    (F.col("invoiced") + F.col("open_accruals")).cast(MONEY).alias("cost_to_date")))
