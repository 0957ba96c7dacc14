"""Tables behind the cost, cash-flow and risk dashboards.

Each is a small projection or aggregate of the cost model. Portfolio
figures sum exact rupees and round once; they never add rounded crore
values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costwatch.functions.money import cr, pct, z
from costwatch.operators import model
from costwatch.schemas import Tables
from costwatch.settings import Settings

D38_2 = T.DecimalType(38, 2)


def portfolio_kpis(t: Tables, s: Settings) -> DataFrame:
    """Total budget, forecast and variance over the projects of forecast_summary."""
    p = model.project_cost_totals(t, s)
    g = p.agg(F.count(F.lit(1)).alias("project_count"),
              F.sum("budget").alias("B"), F.sum("forecast").alias("F"))
    v = F.col("F") - F.col("B")
    return g.select(
        "project_count",
        cr("B").cast(D38_2).alias("total_budget_cr"),
        cr("F").cast(D38_2).alias("total_forecast_cr"),
        cr(v).cast(D38_2).alias("variance_cr"),
        pct(v, "B", 2).alias("variance_pct"),
    )


def budget_vs_forecast(t: Tables, s: Settings) -> DataFrame:
    return model.forecast_summary(t, s).select(
        "project_id", "project_name", "revised_budget_cr", "forecast_cost_cr",
        "variance_cr", "variance_pct", "cost_risk")


def _with_total(grouped: DataFrame, column: str, total: str) -> DataFrame:
    """Attach the grand total of ``column`` to every row of a small aggregate.

    ``grouped`` has one row per cost category, a short list, so the
    unpartitioned window sees only those rows, never the lines behind them.
    """
    return grouped.withColumn(total, F.sum(column).over(Window.partitionBy()))


def cost_by_category(t: Tables, s: Settings) -> DataFrame:
    """Forecast per cost category as stored, and its share of the portfolio forecast."""
    g = model.unified_cost(t, s).groupBy("cost_category").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("revised_budget").alias("B"), F.sum("forecast_cost").alias("F"))
    g = _with_total(g, "F", "T")
    return g.select(
        "cost_category", "line_count",
        cr("B").cast(D38_2).alias("revised_budget_cr"),
        cr("F").cast(D38_2).alias("forecast_cost_cr"),
        pct("F", "T", 2).alias("share_pct"),
    )


def _filtered(lines: DataFrame, project_ids: Sequence[str] | None, cost_codes: Sequence[str] | None) -> DataFrame:
    if project_ids is not None:
        lines = lines.where(F.col("project_id").isin(list(project_ids)))
    if cost_codes is not None:
        lines = lines.where(F.col("cost_code").isin(list(cost_codes)))
    return lines


def contract_vs_budget(t: Tables, s: Settings, project_ids: Sequence[str] | None = None,
                       cost_codes: Sequence[str] | None = None) -> DataFrame:
    """Contracts against revised budget per cost code, optionally filtered."""
    g = _filtered(model.contracted_budget(t), project_ids, cost_codes).groupBy("cost_code").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("revised_budget").alias("B"), F.sum("total_contract").alias("C"))
    return g.select(
        "cost_code", "line_count",
        cr("B").cast(D38_2).alias("revised_budget_cr"),
        cr("C").cast(D38_2).alias("total_contract_cr"),
        cr(F.col("C") - F.col("B")).cast(D38_2).alias("gap_cr"),
    )


def cost_detail(t: Tables, s: Settings, project_ids: Sequence[str] | None = None,
                cost_codes: Sequence[str] | None = None) -> DataFrame:
    """Budget, contract, invoiced, forecast, paid and unpaid per line, in crore."""
    u = _filtered(model.unified_cost(t, s), project_ids, cost_codes)
    cols = [("revised_budget", "revised_budget_cr"), ("total_contract", "total_contract_cr"),
            ("total_invoiced", "total_invoiced_cr"), ("forecast_cost", "forecast_cost_cr"),
            ("total_paid", "total_paid_cr"), ("total_unpaid", "total_unpaid_cr")]
    return u.select("project_id", "cost_code", "cost_description", "cost_category",
                    *[cr(c).cast(D38_2).alias(a) for c, a in cols])


def cashflow_kpis(t: Tables, s: Settings) -> DataFrame:
    """Portfolio cash figures over every project_master row, rupees summed then rounded."""
    p = model.project_cash_totals(t, s)
    medium, high = s.cash_bands
    money = [("spent", "cash_spent_cr"), ("unpaid", "unpaid_invoices_cr"), ("overdue", "overdue_unpaid_cr"),
             ("po_balance", "open_po_balance_cr"), ("open_accruals", "open_accruals_cr"),
             ("need", "projected_cash_need_cr")]
    g = p.agg(F.count(F.lit(1)).alias("project_count"),
              *[F.sum(c).alias(c) for c, _ in money],
              F.count_if(F.col("need") > F.lit(high)).alias("high_risk_projects"))
    return g.select("project_count", *[cr(z(c)).cast(D38_2).alias(a) for c, a in money],
                    "high_risk_projects")


def aging_waterfall(t: Tables, s: Settings) -> DataFrame:
    """Count, amount and running amount of unpaid invoices per bucket, always five rows."""
    aging = model.invoice_aging(t, s).groupBy("aging_bucket").agg(
        F.count(F.lit(1)).alias("invoice_count"), F.sum("invoice_amount").alias("amount"))
    labels = ("Not Yet Due", *model.aging_labels(s))
    order = F.col("id").cast("int")
    label = F.element_at(F.array(*[F.lit(b) for b in labels]), order)
    buckets = t.vendor_invoices.sparkSession.range(1, len(labels) + 1).select(
        label.alias("aging_bucket"), order.alias("bucket_order"))
    j = buckets.join(F.broadcast(aging), "aging_bucket", "left")
    running = Window.orderBy("bucket_order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return j.select(
        "aging_bucket", "bucket_order",
        F.coalesce(F.col("invoice_count"), F.lit(0)).cast("long").alias("invoice_count"),
        cr(z("amount")).cast(D38_2).alias("amount_cr"),
        cr(F.sum(z("amount")).over(running)).cast(D38_2).alias("running_amount_cr"),
    )


def cash_risk_table(t: Tables, s: Settings) -> DataFrame:
    return model.cashflow_projection(t, s).select(
        "project_id", "project_name", "location", "unpaid_invoices_cr", "overdue_unpaid_cr",
        "projected_cash_need_cr", "cash_risk")


def risk_matrix(t: Tables, s: Settings) -> DataFrame:
    return model.portfolio_risk(t, s).select(
        "project_id", "project_name", "variance_pct", "projected_cash_need_cr", "combined_risk",
        "stressed_forecast_cr", "stressed_variance_cr", "risk_rank")
