"""Vendor, cash-timing, reconciliation and ranking analytics on the cost model.

Skew notes: a project, PO or vendor can hold a large share of invoice
rows. Every per-key computation here aggregates first (Spark combines
map-side before the shuffle), and running totals are taken over
pre-aggregated (key, day) or (key, month) rows, never over raw invoice
rows of one key in one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costwatch.functions.dates import as_date, days_between, month_start
from costwatch.functions.money import pct, z
from costwatch.operators import model
from costwatch.operators.model import LINE, PAID, UNPAID
from costwatch.operators.ranking import nullsafe_join, rank_desc
from costwatch.schemas import Tables
from costwatch.session import materialize
from costwatch.settings import Settings

D38_2 = T.DecimalType(38, 2)
# Cost-escalation factors of the stress scenarios.
STRESS_FACTORS = (Decimal("1.05"), Decimal("1.10"), Decimal("1.20"), Decimal("1.30"))


def _m(c) -> F.Column:
    return c.cast(D38_2)


def vendor_exposure(t: Tables, s: Settings) -> DataFrame:
    """Contracted, ordered, invoiced, paid, unpaid and overdue amounts per vendor."""
    status = F.col("payment_status")
    zero = F.lit(None).cast(D38_2)
    contracts = t.vendor_contracts.where(F.col("vendor_id").isNotNull()).groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("contract_count"), F.sum("revised_contract_value").alias("total_contract"))
    pos = t.purchase_orders.where(F.col("vendor_id").isNotNull()).groupBy("vendor_id").agg(
        F.sum("po_amount").alias("total_po"))
    inv = t.vendor_invoices.where(F.col("vendor_id").isNotNull()).groupBy("vendor_id").agg(
        F.sum("invoice_amount").alias("total_invoiced"),
        F.sum(F.when(status == PAID, F.col("invoice_amount"))).alias("total_paid"),
        F.sum(F.when(status == UNPAID, F.col("invoice_amount"))).alias("total_unpaid"),
        F.sum(F.when((status == UNPAID) & (F.col("due_date") < as_date(s.as_of)),
                     F.col("invoice_amount"))).alias("overdue_unpaid"))
    money = ["total_contract", "total_po", "total_invoiced", "total_paid", "total_unpaid", "overdue_unpaid"]

    def widen(df: DataFrame) -> DataFrame:
        cols = [F.col("vendor_id")]
        cols.append(F.col("contract_count") if "contract_count" in df.columns else F.lit(0).cast("long").alias("contract_count"))
        cols += [_m(F.col(c)).alias(c) if c in df.columns else zero.alias(c) for c in money]
        return df.select(*cols)

    u = widen(contracts).unionByName(widen(pos)).unionByName(widen(inv))
    g = u.groupBy("vendor_id").agg(F.sum("contract_count").alias("contract_count"),
                                   *[F.sum(c).alias(c) for c in money])
    return g.select("vendor_id", F.col("contract_count").cast("long").alias("contract_count"),
                    *[_m(z(c)).alias(c) for c in money])


def _paid_rows(t: Tables) -> DataFrame:
    return t.vendor_invoices.where(
        (F.col("payment_status") == PAID) & F.col("vendor_id").isNotNull()
        & F.col("invoice_date").isNotNull() & F.col("payment_date").isNotNull())


def vendor_payment_performance(t: Tables, s: Settings) -> DataFrame:
    """How fast each vendor's paid invoices were paid, and how many were paid late."""
    days = days_between(F.col("payment_date"), F.col("invoice_date"))
    late = F.col("due_date").isNotNull() & (F.col("payment_date") > F.col("due_date"))
    g = _paid_rows(t).groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("paid_count"),
        F.avg(days.cast("double")).alias("avg_days_to_pay"),
        F.count_if(late).alias("late_count"))
    return g.select("vendor_id", "paid_count", "avg_days_to_pay", "late_count",
                    (F.col("late_count") / F.col("paid_count")).cast("double").alias("late_share"))


def payment_delay_quantiles(t: Tables, s: Settings, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of days to pay per vendor.

    ``percentile_approx`` merges per-partition sketches, so a vendor with
    a large share of rows is summarised map-side; rank error is at most
    ``paid_count / accuracy``.
    """
    days = days_between(F.col("payment_date"), F.col("invoice_date"))
    g = _paid_rows(t).groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("paid_count"),
        F.percentile_approx(days, [0.5, 0.9], accuracy).alias("q"))
    return g.select("vendor_id", "paid_count",
                    F.col("q")[0].cast("int").alias("p50_days"),
                    F.col("q")[1].cast("int").alias("p90_days"))


def distinct_vendors_approx(t: Tables, s: Settings, rsd: float = 0.01) -> DataFrame:
    """Invoice rows and an estimate (HyperLogLog++) of distinct vendors per project."""
    g = t.vendor_invoices.where(F.col("project_id").isNotNull()).groupBy("project_id").agg(
        F.count(F.lit(1)).alias("invoice_rows"),
        F.approx_count_distinct("vendor_id", rsd).alias("vendor_count"))
    return g.select("project_id", "invoice_rows", F.col("vendor_count").cast("long"))


def monthly_cash_spend(t: Tables, s: Settings) -> DataFrame:
    """Cash paid per project and month, with the running cumulative spend (S-curve)."""
    paid = t.vendor_invoices.where((F.col("payment_status") == PAID) & F.col("payment_date").isNotNull()
                                   & F.col("project_id").isNotNull())
    g = paid.groupBy("project_id", month_start(F.col("payment_date")).alias("month")).agg(
        F.sum("invoice_amount").alias("paid"))
    w = Window.partitionBy("project_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return g.select("project_id", "month", _m(z("paid")).alias("paid_amount"),
                    _m(F.sum(z("paid")).over(w)).alias("cumulative_paid"))


def cash_outflow_schedule(t: Tables, s: Settings) -> DataFrame:
    """Expected outflow per project and month from unpaid invoices and open accruals.

    Unpaid invoices fall in their due month, or in as_of's month when
    already due or undated; accruals reversing after as_of fall in their
    reversal month.
    """
    as_of = as_date(s.as_of)
    due = F.col("due_date")
    inv = (t.vendor_invoices.where((F.col("payment_status") == UNPAID) & F.col("project_id").isNotNull())
           .select("project_id",
                   F.when(due.isNull() | (due < as_of), month_start(as_of)).otherwise(month_start(due))
                   .alias("month"),
                   F.col("invoice_amount").alias("unpaid"), F.lit(None).cast("decimal(18,2)").alias("reversal")))
    acc = (t.accruals.where((F.col("reversal_month") > as_of) & F.col("project_id").isNotNull())
           .select("project_id", month_start(F.col("reversal_month")).alias("month"),
                   F.lit(None).cast("decimal(18,2)").alias("unpaid"), F.col("accrued_amount").alias("reversal")))
    g = inv.unionByName(acc).groupBy("project_id", "month").agg(
        F.sum("unpaid").alias("u"), F.sum("reversal").alias("r"))
    return g.select("project_id", "month", _m(z("u")).alias("unpaid_due"),
                    _m(z("r")).alias("accrual_reversals"), _m(z("u") + z("r")).alias("total_outflow"))


def cost_rollup(t: Tables, s: Settings) -> DataFrame:
    """Budget, contract and forecast at line, category, project and portfolio level."""
    u = model.unified_cost(t, s)
    g = u.rollup("project_id", "cost_category", "cost_code").agg(
        F.grouping_id().alias("gid"),
        F.sum("revised_budget").alias("revised_budget"),
        F.sum("total_contract").alias("total_contract"),
        F.sum("forecast_cost").alias("forecast_cost"))
    level = (F.when(F.col("gid") == 0, "line").when(F.col("gid") == 1, "category")
             .when(F.col("gid") == 3, "project").otherwise("portfolio"))
    return g.select(level.alias("level"), "project_id", "cost_category", "cost_code",
                    *[_m(F.col(c)).alias(c) for c in ("revised_budget", "total_contract", "forecast_cost")])


def contract_reconciliation(t: Tables, s: Settings) -> DataFrame:
    """Per contract: value, ordered, invoiced through its POs, uncommitted and unbilled."""
    po_inv = model.po_invoiced(t, s).where(F.col("contract_id").isNotNull())
    by_contract = po_inv.groupBy("contract_id").agg(
        F.count(F.lit(1)).alias("po_count"), F.sum("po_amount").alias("po"),
        F.sum("invoiced").alias("inv"))
    j = t.vendor_contracts.select("contract_id", "revised_contract_value").join(
        by_contract, "contract_id", "left")
    return j.select(
        "contract_id", "revised_contract_value",
        F.coalesce(F.col("po_count"), F.lit(0)).cast("long").alias("po_count"),
        _m(z("po")).alias("total_po"), _m(z("inv")).alias("total_invoiced"),
        _m(F.col("revised_contract_value") - z("po")).alias("uncommitted"),
        _m(z("po") - z("inv")).alias("unbilled"))


def po_cumulative_invoicing(t: Tables, s: Settings) -> DataFrame:
    """Running invoiced total of each PO by invoice date, flagging rows past the PO amount.

    The running sum is taken over one row per (PO, day) and joined back,
    so a PO with very many invoices never sits in one window task.
    """
    po = t.purchase_orders.select("po_number", "po_amount")
    rows = (t.vendor_invoices.where(F.col("invoice_date").isNotNull() & F.col("po_number").isNotNull())
            .select("po_number", "invoice_number", "invoice_date", "invoice_amount"))
    daily = (rows.groupBy("po_number", "invoice_date").agg(F.sum("invoice_amount").alias("day_amount"))
             .join(po, "po_number", "inner"))
    w = Window.partitionBy("po_number").orderBy("invoice_date").rowsBetween(Window.unboundedPreceding, 0)
    cum = daily.select("po_number", "invoice_date", "po_amount", F.sum("day_amount").over(w).alias("cum"))
    j = rows.join(cum, ["po_number", "invoice_date"], "inner")
    return j.select("po_number", "invoice_number", "invoice_date", "invoice_amount", "po_amount",
                    _m(F.col("cum")).alias("cumulative_invoiced"),
                    (F.col("cum") > F.col("po_amount")).alias("exceeds_po"))


def spend_without_budget(t: Tables, s: Settings) -> DataFrame:
    """Ordered, invoiced and accrued amounts on lines with no budget row."""
    none = F.lit(None).cast("decimal(38,2)")
    pos = t.purchase_orders.groupBy(*LINE).agg(F.sum("po_amount").alias("po")).select(
        *LINE, "po", none.alias("inv"), none.alias("unpaid"), none.alias("acc"))
    inv = t.vendor_invoices.groupBy(*LINE).agg(
        F.sum("invoice_amount").alias("inv"),
        F.sum(F.when(F.col("payment_status") == UNPAID, F.col("invoice_amount"))).alias("unpaid")).select(
        *LINE, none.alias("po"), "inv", "unpaid", none.alias("acc"))
    acc = t.accruals.groupBy(*LINE).agg(F.sum("accrued_amount").alias("acc")).select(
        *LINE, none.alias("po"), none.alias("inv"), none.alias("unpaid"), "acc")
    g = (pos.unionByName(inv).unionByName(acc).groupBy(*LINE)
         .agg(*[F.sum(c).alias(c) for c in ("po", "inv", "unpaid", "acc")]))
    g = g.join(t.budget_cost_codes.select(*LINE), LINE, "left_anti")
    return g.select(*LINE, _m(z("po")).alias("total_po"), _m(z("inv")).alias("total_invoiced"),
                    _m(z("unpaid")).alias("total_unpaid"), _m(z("acc")).alias("total_accrued"))


def stress_test_scenarios(t: Tables, s: Settings, factors=STRESS_FACTORS) -> DataFrame:
    """Stressed forecast and variance per project under several escalation factors."""
    fs = model.forecast_summary(t, s).select("project_id", "forecast_cost_cr", "revised_budget_cr")
    x = fs.select("*", F.explode(F.array(*[F.lit(f).cast("decimal(3,2)") for f in factors])).alias("factor"))
    f = F.col("forecast_cost_cr") * F.col("factor")
    return x.select("project_id", "factor", "forecast_cost_cr", "revised_budget_cr",
                    _m(F.round(f, 2)).alias("stressed_forecast_cr"),
                    _m(F.round(f - F.col("revised_budget_cr"), 2)).alias("stressed_variance_cr"))


def top_overrun_lines(t: Tables, s: Settings, k: int = 5) -> DataFrame:
    """The k lines of each project with the largest forecast overrun.

    Spark plans the ``row_number() <= k`` filter as a group limit that
    keeps k rows per project in each partition before the shuffle.
    """
    u = model.unified_cost(t, s).where(F.col("revised_budget").isNotNull())
    u = u.withColumn("overrun", F.col("forecast_cost") - F.col("revised_budget")).where(F.col("overrun") > 0)
    w = Window.partitionBy("project_id").orderBy(F.col("overrun").desc(), F.col("cost_code").asc())
    r = u.withColumn("line_rank", F.row_number().over(w)).where(F.col("line_rank") <= k)
    return r.select("project_id", "cost_code", "revised_budget", "forecast_cost",
                    _m(F.col("overrun")).alias("overrun"), F.col("line_rank").cast("int"))


def top_unpaid_vendors(t: Tables, s: Settings, k: int = 20) -> DataFrame:
    """The k vendors owed the most in exactly-'Unpaid' invoices."""
    g = (t.vendor_invoices.where((F.col("payment_status") == UNPAID) & F.col("vendor_id").isNotNull())
         .groupBy("vendor_id").agg(F.sum("invoice_amount").alias("unpaid_amount"),
                                   F.count(F.lit(1)).alias("unpaid_count")))
    order = [F.col("unpaid_amount").desc_nulls_last(), F.col("vendor_id").asc()]
    top = g.orderBy(*order).limit(k)
    return top.select("vendor_id", _m(F.col("unpaid_amount")).alias("unpaid_amount"), "unpaid_count",
                      F.row_number().over(Window.orderBy(*order)).cast("int").alias("vendor_rank"))


def category_variance(t: Tables, s: Settings) -> DataFrame:
    """Budget, forecast and variance per project and cost category as stored."""
    g = model.unified_cost(t, s).groupBy("project_id", "cost_category").agg(
        F.sum("revised_budget").alias("B"), F.sum("forecast_cost").alias("F"))
    v = F.col("F") - F.col("B")
    return g.select("project_id", "cost_category", _m(F.col("B")).alias("revised_budget"),
                    _m(F.col("F")).alias("forecast_cost"), _m(v).alias("variance"),
                    pct(v, "B", 2).alias("variance_pct"))


def project_schedule_slip(t: Tables, s: Settings) -> DataFrame:
    """Revised against planned end date per project."""
    p = t.project_master.where(F.col("planned_end_date").isNotNull())
    eff = F.coalesce(F.col("revised_end_date"), F.col("planned_end_date"))
    return p.select("project_id", "project_name", "status", "planned_end_date",
                    eff.alias("effective_end_date"),
                    days_between(eff, F.col("planned_end_date")).alias("slip_days"),
                    days_between(F.col("planned_end_date"), F.col("planned_start_date"))
                    .alias("planned_duration_days"))


def risk_rank_by_location(t: Tables, s: Settings) -> DataFrame:
    """Each project's variance rank within its location (NULL location is one location)."""
    pr = materialize(model.portfolio_risk(t, s).select("project_id", "location", "variance_pct", "combined_risk"))
    ranked = rank_desc(pr, "variance_pct", "location_rank", partition_by=["location"])
    sizes = pr.groupBy("location").agg(F.count(F.lit(1)).alias("location_projects"))
    return nullsafe_join(ranked, sizes, ["location"]).select(
        "project_id", "location", "variance_pct", "combined_risk", "location_rank", "location_projects")


def contracts_without_po(t: Tables, s: Settings) -> DataFrame:
    """Contracts with status exactly 'Active' that no PO refers to."""
    used = t.purchase_orders.select("contract_id").where(F.col("contract_id").isNotNull()).distinct()
    c = t.vendor_contracts.where(F.col("contract_status") == "Active").join(used, "contract_id", "left_anti")
    return c.select("contract_id", *LINE, "vendor_id", "revised_contract_value",
                    "contract_start_date", "contract_end_date")


def spend_trend_forecast(t: Tables, s: Settings, horizon: int = 6, min_months: int = 6) -> DataFrame:
    """Next months' invoiced amount per project from a least-squares line over its history.

    Months run from the project's first invoice month to as_of's month,
    months without invoices counting as 0. The regression needs only the
    sums n, Σt, Σt², Σy and Σty; the empty months add nothing to Σy and Σty
    and Σt, Σt² follow from n, so no month grid is materialised.
    """
    last = month_start(as_date(s.as_of))
    inv = t.vendor_invoices.where(F.col("invoice_amount").isNotNull() & F.col("invoice_date").isNotNull()
                                  & F.col("project_id").isNotNull())
    monthly = (inv.select("project_id", month_start(F.col("invoice_date")).alias("month"), "invoice_amount")
               .where(F.col("month") <= last)
               .groupBy("project_id", "month").agg(F.sum("invoice_amount").cast("double").alias("y")))
    first = F.min("month").over(Window.partitionBy("project_id"))
    # Each project has at most one row per calendar month, so this window is small.
    m = monthly.withColumn("first", first).withColumn(
        "t", F.months_between(F.col("month"), F.col("first")).cast("int"))
    g = m.groupBy("project_id", "first").agg(F.sum("y").alias("sy"), F.sum(F.col("t") * F.col("y")).alias("sty"))
    n = (F.months_between(last, F.col("first")).cast("int") + 1).cast("double")
    st = n * (n - 1) / 2
    stt = (n - 1) * n * (2 * n - 1) / 6
    g = g.withColumn("n", n).where(F.col("n") >= min_months)
    b = (F.col("n") * F.col("sty") - st * F.col("sy")) / (F.col("n") * stt - st * st)
    g = g.withColumn("b", b).withColumn("a", (F.col("sy") - F.col("b") * st) / F.col("n"))
    h = g.select("project_id", "n", "a", "b", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("k"))
    return h.select("project_id",
                    F.add_months(last, F.col("k") + 1).alias("month"),
                    (F.col("a") + F.col("b") * (F.col("n") + F.col("k"))).alias("forecast_amount"))


# Open POs count as undelivered while their status says so.
OPEN_PO_STATUSES = ("Open", "Partial")


def po_delivery_slip(t: Tables, s: Settings) -> DataFrame:
    """Open or partly delivered POs past their expected delivery date, with what is still uninvoiced."""
    as_of = as_date(s.as_of)
    p = model.po_invoiced(t, s).where(F.col("po_status").isin(*OPEN_PO_STATUSES)
                                      & (F.col("expected_delivery_date") < as_of))
    return p.select("po_number", "contract_id", *LINE, "vendor_id", "po_status", "expected_delivery_date",
                    days_between(as_of, F.col("expected_delivery_date")).alias("days_late"),
                    "po_amount", _m(F.col("invoiced")).alias("invoiced"),
                    _m(F.col("po_amount") - F.col("invoiced")).alias("uninvoiced"))


# Upper edges, in whole months since the accrual month, of the accrual age bands.
ACCRUAL_AGE_EDGES = (2, 5)


def accrual_aging(t: Tables, s: Settings) -> DataFrame:
    """Accruals still open at as_of (no reversal yet, or one still to come) by age band per project.

    Accruals without a month are in the band "unknown", those without a project in a group of their own.
    """
    as_of = as_date(s.as_of)
    a = t.accruals.where(F.col("reversal_month").isNull() | (F.col("reversal_month") > as_of))
    months = F.floor(F.months_between(F.trunc(as_of, "month"), F.trunc(F.col("accrual_month"), "month"))).cast("int")
    lo, hi = ACCRUAL_AGE_EDGES
    age = (F.when(months.isNull(), F.lit("unknown")).when(months <= lo, F.lit(f"0-{lo} months")).when(months <= hi, F.lit(f"{lo + 1}-{hi} months"))
           .otherwise(F.lit(f"{hi + 1}+ months")))
    g = a.groupBy("project_id", age.alias("age_band")).agg(
        F.count(F.lit(1)).alias("accrual_count"), F.sum("accrued_amount").alias("amount"),
        F.count_if(F.col("reversal_month").isNull()).alias("without_reversal"))
    return g.select("project_id", "age_band", "accrual_count", _m(z("amount")).alias("accrued_amount"),
                    "without_reversal")


def vendor_concentration(t: Tables, s: Settings) -> DataFrame:
    """Each project's largest vendor by invoiced amount and its share of all invoicing of the project.

    Invoices without a vendor count in the project's total only.
    """
    pv = t.vendor_invoices.where(F.col("project_id").isNotNull()).groupBy("project_id", "vendor_id") \
        .agg(F.sum("invoice_amount").alias("amount"))
    rank = F.struct(F.col("amount").isNotNull(), "amount", -F.col("vendor_id").cast("long"))
    j = pv.groupBy("project_id").agg(
        F.sum("amount").alias("project_total"), F.count("vendor_id").alias("vendor_count"),
        F.max_by(F.struct("vendor_id", "amount"), F.when(F.col("vendor_id").isNotNull(), rank)).alias("top")) \
        .where("vendor_count > 0").select("*", "top.*")
    return j.select("project_id", F.col("vendor_id").alias("top_vendor_id"),
                    _m(F.col("amount")).alias("top_vendor_amount"), _m(F.col("project_total")).alias("project_total"),
                    pct("amount", "project_total", 2).alias("top_vendor_share_pct"), "vendor_count")


def contract_expiry(t: Tables, s: Settings, horizon_days: int = 90) -> DataFrame:
    """Contracts with status exactly 'Active' ending within ``horizon_days`` of as_of (or already ended),
    with the value not yet ordered against them."""
    as_of = as_date(s.as_of)
    po = (t.purchase_orders.where(F.col("contract_id").isNotNull())
          .groupBy("contract_id").agg(F.sum("po_amount").alias("po")))
    c = (t.vendor_contracts.where((F.col("contract_status") == "Active")
                                  & (F.col("contract_end_date") <= F.date_add(as_of, horizon_days)))
         .join(po, "contract_id", "left"))
    return c.select("contract_id", *LINE, "vendor_id", "contract_end_date",
                    days_between(F.col("contract_end_date"), as_of).alias("days_to_end"),
                    "revised_contract_value", _m(z("po")).alias("total_po"),
                    _m(F.col("revised_contract_value") - z("po")).alias("uncommitted"))
