"""The cost model: per-line totals, the unified cost row, and project views.

Dependency graph (each arrow is a DataFrame composition, so one Catalyst
plan covers the whole chain)::

    contracts ---------------- contract_totals --+
    POs + invoice rollup ----- po_totals --------+
    invoice rollup ----------- invoice_totals ---+-- unified_cost -- forecast_summary --+
    accruals ----------------- accrual_totals ---+                                     +-- portfolio_risk
    projects + invoice rollup + po_totals + accruals ------------- cashflow_projection +
    projects + invoices ---------------------------------------------- invoice_aging

Every aggregate runs before its join (budget lines, contracts, POs and
accruals are keyed, so this never changes a result) and uses Spark's
partial aggregation, so a hot project or vendor is combined map-side
before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costwatch.functions.dates import as_date, days_between
from costwatch.functions.money import cr, cr4, pct, pct_at_most, to_money_sum, z
from costwatch.operators.ranking import rank_desc
from costwatch.session import materialize
from costwatch.schemas import Tables
from costwatch.settings import Settings

LINE = ["project_id", "cost_code"]
PAID, UNPAID = "Paid", "Unpaid"
D38_2 = T.DecimalType(38, 2)


def _sum_when(cond, amount: str = "invoice_amount"):
    return F.sum(F.when(cond, F.col(amount)))


def invoice_rollup(t: Tables, s: Settings) -> DataFrame:
    """Invoices reduced to one row per (po_number, project_id, cost_code).

    The grain the line facts need: each row can be booked both to its own
    line and to its PO's line. Every row counts, repeats included;
    statuses compare exactly.
    """
    inv = t.vendor_invoices
    status = F.col("payment_status")
    unpaid = status == UNPAID
    return inv.groupBy("po_number", *LINE).agg(
        F.count("invoice_number").alias("invoice_count"),
        F.sum("invoice_amount").alias("amount"),
        _sum_when(status == PAID).alias("paid"),
        _sum_when(unpaid).alias("unpaid"),
        _sum_when(unpaid & (F.col("due_date") < as_date(s.as_of))).alias("overdue_unpaid"),
    )


def contract_totals(t: Tables) -> DataFrame:
    """Contract count and values per budget line, contracts of any status."""
    return t.vendor_contracts.groupBy(*LINE).agg(
        F.count("contract_id").alias("contract_count"),
        to_money_sum(F.sum("original_contract_value")).alias("total_original_contract"),
        to_money_sum(F.sum("approved_amendments")).alias("total_amendments"),
        to_money_sum(F.sum("revised_contract_value")).alias("total_revised_contract"),
    )


def contracted_budget(t: Tables) -> DataFrame:
    """Every budget line with ``total_contract``, the revised value of its contracts (0 without any)."""
    c = contract_totals(t).select(*LINE, "total_revised_contract")
    return (t.budget_cost_codes.join(c, LINE, "left")
            .withColumn("total_contract", to_money_sum(z("total_revised_contract"))))


def po_invoiced(t: Tables, s: Settings) -> DataFrame:
    """Each PO with the amount invoiced against it (0 when nothing matched)."""
    by_po = (t.vendor_invoices.where(F.col("po_number").isNotNull())
             .groupBy("po_number").agg(F.sum("invoice_amount").alias("invoiced")))
    return (t.purchase_orders.join(by_po, "po_number", "left")
            .withColumn("invoiced", z("invoiced")))


def po_totals(t: Tables, s: Settings | None = None) -> DataFrame:
    """PO value, amount invoiced against the POs and the uninvoiced balance per PO line.

    Invoices count under their PO's line, not their own; the balance may
    be negative and closed POs count.
    """
    s = s or Settings()
    return (po_invoiced(t, s).groupBy(*LINE).agg(
        F.count(F.lit(1)).alias("po_count"),
        F.sum("po_amount").alias("total_po"),
        F.sum("invoiced").alias("total_invoiced_against_po"),
    ).select(
        *LINE, "po_count",
        to_money_sum(F.col("total_po")).alias("total_po"),
        to_money_sum(z("total_invoiced_against_po")).alias("total_invoiced_against_po"),
        to_money_sum(F.col("total_po") - z("total_invoiced_against_po")).alias("remaining_po_balance"),
    ))


def invoice_totals(t: Tables, s: Settings | None = None) -> DataFrame:
    """Invoice count and value per invoice line, split into exactly 'Paid' and 'Unpaid'."""
    status = F.col("payment_status")
    return t.vendor_invoices.groupBy(*LINE).agg(
        F.count("invoice_number").alias("invoice_count"),
        to_money_sum(F.sum("invoice_amount")).alias("total_invoiced"),
        to_money_sum(z(_sum_when(status == PAID))).alias("total_paid"),
        to_money_sum(z(_sum_when(status == UNPAID))).alias("total_unpaid"),
    )


def accrual_totals(t: Tables) -> DataFrame:
    """Accrual count and accrued value per line; every accrual counts, reversed or not."""
    return t.accruals.groupBy(*LINE).agg(
        F.count("accrual_id").alias("accrual_count"),
        to_money_sum(F.sum("accrued_amount")).alias("total_accrued"),
    )


FACTS = ("contract", "po_count", "po", "invoiced_against_po", "invoice_count", "invoiced",
         "paid", "unpaid", "overdue", "accrued", "open_accrued")
_FACT = T.DecimalType(28, 2)


def _fact_row(line: list, **values) -> list:
    """LINE key plus every fact column, NULL where this source has none."""
    out = [c.alias(n) for c, n in zip(line, LINE)]
    for name in FACTS:
        kind = "long" if name.endswith("_count") else _FACT
        out.append((values[name] if name in values else F.lit(None)).cast(kind).alias(name))
    return out


def _spend_rows(t: Tables, s: Settings) -> DataFrame:
    """Fact rows of POs, invoices and accruals, several per line.

    Invoices are first reduced to one row per (PO, invoice line) and matched
    to their PO, then each rollup row yields one fact row for its own line
    and one for its PO's line, so the invoice table is read once.
    """
    as_of = as_date(s.as_of)
    p = t.purchase_orders
    pos = p.select(*_fact_row([p.project_id, p.cost_code], po_count=F.lit(1), po=p.po_amount))
    po_line = p.select("po_number", F.col("project_id").alias("po_project_id"),
                       F.col("cost_code").alias("po_cost_code"), F.lit(True).alias("po_found"))
    r = invoice_rollup(t, s).join(po_line, "po_number", "left")
    own = F.struct(*_fact_row([F.col("project_id"), F.col("cost_code")], invoice_count=F.col("invoice_count"),
                              invoiced=F.col("amount"), paid=F.col("paid"), unpaid=F.col("unpaid"),
                              overdue=F.col("overdue_unpaid")))
    billed = F.when(F.col("po_found"), F.struct(*_fact_row(
        [F.col("po_project_id"), F.col("po_cost_code")], invoiced_against_po=F.col("amount"))))
    invoices = r.select(F.explode(F.filter(F.array(own, billed), lambda x: x.isNotNull())).alias("f")).select("f.*")
    a = t.accruals
    accruals = a.select(*_fact_row([a.project_id, a.cost_code], accrued=a.accrued_amount,
                                   open_accrued=F.when(a.reversal_month > as_of, a.accrued_amount)))
    return pos.unionByName(invoices).unionByName(accruals)


def line_facts(t: Tables, s: Settings, contracts: bool = True) -> DataFrame:
    """Every money fact of every (project_id, cost_code), in one union and one aggregate.

    Contracts, POs, invoices and accruals each contribute rows of the same
    shape; a single grouped sum turns them into one row per line (NULL
    parts form groups of their own). Without ``contracts`` that table is not
    read, and ``contract`` may be NULL.
    """
    shared = t.derived.get(("line_facts", s.as_of))
    if shared is not None:
        return shared
    rows = _spend_rows(t, s)
    if contracts:
        c = t.vendor_contracts
        rows = rows.unionByName(c.select(*_fact_row([c.project_id, c.cost_code], contract=c.revised_contract_value)))
    return rows.groupBy(*LINE).agg(*[F.sum(n).alias(n) for n in FACTS])


def with_shared_facts(t: Tables, s: Settings) -> Tables:
    """``t`` with its line facts computed once and checkpointed, for runs that read them often.

    The facts hold one row per line, far fewer than the invoice rows they
    summarise, so several rules or views reading them scan the inputs once.
    """
    import dataclasses

    key = ("line_facts", s.as_of)
    if key in t.derived:
        return t
    return dataclasses.replace(t, derived={**t.derived, key: materialize(line_facts(t, s))})


def _remaining() -> Column:
    """PO value less invoices billed against it; NULL when the line's PO amounts are."""
    return F.col("po") - z("invoiced_against_po")


def unified_cost(t: Tables, s: Settings | None = None) -> DataFrame:
    """One cost row per budget line, in exact rupees.

    Spend booked to a line with no budget row is left out here (it still
    counts in cash flow). ``forecast_cost`` is invoiced + accrued + the
    remaining PO balance.
    """
    s = s or Settings()
    budget = t.budget_cost_codes.select(
        *LINE, "cost_description", "cost_category",
        "original_budget", "approved_variations", "revised_budget")
    joined = budget.join(line_facts(t, s), LINE, "left")
    total_contract = z("contract")
    return joined.select(
        *LINE, "cost_description", "cost_category",
        "original_budget", "approved_variations", "revised_budget",
        to_money_sum(total_contract).alias("total_contract"),
        to_money_sum(total_contract - F.col("revised_budget")).alias("contract_vs_budget"),
        pct(total_contract, "revised_budget", 2).alias("contract_utilisation_pct"),
        to_money_sum(z("po")).alias("total_po"),
        to_money_sum(z(_remaining())).alias("remaining_po_balance"),
        to_money_sum(z("invoiced")).alias("total_invoiced"),
        to_money_sum(z("paid")).alias("total_paid"),
        to_money_sum(z("unpaid")).alias("total_unpaid"),
        to_money_sum(z("accrued")).alias("total_accrued"),
        to_money_sum(z("invoiced") + z("accrued") + z(_remaining())).alias("forecast_cost"),
    )


def _cash_sums() -> list[Column]:
    """The columns CASH, summed over line facts."""
    return [F.sum("paid").alias("spent"), F.sum("unpaid").alias("unpaid"), F.sum("overdue").alias("overdue"),
            F.sum(_remaining()).alias("po_balance"), F.sum("open_accrued").alias("open_accruals")]


def project_totals(t: Tables, s: Settings) -> DataFrame:
    """Rupee totals per project: forecast figures over its budget lines, cash over all its spend.

    Budget lines and line facts meet in one full outer join, so one
    grouped pass gives both what the forecast needs (budget lines only)
    and what cash flow needs (every line, budgeted or not).
    """
    budget = t.budget_cost_codes.select(*LINE, "revised_budget", F.lit(True).alias("budgeted"))
    j = budget.join(line_facts(t, s), LINE, "full_outer")
    on_budget = F.col("budgeted").isNotNull()
    forecast = z("invoiced") + z("accrued") + z(_remaining())

    def budgeted(c: Column) -> Column:
        return F.sum(F.when(on_budget, c))

    return j.groupBy("project_id").agg(
        F.count("budgeted").alias("budget_lines"),
        budgeted(F.col("revised_budget")).alias("budget"),
        budgeted(z("contract")).alias("contract"),
        budgeted(z("po")).alias("po_total"),
        budgeted(z("invoiced")).alias("invoiced"),
        budgeted(z("accrued")).alias("accrued"),
        budgeted(forecast).alias("forecast"),
        *_cash_sums(),
    )


CASH = ("spent", "unpaid", "overdue", "po_balance", "open_accruals")
MASTER = ["project_id", "project_name", "location", "project_type", "status"]


def _with_cash(df: DataFrame) -> DataFrame:
    df = df.withColumns({c: z(c) for c in CASH})
    return df.withColumn("need", F.col("unpaid") + F.col("po_balance") + F.col("open_accruals"))


def project_cost_totals(t: Tables, s: Settings | None = None) -> DataFrame:
    """Rupee sums of unified_cost per project that is in project_master and has budget lines.

    Kept unrounded so portfolio figures can sum rupees and round once.
    """
    s = s or Settings()
    p = project_totals(t, s).where(F.col("budget_lines") > 0).withColumnRenamed("po_total", "po")
    return t.project_master.select(*MASTER).join(p, "project_id", "inner")


def cost_risk(variance, budget, s: Settings):
    """'Low' / 'Medium' / 'High' from the unrounded variance percentage; NULL is 'High'."""
    low, medium = s.variance_bands
    return (F.when(pct_at_most(variance, budget, low), "Low")
            .when(pct_at_most(variance, budget, medium), "Medium")
            .otherwise("High"))


def _forecast_columns(s: Settings) -> list:
    v = F.col("forecast") - F.col("budget")
    return [
        cr("budget").cast(D38_2).alias("revised_budget_cr"),
        cr("contract").cast(D38_2).alias("total_contract_cr"),
        cr("po").cast(D38_2).alias("total_po_cr"),
        cr("invoiced").cast(D38_2).alias("total_invoiced_cr"),
        cr("accrued").cast(D38_2).alias("total_accrued_cr"),
        cr("forecast").cast(D38_2).alias("forecast_cost_cr"),
        cr(v).cast(D38_2).alias("variance_cr"),
        pct(v, "budget", 2).alias("variance_pct"),
        cost_risk(v, "budget", s).alias("cost_risk"),
    ]


def forecast_summary(t: Tables, s: Settings | None = None) -> DataFrame:
    """Forecast against revised budget per project, with variance and cost risk."""
    s = s or Settings()
    return project_cost_totals(t, s).select(*MASTER, *_forecast_columns(s))


def project_cash_totals(t: Tables, s: Settings | None = None) -> DataFrame:
    """Rupee cash figures per project_master row, unrounded, 0 when nothing matches.

    Cash needs neither budgets nor contracts, so neither is read.
    """
    s = s or Settings()
    p = line_facts(t, s, contracts=False).groupBy("project_id").agg(*_cash_sums())
    master = t.project_master.select("project_id", "project_name", "location", "status")
    return _with_cash(master.join(p, "project_id", "left"))


def cash_risk(need: str, s: Settings):
    medium, high = s.cash_bands
    return (F.when(F.col(need) > F.lit(high), "High")
            .when(F.col(need) > F.lit(medium), "Medium").otherwise("Low"))


def cashflow_projection(t: Tables, s: Settings | None = None) -> DataFrame:
    """Cash spent, owed, overdue and committed per project, with cash need and risk.

    Unlike the forecast, this counts spend on lines without a budget row,
    and only accruals reversing after as_of.
    """
    s = s or Settings()
    p = project_cash_totals(t, s)
    return p.select(
        "project_id", "project_name", "location", "status",
        cr("spent").cast(D38_2).alias("cash_spent_cr"),
        cr("unpaid").cast(D38_2).alias("unpaid_invoices_cr"),
        cr("overdue").cast(D38_2).alias("overdue_unpaid_cr"),
        cr("po_balance").cast(D38_2).alias("open_po_balance_cr"),
        cr("open_accruals").cast(D38_2).alias("open_accruals_cr"),
        cr("need").cast(D38_2).alias("projected_cash_need_cr"),
        cash_risk("need", s).alias("cash_risk"),
    )


def aging_labels(s: Settings, suffix: str = "Days") -> tuple[str, ...]:
    """Labels of overdue buckets, youngest first."""
    a, b, c = s.aging_edges
    return f"0-{a} {suffix}", f"{a + 1}-{b} {suffix}", f"{b + 1}-{c} {suffix}", f"{c}+ {suffix}"


def aging_bucket(days, s: Settings, upper: bool = True):
    """Aging label for days overdue; a NULL due date lands in the oldest bucket."""
    a, b, c = s.aging_edges
    labels = aging_labels(s, "Days" if upper else "days")
    expr = F.when(days <= 0, "Not Yet Due") if upper else None
    for edge, label in zip((a, b, c), labels):
        cond = days <= edge
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(labels[-1])


def invoice_aging(t: Tables, s: Settings | None = None) -> DataFrame:
    """Every exactly-'Unpaid' invoice row of a known project, with days overdue and bucket."""
    s = s or Settings()
    inv = t.vendor_invoices.where(F.col("payment_status") == UNPAID)
    master = t.project_master.select("project_id", "project_name")
    days = days_between(as_date(s.as_of), F.col("due_date"))
    return inv.join(master, "project_id", "inner").select(
        "project_id", "project_name", "invoice_number", "vendor_id", "invoice_amount",
        cr4("invoice_amount").cast(T.DecimalType(38, 4)).alias("invoice_amount_cr"),
        "invoice_date", "due_date",
        days.alias("days_overdue"),
        aging_bucket(days, s).alias("aging_bucket"),
    )


def combined_risk(variance_pct: str, cash: str, s: Settings):
    low, medium = s.variance_bands
    vp, c = F.col(variance_pct), F.col(cash)
    return (F.when((vp > F.lit(medium)) & (c == "High"), "Critical")
            .when((vp > F.lit(medium)) | (c == "High"), "High")
            .when((vp > F.lit(low)) | (c == "Medium"), "Medium")
            .otherwise("Low"))


def stressed(forecast_cr: str, budget_cr: str, factor):
    """Stressed forecast and variance, exact products rounded once to 2 places."""
    f = F.col(forecast_cr) * F.lit(factor)
    return (F.round(f, 2).cast(D38_2), F.round(f - F.col(budget_cr), 2).cast(D38_2))


def portfolio_risk(t: Tables, s: Settings | None = None) -> DataFrame:
    """Combined cost and cash risk per project, a stress test and a rank by variance.

    Forecast and cash figures come from one pass of project totals. The
    per-project rows are checkpointed before ranking: the rank reads them
    twice (value counts, then the join back), and without the checkpoint
    each read would recompute every scan above it.
    """
    s = s or Settings()
    p = _with_cash(project_cost_totals(t, s))
    j = p.select(*MASTER, *_forecast_columns(s), cash_risk("need", s).alias("cash_risk"),
                 cr("need").cast(D38_2).alias("projected_cash_need_cr"),
                 cr("overdue").cast(D38_2).alias("overdue_unpaid_cr"))
    sf, sv = stressed("forecast_cost_cr", "revised_budget_cr", s.stress_factor)
    j = j.select(
        "project_id", "project_name", "location", "project_type", "status",
        "revised_budget_cr", "forecast_cost_cr", "variance_cr", "variance_pct", "cost_risk",
        "cash_risk", "projected_cash_need_cr", "overdue_unpaid_cr",
        combined_risk("variance_pct", "cash_risk", s).alias("combined_risk"),
        sf.alias("stressed_forecast_cr"), sv.alias("stressed_variance_cr"),
    )
    return rank_desc(materialize(j), "variance_pct", "risk_rank")
