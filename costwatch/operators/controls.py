"""Financial control rules.

Each rule is a function ``(tables, settings) -> DataFrame`` of violating
rows, plus the column that carries the money at stake (its exposure).
``CORE_RULES`` are the nine controls every run evaluates; ``EXTENDED_RULES``
are six further controls kept in an opt-in second set so the default
summary stays at nine rows.

Rules return rows unsorted: sorting a large violation table costs a full
range shuffle and the summary only counts and sums. Use ``sorted_detail``
to show a rule's rows by exposure.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costwatch.functions.dates import as_date, days_between
from costwatch.functions.money import cr, cr4, pct, ratio_cmp
from costwatch.operators import model
from costwatch.operators.model import LINE, UNPAID, aging_bucket
from costwatch.schemas import Tables
from costwatch.settings import Settings

D38_2, D38_1, D38_4 = T.DecimalType(38, 2), T.DecimalType(38, 1), T.DecimalType(38, 4)


@dataclass(frozen=True)
class Rule:
    """A named control: its violating rows and the column holding exposure."""

    name: str
    category: str
    rows: Callable[[Tables, Settings], DataFrame]
    exposure: str | None
    record_id: Callable[[], Column]


def _budget_with_contracts(t: Tables) -> DataFrame:
    """Budget lines with C = their contracts' summed revised value, NULL without contracts."""
    c = model.contract_totals(t).select(*LINE, F.col("total_revised_contract").alias("C"))
    return t.budget_cost_codes.join(c, LINE, "left")


def _above_budget(s: Settings) -> Column:
    return F.col("C") > F.col("revised_budget")


def _near_exhaustion(s: Settings) -> Column:
    return (ratio_cmp("C", "revised_budget", ">=", s.utilisation_warning)
            & ratio_cmp("C", "revised_budget", "<=", Decimal("1.00")))


def _varied(s: Settings) -> Column:
    return ratio_cmp(F.abs(F.col("approved_variations")), "original_budget", ">", s.variation_spike)


def budget_contract_exceeds_budget(t: Tables, s: Settings) -> DataFrame:
    """Lines whose summed revised contract value is above the revised budget."""
    b = _budget_with_contracts(t).where(_above_budget(s))
    return b.select(
        *LINE, "cost_description",
        cr("revised_budget").cast(D38_2).alias("revised_budget_cr"),
        cr("C").cast(D38_2).alias("total_contract_cr"),
        cr(F.col("C") - F.col("revised_budget")).cast(D38_2).alias("over_by_cr"),
    )


def budget_near_exhaustion(t: Tables, s: Settings) -> DataFrame:
    """Lines whose contracts use between 95% and 100% of the budget, both ends in."""
    b = _budget_with_contracts(t).where(_near_exhaustion(s))
    return b.select(
        *LINE, "cost_description",
        cr("revised_budget").cast(D38_2).alias("revised_budget_cr"),
        cr("C").cast(D38_2).alias("total_contract_cr"),
        pct("C", "revised_budget", 1).alias("utilisation_pct"),
    )


def budget_high_variation_pct(t: Tables, s: Settings) -> DataFrame:
    """Lines whose approved variations exceed 20% of the original budget in size."""
    change = F.abs(F.col("approved_variations"))
    b = t.budget_cost_codes.where(_varied(s))
    return b.select(
        *LINE, "cost_description",
        cr("original_budget").cast(D38_2).alias("original_budget_cr"),
        cr("approved_variations").cast(D38_2).alias("approved_variations_cr"),
        cr("revised_budget").cast(D38_2).alias("revised_budget_cr"),
        pct(change, "original_budget", 1).alias("variation_pct"),
        "revision_reason",
    )


def contract_amendment_spike(t: Tables, s: Settings) -> DataFrame:
    """Contracts whose amendments exceed 20% of the original value in size."""
    change = F.abs(F.col("approved_amendments"))
    c = t.vendor_contracts.where(ratio_cmp(change, "original_contract_value", ">", s.amendment_spike))
    return c.select(
        "contract_id", *LINE, "vendor_name",
        cr("original_contract_value").cast(D38_2).alias("original_contract_cr"),
        cr("approved_amendments").cast(D38_2).alias("approved_amendments_cr"),
        pct(change, "original_contract_value", 1).alias("amendment_pct"),
    )


def _orders_with_invoices(t: Tables) -> DataFrame:
    """POs with I = their invoices' sum and n = how many there are, NULL without invoices."""
    billed = (t.vendor_invoices.where(F.col("po_number").isNotNull())
              .groupBy("po_number").agg(F.sum("invoice_amount").alias("I"), F.count(F.lit(1)).alias("n")))
    return t.purchase_orders.join(billed, "po_number", "left")


def _open_unbilled(s: Settings) -> Column:
    return (F.col("po_status") == "Open") & F.col("n").isNull()


def _over_invoiced(s: Settings) -> Column:
    return F.col("I") > F.col("po_amount")


def po_open_no_invoice(t: Tables, s: Settings) -> DataFrame:
    """POs with status exactly 'Open' that no invoice refers to."""
    p = _orders_with_invoices(t).where(_open_unbilled(s))
    return p.select(
        "po_number", "contract_id", *LINE, "po_status", "po_date", "expected_delivery_date",
        cr("po_amount").cast(D38_2).alias("po_amount_cr"),
    )


def po_over_invoiced(t: Tables, s: Settings) -> DataFrame:
    """POs whose invoices (any status, repeats counted) sum above the PO amount."""
    p = _orders_with_invoices(t).where(_over_invoiced(s))
    return p.select(
        "po_number", *LINE,
        cr("po_amount").cast(D38_2).alias("po_amount_cr"),
        cr("I").cast(D38_2).alias("total_invoiced_cr"),
        cr(F.col("I") - F.col("po_amount")).cast(D38_2).alias("over_invoiced_by_cr"),
    )


def _invoices_with_po_date(t: Tables) -> DataFrame:
    return t.vendor_invoices.join(t.purchase_orders.select("po_number", "po_date"), "po_number", "left")


def _overdue(s: Settings) -> Column:
    return (F.col("payment_status") == UNPAID) & (F.col("due_date") < as_date(s.cutoff))


def _before_po(s: Settings) -> Column:
    return F.col("invoice_date") < F.col("po_date")


def invoice_overdue_unpaid(t: Tables, s: Settings) -> DataFrame:
    """Exactly-'Unpaid' invoice rows due before the cut-off, with days overdue."""
    i = t.vendor_invoices.where(_overdue(s))
    days = days_between(as_date(s.as_of), F.col("due_date"))
    return i.select(
        "invoice_number", *LINE, "vendor_id",
        cr4("invoice_amount").cast(D38_4).alias("invoice_amount_cr"),
        "invoice_date", "due_date",
        days.alias("days_overdue"),
        aging_bucket(days, s, upper=False).alias("aging_bucket"),
    )


def invoice_before_po_date(t: Tables, s: Settings) -> DataFrame:
    """Invoice rows dated before the PO they bill."""
    i = _invoices_with_po_date(t).where(_before_po(s))
    return i.select(
        "invoice_number", *LINE, "vendor_id",
        cr4("invoice_amount").cast(D38_4).alias("invoice_amount_cr"),
        "invoice_date", "po_date",
        days_between(F.col("po_date"), F.col("invoice_date")).alias("days_before_po"),
    )


def accrual_unreversed_open(t: Tables, s: Settings) -> DataFrame:
    """Accruals whose reversal month is before as_of; every past date is flagged."""
    a = t.accruals.where(F.col("reversal_month") < as_date(s.as_of))
    return a.select(
        "accrual_id", *LINE, "vendor_id", "accrual_month", "reversal_month",
        cr4("accrued_amount").cast(D38_4).alias("accrued_amount_cr"),
        "accrual_reason",
        days_between(as_date(s.as_of), F.col("reversal_month")).alias("days_past_reversal"),
    )


def po_exceeds_contract(t: Tables, s: Settings) -> DataFrame:
    """Contracts whose POs sum above the revised contract value; exposure is the excess."""
    p = (t.purchase_orders.where(F.col("contract_id").isNotNull())
         .groupBy("contract_id").agg(F.sum("po_amount").alias("P")))
    c = t.vendor_contracts.join(p, "contract_id", "inner").where(
        F.col("P") > F.col("revised_contract_value"))
    return c.select(
        "contract_id", *LINE, "vendor_id",
        cr("revised_contract_value").cast(D38_2).alias("revised_contract_cr"),
        cr("P").cast(D38_2).alias("total_po_cr"),
        cr(F.col("P") - F.col("revised_contract_value")).cast(D38_2).alias("excess_cr"),
    )


def high_cash_exposure(t: Tables, s: Settings) -> DataFrame:
    """Projects whose projected cash need is above the High band (50 Cr)."""
    c = model.cashflow_projection(t, s).where(F.col("cash_risk") == "High")
    return c.select("project_id", "project_name", "location", "status", "projected_cash_need_cr",
                    "unpaid_invoices_cr", "open_po_balance_cr", "open_accruals_cr")


def budget_overrun(t: Tables, s: Settings) -> DataFrame:
    """Projects (listed in the master or not) whose forecast is above their revised budget."""
    u = model.unified_cost(t, s).groupBy("project_id").agg(
        F.sum("revised_budget").alias("B"), F.sum("forecast_cost").alias("F"))
    u = u.where(F.col("F") > F.col("B"))
    return u.select(
        "project_id",
        cr("B").cast(D38_2).alias("revised_budget_cr"),
        cr("F").cast(D38_2).alias("forecast_cost_cr"),
        cr(F.col("F") - F.col("B")).cast(D38_2).alias("excess_cr"),
    )


def over_contracting(t: Tables, s: Settings) -> DataFrame:
    """Lines whose contracts exceed the revised budget by more than 20%."""
    limit = F.col("revised_budget") * F.lit(Decimal(1) + s.over_contracting)
    u = model.contracted_budget(t).where(F.col("total_contract") > limit)
    over = F.col("total_contract") - F.col("revised_budget")
    return u.select(
        *LINE, "cost_description",
        cr("revised_budget").cast(D38_2).alias("revised_budget_cr"),
        cr("total_contract").cast(D38_2).alias("total_contract_cr"),
        pct(over, "revised_budget", 1).alias("over_pct"),
        cr(over).cast(D38_2).alias("excess_cr"),
    )


def accrual_missing_reversal(t: Tables, s: Settings) -> DataFrame:
    """Accruals with no reversal date; exposure is the accrued amount."""
    a = t.accruals.where(F.col("reversal_month").isNull())
    return a.select(
        "accrual_id", *LINE, "vendor_id", "accrual_month", "accrual_reason",
        cr4("accrued_amount").cast(D38_4).alias("accrued_amount_cr"),
    )


def invalid_records(t: Tables, s: Settings) -> DataFrame:
    from costwatch.operators.quality import invalid_records as _invalid
    return _invalid(t)


def _line_id():
    return F.concat(F.col("project_id"), F.lit("|"), F.col("cost_code"))


CORE_RULES: tuple[Rule, ...] = (
    Rule("budget_contract_exceeds_budget", "BUDGET", budget_contract_exceeds_budget, "over_by_cr", _line_id),
    Rule("budget_near_exhaustion", "BUDGET", budget_near_exhaustion, "total_contract_cr", _line_id),
    Rule("budget_high_variation_pct", "BUDGET", budget_high_variation_pct, "approved_variations_cr", _line_id),
    Rule("contract_amendment_spike", "CONTRACT", contract_amendment_spike, "approved_amendments_cr",
         lambda: F.col("contract_id")),
    Rule("po_open_no_invoice", "PO", po_open_no_invoice, "po_amount_cr", lambda: F.col("po_number")),
    Rule("po_over_invoiced", "PO", po_over_invoiced, "over_invoiced_by_cr", lambda: F.col("po_number")),
    Rule("invoice_overdue_unpaid", "INVOICE", invoice_overdue_unpaid, "invoice_amount_cr",
         lambda: F.col("invoice_number")),
    Rule("invoice_before_po_date", "INVOICE", invoice_before_po_date, "invoice_amount_cr",
         lambda: F.col("invoice_number")),
    Rule("accrual_unreversed_open", "ACCRUAL", accrual_unreversed_open, "accrued_amount_cr",
         lambda: F.col("accrual_id")),
)

EXTENDED_RULES: tuple[Rule, ...] = (
    Rule("po_exceeds_contract", "PO", po_exceeds_contract, "excess_cr", lambda: F.col("contract_id")),
    Rule("high_cash_exposure", "CASH", high_cash_exposure, "projected_cash_need_cr",
         lambda: F.col("project_id")),
    Rule("invalid_records", "DATA", invalid_records, None, lambda: F.col("record_id")),
    Rule("budget_overrun", "BUDGET", budget_overrun, "excess_cr", lambda: F.col("project_id")),
    Rule("over_contracting", "CONTRACT", over_contracting, "excess_cr", _line_id),
    Rule("accrual_missing_reversal", "ACCRUAL", accrual_missing_reversal, "accrued_amount_cr",
         lambda: F.col("accrual_id")),
)

# Core rules that read the same joined rows, so that a summary reads those once:
# per group the rows, and per rule which of them violate it and the exposure of each.
SHARED_ROWS: tuple[tuple[Callable[[Tables], DataFrame], dict[str, tuple[Callable[[Settings], Column], Callable[[], Column]]]], ...] = (
    (_budget_with_contracts, {
        "budget_contract_exceeds_budget": (_above_budget, lambda: cr(F.col("C") - F.col("revised_budget"))),
        "budget_near_exhaustion": (_near_exhaustion, lambda: cr("C")),
        "budget_high_variation_pct": (_varied, lambda: cr("approved_variations"))}),
    (_orders_with_invoices, {
        "po_open_no_invoice": (_open_unbilled, lambda: cr("po_amount")),
        "po_over_invoiced": (_over_invoiced, lambda: cr(F.col("I") - F.col("po_amount")))}),
    (_invoices_with_po_date, {
        "invoice_overdue_unpaid": (_overdue, lambda: cr4("invoice_amount")),
        "invoice_before_po_date": (_before_po, lambda: cr4("invoice_amount"))}),
)

RULES = {r.name: r for r in CORE_RULES + EXTENDED_RULES}


def sorted_detail(rule: Rule, t: Tables, s: Settings) -> DataFrame:
    """A rule's rows sorted by exposure, largest first, for display."""
    df = rule.rows(t, s)
    return df.orderBy(F.col(rule.exposure).desc_nulls_first()) if rule.exposure else df
