"""One job per report, each taking ``(spark, tables_dir)``.

``tables_dir`` holds ``<dataset>.parquet`` for the six datasets. A job
reads them (identifiers trimmed on read), builds its result lazily and
returns the DataFrame; nothing is collected to the driver.

The reporting date is, in order: the ``as_of`` argument, the session
setting ``costwatch.as_of`` (ISO date), or ``REPORTING_DATE``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from costwatch.functions.dates import months_before
from costwatch.operators import (allocation, analytics, commitments, controls, late_payments, model, month_end, order_checks, order_matching,
                                 outliers, overruns, quality, reports, summary, vendors)
from costwatch.schemas import Tables
from costwatch.settings import Settings

# Period-end close the jobs report on unless told otherwise.
REPORTING_DATE = _dt.date(2026, 3, 31)


def settings_for(spark: SparkSession, as_of: _dt.date | None = None) -> Settings:
    if as_of is None:
        conf = spark.conf.get("costwatch.as_of", None)
        as_of = _dt.date.fromisoformat(conf) if conf else REPORTING_DATE
    return Settings(as_of=as_of)


def inputs(spark: SparkSession, tables_dir: str, as_of: _dt.date | None = None) -> tuple[Tables, Settings]:
    return Tables.from_parquet(spark, tables_dir), settings_for(spark, as_of)


# Cost model -----------------------------------------------------------------

def contract_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, _ = inputs(spark, tables_dir)
    return model.contract_totals(t)


def po_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, s = inputs(spark, tables_dir)
    return model.po_totals(t, s)


def invoice_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, s = inputs(spark, tables_dir)
    return model.invoice_totals(t, s)


def accrual_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, _ = inputs(spark, tables_dir)
    return model.accrual_totals(t)


def unified_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, s = inputs(spark, tables_dir)
    return model.unified_cost(t, s)


def forecast_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, s = inputs(spark, tables_dir)
    return model.forecast_summary(t, s)


def cashflow_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, s = inputs(spark, tables_dir)
    return model.cashflow_projection(t, s)


def invoice_aging(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, s = inputs(spark, tables_dir)
    return model.invoice_aging(t, s)


def portfolio_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, s = inputs(spark, tables_dir)
    return model.portfolio_risk(t, s)


# Control rules ---------------------------------------------------------------

def _rule(name: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        t, s = inputs(spark, tables_dir)
        return controls.RULES[name].rows(t, s)

    job.__name__ = name
    job.__doc__ = controls.RULES[name].rows.__doc__
    return job


budget_contract_exceeds_budget = _rule("budget_contract_exceeds_budget")
budget_near_exhaustion = _rule("budget_near_exhaustion")
budget_high_variation_pct = _rule("budget_high_variation_pct")
contract_amendment_spike = _rule("contract_amendment_spike")
po_open_no_invoice = _rule("po_open_no_invoice")
po_over_invoiced = _rule("po_over_invoiced")
invoice_overdue_unpaid = _rule("invoice_overdue_unpaid")
invoice_before_po_date = _rule("invoice_before_po_date")
accrual_unreversed_open = _rule("accrual_unreversed_open")
po_exceeds_contract = _rule("po_exceeds_contract")
high_cash_exposure = _rule("high_cash_exposure")
budget_overrun = _rule("budget_overrun")
over_contracting = _rule("over_contracting")
accrual_missing_reversal = _rule("accrual_missing_reversal")


def invalid_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, _ = inputs(spark, tables_dir)
    return quality.invalid_records(t)


def rule_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The overdue-invoice rule reduced to its one summary row."""
    t, s = inputs(spark, tables_dir)
    r = controls.RULES["invoice_overdue_unpaid"]
    return summary.rule_summary(r.rows(t, s), r.name, r.category, r.exposure, s)


def exceptions_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, s = inputs(spark, tables_dir)
    return summary.exceptions_summary(t, s)


def extended_exceptions_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, s = inputs(spark, tables_dir)
    return summary.extended_exceptions_summary(t, s)


def run_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, s = inputs(spark, tables_dir)
    return summary.run_totals(summary.exceptions_summary(t, s))


def rule_violation_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, s = inputs(spark, tables_dir)
    return summary.rule_violation_detail(t, s)


# Data quality ----------------------------------------------------------------

def duplicate_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, _ = inputs(spark, tables_dir)
    return quality.duplicate_invoices(t)


def invoice_line_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, _ = inputs(spark, tables_dir)
    return quality.invoice_line_mismatch(t)


def invoice_vendor_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, _ = inputs(spark, tables_dir)
    return quality.invoice_vendor_mismatch(t)


def payment_record_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, _ = inputs(spark, tables_dir)
    return quality.payment_record_anomalies(t)


def budget_arithmetic_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, _ = inputs(spark, tables_dir)
    return quality.budget_arithmetic_mismatch(t)


def contract_arithmetic_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, _ = inputs(spark, tables_dir)
    return quality.contract_arithmetic_mismatch(t)


# Dashboards and analytics -----------------------------------------------------

def _op(module, name: str):
    fn = getattr(module, name)

    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        t, s = inputs(spark, tables_dir)
        return fn(t, s)

    job.__name__ = name
    job.__doc__ = fn.__doc__
    return job


portfolio_kpis = _op(reports, "portfolio_kpis")
budget_vs_forecast = _op(reports, "budget_vs_forecast")
cost_by_category = _op(reports, "cost_by_category")
contract_vs_budget = _op(reports, "contract_vs_budget")
cost_detail = _op(reports, "cost_detail")
cashflow_kpis = _op(reports, "cashflow_kpis")
aging_waterfall = _op(reports, "aging_waterfall")
cash_risk_table = _op(reports, "cash_risk_table")
risk_matrix = _op(reports, "risk_matrix")

vendor_exposure = _op(analytics, "vendor_exposure")
vendor_payment_performance = _op(analytics, "vendor_payment_performance")
payment_delay_quantiles = _op(analytics, "payment_delay_quantiles")
distinct_vendors_approx = _op(analytics, "distinct_vendors_approx")
monthly_cash_spend = _op(analytics, "monthly_cash_spend")
cash_outflow_schedule = _op(analytics, "cash_outflow_schedule")
cost_rollup = _op(analytics, "cost_rollup")
contract_reconciliation = _op(analytics, "contract_reconciliation")
po_cumulative_invoicing = _op(analytics, "po_cumulative_invoicing")
spend_without_budget = _op(analytics, "spend_without_budget")
stress_test_scenarios = _op(analytics, "stress_test_scenarios")
top_overrun_lines = _op(analytics, "top_overrun_lines")
top_unpaid_vendors = _op(analytics, "top_unpaid_vendors")
category_variance = _op(analytics, "category_variance")
project_schedule_slip = _op(analytics, "project_schedule_slip")
risk_rank_by_location = _op(analytics, "risk_rank_by_location")
contracts_without_po = _op(analytics, "contracts_without_po")
spend_trend_forecast = _op(analytics, "spend_trend_forecast")


# Ingest, staging and the whole run -------------------------------------------
#
# These jobs write staging tables into the folder that the session setting
# ``costwatch.warehouse`` names, replacing what it holds. Without the setting each
# call takes a fresh folder under the shared work folder (``spark.checkpoint.dir``).

def _store(spark: SparkSession, name: str):
    from costwatch.session import new_run_dir
    from costwatch.sources.staging import StagingStore

    return StagingStore(spark, spark.conf.get("costwatch.warehouse", None) or new_run_dir(spark, name))


def _sources(spark: SparkSession, tables_dir: str):
    """The raw datasets: CSV files when ``costwatch.source`` is ``csv``, else Parquet."""
    from costwatch.sources.staging import csv_sources, parquet_sources

    read = csv_sources if spark.conf.get("costwatch.source", "parquet") == "csv" else parquet_sources
    return read(spark, tables_dir)


def _date_formats(spark: SparkSession) -> list[str]:
    """Formats of dates in text, from ``costwatch.date_formats`` (parted by ``|``)."""
    return spark.conf.get("costwatch.date_formats", "yyyy-MM-dd").split("|")


def normalise_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices with identifiers trimmed of white space and other columns untouched."""
    from costwatch.functions.text import normalise_identifiers as trim_ids

    return trim_ids(spark.read.parquet(f"{tables_dir.rstrip('/')}/vendor_invoices.parquet"))


def overwrite_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the invoices as loaded to ``stg_vendor_invoices`` and report the rows written."""
    from costwatch.schemas import SPECS
    from costwatch.sources.ingest import conform
    from costwatch.sources.staging import parquet_sources

    store = _store(spark, "overwrite_table")
    spec = SPECS["vendor_invoices"]
    rows = store.overwrite(conform(parquet_sources(spark, tables_dir)["vendor_invoices"], spec), spec.target)
    return spark.createDataFrame([(spec.target, rows)], "target string, row_count bigint")


def load_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check, clean and fully reload the six datasets into a fresh staging folder."""
    from costwatch.sources.staging import load_all as load

    return load(_store(spark, "load_all"), _sources(spark, tables_dir), _date_formats(spark))


def load_loss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values per dataset and column that a load of this folder would turn into NULL."""
    from costwatch.sources.staging import load_loss_report as report

    return report(_sources(spark, tables_dir), _date_formats(spark))


def incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full load, then the source delivered again as one change set applied by key.

    Reapplying unchanged rows must leave every staging table as it was, so
    the reported row counts equal a clean load's.
    """
    from costwatch.sources.staging import incremental_load as apply, load_all as load, parquet_sources

    store = _store(spark, "incremental_load")
    sources = parquet_sources(spark, tables_dir)
    load(store, sources)
    return apply(store, sources)


def write_exceptions_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    from costwatch.plans.run import write_exceptions_summary as write

    t, s = inputs(spark, tables_dir)
    return write(_store(spark, "exceptions_summary"), t, s)


def run_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the six datasets, run the nine rules, store the summary, return run totals."""
    from costwatch.plans.run import run_all as run

    return run(_store(spark, "run_all"), _sources(spark, tables_dir), settings_for(spark), _date_formats(spark))


def sql_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the staging tables and register ``stg_*`` and ``vw_*`` names for SQL."""
    from costwatch.plans.run import register_views
    from costwatch.sources.staging import load_all as load, parquet_sources

    store = _store(spark, "sql_views")
    load(store, parquet_sources(spark, tables_dir))
    return register_views(store, settings_for(spark))


def duplicate_invoice_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of one vendor's invoices linked by number or by amount and date."""
    from costwatch.operators.components import duplicate_invoice_groups as groups
    from costwatch.session import work_root

    work_root(spark)  # labels are checkpointed under the shared work folder
    t, _ = inputs(spark, tables_dir)
    return groups(t)


po_delivery_slip = _op(analytics, "po_delivery_slip")
accrual_aging = _op(analytics, "accrual_aging")
vendor_concentration = _op(analytics, "vendor_concentration")

contract_expiry = _op(analytics, "contract_expiry")


def _read(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet") for name in names]


def open_payables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is still owed per vendor invoice after part payments."""
    return commitments.open_payables(*_read(spark, tables_dir, "vendor_invoices", "part_payments"), settings_for(spark))


def retention_outstanding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retention still held back per contract, and when it falls due."""
    return commitments.retention_outstanding(*_read(spark, tables_dir, "retention_terms", "purchase_orders", "vendor_invoices"))


def month_end_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, s = inputs(spark, tables_dir)
    return month_end.month_end_position(t, s)


def duplicate_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vendors.duplicate_vendors(*_read(spark, tables_dir, "vendor_master", "vendor_invoices"))


def late_payment_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late-payment probabilities, learnt up to a year before the reporting date and tested on the half-year after that."""
    end = settings_for(spark).as_of + _dt.timedelta(days=1)
    return late_payments.late_payment_prediction(
        *_read(spark, tables_dir, "vendor_invoices"), months_before(end, 12), months_before(end, 6))


def scope_growth_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approved scope changes per project and month, with running totals."""
    return commitments.scope_growth_by_month(*_read(spark, tables_dir, "budget_cost_codes", "vendor_contracts", "contract_amendments"))


def payment_allocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vendor's credits and overpayments set against its oldest unpaid invoices."""
    return allocation.payment_allocation(open_payables(spark, tables_dir))


def contract_value_at_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that exceeded the value of their contract as approved on that day."""
    return order_checks.contract_value_at_order(*_read(spark, tables_dir, "purchase_orders", "vendor_contracts", "contract_amendments"))


def split_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that may have been split to stay below the approval limit."""
    return order_checks.split_orders(*_read(spark, tables_dir, "purchase_orders"))


spend_change_points = _op(overruns, "spend_change_points")
codes_overrunning_together = _op(overruns, "codes_overrunning_together")
unusual_invoices = _op(outliers, "unusual_invoices")


def suggested_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likely orders for invoices without a valid order number, tested on the invoices of the last six months."""
    t, s = inputs(spark, tables_dir)
    return order_matching.suggested_orders(t, months_before(s.as_of + _dt.timedelta(days=1), 6), s.as_of)


def payment_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decide which invoices that have fallen due to pay or to hold, and store both lists."""
    from costwatch.plans.run import store_payment_run

    t, s = inputs(spark, tables_dir)
    return store_payment_run(_store(spark, "payment_run"), t, *_read(spark, tables_dir, "part_payments"), s)
