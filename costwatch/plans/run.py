"""The whole cost-control run, the stored exceptions summary and SQL views."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costwatch.functions.dates import as_date
from costwatch.operators import model, summary
from costwatch.operators.payment_run import payment_run
from costwatch.schemas import SPECS, Tables
from costwatch.session import materialize
from costwatch.settings import Settings
from costwatch.sources.ingest import DEFAULT_DATE_FORMATS, DEFAULT_NULL_TOKENS
from costwatch.sources.staging import StagingStore, csv_sources, load_all

SUMMARY_TABLE = "exceptions_summary"
TO_PAY, HELD = "invoices_to_pay", "invoices_held"

# Cost-model views exposed to SQL readers, by name.
VIEWS = {
    "vw_contract_totals": lambda t, s: model.contract_totals(t),
    "vw_po_totals": model.po_totals,
    "vw_invoice_totals": model.invoice_totals,
    "vw_accrual_totals": lambda t, s: model.accrual_totals(t),
    "vw_unified_cost": model.unified_cost,
    "vw_forecast_summary": model.forecast_summary,
    "vw_cashflow_projection": model.cashflow_projection,
    "vw_invoice_aging": model.invoice_aging,
    "vw_portfolio_risk": model.portfolio_risk,
}


def write_exceptions_summary(store: StagingStore, t: Tables, s: Settings) -> DataFrame:
    """Replace the stored exceptions summary with this run's nine rows and read it back."""
    store.overwrite(summary.exceptions_summary(t, s), SUMMARY_TABLE)
    return store.read(SUMMARY_TABLE)


def run_all(store: StagingStore, sources: Mapping[str, DataFrame], s: Settings,
            formats: Sequence[str] = DEFAULT_DATE_FORMATS) -> DataFrame:
    """Load, validate, store the summary and return the run totals.

    The six datasets are checked before any write; the rules then run on
    the staged tables as written, and a failing rule does not stop the run.
    """
    load_all(store, sources, formats)
    staged = store.tables()
    stored = write_exceptions_summary(store, staged, s)
    totals = summary.run_totals(stored)
    return totals.select(F.lit(len(summary.CORE_RULES)).cast("long").alias("total_rules"), "passed", "failed",
                         "total_exposure_cr", as_date(s.as_of).alias("run_date"))


def run_from_csv(store: StagingStore, directory: str, s: Settings, formats: Sequence[str] = DEFAULT_DATE_FORMATS,
                 null_tokens: Sequence[str] = DEFAULT_NULL_TOKENS, multiline: bool = True) -> DataFrame:
    """Load the six CSV files of a folder, evaluate the nine rules and store their summary.

    Fields that hold exactly one of ``null_tokens`` are missing values, whatever
    their column. Returns the stored summary, one row per rule. A second run
    replaces the tables of the first.
    """
    load_all(store, csv_sources(store.spark, directory, null_tokens, multiline), formats)
    return write_exceptions_summary(store, store.tables(), s)


def store_payment_run(store: StagingStore, t: Tables, payments: DataFrame, s: Settings) -> DataFrame:
    """Replace the stored lists of invoices to pay and of held ones with this run's, and read both back."""
    decided = materialize(payment_run(t, payments, s))
    store.overwrite(decided.where(F.size("hold_reasons") == 0), TO_PAY)
    store.overwrite(decided.where(F.size("hold_reasons") > 0), HELD)
    return store.read(TO_PAY).unionByName(store.read(HELD))


def register_views(store: StagingStore, s: Settings) -> DataFrame:
    """Register ``stg_*`` tables and ``vw_*`` views as temp views; list them.

    Views are defined over the staged tables, so a SQL reader sees the
    same rows as the operators. Returns one row per name with its kind.
    """
    spark = store.spark
    staged = model.with_shared_facts(store.tables(), s)
    names = []
    for name, spec in SPECS.items():
        getattr(staged, name).createOrReplaceTempView(spec.target)
        names.append((spec.target, "table"))
    for view, build in VIEWS.items():
        build(staged, s).createOrReplaceTempView(view)
        names.append((view, "view"))
    return spark.createDataFrame(names, "name string, kind string")
