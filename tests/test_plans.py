"""Plan shape: no Python UDFs, no cartesian products, filters reach the scan."""

import pytest

from costwatch.plans import jobs
from costwatch.reference_sql import available

BAD = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
WRITING = {"overwrite_table", "load_all", "incremental_load", "write_exceptions_summary", "run_all", "sql_views",
           "duplicate_invoice_groups", "portfolio_risk", "risk_matrix", "risk_rank_by_location"}
NAMES = [n for n in available() if hasattr(jobs, n) and n not in WRITING]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMES)
def test_no_udf_or_cartesian(spark, data_root, name):
    plan = plan_of(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert not [b for b in BAD if b in plan], plan


def test_status_and_date_filters_reach_parquet(spark, data_root):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = plan_of(jobs.invoice_overdue_unpaid(spark, f"{data_root}/sf0.001"))
    assert "EqualTo(payment_status,Unpaid), LessThan(due_date,2026-03-31)]" in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = plan_of(jobs.accrual_missing_reversal(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<accrual_id:string,project_id:string,cost_code:string,vendor_id:int," in plan
    assert "accrual_reason" in plan


CASH_TABLES = {"project_master", "purchase_orders", "vendor_invoices", "accruals"}


@pytest.mark.parametrize("name, tables", [
    ("over_contracting", {"budget_cost_codes", "vendor_contracts"}),
    ("contract_vs_budget", {"budget_cost_codes", "vendor_contracts"}),
    ("cashflow_projection", CASH_TABLES), ("cashflow_kpis", CASH_TABLES),
    ("cash_risk_table", CASH_TABLES), ("high_cash_exposure", CASH_TABLES)])
def test_reads_only_the_tables_that_the_result_needs(spark, data_root, name, tables):
    read = getattr(jobs, name)(spark, f"{data_root}/sf0.001").inputFiles()
    assert {f.rsplit("/", 1)[-1].removesuffix(".parquet") for f in read} == tables


@pytest.mark.parametrize("name", ["unified_cost", "portfolio_risk", "risk_rank_by_location",
                                  "duplicate_invoice_groups", "po_cumulative_invoicing"])
def test_results_do_not_depend_on_partition_count(spark, data_root, name):
    d = f"{data_root}/sf0.001"

    def rows():
        return sorted(map(repr, getattr(jobs, name)(spark, d).collect()))

    before = rows()
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = rows()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after


def test_command_line_writes_a_job_result(spark, data_root, scratch):
    import os
    import subprocess
    import sys

    from costwatch.__main__ import job_names

    assert {"portfolio_risk", "exceptions_summary", "load_all", "duplicate_invoice_groups"} <= set(job_names())
    out = f"{scratch}/aging"
    subprocess.run([sys.executable, "-m", "costwatch", "aging_waterfall", f"{data_root}/sf0.001", out,
                    "--as-of", "2026-03-31", "--master", "local[2]"], check=True, capture_output=True, timeout=600,
                   cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    got = sorted(map(tuple, spark.read.parquet(out).collect()))
    want = sorted(map(tuple, jobs.aging_waterfall(spark, f"{data_root}/sf0.001").collect()))
    assert got == want
