"""Run one costwatch job from the command line and write its result as Parquet.

    python -m costwatch JOB TABLES_DIR OUTPUT_DIR [--as-of YYYY-MM-DD] [--master URL]
                        [--csv] [--date-format PATTERN]

JOB is any function of ``costwatch.plans.jobs`` (for example
``portfolio_risk`` or ``exceptions_summary``); ``--list`` prints them.
With ``--csv``, the loading jobs (``load_all``, ``run_all``, ``load_loss_report``) read headed CSV files.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from costwatch.plans import jobs


CSV_JOBS = ("load_all", "load_loss_report", "run_all")


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if callable(f) and not n.startswith("_") and n not in ("inputs", "settings_for")
                  and list(inspect.signature(f).parameters)[:2] == ["spark", "tables_dir"])


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="python -m costwatch", description=__doc__.splitlines()[0])
    p.add_argument("job", nargs="?")
    p.add_argument("tables_dir", nargs="?")
    p.add_argument("output_dir", nargs="?")
    p.add_argument("--as-of", help="reporting date, YYYY-MM-DD")
    p.add_argument("--master", help="Spark master; the session's default when omitted")
    p.add_argument("--csv", action="store_true", help="TABLES_DIR holds <dataset>.csv files (loading jobs only)")
    p.add_argument("--date-format", action="append", help="format of dates in text, such as dd/MM/yyyy; may be repeated")
    p.add_argument("--list", action="store_true", help="list the jobs and exit")
    a = p.parse_args(argv)
    if a.list:
        print("\n".join(job_names()))
        return 0
    if not (a.job and a.tables_dir and a.output_dir):
        p.error("JOB, TABLES_DIR and OUTPUT_DIR are required")
    if a.job not in job_names():
        p.error(f"unknown job {a.job!r}; see --list")
    if a.csv and a.job not in CSV_JOBS:
        p.error(f"--csv works with {', '.join(CSV_JOBS)}")
    from costwatch.session import build_session

    spark = build_session(a.master)
    if a.as_of:
        spark.conf.set("costwatch.as_of", a.as_of)
    if a.csv:
        spark.conf.set("costwatch.source", "csv")
    if a.date_format:
        spark.conf.set("costwatch.date_formats", "|".join(a.date_format))
    getattr(jobs, a.job)(spark, a.tables_dir).write.mode("errorifexists").parquet(a.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
