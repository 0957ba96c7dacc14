"""Exception reporting: one summary row per rule, run totals and detail.

Violating rows never reach the driver: each rule's rows are reduced by a
global aggregate (partial per partition, then one tiny merge) and the
per-rule rows are unioned into one plan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costwatch.functions.dates import as_date
from costwatch.operators.controls import CORE_RULES, EXTENDED_RULES, RULES, SHARED_ROWS, Rule
from costwatch.schemas import Tables
from costwatch.settings import Settings

SUMMARY_EXPOSURE = T.DecimalType(12, 2)


def rule_summary(rows: DataFrame, rule: str, category: str, exposure: str | None,
                 s: Settings) -> DataFrame:
    """Reduce a violation table to one row: count, exposure, PASS/FAIL and run date.

    Exposure sums values already rounded per row and rounds the total half
    to even to 2 places; it is 0 with no rows or no exposure column.
    """
    total = F.sum(F.col(exposure)) if exposure else F.lit(None).cast(SUMMARY_EXPOSURE)
    return _summary_rows(rows.agg(F.lit(rule).alias("rule"), F.lit(category).alias("category"),
                                  F.count(F.lit(1)).alias("n"), total.alias("e")), s)


def _summary_rows(totals: DataFrame, s: Settings) -> DataFrame:
    """Summary rows from ``rule``, ``category``, the count ``n`` and the exposure ``e``."""
    return totals.select(
        "rule", "category",
        F.col("n").cast("int").alias("violation_count"),
        F.bround(F.coalesce(F.col("e"), F.lit(0)), 2).cast(SUMMARY_EXPOSURE).alias("exposure_cr_inr"),
        F.when(F.col("n") > 0, "FAIL").otherwise("PASS").alias("status"),
        as_date(s.as_of).alias("run_date"),
    )


def summarise_rules(rules: tuple[Rule, ...], t: Tables, s: Settings) -> DataFrame:
    """One summary row per rule, ids 1..n in registry order, passes included."""
    parts = [
        rule_summary(r.rows(t, s), r.name, r.category, r.exposure, s)
        .select(F.lit(i).alias("id"), "*")
        for i, r in enumerate(rules, start=1)
    ]
    return reduce(DataFrame.unionByName, parts)


def exceptions_summary(t: Tables, s: Settings) -> DataFrame:
    """The nine core rules, one row each, in order of their ids.

    Rules that look at the same joined rows are counted in one pass over them.
    """
    parts = []
    for rows, checks in SHARED_ROWS:
        found = [F.struct(F.lit(name).alias("rule"), F.lit(RULES[name].category).alias("category"),
                          F.count_if(hit(s)).alias("n"), F.sum(F.when(hit(s), exposure())).cast(T.DecimalType(38, 4)).alias("e"))
                 for name, (hit, exposure) in checks.items()]
        parts.append(_summary_rows(rows(t).agg(F.array(*found).alias("found")).select(F.inline("found")), s))
    shared = {name for _, checks in SHARED_ROWS for name in checks}
    parts += [rule_summary(r.rows(t, s), r.name, r.category, r.exposure, s) for r in CORE_RULES if r.name not in shared]
    place = F.array_position(F.array(*[F.lit(r.name) for r in CORE_RULES]), F.col("rule")).cast("int")
    return reduce(DataFrame.unionByName, parts).select(place.alias("id"), "*").orderBy("id")


def extended_exceptions_summary(t: Tables, s: Settings) -> DataFrame:
    """The six opt-in controls, one row each; three of them share the line facts."""
    from costwatch.operators.model import with_shared_facts

    return summarise_rules(EXTENDED_RULES, with_shared_facts(t, s), s)


def run_totals(summary: DataFrame) -> DataFrame:
    """Passed and failed rules and the failed rules' total exposure."""
    failed = F.col("status") == "FAIL"
    return summary.agg(
        F.count_if(F.col("status") == "PASS").alias("passed"),
        F.count_if(failed).alias("failed"),
        F.coalesce(F.sum(F.when(failed, F.col("exposure_cr_inr"))), F.lit(0))
        .cast(T.DecimalType(38, 2)).alias("total_exposure_cr"),
    )


def rule_violation_detail(t: Tables, s: Settings, rules: tuple[Rule, ...] = CORE_RULES) -> DataFrame:
    """Every violating row of the rules in one long table with its exposure."""
    parts = []
    for r in rules:
        df = r.rows(t, s)
        exposure = F.col(r.exposure) if r.exposure else F.lit(None)
        parts.append(df.select(
            F.lit(r.name).alias("rule"),
            r.record_id().alias("record_id"),
            (F.col("project_id") if "project_id" in df.columns else F.lit(None).cast("string"))
            .alias("project_id"),
            (F.col("cost_code") if "cost_code" in df.columns else F.lit(None).cast("string"))
            .alias("cost_code"),
            exposure.cast(T.DecimalType(38, 4)).alias("exposure_cr"),
        ))
    return reduce(DataFrame.unionByName, parts)


def exception_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """Compare two results of ``rule_violation_detail``: violations that are new, resolved or ongoing.

    One row per rule, record, project and cost code of either, NULL being a value
    like any other, with the exposure in each.
    """
    both = before.withColumn("is_now", F.lit(False)).unionByName(now.withColumn("is_now", F.lit(True)))
    seen_now, seen_before = F.bool_or("is_now"), ~F.bool_and("is_now")

    def exposure(rows: Column) -> Column:
        return F.coalesce(F.sum(F.when(rows, F.col("exposure_cr"))), F.lit(0)).cast(T.DecimalType(38, 4))

    return both.groupBy("rule", "record_id", "project_id", "cost_code").agg(
        F.when(seen_now & seen_before, "ongoing").when(seen_now, "new").otherwise("resolved").alias("change"),
        exposure(~F.col("is_now")).alias("exposure_before_cr"), exposure(F.col("is_now")).alias("exposure_now_cr"))
