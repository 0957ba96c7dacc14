"""Where spending changes level, and which cost codes overrun together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costwatch.functions.dates import as_date
from costwatch.operators import model
from costwatch.schemas import Tables
from costwatch.settings import Settings


def spend_change_points(t: Tables, s: Settings, min_months: int = 12, min_side: int = 3) -> DataFrame:
    """The month that best parts each project's monthly invoicing into a level before and a level after.

    Months run from a project's first invoice to the reporting month; those without
    invoices count as 0. The best split leaves the least squared difference from the
    means of its sides, of which each has at least ``min_side`` months. ``unexplained`` is that
    difference as a share of the one without a split. Projects of under ``min_months``
    months or of equal amounts throughout have no row.
    """
    last = F.trunc(as_date(s.as_of), "month")
    monthly = t.vendor_invoices.where("invoice_amount IS NOT NULL AND invoice_date IS NOT NULL AND project_id IS NOT NULL") \
        .groupBy("project_id", F.trunc("invoice_date", "month").alias("month")).agg(F.sum("invoice_amount").alias("amount")).where(F.col("month") <= last)
    # One row per month of a project from here on, so its windows are small.
    span = monthly.groupBy("project_id").agg(F.min("month").alias("first"))
    months = span.select("project_id", F.explode(F.sequence("first", last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    filled = months.join(monthly, ["project_id", "month"], "left").withColumn("y", F.coalesce("amount", F.lit(0)).cast("double"))
    whole = Window.partitionBy("project_id")
    # Differences from the mean keep the squares small enough to subtract.
    centred = filled.select("project_id", "month", F.count(F.lit(1)).over(whole).alias("n"), F.avg("y").over(whole).alias("mean"),
                            (F.min("y").over(whole) < F.max("y").over(whole)).alias("varies"), "y")
    centred = centred.where(F.col("varies") & (F.col("n") >= min_months)).withColumn("d", F.col("y") - F.col("mean"))
    earlier = whole.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    sums = centred.select("project_id", "month", "n", "mean", F.count(F.lit(1)).over(earlier).alias("k"), F.sum("d").over(earlier).alias("before"),
                          F.sum("d").over(whole).alias("total"), F.sum(F.col("d") * F.col("d")).over(whole).alias("squares"))
    split = sums.where((F.col("k") >= min_side) & (F.col("n") - F.col("k") >= min_side)).withColumn("after", F.col("total") - F.col("before"))
    explained = F.col("before") * F.col("before") / F.col("k") + F.col("after") * F.col("after") / (F.col("n") - F.col("k"))
    # Rounding must not decide between splits that are equally good.
    share = F.greatest(F.lit(0.0), 1 - explained / F.col("squares"))
    best = split.withColumn("unexplained", share).groupBy("project_id").agg(F.min(F.struct(
        F.round("unexplained", 12), "month", "unexplained", (F.col("mean") + F.col("before") / F.col("k")).alias("mean_before"),
        (F.col("mean") + F.col("after") / (F.col("n") - F.col("k"))).alias("mean_after"))).alias("best"))
    return best.select("project_id", F.col("best.month").alias("change_month"), "best.mean_before", "best.mean_after", "best.unexplained")


def codes_overrunning_together(t: Tables, s: Settings) -> DataFrame:
    """Pairs of cost codes that went over budget in the same projects, with how much more often than by chance.

    Per pair: ``projects`` that have both codes, in how many of these each code and
    both overrun, and ``lift``, above 1 if an overrun in one makes the other likelier.
    """
    lines = model.unified_cost(t, s).where("project_id IS NOT NULL AND cost_code IS NOT NULL") \
        .groupBy("project_id", "cost_code").agg(F.max(F.coalesce(F.col("forecast_cost") > F.col("revised_budget"), F.lit(False))).alias("over"))
    # A project has some dozens of codes, so its pairs are few whatever its size in invoices.
    codes = lines.groupBy("project_id").agg(F.sort_array(F.collect_list(F.struct("cost_code", "over"))).alias("codes"))
    first = codes.select("codes", F.posexplode("codes").alias("at", "a"))
    pairs = first.select("a", F.explode(F.slice("codes", F.col("at") + 2, F.size("codes"))).alias("b"))
    found = pairs.groupBy(F.col("a.cost_code").alias("cost_code_a"), F.col("b.cost_code").alias("cost_code_b")).agg(
        F.count(F.lit(1)).alias("projects"), F.count_if("a.over").alias("overruns_a"), F.count_if("b.over").alias("overruns_b"),
        F.count_if(F.col("a.over") & F.col("b.over")).alias("overruns_both"))
    lift = F.col("overruns_both").cast("double") * F.col("projects") / (F.col("overruns_a").cast("double") * F.col("overruns_b"))
    return found.where("overruns_both > 0").withColumn("lift", lift)
