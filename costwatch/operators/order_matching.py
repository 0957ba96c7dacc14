"""Which purchase orders an invoice without a valid order number most likely bills."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costwatch.functions.dates import as_date
from costwatch.schemas import Tables

# Where orders are looked for, the closest match first.
LEVELS = (["vendor_id", "project_id", "cost_code"], ["vendor_id", "project_id"], ["vendor_id"])
# Undated orders come last, and undated invoices are taken as the newest.
FIRST_DAY, LAST_DAY = _dt.date(1000, 1, 1), _dt.date(9999, 12, 31)


def nearest_orders(orders: DataFrame, days: DataFrame, group: Sequence[str], most: int) -> DataFrame:
    """For each group and ``day`` of ``days``, up to ``most`` orders: the latest placed by then, then the earliest placed later.

    A group has one row per day here, however many orders and invoices it has.
    """
    on_day = Window.partitionBy(*group, "day").orderBy("po_number")
    placed = orders.dropna(subset=list(group)).withColumn("k", F.row_number().over(on_day)).where(F.col("k") <= most) \
        .groupBy(*group, "day").agg(F.sort_array(F.collect_list("po_number")).alias("placed"))
    dated = Window.partitionBy(*group).orderBy("day")
    # With orders on each of these days, the nearest few days hold enough of them.
    near = {"past": [F.lag("placed", k).over(dated) for k in range(most)], "next": [F.lead("placed", k).over(dated) for k in range(most)]}
    lists = {name: F.slice(F.flatten(F.array_compact(F.array(*parts))), 1, most).alias(name) for name, parts in near.items()}
    known = placed.select(*group, "day", *lists.values())
    wanted = days.dropna(subset=list(group)).select(*group, "day", F.lit(True).alias("wanted")).distinct()
    both = known.unionByName(wanted, allowMissingColumns=True).groupBy(*group, "day").agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("past", "next", "wanted")])
    past = F.last("past", ignorenulls=True).over(dated.rowsBetween(Window.unboundedPreceding, 0))
    backwards = Window.partitionBy(*group).orderBy(F.desc("day"))
    later = F.last("next", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, -1))
    none = F.array().cast("array<string>")
    return both.select(*group, "day", "wanted", F.slice(F.concat(F.coalesce(past, none), F.coalesce(later, none)), 1, most).alias("nearest")) \
        .where("wanted").drop("wanted")


def suggested_orders(t: Tables, test_from: _dt.date, test_to: _dt.date, most: int = 3) -> DataFrame:
    """Invoices without a valid order number (row set ``open``), each with the orders it most likely bills.

    These are the vendor's orders for the same budget line, else for the same project,
    else any, the latest placed before the invoice first. Invoices dated from
    ``test_from`` to ``test_to`` with a valid number get suggestions in the same way
    (row set ``test``), to judge them by. No invoice's order number is ever looked at to make one.
    """
    orders = t.purchase_orders.withColumn("day", F.coalesce("po_date", F.lit(FIRST_DAY)))
    valid = t.purchase_orders.select("po_number", F.lit(True).alias("valid"))
    tested = F.when(F.col("invoice_date").between(as_date(test_from), as_date(test_to)), "test")
    rows = t.vendor_invoices.join(valid, "po_number", "left").withColumn("row_set", F.when(F.col("valid").isNull(), "open").otherwise(tested)) \
        .where("row_set IS NOT NULL").withColumn("day", F.coalesce("invoice_date", F.lit(LAST_DAY)))
    found = rows
    for k, group in enumerate(LEVELS):
        nearest = nearest_orders(orders, rows, group, most).withColumnRenamed("nearest", f"nearest_{k}")
        found = found.join(nearest, [*group, "day"], "left")
    none = F.array().cast("array<string>")
    likely = F.array_distinct(F.concat(*[F.coalesce(f"nearest_{k}", none) for k in range(len(LEVELS))]))
    return found.select("row_set", "invoice_number", "po_number", "vendor_id", "invoice_amount", "invoice_date", F.slice(likely, 1, most).alias("suggested_orders"))
