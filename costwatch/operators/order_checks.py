"""Checks of purchase orders against what was approved when they were placed."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costwatch.functions.text import normalise_identifiers

MONEY = "decimal(38,2)"


def contract_value_at_order(orders: DataFrame, contracts: DataFrame, amendments: DataFrame) -> DataFrame:
    """Orders placed when the contract's orders exceeded its value as approved by that day.

    Amendments count from their approval date on, so a later one never covers an
    earlier order. Orders of one day count together. Undated orders and amendments
    don't count, nor do contracts without an original value.
    """
    placed = normalise_identifiers(orders.select("po_number", "contract_id", "po_date", "po_amount")).where("contract_id IS NOT NULL AND po_date IS NOT NULL")
    approved = normalise_identifiers(amendments.select("contract_id", F.col("approval_date").alias("day"), F.col("amendment_amount").alias("amended"))).where("day IS NOT NULL")
    # One row per contract and day, so a window stays small however many orders a contract has.
    moves = placed.select("contract_id", F.col("po_date").alias("day"), F.col("po_amount").alias("ordered")).unionByName(approved, allowMissingColumns=True)
    days = moves.groupBy("contract_id", "day").agg(F.sum("ordered").alias("ordered"), F.sum("amended").alias("amended"))
    so_far = Window.partitionBy("contract_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = days.select("contract_id", "day", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast(MONEY).alias(c) for c in ("ordered", "amended")])
    worth = normalise_identifiers(contracts.select("contract_id", "original_contract_value"))
    over = totals.join(worth, "contract_id").select("contract_id", F.col("day").alias("po_date"), (F.col("original_contract_value") + F.col("amended")).cast(MONEY).alias("value_at_order"),
                                                    F.col("ordered").alias("ordered_to_date")).where("ordered_to_date > value_at_order")
    return placed.join(over, ["contract_id", "po_date"]).select(
        "po_number", "contract_id", "po_date", "po_amount", "value_at_order", "ordered_to_date", (F.col("ordered_to_date") - F.col("value_at_order")).cast(MONEY).alias("excess"))


def split_orders(orders: DataFrame, approval_limit: Decimal = Decimal(10_000_000), days: int = 7) -> DataFrame:
    """Groups of orders that each stay below the approval limit but exceed it together.

    A group holds all such orders of one vendor and budget line within ``days``
    consecutive days. Groups may overlap, but none lies within another.
    """
    line = ["vendor_id", "project_id", "cost_code"]
    small = normalise_identifiers(orders.select("po_number", *line, "po_date", "po_amount")) \
        .where((F.col("po_amount") > 0) & (F.col("po_amount") < F.lit(approval_limit))).dropna(subset=[*line, "po_date"])
    by_day = small.groupBy(*line, "po_date").agg(F.sum("po_amount").alias("amount"), F.count(F.lit(1)).alias("orders"), F.collect_list("po_number").alias("numbers"))
    dated = Window.partitionBy(*line).orderBy(F.unix_date("po_date"))
    week = dated.rangeBetween(0, days - 1)
    weeks = by_day.select(*line, F.col("po_date").alias("first_date"), F.max("po_date").over(week).alias("last_date"), F.sum("orders").over(week).alias("order_count"),
                          F.sum("amount").over(week).cast(MONEY).alias("total_amount"), F.collect_list("numbers").over(week).alias("numbers"), F.lag("po_date").over(dated).alias("previous"))
    # A week that reaches no further than the one from the day before it in the line lies within that one.
    own = F.col("previous").isNull() | (F.col("last_date") > F.date_add("previous", days - 1))
    return weeks.where(own & (F.col("order_count") > 1) & (F.col("total_amount") > F.lit(approval_limit))) \
        .select(*line, "first_date", "last_date", "order_count", "total_amount", F.sort_array(F.flatten("numbers")).alias("po_numbers"))
