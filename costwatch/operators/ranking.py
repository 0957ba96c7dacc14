"""Exact competition ranks without a single-partition window over all rows.

``rank = 1 + rows with a strictly higher value`` (NULLs after every value,
sharing one rank). Rows are first reduced to one row per distinct value,
then the count of higher values is summed through a hierarchy of value
buckets: within a bucket of whole units, then among those buckets inside a
bucket of a thousand units, then among the thousand-unit buckets. The
first two windows are partitioned by a bucket, so for a value with two
decimals no task holds more than a thousand rows; only the top level, one
row per thousand units of the value's range, is ordered whole.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Bucket widths, in units of the ranked value, from finest to coarsest.
LEVELS = (Decimal(1), Decimal(1000))


def nullsafe_join(left: DataFrame, right: DataFrame, cols: list[str], how: str = "left") -> DataFrame:
    r = right.select(*[F.col(c).alias(f"__r_{c}") for c in cols],
                     *[c for c in right.columns if c not in cols])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(r[f"__r_{c}"]) for c in cols])
    return left.join(r, cond, how).drop(*[f"__r_{c}" for c in cols])


def count_higher(counts: DataFrame, keys: list[str], value: str, n: str = "n") -> DataFrame:
    """For each ``(keys, value)`` row of ``counts``, the rows with a higher value.

    ``counts`` holds one row per distinct ``(keys, value)`` with its row
    count in ``n``. Returns ``keys, value, higher``.
    """
    before = Window.unboundedPreceding, -1
    names = [f"__b{i}" for i in range(len(LEVELS))]
    items = counts.select(*keys, value, n)
    for name, width in zip(names, LEVELS):
        items = items.withColumn(name, F.floor(F.col(value) / F.lit(width)))

    # Finest level: order the distinct values inside each bucket.
    w = Window.partitionBy(*keys, names[0]).orderBy(F.col(value).desc_nulls_last()).rowsBetween(*before)
    result = items.withColumn("__h0", F.coalesce(F.sum(n).over(w), F.lit(0)))
    parts = ["__h0"]

    for lvl in range(len(names)):
        cur = names[lvl]
        coarser = names[lvl + 1:lvl + 2]
        group = keys + coarser + [cur]
        totals = items.groupBy(*group).agg(F.sum(n).alias("__t"))
        w = (Window.partitionBy(*keys, *coarser).orderBy(F.col(cur).desc_nulls_last()).rowsBetween(*before))
        h = f"__h{lvl + 1}"
        ranked = totals.select(*group, F.coalesce(F.sum("__t").over(w), F.lit(0)).alias(h))
        result = nullsafe_join(result, ranked, group)
        parts.append(h)

    higher = reduce(lambda a, b: a + b, [F.col(p) for p in parts])
    return result.select(*keys, value, higher.cast("long").alias("higher"))


def rank_desc(df: DataFrame, value: str, out: str, partition_by: list[str] | None = None) -> DataFrame:
    """Add ``out`` = 1 + rows of the same partition with a strictly higher ``value``.

    Ties share a rank and leave gaps, as SQL ``rank()`` does with
    ``ORDER BY value DESC NULLS LAST``.
    """
    keys = list(partition_by or [])
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))
    higher = count_higher(counts, keys, value)
    joined = nullsafe_join(df, higher, keys + [value])
    return joined.withColumn(out, (F.col("higher") + 1).cast("int")).drop("higher")
