"""Vendors registered more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words for the legal form of a company; they do not tell vendors apart.
LEGAL_FORMS = ("pvt", "private", "ltd", "limited", "llp", "opc")
SHORTEST_KEY = 5


def name_key(name: str) -> Column:
    """The name in lower case without spaces, punctuation and words for the legal form."""
    words = F.regexp_extract_all(F.lower(name), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))
    return F.array_join(F.filter(words, lambda w: ~w.isin(*LEGAL_FORMS)), "")


def _shortened(key: str) -> Column:
    """Hashes of the key and of the key without each one of its characters."""
    k = F.col(key)
    cut = F.transform(F.sequence(F.lit(1), F.length(k)),
                      lambda i: F.xxhash64(F.concat(F.substring(k, F.lit(1), i - 1), F.substring(k, i + 1, F.length(k)))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(k)), cut))


def duplicate_vendors(vendors: DataFrame, invoices: DataFrame) -> DataFrame:
    """Pairs of vendors whose name keys are equal or one edit apart, with the amount invoiced under each id.

    Keys one inserted, deleted or replaced character apart become equal when at
    most one character is left out of each, so they meet in an equality join of
    such shortened keys; their distance is then checked. Keys under five characters
    never pair. Pairs do not chain.
    """
    v = vendors.select("vendor_id", "vendor_name", name_key("vendor_name").alias("key")).where(F.length("key") >= SHORTEST_KEY)
    short = v.select("key").distinct().select("key", F.explode(_shortened("key")).alias("short"))
    near = (short.select(F.col("key").alias("key_a"), "short").join(short.select(F.col("key").alias("key_b"), "short"), "short")
            .select("key_a", "key_b").distinct()
            .withColumn("edits", F.levenshtein("key_a", "key_b")).where("edits <= 1"))
    invoiced = invoices.groupBy(F.col("vendor_id").cast("bigint").alias("vendor_id")).agg(F.sum("invoice_amount").alias("invoiced"))

    def side(df: DataFrame, x: str) -> DataFrame:
        return df.select(*[F.col(c).alias(f"{c}_{x}") for c in df.columns])

    pairs = near.join(side(v, "a"), "key_a").join(side(v, "b"), "key_b").where("vendor_id_a < vendor_id_b")
    return (pairs.join(side(invoiced, "a"), "vendor_id_a", "left").join(side(invoiced, "b"), "vendor_id_b", "left")
            .select("vendor_id_a", "vendor_id_b", "vendor_name_a", "vendor_name_b", "edits",
                    *[F.coalesce(f"invoiced_{x}", F.lit(0)).cast("decimal(38,2)").alias(f"invoiced_{x}") for x in "ab"]))
