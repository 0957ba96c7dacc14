"""Mixing sources to target weights by repeating documents a Poisson-distributed number of times."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costwatch.llm.store import stored


def poisson_cdf(rate: Column) -> Column:
    """P(X <= k) of a Poisson variable with mean ``rate`` for k = 0, 1, ... as far as doubles tell it from 1."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 12).cast("int")
    start = F.struct((-rate).alias("log_p"), F.array(F.exp(-rate)).alias("cdf"))

    def add(acc: Column, k: Column) -> Column:
        log_p = acc["log_p"] + F.log(rate) - F.log(k.cast("double"))
        return F.struct(log_p.alias("log_p"),
                        F.concat(acc["cdf"], F.array(F.element_at(acc["cdf"], -1) + F.exp(log_p))).alias("cdf"))

    steps = F.when(rate > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(steps, start, add, lambda acc: acc["cdf"])


def repetition_rates(docs: DataFrame, source: str, size: Column, weights: Mapping[str | None, float] | None,
                     temperature: float, epochs: float) -> DataFrame:
    """Per source: ``rate``, the mean number of times that each of its documents is to appear."""
    sizes = docs.groupBy(F.col(source).alias("mixed_source")).agg(F.sum(size).cast("double").alias("size"))
    if weights is None:
        weight = F.pow("size", F.lit(temperature))
    else:
        weight = F.lit(0.0)
        for name, w in weights.items():
            weight = F.when(F.col("mixed_source").eqNullSafe(F.lit(name)), F.lit(float(w))).otherwise(weight)
    sizes = stored(sizes.withColumn("weight", F.when(F.col("size") > 0, weight).otherwise(0.0)), "mixing-sizes")
    total = sizes.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    if not total["weight"]:
        return sizes.select("mixed_source", F.lit(0.0).alias("rate"))
    rate = F.col("weight") / total["weight"] * total["size"] * epochs / F.col("size")
    return sizes.select("mixed_source", F.when(F.col("weight") > 0, rate).otherwise(0.0).alias("rate"))


def mix(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", source: str = "source",
        weights: Mapping[str | None, float] | None = None, temperature: float = 0.7, epochs: float = 1.0,
        seed: int = 17) -> DataFrame:
    """Repeat or leave out documents so that each source's share of the text meets its target, in random order.

    ``weights`` maps a source (None: rows without one) to its share of the
    characters; sources that it leaves out get none. Without it, shares are the
    present ones to the power ``temperature``, which lifts small sources. The
    result holds about ``epochs`` times the characters of the input.

    A document of a source with repetition rate r appears as often as a Poisson
    variable of mean r says, read off by a hash of the seed and the id (the text,
    where the id is NULL), so a rerun draws the same. Rows with equal ids are
    drawn alike. Texts that are empty add nothing to a share and are drawn by the
    rate of their source; a source of empty texts only has rate 0.

    All input columns pass through; ``replica`` (0, 1, ...) tells repetitions
    apart and replaces an input column of that name.
    """
    docs = docs.drop("replica")
    size = F.length(F.coalesce(F.col(text_col), F.lit("")))
    rates = stored(repetition_rates(docs, source, size, weights, temperature, epochs)
                   .select("mixed_source", poisson_cdf(F.col("rate")).alias("mixed_cdf")), "mixing-rates")
    key = F.when(F.col(id_col).isNull(), F.xxhash64(text_col)).otherwise(F.xxhash64(id_col))
    # The input stays in one column of its own, so that its names can't clash with others.
    drawn = docs.select(F.struct("*").alias("document"), F.col(source).alias("of_source"), key.alias("key"))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key"), 11) / F.lit(float(1 << 53))
    times = F.size(F.filter("mixed_cdf", lambda p: p < draw))
    copies = (drawn.join(rates, F.col("of_source").eqNullSafe(F.col("mixed_source")))
              .select("document", "key", F.explode(F.when(times > 0, F.sequence(F.lit(0), times - 1))).alias("replica")))
    order = F.xxhash64(F.lit(seed + 1), "key", "replica")
    return copies.repartition(order).sortWithinPartitions(order).select("document.*", "replica")
