"""Document fingerprints by consistent weighted sampling.

Every word of a document, weighted by how often it occurs, draws a value from
gamma variables that hashes of the word seed; the word with the least value is
the sample. Two documents draw the same sample with a probability equal to
their generalised Jaccard similarity: the sum of the smaller weights over the
sum of the larger ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Independent samples of a fingerprint; the standard error of a likeness is at most 1 / (2 sqrt(SAMPLES)).
SAMPLES = 56

# Steps of the tables from which gamma variables are read: far cheaper than the logarithms they replace.
STEPS = 1024


def gamma_quantile(p: float) -> float:
    """The value that a gamma variable of shape 2 stays below with probability ``p``."""
    low, high = 0.0, 64.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if 1 - (1 + middle) * math.exp(-middle) < p else (low, middle)
    return high


def _constants(values: Iterable[float]) -> Column:
    """An array that the optimizer folds into one constant."""
    return F.split(F.lit(",".join(map(repr, values))), ",").cast("array<double>")


def _draw() -> Column:
    """The value of the word ``term`` with ``log_weight`` in sample ``k``.

    In the notation of improved consistent weighted sampling: ln c - r (t - beta + 1)
    with t = floor(ln weight / r + beta). Equal values mean that the same step of
    the same word is sampled.
    """
    scale = _constants(gamma_quantile((i + 0.5) / STEPS) for i in range(STEPS))
    logs = [math.log(gamma_quantile(max(i, 0.01) / STEPS)) for i in range(STEPS)] + [math.log(gamma_quantile(1 - 0.1 / STEPS))]
    log_c, rise = _constants(logs), _constants(b - a for a, b in zip(logs, logs[1:], strict=False))
    bits = F.xxhash64("term", "k")
    r = F.get(scale, bits.bitwiseAND(F.lit(STEPS - 1)).cast("int"))
    beta = F.shiftrightunsigned(bits, 10).bitwiseAND(F.lit((1 << 20) - 1)) / float(1 << 20)
    step = F.shiftrightunsigned(bits, 54).cast("int")
    between = F.shiftrightunsigned(bits, 30).bitwiseAND(F.lit((1 << 24) - 1)) / float(1 << 24)
    c = F.get(log_c, step) + F.get(rise, step) * between
    return c - r * (F.floor(F.col("log_weight") / r + beta) - beta + 1)


def fingerprints(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", samples: int = SAMPLES) -> DataFrame:
    """``id_col`` and ``fingerprint``: ``samples`` groups of four hexadecimal digits.

    Terms are the words between white space, weighted by their number in the
    whole text. Equal texts have equal fingerprints. A text without words (NULL,
    empty, blank) has a fingerprint of its own kind. Rows that share an id count
    as one document with all their words.

    Words are counted where the document is: partition ``docs`` by ``id_col`` first
    (a join on it does), else every word is shuffled.
    """
    words = docs.select(F.col(id_col).alias("id"), F.explode(F.split(F.coalesce(F.col(text_col), F.lit("")), r"\s+")).alias("word"))
    terms = words.groupBy("id", F.when(F.col("word") != "", F.xxhash64("word")).alias("term")) \
        .agg(F.log(F.count(F.lit(1)).cast("double")).alias("log_weight"))
    # One short expression on many rows runs compiled; one long expression per row would not.
    drawn = terms.select("id", "term", "log_weight", F.explode(F.sequence(F.lit(0), F.lit(samples - 1))).alias("k"))
    least = drawn.groupBy("id", "k").agg(F.min(F.when(F.col("term").isNotNull(), _draw())).alias("value"))
    digits = F.struct("k", F.substring(F.lpad(F.lower(F.hex(F.xxhash64("value"))), 16, "0"), 1, 4).alias("digits"))
    return least.groupBy("id").agg(F.array_join(F.sort_array(F.collect_list(digits))["digits"], "").alias("fingerprint")) \
        .withColumnRenamed("id", id_col)


def likeness(a: Column, b: Column, samples: int = SAMPLES) -> Column:
    """The share of samples that two fingerprints have in common, between 0 and 1."""
    def parts(x: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(samples - 1)), lambda k: F.substr(x, k * 4 + 1, F.lit(4)))

    same = F.zip_with(parts(a), parts(b), lambda x, y: (x == y).cast("int"))
    return F.aggregate(same, F.lit(0), lambda total, x: total + x) / float(samples)
