"""Hard negatives for contrastive training: rows that score close to an anchor's positives but carry another label.

Scores are exact integers although the products run in float32: the components
are taken modulo several small primes, a matrix product per prime stays within
the 24 bits that float32 holds exactly, and the Chinese remainder theorem puts
the scores together again. Anchors and rows meet in blocks; per anchor only the
best of each block are passed on, and a window picks the best of all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costwatch.llm.groups import whole
from costwatch.llm.store import stored

# Anchors and rows of a block, and anchors whose scores are held at once.
ANCHORS, ROWS, AT_ONCE = 2048, 8192, 256
# Components multiplied before the next reduction, and the greatest sum that float32 holds exactly.
DEPTH, EXACT = 1024, 1 << 24
# Scaled vectors up to this length have scores that 64-bit integers can put together.
LONGEST = float(1 << 25)


def moduli(width: int, bound: int) -> list[int]:
    """Primes, from the greatest that float32 allows down, whose product tells all integers from -bound to bound apart."""
    p, out, product = 2 * math.isqrt((EXACT - 1) // min(max(width, 1), DEPTH)) + 1, [], 1
    while product <= 2 * bound:
        if all(p % k for k in range(2, math.isqrt(p) + 1)):
            out.append(p)
            product *= p
        p -= 1
    return out


def residues(x: np.ndarray, p: int) -> np.ndarray:
    """``x`` modulo ``p``, between -p/2 and p/2."""
    half = p // 2
    return (np.mod(x + half, p) - half).astype(np.float32)


def exact_products(a: np.ndarray, b: np.ndarray, primes: list[int]) -> np.ndarray:
    """The inner products of the integer rows of ``a`` and ``b``, which the product of ``primes`` must tell apart."""
    total, modulus = np.zeros((len(a), len(b)), dtype=np.int64), 1
    for p in primes:
        x, y = residues(a, p), residues(b, p)
        product = np.zeros_like(total)
        for k in range(0, a.shape[1], DEPTH):
            product += (x[:, k:k + DEPTH] @ y[:, k:k + DEPTH].T).astype(np.int64)
        digit = np.mod((product - total) % p * pow(modulus, -1, p), p)
        total += modulus * digit
        modulus *= p
    total[total > modulus // 2] -= modulus
    return total


def best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` greatest allowed scores of each row; of equal ones, the first columns."""
    lowest = np.iinfo(np.int64).min
    masked = np.where(allowed, scores, lowest)
    if masked.shape[1] > k:
        least = np.partition(masked, -k, axis=1)[:, -k, None]
        allowed = allowed & (masked >= least)
        crowded = np.flatnonzero(allowed.sum(axis=1) > k)
        ties = masked[crowded] == least[crowded]
        room = k - (masked[crowded] > least[crowded]).sum(axis=1, keepdims=True)
        allowed[crowded] &= ~ties | (np.cumsum(ties, axis=1) <= room)
    return np.nonzero(allowed)


def _blocks(items: DataFrame, anchors: DataFrame, rows: int, anchor_rows: int) -> DataFrame:
    """Anchors (with ``positive_scores``) and rows so that each anchor meets each row once, in the block pair (a, b)."""
    na, nb = math.ceil(anchor_rows / ANCHORS), math.ceil(rows / ROWS)

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("node"), F.lit(n)).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1))))

    columns = ["a", "b", "is_anchor", "node", "id", "label", "units", "positive_scores"]
    left = dealt(anchors.withColumn("is_anchor", F.lit(True)), "a", max(na, 1), "b", max(nb, 1))
    right = dealt(items.withColumns({"is_anchor": F.lit(False), "positive_scores": F.array().cast("array<bigint>")}), "b", max(nb, 1), "a", max(na, 1))
    # Rows in the order of their ids, so that the first of equal scores has the least.
    return left.select(columns).union(right.select(columns)).repartition("a", "b").sortWithinPartitions("a", "b", "is_anchor", "id")


def _selected(blocks: DataFrame, width: int, primes: list[int], positives: int, negatives: int, low: int, high: int, *, negative: bool) -> DataFrame:
    """Per anchor node, each block's best positives, or its best negatives for each of the anchor's positives (``nth``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole(batches, ["a", "b"]):
            anchor, node, label = (table[c].to_numpy() for c in ("is_anchor", "node", "label"))
            ids = table["id"].to_numpy()
            lists = table["units"].chunk(0)
            size = np.diff(lists.offsets.to_numpy())
            units = np.zeros((len(table), width), dtype=np.int64)
            row = np.repeat(np.arange(len(table)), size)
            units[row, np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)] = lists.flatten().to_numpy()
            limits = table["positive_scores"].to_pylist() if negative else None
            for start, end in zip(starts, starts[1:], strict=False):
                others = start + np.flatnonzero(~anchor[start:end])
                own = start + np.flatnonzero(anchor[start:end])
                for some in (own[k:k + AT_ONCE] for k in range(0, len(own) if len(others) else 0, AT_ONCE)):
                    scores = exact_products(units[some], units[others], primes)
                    same = label[some, None] == label[None, others]
                    if negative:
                        found = []
                        for nth in range(positives):
                            has = np.flatnonzero([len(limits[k]) > nth for k in some])
                            score = np.array([limits[k][nth] for k in some[has]], dtype=np.int64)[:, None]
                            near = ~same[has] & (low * score <= 100 * scores[has]) & (100 * scores[has] <= high * score)
                            i, j = best(scores[has], near, negatives)
                            found.append((has[i], j, np.full(len(i), nth)))
                        i, j, nth = (np.concatenate(c) for c in zip(*found, strict=True))
                    else:
                        i, j = best(scores, same & (ids[some, None] != ids[None, others]), positives)
                        nth = np.zeros(len(i), dtype=np.int64)
                    taken = table["id"].take(pa.array(others[j])).combine_chunks()
                    taken = taken.chunk(0) if isinstance(taken, pa.ChunkedArray) else taken
                    yield pa.RecordBatch.from_arrays([pa.array(node[some[i]]), pa.array(nth), taken, pa.array(scores[i, j])], ["node", "nth", "found", "score"])

    return blocks.mapInArrow(run, f"node bigint, nth bigint, found {dict(blocks.dtypes)['id']}, score bigint")


def hard_negatives(vectors: DataFrame, anchors: Column, *, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    A component x counts as floor(``scale`` * x); a score is the inner product of
    these integers. ``anchors`` selects the anchor rows. An anchor's positives are
    the ``positives`` other rows of its label that score highest with it. For each of them, the
    ``negatives`` highest rows of other labels follow, out of those that score between
    ``low`` and ``high`` percent of the positive. Of equal scores the smaller id comes first.

    Rows without an id, label or vector, and vectors with a NULL or non-finite component, take no
    part; nor do vectors longer than 131,072 at a scale of 256, whose scores may not fit 64 bits. Shorter vectors count
    as padded with zeros. Rows that share an anchor's id are no positives of it; each
    such anchor row has results of its own.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"), F.coalesce(anchors, F.lit(False)).alias("chosen"))
    scaled = F.transform("vector", lambda x: F.floor(x.cast("double") * scale))
    length = F.sqrt(F.aggregate(F.transform("vector", lambda x: F.pow(F.floor(x.cast("double") * scale).cast("double"), F.lit(2.0))), F.lit(0.0), lambda t, x: t + x))
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.col("id").isNotNull() & F.col("label").isNotNull()
    items = stored(rows.where(F.coalesce(usable, F.lit(False))).withColumn("length", length).where(F.col("length") <= LONGEST)
                   .select("id", "label", "chosen", "length", scaled.alias("units"), F.monotonically_increasing_id().alias("node")), "scaled-vectors")
    found = items.agg(F.count(F.lit(1)), F.count_if("chosen"), F.max(F.size("units")), F.max("length")).first()
    count, chosen, width, longest = (x or 0 for x in found)
    primes = moduli(width, math.ceil(longest) ** 2 + 1)
    picked = items.where("chosen").select("node", "id", "label", "units")
    settings = (width, primes, positives, negatives, low, high)

    def ranked(df: DataFrame, key: list[str], most: int) -> DataFrame:
        order = Window.partitionBy(*key).orderBy(F.desc("score"), "found")
        return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    every = _blocks(items, picked.withColumn("positive_scores", F.array().cast("array<bigint>")), count, chosen)
    near = stored(ranked(_selected(every, *settings, negative=False), ["node"], positives), "positives")
    limits = near.groupBy("node").agg(F.sort_array(F.collect_list(F.struct("rank", "score")))["score"].alias("positive_scores"))
    again = _blocks(items, picked.join(limits, "node"), count, chosen)
    hard = ranked(_selected(again, *settings, negative=True), ["node", "nth"], negatives)
    named = near.select("node", (F.col("rank") - 1).cast("long").alias("nth"), F.col("found").alias("positive_id"), F.col("score").alias("positive_score")) \
        .join(picked.select("node", F.col("id").alias("anchor_id")), "node")
    return hard.join(named, ["node", "nth"]).select("anchor_id", "positive_id", "rank", F.col("found").alias("negative_id"), "positive_score",
                                                    F.col("score").alias("negative_score"))
