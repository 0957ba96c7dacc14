"""Whole groups of rows from a sorted stream of Arrow batches, and small graphs within them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costwatch.graph import components


def in_blocks(df: DataFrame, key: str, size: Column, salt: str, block: int) -> DataFrame:
    """Rows dealt so that any two rows of a key meet, in groups of at most about ``2 * block`` rows.

    ``size`` is the number of rows of the row's key. A larger key is split into
    blocks by a hash of ``salt``, and each pair of blocks (``low``, ``high``) forms a
    group; ``own`` tells a row's block. The result is sorted by group within partitions.
    """
    blocks = F.ceil(size / block).cast("int")
    met = df.withColumn("own", F.pmod(F.xxhash64(salt), blocks).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    met = met.select("*", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).drop("other")
    return met.repartition(key, "low", "high").sortWithinPartitions(key, "low", "high")


def whole(batches: Iterator[pa.RecordBatch], key: Sequence[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups, with the row where each group starts and the number of rows at the end.

    Rows with equal ``key`` columns (integers) must follow each other.
    """
    rest = None
    for batch in _with_end(batches):
        if batch is not None:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest is not None else table
        elif rest is None:
            return
        else:
            table = rest
        if not len(table):
            continue
        new = np.zeros(len(table), dtype=bool)
        new[0] = True
        for name in key:
            values = table[name].to_numpy()
            new[1:] |= values[1:] != values[:-1]
        starts = np.flatnonzero(new)
        if batch is None:
            yield table.combine_chunks(), np.append(starts, len(table))
            return
        if len(starts) > 1:
            yield table.slice(0, starts[-1]).combine_chunks(), starts
        rest = table.slice(starts[-1])


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest that the edges ``a[i]``-``b[i]`` connect it with."""
    root = np.arange(n)
    while len(a):
        x, y = root[a], root[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]
    return root


def classes(items: DataFrame, checked: DataFrame) -> DataFrame:
    """``items`` (node, id, copies, ...) with ``class_id``, the least id that links lead to, and ``n_links``.

    ``checked`` (node, links, root) says how many others a comparison linked with a
    node, and a node that links lead to; a node may have several rows. Copies of one
    item are linked with each other.
    """
    links = checked.groupBy("node").agg(F.sum("links").alias("links"))
    linked = items.join(links, "node", "left").join(components(checked.select("node", "root")), "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    least = linked.groupBy("component").agg(F.min("id").alias("class_id"))
    return linked.join(least, "component").withColumn("n_links", F.col("copies") - 1 + F.coalesce("links", F.lit(0))) \
        .drop("node", "id", "copies", "links", "component")
