"""Near duplicates among vectors by an epsilon grid order join.

Unit vectors are laid on a grid whose cells are as wide as the largest distance
of a linked pair, along the directions in which the data spreads most, and
sorted by cell. The sorted sequence is joined with itself by intervals: a pair of
intervals whose boxes lie further apart than that distance is skipped, any other
is split, down to blocks that one task compares.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costwatch.llm.groups import classes, roots, whole
from costwatch.llm.store import stored

# Vectors of a block, directions of the grid, and parts into which an interval is split.
BLOCK, AXES, PARTS = 2048, 6, 8


def units(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of length 1 in double precision; shorter vectors are padded with zeros."""
    ends = vectors.offsets.to_numpy()
    size = np.diff(ends)
    out = np.zeros((len(vectors), width))
    row = np.repeat(np.arange(len(vectors)), size)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)] = vectors.flatten().to_numpy()
    out /= np.abs(out).max(axis=1, initial=0, keepdims=True)  # else squares of extreme values overflow
    return out / np.sqrt((out * out).sum(axis=1, keepdims=True))


def _axes(items: DataFrame, width: int) -> np.ndarray:
    """The directions in which unit vectors spread most, from the products of all of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            x = units(batch["vector"], width)
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], ["at", "product"])

    sums = items.select("vector").mapInArrow(run, "at bigint, product double").groupBy("at").agg(F.sum("product").alias("product"))
    found = sums.toArrow()
    total = np.zeros(width * width)
    total[found["at"].to_numpy()] = found["product"].to_numpy()
    return np.linalg.eigh(total.reshape(width, width))[1][:, ::-1][:, :AXES]


def _in_grid_order(items: DataFrame, width: int, reach: float) -> DataFrame:
    """``items`` with their place along each axis (p0, p1, ...) and ``block``, the interval of the sorted sequence that holds them."""
    axes = _axes(items, width)
    names = [f"p{k}" for k in range(axes.shape[1])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = units(batch["vector"], width) @ axes
            yield pa.RecordBatch.from_arrays([*batch.columns, *[pa.array(c) for c in places.T]], [*batch.schema.names, *names])

    fields = ", ".join(f"{n} {t}" for n, t in [*items.dtypes, *[(n, "double") for n in names]])
    placed = items.mapInArrow(run, fields)
    cells = [F.floor(F.col(n) / reach) for n in names]
    blocks = math.ceil(items.count() / BLOCK)
    return stored(placed.repartitionByRange(max(1, blocks), *cells, *names, "node").withColumn("block", F.spark_partition_id()), "grid-order")


def _near_blocks(ordered: DataFrame, reach: float) -> DataFrame:
    """Pairs of blocks (a, b), a <= b, whose boxes are within ``reach``."""
    names = [c for c in ordered.columns if c[0] == "p" and c[1:].isdigit()]
    sides = [f(F.col(n)).alias(f"{s}{n}") for n in names for f, s in ((F.min, "low_"), (F.max, "high_"))]
    boxes = [stored(ordered.groupBy("block").agg(*sides), "boxes")]
    last = boxes[0].agg(F.max("block")).first()[0] or 0
    while last:
        last //= PARTS
        wider = [f(F.col(s + n)).alias(s + n) for n in names for f, s in ((F.min, "low_"), (F.max, "high_"))]
        boxes.append(boxes[-1].groupBy(F.floor(F.col("block") / PARTS).cast("int").alias("block")).agg(*wider))

    def side(box: DataFrame, name: str) -> DataFrame:
        return box.select(F.col("block").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in box.columns if c != "block"])

    def apart(n: str) -> Column:
        gap = F.greatest(F.lit(0.0), F.col(f"a_low_{n}") - F.col(f"b_high_{n}"), F.col(f"b_low_{n}") - F.col(f"a_high_{n}"))
        return gap * gap

    pairs = boxes[-1].select(F.col("block").alias("a"), F.col("block").alias("b"))
    for box in reversed(boxes[:-1]):
        a, b = (F.explode(F.sequence(F.col(c) * PARTS, F.col(c) * PARTS + PARTS - 1)).alias(c) for c in ("a", "b"))
        pairs = pairs.select(a, "b").select("a", b) \
            .where("a <= b").join(side(box, "a"), "a").join(side(box, "b"), "b") \
            .where(sum((apart(n) for n in names), F.lit(0.0)) <= reach * reach + 1e-9).select("a", "b")
    return pairs


def _compared(rows: DataFrame, width: int, threshold: float) -> DataFrame:
    """Per row of a pair of blocks: ``links``, the linked vectors with their copies, and ``root``, to which links lead."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole(batches, ["a", "b"]):
            node, copies, block = (table[c].to_numpy() for c in ("node", "copies", "block"))
            first, second = table["a"].to_numpy(), table["b"].to_numpy()
            x = units(table["vector"].chunk(0), width)
            links, root = np.zeros(len(table), dtype=np.int64), np.arange(len(table))
            for start, end in zip(starts, starts[1:], strict=False):
                left = start + np.flatnonzero(block[start:end] == first[start])
                right = start + np.flatnonzero(block[start:end] == second[start])
                ends = []
                for k in range(0, len(left), 512):
                    some = left[k:k + 512]
                    near = (x[some] @ x[right].T >= threshold) & (some[:, None] != right[None, :])
                    links[some] += near @ copies[right]
                    if first[start] != second[start]:
                        links[right] += near.T @ copies[some]
                    i, j = np.nonzero(near)
                    found = roots(end - start, some[i] - start, right[j] - start)
                    moved = np.flatnonzero(found != np.arange(end - start))
                    ends.append((moved, found[moved]))
                if ends:
                    root[start:end] = start + roots(end - start, *(np.concatenate(side) for side in zip(*ends, strict=True)))
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(links), pa.array(node[root])], ["node", "links", "root"])

    return rows.mapInArrow(run, "node bigint, links bigint, root bigint")


def near_vectors(vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.95) -> DataFrame:
    """Per vector: ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their cosine is at least ``threshold`` (above 0), in
    double precision. ``component_id`` is the smallest id that links lead to, and the vector
    of that id is ``kept``. Vectors that are NULL, empty, zero or hold NULL or
    non-finite numbers link with nothing, nor do rows without an id; they are
    kept. A shorter vector counts as padded with zeros. Rows that repeat an id
    count as vectors of their own and are kept or not together.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    items = stored(rows.where(usable).groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
                   .withColumn("node", F.monotonically_increasing_id()), "vectors")
    width = items.agg(F.max(F.size("vector"))).first()[0] or 1
    reach = math.sqrt(2 - 2 * threshold)

    ordered = _in_grid_order(items.select("node", "copies", "vector"), width, reach)
    pairs = _near_blocks(ordered, reach).withColumn("block", F.explode(F.array_distinct(F.array("a", "b"))))
    meeting = pairs.join(ordered.select("block", "node", "copies", "vector"), "block").repartition("a", "b").sortWithinPartitions("a", "b")
    checked = stored(_compared(meeting, width, threshold), "vector-links")

    found = classes(items, checked)
    out = rows.withColumn("vector", F.when(usable, F.col("vector"))).join(found, "vector", "left")
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                      F.coalesce("class_id", "id").alias("component_id"), F.coalesce(F.col("id") == F.col("class_id"), F.lit(True)).alias("kept"))
