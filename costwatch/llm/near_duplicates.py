"""Joining texts by the Jaccard similarity of their word n-grams.

Texts that share a band of MinHash values meet in a task. There their MinHash
values are compared a few at a time, and a pair is dropped as soon as the
posterior probability that its similarity reaches the threshold falls below a
tolerance. What the surviving pairs connect forms groups, within which the
n-gram sets themselves are compared. Copies of a text count as one until the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costwatch.graph import components
from costwatch.llm.groups import classes, in_blocks, roots, whole
from costwatch.llm.store import stored
from costwatch.llm.words import SLICE_BYTES, mixed, offsets, slices, words

# 25 bands of 5 values: a pair of similarity 0.8 shares no band with probability 5e-5.
BANDS, ROWS = 25, 5
# Rows of a band or group that meet at once; larger ones are split into pairs of blocks.
BLOCK = 512

_ODD = mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def least_matches(threshold: float, tolerance: float) -> list[int]:
    """For n = 0, 1, ... compared values: the fewest matches that keep a pair.

    With a uniform prior, m matches of n leave the similarity a Beta(m + 1, n - m + 1)
    distribution, whose mass above the threshold is a binomial tail.
    """
    out = []
    for n in range(BANDS * ROWS + 1):
        mass, m = 0.0, -1
        while mass < tolerance:
            m += 1
            mass += math.comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return out


def sketch(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which texts have words, and for these one byte of each MinHash value and a hash of each band."""
    grams, first = words(texts).grams(n, short=True)
    some = np.flatnonzero(np.diff(first))
    least = np.empty((len(some), BANDS * ROWS), dtype=np.uint64)
    if len(some):
        for k, odd in enumerate(_ODD):
            least[:, k] = np.minimum.reduceat(grams * odd, first[some])
    least = mixed(least)
    bands = np.repeat(mixed(np.arange(BANDS, dtype=np.uint64))[None, :], len(some), axis=0)
    for r in range(ROWS):
        bands = mixed(bands ^ least[:, r::ROWS])
    return some, (least >> np.uint64(56)).astype(np.uint8), bands.view(np.int64)


def _sketched(docs: DataFrame, n: int) -> DataFrame:
    """``docs`` (id, copy_of, text) with the text replaced by ``values`` and ``bands``; NULL for texts without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(np.diff(offsets(batch["text"])), SLICE_BYTES):
                some, values, bands = sketch(batch["text"][part], n)
                full = np.zeros(part.stop - part.start, dtype=np.int64)
                full[some] = 1
                ends = np.concatenate([[0], np.cumsum(full)])
                missing = pa.array(full == 0)
                data = pa.Array.from_buffers(pa.binary(), len(full), [None, pa.py_buffer((ends * BANDS * ROWS).astype(np.int32)), pa.py_buffer(values.tobytes())])
                lists = pa.ListArray.from_arrays(pa.array((ends * BANDS).astype(np.int32)), pa.array(bands.ravel()), mask=missing)
                yield pa.RecordBatch.from_arrays([batch["id"][part], batch["copy_of"][part], data, lists], ["id", "copy_of", "values", "bands"])

    kinds = dict(docs.dtypes)
    return docs.mapInArrow(run, f"id {kinds['id']}, copy_of binary, values binary, bands array<bigint>")


def _likely(rows: DataFrame, threshold: float, tolerance: float) -> DataFrame:
    """Links (a, b) that connect what pairs surviving the comparison of MinHash values connect."""
    fewest = least_matches(threshold, tolerance)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole(batches, ["band", "low", "high"]):
            group = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
            values = np.frombuffer(b"".join(table["values"].to_pylist()), dtype=np.uint8).reshape(len(table), -1)
            node, own = table["node"].to_numpy(), table["own"].to_numpy()
            split = table["low"].to_numpy() != table["high"].to_numpy()
            links, a, step = [], np.arange(len(table)), 0
            while len(a):  # pairs of rows ``step`` apart
                step += 1
                a = a[a + step < len(table)]
                a = a[group[a] == group[a + step]]
                left = a[~split[a] | (own[a] != own[a + step])]
                same = np.zeros(len(left), dtype=np.int64)
                for k in range(0, BANDS * ROWS, BANDS):
                    same += (values[left, k:k + BANDS] == values[left + step, k:k + BANDS]).sum(axis=1)
                    alive = same >= fewest[k + BANDS]
                    left, same = left[alive], same[alive]
                links.append((left, left + step))
            root = roots(len(table), np.concatenate([x for x, _ in links]), np.concatenate([y for _, y in links]))
            moved = np.flatnonzero(root != np.arange(len(table)))
            yield pa.RecordBatch.from_arrays([pa.array(node[moved]), pa.array(node[root[moved]])], ["a", "b"])

    return rows.mapInArrow(run, "a bigint, b bigint")


def similar(grams: np.ndarray, first: np.ndarray, threshold: float) -> np.ndarray:
    """Which of the sets ``grams[first[i]:first[i + 1]]`` reach the similarity, as a square matrix."""
    n, size = len(first) - 1, np.diff(first)
    owner, order = np.repeat(np.arange(n), size), np.argsort(grams, kind="stable")
    ordered = grams[order]
    new = np.append(True, ordered[1:] != ordered[:-1])
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1  # what one set alone holds adds to no intersection
    owner, column = owner[order][shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((n, n), dtype=np.float32)
    width = max(1, 4_000_000 // n)
    edges = np.searchsorted(column, np.arange(0, (column[-1] + 1 if len(column) else 0) + width, width))
    for k, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
        if b > a:
            holds = np.zeros((n, column[b - 1] - k * width + 1), dtype=np.float32)
            holds[owner[a:b], column[a:b] - k * width] = 1
            common += holds @ holds.T
    common = common.astype(np.float64)
    return common / (size[:, None] + size[None, :] - common) >= threshold


def _verified(rows: DataFrame, n: int, threshold: float) -> DataFrame:
    """Per row: ``links``, the linked rows of its group with their copies, and ``root``, to which links lead."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole(batches, ["near", "low", "high"]):
            node, own, copies = (table[c].to_numpy() for c in ("node", "own", "copies"))
            split = table["low"].to_numpy() != table["high"].to_numpy()
            texts = table["text"].chunk(0)
            links, root = np.zeros(len(table), dtype=np.int64), np.arange(len(table))
            for a, b in zip(starts, starts[1:], strict=False):
                grams, first = words(texts[a:b]).grams(n, short=True)
                sets = [np.unique(grams[x:y]) for x, y in zip(first, first[1:], strict=False)]
                linked = similar(np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])]), threshold)
                np.fill_diagonal(linked, False)
                again = np.ones(b - a, dtype=bool)  # rows that repeat id and text
                again[np.unique(node[a:b], return_index=True)[1]] = False
                linked[again] = linked[:, again] = False
                if split[a]:
                    linked &= own[a:b, None] != own[None, a:b]
                links[a:b] = linked @ copies[a:b]
                root[a:b] = a + roots(b - a, *np.nonzero(linked))
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(links), pa.array(node[root])], ["node", "links", "root"])

    return rows.mapInArrow(run, "node bigint, links bigint, root bigint")


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", n: int = 5,
                    threshold: float = 0.8, tolerance: float = 1e-6) -> DataFrame:
    """Per document: ``class_id``, ``n_links``, ``kept`` and ``text_md5`` (binary), which tells rows that share an id apart.

    Two documents are linked if the sets of ``n`` consecutive words of their texts
    have a Jaccard similarity of at least ``threshold``; a text of fewer words has
    one such sequence, of all its words. ``n_links`` counts the other documents
    linked directly, copies included. ``class_id`` is the smallest id that links
    lead to, and the document of that id is ``kept``.

    Texts without words (NULL, empty, blank) link with nothing, nor do rows
    without an id; such rows are kept. Rows that repeat an id count as documents
    of their own; each is kept if its id is that of its class.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("copy_of", F.unhex(F.md5("text")))
    known = rows.where("id IS NOT NULL")
    texts = stored(_sketched(known.select("id", "copy_of", "text"), n).where("bands IS NOT NULL")
                   .groupBy("copy_of").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"),
                                           F.first("values").alias("values"), F.first("bands").alias("bands"))
                   .withColumn("node", F.monotonically_increasing_id()), "sketches")

    bands = texts.select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    meeting = bands.join(shared, "band").join(texts.select("node", "values"), "node")
    near = components(_likely(in_blocks(meeting, "band", F.col("size"), "node", BLOCK), threshold, tolerance))
    near = stored(near.withColumnRenamed("component", "near"), "near-groups")

    sizes = near.groupBy("near").agg(F.count(F.lit(1)).alias("size"))
    members = near.join(sizes, "near").join(texts.select("node", "id", "copy_of", "copies"), "node")
    # Only the few members are held in memory; the texts stream by them.
    with_text = known.select("id", "copy_of", "text").join(members.hint("shuffle_hash"), ["id", "copy_of"]).drop("id", "copy_of")
    checked = stored(_verified(in_blocks(with_text, "near", F.col("size"), "node", BLOCK), n, threshold), "links")

    found = classes(texts.select("node", "id", "copy_of", "copies"), checked)
    out = rows.select("id", F.col("copy_of").alias("text_md5"), F.when(F.col("id").isNotNull(), F.col("copy_of")).alias("copy_of")).join(found, "copy_of", "left")
    return out.select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                      F.coalesce(F.col("id") == F.col("class_id"), F.lit(True)).alias("kept"), "text_md5")
