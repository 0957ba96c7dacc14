"""Removing byte strings that also stand in earlier documents, found by suffix arrays.

A string of ``window`` bytes is tied to its anchor, the 20 bytes within it that have
the least hash, so equal strings have equal anchors wherever they stand. A stretch
is a run of strings with one anchor.

Documents are dealt into units by ranges of their ids, and the texts move once, to
their units. Units then tell only hashes of their stretches. A stretch that an
earlier unit has too goes as a whole; bytes are sent only of the first copy of each
stretch whose anchor has different ones. Those with the same anchor meet in a task,
and the suffix array of all of them brings equal strings next to each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costwatch.llm.groups import whole
from costwatch.llm.suffixes import ranges, suffix_arrays
from costwatch.llm.words import mixed, offsets, spans

ANCHOR = 20
# Different stretches of one anchor that a suffix array takes. The strings of more frequent anchors are compared by grouping.
MOST = 100
# Different stretches of one anchor that a task takes. Of more frequent anchors each string is sent on its own, to a task that its hash tells.
MOST_TOGETHER = 100_000
# Bytes of stretches whose suffix arrays are built together.
TOGETHER = 4_000_000
# Bytes of text in a unit, about.
UNIT = 2_000_000
# Hashes of stretches are compared in at most so many groups.
BUCKETS = 1024

# What is known of a unit's stretch: an earlier unit has it, or it is the first of its kind and its anchor has others, to be sent whole or as strings.
COPY, WHOLE, STRINGS = 1, 2, 3

_BASE = np.uint64(0x9E3779B97F4A7C15)
_OTHER_BASE = np.uint64(0xD6E8FEB86659FD93)


def _hashes(data: np.ndarray, size: int, base: np.uint64 = _BASE) -> np.ndarray:
    """A hash of the ``size`` bytes from each position on, put together from those of powers of two."""
    part, out, done = data.astype(np.uint64) + np.uint64(1), None, 0
    width = 1
    while True:
        if size & width:
            if out is None:
                out = part
            else:
                out = out[:len(part) - done] * base + part[done:] if len(part) > done else part[:0]
            done += width
        if 2 * width > size:
            return mixed(out)
        part = part[:-width] * base + part[width:] if len(part) > width else part[:0]
        base, width = base * base, 2 * width


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of the ``size`` values from each position on."""
    width = 1
    while 2 * width <= size:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    rest = size - width
    return np.minimum(values[:-rest], values[rest:]) if rest else values


class Stretches(NamedTuple):
    """Runs of strings with one anchor: ``data[begin:end]`` in text ``text`` of a slice, its anchor and its hash."""

    data: np.ndarray
    at: np.ndarray
    text: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    hash: np.ndarray


def stretches(texts: pa.Array, window: int) -> Stretches:
    """All stretches of a string column without NULLs; each has at least ``window`` bytes."""
    at = offsets(texts)
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[at[0]:at[-1]]
    at = at - at[0]
    count = np.maximum(np.diff(at) - window + 1, 0)
    if not count.any():
        none = np.zeros(0, dtype=np.int64)
        return Stretches(data, at, none, none, none, none.view(np.uint64), none.view(np.uint64))
    anchor = _least(_hashes(data, ANCHOR), window - ANCHOR + 1)
    last = at[1:] - window  # where the last string of each text starts
    new = np.append(True, anchor[1:] != anchor[:-1])
    new[at[:-1][count > 0]] = True
    begin = np.flatnonzero(new)
    # Where the text itself repeats, one anchor may go on for long; such runs are cut.
    most = window - ANCHOR + 1
    cuts = (np.diff(np.append(begin, len(anchor))) - 1) // most + 1
    begin = np.repeat(begin, cuts) + most * (np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts))
    text = np.searchsorted(at, begin, side="right") - 1
    end = np.minimum(np.append(begin[1:], len(anchor)) - 1, last[text]) + window
    inside = begin <= last[text]
    begin, end, text = begin[inside], end[inside], text[inside]
    return Stretches(data, at, text, begin, end, anchor[begin], spans(data.astype(np.uint64) + np.uint64(1), begin, end))


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Whether a row differs from the one before it."""
    new = np.zeros(len(columns[0]), dtype=bool)
    new[:1] = True
    for values in columns:
        new[1:] |= values[1:] != values[:-1]
    return new


def _packed(at: np.ndarray, values: np.ndarray) -> pa.Array:
    """A binary column whose row i holds ``values[at[i]:at[i + 1]]``."""
    return pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer((at * values.itemsize).astype(np.int32)), pa.py_buffer(values.tobytes())])


def _unpacked(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All values of a packed column and how many each row has."""
    chunks = [c for c in column.chunks if len(c)]
    values = [np.frombuffer(c.buffers()[2] or b"", dtype=np.uint8)[offsets(c)[0]:offsets(c)[-1]] for c in chunks]
    sizes = [np.diff(offsets(c)) for c in chunks]
    none = np.zeros(0, dtype=np.int64)
    return np.concatenate([none.view(np.uint8), *values]).view(kind), np.concatenate([none, *sizes]) // np.dtype(kind).itemsize


class Unit(NamedTuple):
    """The stretches of a unit's texts. Different ones are numbered by anchor and hash, whatever the order of the texts."""

    found: Stretches
    rank: np.ndarray  # of each text's id
    order: np.ndarray  # all stretches, by number
    start: np.ndarray  # where those of each number start in ``order``, and the end
    anchor: np.ndarray  # of each number
    hash: np.ndarray
    first: np.ndarray  # the least rank that has it


def _unit(docs: pa.Table, window: int) -> Unit:
    found = stretches(docs["text"].combine_chunks(), window)
    rank = np.unique(docs["id"].to_numpy(), return_inverse=True)[1]
    anchor = mixed(found.anchor)  # the least hashes are small; these are spread evenly
    order = np.lexsort((found.hash, anchor))
    anchor, digest = anchor[order], found.hash[order]
    start = np.flatnonzero(_changes(anchor, digest))
    first = np.minimum.reduceat(rank[found.text[order]], start) if len(start) else rank[:0]
    return Unit(found, rank, order, np.append(start, len(order)), anchor[start], digest[start], first)


def _in_units(docs: DataFrame, count: int, rows: int) -> DataFrame:
    """``docs`` with ``unit``, from 0 to ``count - 1``; greater ids are in the same unit or a later one."""
    # As for a sort, a sample of the ids tells where to cut. It decides only how even the units are.
    some = docs.select("id").sample(min(1.0, 20 * count / max(rows, 1)), 1).toArrow()["id"].to_numpy()
    cuts = np.sort(some)[np.arange(1, count) * len(some) // count] if len(some) else some

    @F.arrow_udf("int")
    def unit(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, ids.to_numpy(zero_copy_only=False), side="right").astype(np.int32))

    return docs.withColumn("unit", unit("id"))


def _states(units: DataFrame, window: int, buckets: int, most: int) -> DataFrame:
    """Rows (unit, bucket, states): what is known of each of a unit's stretches, by number."""
    def told(docs: pa.Table) -> pa.Table:
        u = _unit(docs, window)
        bucket = ((u.anchor >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
        at = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
        columns = {"bucket": pa.array(np.arange(buckets, dtype=np.int32)), "unit": pa.array(np.full(buckets, docs["unit"][0].as_py(), dtype=np.int32)),
                   "anchors": _packed(at, u.anchor.astype(np.uint32)), "hashes": _packed(at, u.hash)}
        return pa.table(columns).filter(pa.array(np.diff(at) > 0))

    def compared(table: pa.Table) -> pa.Table:
        anchor, sizes = _unpacked(table["anchors"], np.uint32)
        digest, unit = _unpacked(table["hashes"], np.uint64)[0], np.repeat(table["unit"].to_numpy(), sizes)
        order = np.lexsort((unit, digest, anchor))
        new_anchor = _changes(anchor[order])
        new = _changes(anchor[order], digest[order])
        different = np.add.reduceat(new.astype(np.int64), np.flatnonzero(new_anchor))[np.cumsum(new_anchor) - 1]
        states = np.zeros(len(order), dtype=np.uint8)
        states[order] = np.where(new, np.where(different > most, STRINGS, np.where(different > 1, WHOLE, 0)), COPY)
        return pa.table({"unit": table["unit"], "bucket": table["bucket"], "states": _packed(np.append(0, np.cumsum(sizes)), states)})

    hashes = units.groupBy("unit").applyInArrow(told, "bucket int, unit int, anchors binary, hashes binary")
    return hashes.groupBy("bucket").applyInArrow(compared, "unit int, bucket int, states binary")


def _strings(data: np.ndarray, size: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each string of stretches that follow each other in ``data``: its stretch, where it starts there, and two hashes."""
    count = size - window + 1
    at = ranges(np.cumsum(size) - size, count)
    if not len(at):
        return at, at, at.view(np.uint64), at.view(np.uint64)
    return np.repeat(np.arange(len(size)), count), ranges(np.zeros_like(size), count), _hashes(data, window)[at], _hashes(data, window, _OTHER_BASE)[at]


def _differing(units: DataFrame, states: DataFrame, window: int) -> DataFrame:
    """Rows (anchor, string, first, stretch, low, bytes) of first copies of stretches whose anchor has different ones.

    ``first`` orders the documents they are from. A row without bytes stands for one
    string of a stretch, by two hashes: ``anchor`` and ``string``.
    """
    def run(docs: pa.Table, states: pa.Table) -> pa.Table:
        u = _unit(docs, window)
        state = _unpacked(states.sort_by("bucket")["states"], np.uint8)[0]
        unit = docs["unit"][0].as_py() << 32

        def taken(kind: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            number = np.flatnonzero(state == kind)
            one = u.order[u.start[number]]
            size = u.found.end[one] - u.found.begin[one]
            return number, size, u.found.data[ranges(u.found.begin[one], size)]

        def rows(anchor: np.ndarray, string: np.ndarray, number: np.ndarray, low: np.ndarray, data: pa.Array) -> pa.Table:
            return pa.table({"anchor": anchor.view(np.int64), "string": string.view(np.int64), "first": unit + u.first[number],
                             "stretch": number.astype(np.int32), "low": low.astype(np.int32), "bytes": data})

        number, size, data = taken(WHOLE)
        none = np.zeros(len(number), dtype=np.uint64)
        found = rows(u.anchor[number], none, number, none, _packed(np.append(0, np.cumsum(size)), data))
        number, size, data = taken(STRINGS)
        of, low, *hashes = _strings(data, size, window)
        return pa.concat_tables([found, rows(*hashes, number[of], low, pa.nulls(len(of), pa.binary()))])

    return units.groupBy("unit").cogroup(states.groupBy("unit")).applyInArrow(
        run, "anchor bigint, string bigint, first bigint, stretch int, low int, bytes binary")


def _parts(first: np.ndarray, stretch: np.ndarray, low: np.ndarray, high: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(x.astype(np.int32)) for x in (first >> 32, stretch, low, high)]
    return pa.RecordBatch.from_arrays(columns, ["unit", "stretch", "low", "high"])


def _repeated(tables: list[pa.Table], window: int) -> pa.RecordBatch:
    """The parts of stretches (anchor, bytes, first), whole anchors in a row, that stand in stretches of a smaller ``first``."""
    table = pa.concat_tables(tables).combine_chunks()
    held, anchor = table["bytes"].chunk(0), table["anchor"].to_numpy()
    at = np.frombuffer(held.buffers()[1], dtype=np.int32)[held.offset:held.offset + len(held) + 1].astype(np.int64)
    data = np.frombuffer(held.buffers()[2], dtype=np.uint8)[at[0]:at[-1]]
    at -= at[0]
    # Each stretch ends in a 1, and the last one of an anchor in a 0.
    owner = np.repeat(np.arange(len(held)), np.diff(at) + 1)
    text = np.ones(len(owner), dtype=np.int64)
    end = at[1:] + np.arange(len(held))
    inside = np.ones(len(text), dtype=bool)
    inside[end] = False
    text[inside] = data.astype(np.int64) + 2
    last = np.append(anchor[1:] != anchor[:-1], True)
    text[end[last]] = 0
    order = suffix_arrays(text, np.append(0, end[last] + 1))
    order = order[order + window <= end[owner[order]]]  # where strings of full length start
    strings = np.lib.stride_tricks.sliding_window_view(np.where(inside, text - 2, 0).astype(np.uint8), window)
    new = np.ones(len(order), dtype=bool)
    for k in range(1, len(order), 100_000):
        some = strings[order[k - 1:k + 100_000]]
        new[k:k + 100_000] = (some[1:] != some[:-1]).any(axis=1)
    new[1:] |= anchor[owner[order[1:]]] != anchor[owner[order[:-1]]]
    rank = np.unique(table["first"].to_numpy(), return_inverse=True)[1]
    least = np.minimum.reduceat(rank[owner[order]], np.flatnonzero(new))[np.cumsum(new) - 1] if len(order) else rank[:0]
    gone = np.sort(order[least < rank[owner[order]]])
    # Neighbouring strings make one part.
    edge = np.flatnonzero(np.append(True, (np.diff(gone) > 1) | (owner[gone[1:]] != owner[gone[:-1]]))[:len(gone)])
    start, stop = gone[edge], gone[np.append(edge, len(gone))[1:].astype(np.int64) - 1]
    of = owner[start]
    low = start - at[of] - of
    return _parts(table["first"].to_numpy()[of], table["stretch"].to_numpy()[of], low, low + stop - start + window)


def _repeated_strings(first: np.ndarray, stretch: np.ndarray, low: np.ndarray, hashes: list[np.ndarray], window: int) -> pa.RecordBatch:
    """The same for single strings, by their hashes."""
    order = np.lexsort(hashes)
    first, stretch, low = first[order], stretch[order], low[order]
    new = _changes(*(h[order] for h in hashes))
    gone = np.minimum.reduceat(first, np.flatnonzero(new))[np.cumsum(new) - 1] < first
    return _parts(first[gone], stretch[gone], low[gone], low[gone] + window)


def _repeats(differing: DataFrame, window: int, most: int) -> DataFrame:
    """Parts (unit, stretch, low, high) of stretches that also stand in a stretch of an earlier document."""
    def frequent(table: pa.Table) -> pa.RecordBatch:
        data, size = _unpacked(table["bytes"], np.uint8)
        of, low, *hashes = _strings(data, size, window)
        return _repeated_strings(table["first"].to_numpy()[of], table["stretch"].to_numpy()[of], low, hashes, window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, size = [], 0
        for table, start in whole(batches, ["anchor", "string"]):
            single = pc.is_null(table["bytes"]).to_numpy()
            many = np.repeat(np.diff(np.append(start, len(table))) > most, np.diff(np.append(start, len(table))))
            if single.any():
                some = table.filter(pa.array(single))
                yield _repeated_strings(*(some[n].to_numpy() for n in ("first", "stretch", "low")), [some[n].to_numpy() for n in ("string", "anchor")], window)
            if (many & ~single).any():
                yield frequent(table.filter(pa.array(many & ~single)))
            table = table.filter(pa.array(~many & ~single))
            if len(table):
                tables.append(table)
                size += table.nbytes
            if size > TOGETHER:
                yield _repeated(tables, window)
                tables, size = [], 0
        if tables:
            yield _repeated(tables, window)

    rows = differing.repartition("anchor").sortWithinPartitions("anchor", "string")
    return rows.mapInArrow(run, "unit int, stretch int, low int, high int")


def _kept(units: DataFrame, known: DataFrame, window: int) -> DataFrame:
    """Each text without stretches that an earlier document has, and without the parts of others that ``known`` lists."""
    def run(docs: pa.Table, known: pa.Table) -> pa.Table:
        u = _unit(docs, window)
        s, at = u.found, u.found.at
        states, parts = known.filter(pc.is_valid(known["states"])), known.filter(pc.is_null(known["states"]))
        state = _unpacked(states.sort_by("bucket")["states"], np.uint8)[0]
        number = np.repeat(np.arange(len(u.first)), np.diff(u.start))  # of the stretches in ``u.order``
        copied = u.order[(state[number] == COPY) | (u.rank[s.text[u.order]] > u.first[number])]
        edge = np.zeros(len(s.data) + 1, dtype=np.int64)
        np.add.at(edge, s.begin[copied], 1)
        np.add.at(edge, s.end[copied], -1)
        stretch, low, high = (parts[n].to_numpy() for n in ("stretch", "low", "high"))
        times = u.start[stretch + 1] - u.start[stretch]
        begin = s.begin[u.order[ranges(u.start[stretch], times)]]
        np.add.at(edge, begin + np.repeat(low, times), 1)
        np.add.at(edge, begin + np.repeat(high, times), -1)
        covered = np.cumsum(edge)[:-1] > 0
        start = covered.copy()
        start[1:] &= ~covered[:-1]
        full = at[:-1][np.diff(at) > 0]
        start[full] = covered[full]
        removed, runs = (np.diff(np.append(0, np.cumsum(x))[at]) for x in (covered, start))
        kept = _packed(np.append(0, np.cumsum(np.diff(at) - removed)), s.data[~covered])
        return pa.table({"id": docs["id"], "kept": kept, "n_bytes": np.diff(at), "n_removed": removed, "n_spans": runs})

    return units.groupBy("unit").cogroup(known.groupBy("unit")).applyInArrow(
        run, f"id {dict(units.dtypes)['id']}, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")


def drop_copied_bytes(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", window: int = 50) -> DataFrame:
    """Per document: ``kept`` (binary), its bytes without copied ones, ``n_bytes``, ``n_removed`` and ``n_spans``, the runs removed.

    A byte of the UTF-8 text goes if it lies in a string of ``window`` bytes that
    also starts in a document of a smaller id. Strings are judged on the texts as
    given and never reach over the end of one, so the copy in the first document
    stays, and so do repeats within a document.

    A NULL text has no bytes. Rows without an id have no place in the order: they
    stay whole and take nothing from others. Rows that share an id take nothing
    from each other; they are handled in one task. ``window`` must be at least 24.
    """
    if window < ANCHOR + 4:
        raise ValueError(f"a string has at least {ANCHOR + 4} bytes")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    placed = rows.where("id IS NOT NULL")
    size = placed.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    count = size["bytes"] // UNIT + 1
    # All three uses take the texts from here, so that Spark moves them once; so do both uses of the states.
    units = _in_units(placed, count, size["rows"]).repartition("unit")
    states = _states(units, window, min(count, BUCKETS), MOST_TOGETHER).repartition("unit")
    repeats = _repeats(_differing(units, states, window), window, MOST)
    kept = _kept(units, states.unionByName(repeats, allowMissingColumns=True), window)
    others = rows.where("id IS NULL").select("id", F.col("text").cast("binary").alias("kept"), F.octet_length("text").cast("bigint").alias("n_bytes"),
                                             F.lit(0).cast("bigint").alias("n_removed"), F.lit(0).cast("bigint").alias("n_spans"))
    return kept.unionByName(others).withColumnRenamed("id", id_col)
