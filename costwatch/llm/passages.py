"""Removing passages that also stand earlier in the corpus.

Passages of ``window`` words are compared by hashes of their words; no suffix
tree is built, since repeats of one fixed length need none. Passages are first
grouped by a short prefix: of the sequences of eight words within a passage, the
least by hash. Equal passages share it, so where only one document has that
sequence no passage can repeat. What remains is grouped by the hash of the full
passage, which divides even a sequence that a third of all documents share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costwatch.llm.words import SLICE_BYTES, Words, mixed, offsets, slices, words

PREFIX = 8


def _windows(w: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For every passage of every text: the index of its first prefix, and its text."""
    count = np.maximum(np.diff(w.first) - window + 1, 0)
    text = np.repeat(np.arange(len(count)), count)
    prefixes = np.maximum(np.diff(w.first) - PREFIX + 1, 0)
    shift = (np.cumsum(prefixes) - prefixes) - (np.cumsum(count) - count)
    return np.arange(len(text)) + shift[text], text


def _least(prefixes: np.ndarray, at: np.ndarray, window: int) -> np.ndarray:
    """The least prefix within each passage."""
    least = prefixes[at]
    for k in range(1, window - PREFIX + 1):
        np.minimum(least, prefixes[at + k], out=least)
    return least


def _lists(values: np.ndarray, text: np.ndarray, n: int) -> pa.Array:
    """A list per text of ``values``, whose texts are ascending."""
    return pa.ListArray.from_arrays(np.searchsorted(text, np.arange(n + 1)).astype(np.int32), pa.array(values.view(np.int64)))


def _in_text(values: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Values made different between texts, to look up all texts of a slice at once."""
    return mixed(values ^ mixed(text.astype(np.uint64)))


def _listed(lists: pa.Array) -> np.ndarray:
    text = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    return _in_text(lists.flatten().to_numpy().view(np.uint64), text)


def _distinct(values: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The rows that hold the first of equal values of a text."""
    return np.sort(np.unique(_in_text(values, text), return_index=True)[1])


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(np.diff(offsets(batch["text"])), SLICE_BYTES):
            yield batch.slice(part.start, part.stop - part.start)


def _prefixes(docs: DataFrame, window: int) -> DataFrame:
    """Rows (id, prefix): the least prefix of each passage, once per text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            w = words(part["text"])
            at, text = _windows(w, window)
            least = _least(w.grams(PREFIX)[0], at, window)
            first = _distinct(least, text)
            yield pa.RecordBatch.from_arrays([part["id"], _lists(least[first], text[first], len(part))], ["id", "prefixes"])

    return docs.mapInArrow(run, f"id {dict(docs.dtypes)['id']}, prefixes array<bigint>").select("id", F.explode("prefixes").alias("prefix"))


def _candidates(docs: DataFrame, window: int) -> DataFrame:
    """Rows (id, passage): passages whose least prefix is in ``shared``, once per text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            part = part.filter(pa.array(np.diff(part["shared"].offsets.to_numpy()) > 0))
            if not len(part):
                continue
            w = words(part["text"])
            at, text = _windows(w, window)
            least = _least(w.grams(PREFIX)[0], at, window)
            some = np.flatnonzero(np.isin(_in_text(least, text), _listed(part["shared"])))
            passages, text = w.grams(window)[0][some], text[some]
            first = _distinct(passages, text)
            yield pa.RecordBatch.from_arrays([part["id"], _lists(passages[first], text[first], len(part))], ["id", "passages"])

    return docs.mapInArrow(run, f"id {dict(docs.dtypes)['id']}, passages array<bigint>").select("id", F.explode("passages").alias("passage"))


def _kept(docs: DataFrame, window: int) -> DataFrame:
    """Each text without the words of passages that are in ``earlier`` or stand earlier in the text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            w = words(part["text"])
            _, text = _windows(w, window)
            passages = w.grams(window)[0]
            again = np.isin(_in_text(passages, text), _listed(part["earlier"]))
            later = np.ones(len(passages), dtype=bool)
            later[_distinct(passages, text)] = False
            start = np.flatnonzero(again | later)
            start += (w.first[:-1] - np.searchsorted(text, np.arange(len(part))))[text[start]]
            edge = np.zeros(len(w.hashes) + 1, dtype=np.int64)
            np.add.at(edge, start, 1)
            np.add.at(edge, start + window, -1)
            covered = np.cumsum(edge)[:-1] > 0
            total = np.concatenate([[0], np.cumsum(covered)])
            removed = total[w.first[1:]] - total[w.first[:-1]]
            kept = []
            for value, n, a, b in zip(part["text"], removed.tolist(), w.first[:-1].tolist(), w.first[1:].tolist(), strict=True):
                tokens = value.as_buffer().to_pybytes().split()
                kept.append(b" ".join(tokens if not n else [t for t, out in zip(tokens, covered[a:b].tolist(), strict=True) if not out]))
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(kept, pa.binary()).cast(pa.string()), pa.array(np.diff(w.first)), pa.array(removed)],
                                             ["id", "kept", "n_words", "n_removed"])

    return docs.mapInArrow(run, f"id {dict(docs.dtypes)['id']}, kept string, n_words bigint, n_removed bigint")


def drop_repeats(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", window: int = 20) -> DataFrame:
    """Per document: ``kept``, its words without repeated passages, ``n_words`` and ``n_removed``.

    Words are what ASCII white space separates. A word goes if it lies in a
    passage of ``window`` words that also starts earlier: in a document of a smaller
    id, or further up in the same one. Passages are judged on the texts as given,
    so the first copy of each stays. ``kept`` joins the remaining words by single spaces.

    A NULL text has no words. Rows without an id have no place in the order and
    lose only what repeats within them; so do rows that share an id, between
    each other. ``window`` must be at least eight.
    """
    if window < PREFIX:
        raise ValueError(f"a passage has at least {PREFIX} words")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    none = F.array().cast("array<bigint>")

    def joined(small: DataFrame, name: str) -> DataFrame:
        # Both joins move the texts alike, so that Spark moves them once; only the lists are held in memory.
        listed = small.groupBy("id").agg(F.collect_list(small.columns[-1]).alias(name))
        return rows.join(listed.hint("shuffle_hash"), "id", "left").select("id", "text", F.coalesce(name, none).alias(name))

    prefixes = _prefixes(rows, window)
    shared = prefixes.groupBy("prefix").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("prefix")
    passages = _candidates(joined(prefixes.join(shared, "prefix").select("id", "prefix"), "shared"), window)
    first = passages.groupBy("passage").agg(F.min("id").alias("first"))
    earlier = passages.join(first, "passage").where("id > first").select("id", "passage")
    return _kept(joined(earlier, "earlier"), window).withColumnRenamed("id", id_col)
