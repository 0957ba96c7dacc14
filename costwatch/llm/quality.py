"""A quality classifier that adds up lookup tables: one per feature and one per pair of features.

Shallow trees are fitted to the residuals of one feature after the other, in
turns and in small steps, and added to that feature's table; then the same for
the pairs of features that still explain most. A text's score is the sum of one
bin per table, so each feature's share in a decision can be read off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costwatch.llm.words import SLICE_BYTES, offsets, slices, words

FEATURES = ("log_bytes", "log_words", "word_bytes", "upper", "digits", "stops", "signs", "beyond_ascii", "lines",
            "distinct_words", "repeated_words", "distinct_trigrams")

# Labelled texts that the fit sees at most: a sample by hash, held by the driver as one row of numbers each.
SAMPLE = 50_000
BINS, COARSE, PAIRS, TURNS, RATE = 64, 8, 8, 200, 0.1

_KINDS = np.zeros((6, 256), dtype=bool)
_KINDS[0, 65:91] = True
_KINDS[1, 48:58] = True
_KINDS[2, [ord(c) for c in ".,;:?"]] = True
_KINDS[3, [b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:?"]] = True
_KINDS[4, 192:] = True  # the first byte of each character beyond ASCII
_KINDS[5, 10] = True


def _distinct(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The share of distinct values in each text; 1 without any."""
    count = np.diff(first)
    text = np.repeat(np.arange(len(count), dtype=np.uint64), count)
    keys = np.unique((text << np.uint64(40)) | (hashes >> np.uint64(24)))
    return np.where(count > 0, np.bincount((keys >> np.uint64(40)).astype(np.int64), minlength=len(count)) / np.maximum(count, 1), 1.0)


def measure(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES per text of a string column without NULLs."""
    at = offsets(texts)
    size = np.diff(at)
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[at[0]:at[-1]]
    at = at - at[0]
    shares = []
    for kind in _KINDS:
        total = np.concatenate([[0], np.cumsum(kind[data])])
        shares.append((total[at[1:]] - total[at[:-1]]) / np.maximum(size, 1))
    w = words(texts)
    n = np.diff(w.first)
    same = np.concatenate([[0, 0], np.cumsum(w.hashes[1:] == w.hashes[:-1])])[:len(w.hashes) + 1]
    # The first word of a text has none before it.
    repeated = np.where(n > 0, same[w.first[1:]] - same[np.minimum(w.first[:-1] + 1, len(w.hashes))], 0)
    return np.column_stack([np.log1p(size), np.log1p(n), size / np.maximum(n, 1), *shares,
                            _distinct(w.hashes, w.first), repeated / np.maximum(n, 1), _distinct(*w.grams(3))]).astype(np.float32)


@dataclass(frozen=True)
class Model:
    """``edges`` between the bins of each feature, their ``tables``, and a table per pair of features on coarser bins."""

    start: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    coarse: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        total = np.full(len(x), self.start)
        for j, (edges, table) in enumerate(zip(self.edges, self.tables, strict=True)):
            total += table[np.searchsorted(edges, x[:, j], side="right")]
        bins = [np.searchsorted(edges, x[:, j], side="right") for j, edges in enumerate(self.coarse)] if self.pairs else []
        for (i, j), table in self.pairs.items():
            total += table[bins[i], bins[j]]
        return 1 / (1 + np.exp(-total))


def _edges(x: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(x, np.arange(1, bins) / bins)).astype(np.float32)


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1.0)


def _tree(g: np.ndarray, h: np.ndarray, leaves: int = 3) -> np.ndarray:
    """A tree over ordered bins with sums of gradients and curvatures: the value of each bin."""
    cuts = [0, len(g)]
    cg, ch = np.append(0, np.cumsum(g)), np.append(0, np.cumsum(h))
    for _ in range(leaves - 1):
        best = (1e-9, None)
        for a, b in zip(cuts, cuts[1:], strict=False):
            if b - a > 1:
                k = np.arange(a + 1, b)
                gain = _gain(cg[k] - cg[a], ch[k] - ch[a]) + _gain(cg[b] - cg[k], ch[b] - ch[k]) - _gain(cg[b] - cg[a], ch[b] - ch[a])
                best = max(best, (float(gain.max()), int(k[gain.argmax()])), key=lambda found: found[0])
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    value = [(cg[b] - cg[a]) / (ch[b] - ch[a] + 1.0) for a, b in zip(cuts, cuts[1:], strict=False)]
    return np.repeat(value, np.diff(cuts))


def _quarters(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of a two-way table into four quarters: its gain and the value of each bin."""
    cg, ch = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (g, h))
    best, out = 0.0, np.zeros_like(g)
    for i in range(1, g.shape[0]):
        for j in range(1, g.shape[1]):
            corners = [(slice(0, i), slice(0, j), cg[i, j], ch[i, j]),
                       (slice(0, i), slice(j, None), cg[i, -1] - cg[i, j], ch[i, -1] - ch[i, j]),
                       (slice(i, None), slice(0, j), cg[-1, j] - cg[i, j], ch[-1, j] - ch[i, j]),
                       (slice(i, None), slice(j, None), cg[-1, -1] - cg[i, -1] - cg[-1, j] + cg[i, j], ch[-1, -1] - ch[i, -1] - ch[-1, j] + ch[i, j])]
            gain = sum(_gain(x, y) for _, _, x, y in corners)
            if gain > best:
                best, out = gain, np.zeros_like(g)
                for a, b, x, y in corners:
                    out[a, b] = x / (y + 1.0)
    return best, out


def fit(x: np.ndarray, y: np.ndarray) -> Model:
    """A model of the labels ``y`` (0 or 1) by rows of features; a constant one where all labels agree."""
    mean = (y.sum() + 0.5) / (len(y) + 1)
    start = float(np.log(mean / (1 - mean)))
    if not len(y) or y.min() == y.max():
        return Model(start, [], [], [], {})
    edges = [_edges(c, BINS) for c in x.T]
    bins = [np.searchsorted(e, c, side="right") for e, c in zip(edges, x.T, strict=True)]
    tables = [np.zeros(len(e) + 1) for e in edges]
    total = np.full(len(y), start)

    def sums(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(at, y - p, size), np.bincount(at, p * (1 - p), size)

    for _ in range(TURNS):
        for at, table in zip(bins, tables, strict=True):
            step = RATE * _tree(*sums(at, len(table)))
            table += step
            total += step[at]

    coarse = [_edges(c, COARSE) for c in x.T]
    rough = [np.searchsorted(e, c, side="right") for e, c in zip(coarse, x.T, strict=True)]

    def cell(i: int, j: int) -> tuple[np.ndarray, tuple[int, int]]:
        return rough[i] * (len(coarse[j]) + 1) + rough[j], (len(coarse[i]) + 1, len(coarse[j]) + 1)

    def quarters(i: int, j: int) -> tuple[float, np.ndarray]:
        at, shape = cell(i, j)
        return _quarters(*(s.reshape(shape) for s in sums(at, shape[0] * shape[1])))

    ranked = sorted(combinations(range(x.shape[1]), 2), key=lambda p: -quarters(*p)[0])[:PAIRS]
    pairs = {p: np.zeros(cell(*p)[1]) for p in ranked}
    for _ in range(TURNS // 8):
        for p, table in pairs.items():
            step = RATE * quarters(*p)[1]
            table += step
            total += step.ravel()[cell(*p)[0]]
    return Model(start, edges, tables, coarse, pairs)


def train(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
          sample: int = SAMPLE) -> Model:
    """A model learnt from the whole texts of at most ``sample`` labelled documents, chosen by a hash of their ids.

    Rows without a label of 0 or 1, and labels of unknown documents, are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(np.diff(offsets(batch["text"])), SLICE_BYTES):
                x = measure(batch["text"][part])
                rows = pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), x.ravel())
                yield pa.RecordBatch.from_arrays([batch["id"][part], batch["y"][part], rows], ["id", "y", "x"])

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("y")).where("y IN (0, 1)")
    order = [F.xxhash64("id"), F.col("id"), F.col("y")]
    # The sample is chosen by ids alone, so that no other text is read for it, and is small enough to broadcast.
    chosen = known.join(texts.select("id"), "id", "left_semi").orderBy(*order).limit(sample)
    fields = [T.StructField("id", docs.schema[id_col].dataType), T.StructField("y", T.IntegerType()), T.StructField("x", T.ArrayType(T.FloatType()))]
    measured = texts.join(F.broadcast(chosen), "id").select("id", "y", "text").mapInArrow(run, T.StructType(fields))
    rows = measured.orderBy(*order, "x").limit(sample).select("x", "y").toArrow()
    x = rows["x"].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    return fit(x, rows["y"].to_numpy().astype(np.float64))


def score(docs: DataFrame, model: Model, *, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that the whole text is of good quality.

    All columns pass through; one named ``score`` is replaced. A NULL text is scored as an empty one.
    """
    docs = docs.drop("score")
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.columns[names.index(text_col)]
            texts = texts.fill_null("") if texts.null_count else texts
            scores = [model.score(measure(texts[part])) for part in slices(np.diff(offsets(texts)), SLICE_BYTES)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([np.zeros(0), *scores]))], [*names, "score"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))
