"""Hashes of words and word sequences for whole Arrow columns of text, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and carriage return.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

SLICE_BYTES = 1_000_000

# Any odd number has an inverse modulo 2^64, which moves a sum of powers to the start of a word.
_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def spans(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each pair of bounds, from one running sum."""
    n = len(values) + 1
    if len(_powers[0]) < n or len(_powers[0]) > max(n, 8 * SLICE_BYTES):
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, SLICE_BYTES), base, dtype=np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    sums = np.zeros(n, dtype=np.uint64)
    np.cumsum(values * _powers[0][:n - 1], dtype=np.uint64, out=sums[1:])
    return mixed((sums[end] - sums[start]) * _powers[1][start] + (end - start).astype(np.uint64))


class Words(NamedTuple):
    """``hashes`` of all words; the words of text i are those from ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray

    def grams(self, k: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every ``k`` consecutive words of a text, and where each text's begin.

        With ``short``, a text of fewer words has one, of all its words.
        """
        n = np.diff(self.first)
        count = np.maximum(n - k + 1, (n > 0) if short else 0)
        begin = np.concatenate([[0], np.cumsum(count)])
        start = np.arange(begin[-1]) + np.repeat(self.first[:-1] - begin[:-1], count)
        return spans(self.hashes, start, start + np.repeat(np.minimum(n, k), count)), begin


def offsets(texts: pa.Array) -> np.ndarray:
    """Where each text of a string column starts in its data, and where the last one ends."""
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], dtype=width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)


def slices(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Runs of rows whose sizes add up to about ``most``; a larger row may stand alone."""
    groups = np.cumsum(sizes) // most
    edges = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(sizes)]
    return (slice(a, b) for a, b in zip(edges, edges[1:], strict=False) if b > a)


def words(texts: pa.Array) -> Words:
    """The words of each text of a string column without NULLs."""
    at = offsets(texts)
    if at[-1] == at[0]:
        return Words(np.zeros(0, dtype=np.uint64), np.zeros(len(at), dtype=np.int64))
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[at[0]:at[-1]]
    at = at - at[0]
    word = np.zeros(len(data) + 2, dtype=bool)
    word[1:-1] = ~SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[at] = True
    start = np.flatnonzero(word[1:-1] & (edge[:-1] | ~word[:-2]))
    end = np.flatnonzero(word[1:-1] & (edge[1:] | ~word[2:])) + 1
    return Words(spans(data.astype(np.uint64) + np.uint64(1), start, end), np.searchsorted(start, at))
