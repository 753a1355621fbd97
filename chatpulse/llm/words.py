"""Words and word shingles of whole texts as hashes, straight from Arrow's UTF-8 buffers.

A word is a run of bytes other than space and the controls 0x09 to 0x0D. Texts
are handled in slices of a few megabytes, so memory does not grow with a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000
SLICE_ROWS = 4096
SHINGLE_WORDS = 5

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers; the same value always gives the same result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and their inverses."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 2 * len(_powers[0]))
        step = np.full(size, _BASE, np.uint64)
        back = np.full(size, pow(_BASE, -1, 2**64), np.uint64)
        step[0] = back[0] = 1
        _powers = (np.cumprod(step, dtype=np.uint64), np.cumprod(back, dtype=np.uint64))
    return _powers


@dataclass
class Words:
    """The words of some texts: word i spans bytes starts[i]:ends[i] of data; text t has words first[t]:first[t + 1]."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        up, down = powers_to(len(self.data) + 1)
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * up[: len(self.data)], out=total[1:])
        return mix((total[self.ends] - total[self.starts]) * down[self.starts])


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each text starts; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def words(column: pa.Array) -> Words:
    """Split every text of a string column into words."""
    data, offsets = utf8(column)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SEPARATOR[data]
    begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[1:-1][edges]
    stops[edges - 1] = inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def shingles(found: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and where each text's runs start.

    A text of fewer words counts as one shingle; a text without words has none.
    """
    hashes, counts = found.hashes(), found.counts
    run = np.minimum(size, counts)
    n = np.where(counts > 0, counts - run + 1, 0)
    first = np.concatenate([[0], np.cumsum(n)])
    at = np.repeat(found.first[:-1] - first[:-1], n) + np.arange(first[-1])
    length = np.repeat(run, n)
    out = np.zeros(len(at), np.uint64)
    for j in range(size):
        more = length > j
        if more.all():
            out = out * np.uint64(_BASE) + hashes[at + j]
        else:
            out[more] = out[more] * np.uint64(_BASE) + hashes[at[more] + j]
    return mix(out), first


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most ``size_bytes`` of text, or a single longer text."""
    for batch in batches:
        sizes = np.diff(utf8(batch.column(column))[1])
        start, held = 0, 0
        for i, size in enumerate(sizes):
            if i > start and (held + size > size_bytes or i - start == SLICE_ROWS):
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if len(sizes) > start:
            yield batch.slice(start)


def lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """A list column: row t holds values[first[t]:first[t + 1]]."""
    if values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values))
