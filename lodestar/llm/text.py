"""Vectorised word and shingle hashing over Arrow string columns.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. All of those are single bytes in UTF-8, so words can
be cut from the raw column buffer without decoding it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed at a time; bounds a task's memory, not a document's length.
CHUNK_BYTES = 2 << 20

_U = np.uint64
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijective scramble of 64-bit integers; each seed gives another order."""
    x = x ^ _U(seed * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]
_POWERS = np.ones(1, np.uint64)


def _powers(n: int) -> np.ndarray:
    global _POWERS
    if len(_POWERS) < n:
        step = np.full(2 * n, 0x9E3779B97F4A7C15, np.uint64)
        step[0] = 1
        _POWERS = np.cumprod(step, dtype=np.uint64)
    return _POWERS


def row_chunks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``CHUNK_BYTES`` of ``column``, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + CHUNK_BYTES, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and where each text's words start and end.

    Text ``i`` owns ``hashes[offsets[i]:offsets[i + 1]]``; null counts as empty.
    ``lower`` treats A to Z as a to z and leaves every other letter alone.
    """
    data = pc.fill_null(texts, "").cast(pa.large_string())
    data = pa.concat_arrays([data])  # a slice keeps its parent's buffer otherwise
    bounds = np.frombuffer(data.buffers()[1], np.int64)[data.offset : data.offset + len(data) + 1]
    if not len(data) or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint64), np.zeros(len(data) + 1, np.int64)
    raw = np.frombuffer(data.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    inside = ~_SPACE[raw]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < len(raw)]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    offsets = np.searchsorted(starts, bounds)
    if not len(starts):
        return np.zeros(0, np.uint64), offsets
    at = np.flatnonzero(inside)
    firsts = np.searchsorted(at, starts)
    lengths = np.diff(np.append(firsts, len(at)))
    place = np.arange(len(at)) - np.repeat(firsts, lengths)
    values = (_BYTE_LOWER if lower else _BYTE)[raw[at]] * _powers(int(lengths.max()))[place]
    return mix(np.add.reduceat(values, firsts) + lengths.astype(np.uint64)), offsets


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words; a shorter text is one run, no words give none."""
    if len(words) < size:
        size = max(1, len(words))
    out = np.zeros(len(words) - size + 1 if len(words) else 0, np.uint64)
    for i in range(size if len(words) else 0):
        out = out * _U(0xD6E8FEB86659FD93) + words[i : i + len(out)]
    return mix(out)
