"""Vectorised work on the UTF-8 bytes of text columns, for use inside Arrow tasks.

A batch of texts is one byte array plus offsets.  Word limits, hashes and window minima are
computed for all texts of a chunk at once with numpy, so a task holds a few arrays of the
chunk's size and never one Python object per word.  Hashes depend only on the bytes, so they
agree between tasks, runs and machines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are handled in chunks of about this many bytes; a longer text is a chunk of its own.
CHUNK_BYTES = 1 << 18

#: Bytes that separate words: space, tab, newline, vertical tab, form feed, carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> _U(32))
    x *= _U(0xD6E8FEB86659FD93)
    x ^= x >> _U(32)
    return x


BYTE_VALUES = mix(mix(np.arange(1, 257, dtype=np.uint64) * _U(_MULTIPLIER)))
_FOLDED_VALUES = BYTE_VALUES.copy()
_FOLDED_VALUES[ord("A") : ord("Z") + 1] = BYTE_VALUES[ord("a") : ord("z") + 1]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the multiplier and of its inverse, kept for the life of the worker."""
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        for i, factor in enumerate((_MULTIPLIER, _INVERSE)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def text_chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a string column into chunks of whole texts.

    Yields (first row, row after the last, bytes, offsets); the offsets start at 0 and have one
    entry more than the chunk has rows.  A null text is empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    rows = len(column)
    if not rows:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + rows + 1]
    data = np.frombuffer(data_buffer or b"", np.uint8)
    first = 0
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        last = min(last, rows)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in a chunk, and for each text the index of its first word
    (with the number of words at the end).  Words never run from one text into the next."""
    if not len(data):
        empty = np.zeros(0, np.int64)
        return empty, empty, np.zeros(len(offsets), np.int64)
    inside = ~separators[data]
    starts_here = inside.copy()
    starts_here[1:] &= ~inside[:-1]
    ends_here = inside.copy()
    ends_here[:-1] &= ~inside[1:]
    limits = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts_here[limits] = inside[limits]
    ends_here[limits[1:] - 1] = inside[limits[1:] - 1]
    starts = np.flatnonzero(starts_here)
    ends = np.flatnonzero(ends_here) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each word's bytes, with A-Z taken as a-z if ``fold_case``."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED_VALUES if fold_case else BYTE_VALUES)[data] * powers[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def prefix_sums(symbols: np.ndarray) -> np.ndarray:
    """Running polynomial hash of a symbol sequence, from which ``gram_hashes`` takes any run."""
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * _power_tables(len(symbols) + 1)[0][:-1], out=sums[1:])
    return sums


def gram_hashes(sums: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive symbols; one entry per start."""
    if len(sums) <= length:
        return np.zeros(0, np.uint64)
    out = sums[length:] - sums[:-length]
    out *= _power_tables(len(sums))[1][: len(out)]
    return mix(out)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values; one entry per start."""
    if len(values) < width:
        return values[:0]
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def list_column(values: np.ndarray, width: int) -> pa.Array:
    """A list column whose rows hold ``width`` values each."""
    offsets = np.arange(0, len(values) + 1, width, dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def binary_column(values: np.ndarray, limits: np.ndarray) -> pa.Array:
    """A binary column; row i holds the bytes of ``values[limits[i]:limits[i + 1]]``."""
    offsets = (np.asarray(limits, np.int64) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(np.ascontiguousarray(values).tobytes())],
    )
