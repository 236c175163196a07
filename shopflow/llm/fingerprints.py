"""Document fingerprints by context-triggered piecewise hashing.

A rolling hash over seven bytes ends a chunk wherever it is a multiple of the block size, so
chunk limits depend on the nearby text only and an edit changes few chunks.  Each chunk gives one
character.  A fingerprint is ``size:chunks:chunks at double size``; the block size is the least
power of two, 4 or more, that gives a text about 64 chunks or fewer.  Two fingerprints are compared by
edit distance where their block sizes allow it.

A null text is empty.  Equal texts have equal fingerprints, whatever row or table they are in.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.bytetext import BYTE_VALUES, gram_hashes, prefix_sums, text_chunks, word_hashes

CONTEXT = 7
CHUNKS = 64
_ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)


def _fingerprints(column: pa.Array) -> list[str]:
    out = []
    for _, _, data, offsets in text_chunks(column):
        rolling = gram_hashes(prefix_sums(BYTE_VALUES[data]), CONTEXT) >> np.uint64(8)
        sizes, limits = [], []
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            size = 4
            while size * CHUNKS < b - a:
                size *= 2
            sizes.append(size)
            own = rolling[a : max(a, b - CONTEXT)]
            ends = np.flatnonzero(own & np.uint64(size - 1) == 0)
            wide = ends[own[ends] & np.uint64(2 * size - 1) == 0]
            for found in (ends, wide):
                limits.append(np.concatenate([[a], found + a + CONTEXT, [b]] if b > a else [[a]]))
        begins = np.concatenate([x[:-1] for x in limits])
        ends = np.concatenate([x[1:] for x in limits])
        hashes = word_hashes(data, begins, ends)
        characters = _ALPHABET[(hashes >> np.uint64(20) & np.uint64(63)).astype(np.int64)].tobytes().decode()
        at = np.cumsum([0, *(len(x) - 1 for x in limits)]).tolist()
        for i, size in enumerate(sizes):
            out.append(f"{size}:{characters[at[2 * i]:at[2 * i + 1]]}:{characters[at[2 * i + 1]:at[2 * i + 2]]}")
    return out


def with_fingerprints(df: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Add a fingerprint for each (text column, new column); the text columns are dropped, as they
    need not leave the task."""
    texts = [text for text, _ in columns]
    rest = [f for f in df.schema.fields if f.name not in texts]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest), *(f"`{new}` string" for _, new in columns)])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = [batch.column(i) for i in range(len(rest))]
            arrays += [pa.array(_fingerprints(batch.column(len(rest) + i)), pa.string()) for i in range(len(columns))]
            yield pa.RecordBatch.from_arrays(arrays, names=[*(f.name for f in rest), *(new for _, new in columns)])

    return df.select(*[F.col(f"`{f.name}`") for f in rest], *[F.col(f"`{t}`") for t in texts]).mapInArrow(add, schema)


def likeness(fingerprint: Column, other: Column) -> Column:
    """0 (nothing alike) to 1 (equal) for two fingerprints, by edit distance of the chunk
    characters at a block size that both have; 0 if they have none in common."""
    a, b = F.split(fingerprint, ":"), F.split(other, ":")

    def alike(x: Column, y: Column) -> Column:
        longest = F.greatest(F.char_length(x), F.char_length(y), F.lit(1))
        return F.lit(1.0) - F.levenshtein(x, y) / longest

    size, other_size = a[0].cast("bigint"), b[0].cast("bigint")
    return (
        F.when(fingerprint == other, 1.0)
        .when(size == other_size, F.greatest(alike(a[1], b[1]), alike(a[2], b[2])))
        .when(size == 2 * other_size, alike(a[1], b[2]))
        .when(2 * size == other_size, alike(a[2], b[1]))
        .otherwise(0.0)
    )
