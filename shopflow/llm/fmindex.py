"""Repeated word passages found by backward search in compressed FM-indexes.

The passages that can repeat are dealt to shards by the key of their windows (see ``repeats.py``),
so equal windows always meet in one shard.  Each shard holds an FM-index: the Burrows-Wheeler
transform of its word sequence in a wavelet matrix of packed bits with rank counts.  Documents'
passages are streamed against it from right to left, many at once.  The matching length grows by
one word per step up to the threshold; then the last word is dropped before the next is added,
so every step needs one rank query per bit of the alphabet.

A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.bytetext import text_chunks, word_spans
from shopflow.llm.repeats import Shard, Unit, kept_symbols, repeated_ranges, tagged_texts, window_runs, with_ranges

MATCH_WORDS = 20
WORDS = Unit(words=True, window=MATCH_WORDS, gram=6)


class BitRanks:
    """Packed bits with the number of ones before each 64-bit word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        packed = np.concatenate([packed, np.zeros(16 - len(packed) % 8, np.uint8)])
        self.words = packed.view(np.uint64)
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.words), dtype=np.int32))

    def ones(self, at: np.ndarray) -> np.ndarray:
        """Ones among the first ``at`` bits."""
        word = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


class FmIndex:
    """Index of a sequence of symbols for patterns of up to ``depth`` symbols.

    Symbols are 1..alphabet-1; 0 only separates, and follows the last one."""

    def __init__(self, symbols: np.ndarray, alphabet: int, depth: int):
        n = len(symbols)
        rank, reach = symbols.astype(np.int64), 1
        by_reach = {1: rank}
        while reach < depth:  # order by 2, 4, 8, ... symbols
            following = np.zeros(n, np.int64)
            following[: n - reach] = rank[reach:] + 1
            joined = rank * (n + alphabet + 1) + following
            rows = np.argsort(joined, kind="stable")
            ranked = joined[rows]
            rank = np.empty(n, np.int64)
            rank[rows] = np.cumsum(np.append(False, ranked[1:] != ranked[:-1]))
            reach *= 2
            by_reach[reach] = rank
        self.rows = rows = np.argsort(rank, kind="stable") if reach == 1 else rows
        self.ranks = by_reach
        last = symbols[rows - 1]  # the symbol before each suffix; the first suffix wraps round
        self.first = np.searchsorted(np.sort(symbols), np.arange(alphabet + 1))
        self.levels: list[tuple[BitRanks, int]] = []
        self.bits = max(1, int(alphabet - 1).bit_length())
        for level in reversed(range(self.bits)):
            ones = (last >> level & 1).astype(bool)
            self.levels.append((BitRanks(ones), int(n - ones.sum())))
            last = np.concatenate([last[~ones], last[ones]])
        every = np.arange(alphabet)
        self.origin = self._descend(every, np.zeros(alphabet, np.int64))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, (ranks, zeros) in zip(reversed(range(self.bits)), self.levels):
            ones = ranks.ones(at)
            at = np.where(symbol >> level & 1, zeros + ones, at - ones)
        return at

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row intervals of the patterns with ``symbol`` put in front."""
        base = self.first[symbol] - self.origin[symbol]
        return base + self._descend(symbol, low), base + self._descend(symbol, high)

    def groups(self, depth: int) -> np.ndarray:
        """Where rows that share their first ``depth`` symbols begin, with the number of rows."""
        reach = 1 << (depth.bit_length() - 1)
        rank = self.ranks[reach]
        second = np.minimum(self.rows + depth - reach, len(rank) - 1)
        a, b = rank[self.rows], rank[second]
        new = np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))
        return np.append(np.flatnonzero(new), len(rank))


def _earlier_windows(shard: Shard) -> tuple[np.ndarray, np.ndarray]:
    """Segment and offset of every window whose words also start at an earlier place."""
    n = len(shard.at) - 1
    length = np.diff(shard.at)
    owner = np.repeat(np.arange(n), length)
    vocabulary, words = np.unique(shard.symbols, return_inverse=True)
    # One symbol 0 ends each segment, so no match runs on into the next; some follow the last.
    text = np.zeros(len(words) + n + 2 * MATCH_WORDS, np.int64)
    spot = np.arange(len(words)) + owner
    text[spot] = words + 1
    index = FmIndex(text, len(vocabulary) + 1, MATCH_WORDS)
    place = np.full(len(text), np.iinfo(np.int64).max)
    place[spot] = (shard.document[owner] << 40) + shard.begin[owner] + np.arange(len(words)) - shard.at[owner]
    shorter, full = index.groups(MATCH_WORDS - 1), index.groups(MATCH_WORDS)
    earliest = np.minimum.reduceat(place[index.rows], full[:-1])

    lanes = np.argsort(-length, kind="stable")
    end = spot[shard.at[1:] - 1]
    low, high = np.zeros(n, np.int64), np.full(n, len(text))
    found_segment, found_offset = [], []
    for step in range(int(length.max(initial=0))):
        lanes = lanes[: np.searchsorted(-length[lanes], -step, "left")]
        if step >= MATCH_WORDS:  # drop the last word of the match
            group = np.searchsorted(shorter, low[lanes], "right") - 1
            low[lanes], high[lanes] = shorter[group], shorter[group + 1]
        at = end[lanes] - step
        low[lanes], high[lanes] = index.extend(text[at], low[lanes], high[lanes])
        if step >= MATCH_WORDS - 1:
            first = earliest[np.searchsorted(full, low[lanes], "right") - 1]
            repeated = first < place[at]
            found_segment.append(lanes[repeated])
            found_offset.append(length[lanes[repeated]] - 1 - step)
    if not found_segment:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(found_segment), np.concatenate(found_offset)


def without_earlier_passages(docs: DataFrame) -> DataFrame:
    """Remove every word covered by 20 consecutive words that also start earlier: in a document
    with a lower doc_id, or before in the same one.

    Returns doc_id, n_words, n_removed and kept (the other words, joined by spaces)."""
    texts = tagged_texts(docs)
    runs = window_runs(texts, WORDS)
    keys = (
        runs.groupBy("key")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.when(F.min("content") == F.max("content"), F.min("content")).alias("content"),
        )
        .where("n > 1")
    )
    ranges = repeated_ranges(texts, runs, keys, WORDS, _earlier_windows, True)

    def remove(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            lists = batch.column(2)
            for first, last, data, offsets in text_chunks(batch.column(1)):
                starts, ends, at = word_spans(data, offsets)
                removed, texts_kept = [], []
                for i in range(first, last):
                    a, b = int(at[i - first]), int(at[i - first + 1])
                    keep = np.ones(b - a, bool)
                    if lists[i].is_valid:
                        found = lists[i].values
                        keep = kept_symbols(b - a, np.column_stack([found.field(0).to_numpy(), found.field(1).to_numpy()]))
                    removed.append(int(b - a - keep.sum()))
                    text = data[offsets[i - first] : offsets[i - first + 1]].tobytes()
                    if removed[-1]:
                        low, high = starts[a:b][keep] - offsets[i - first], ends[a:b][keep] - offsets[i - first]
                        texts_kept.append(b" ".join([text[x:y] for x, y in zip(low.tolist(), high.tolist())]))
                    else:
                        texts_kept.append(b" ".join(text.split()))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, last - first),
                        pa.array(np.diff(at)),
                        pa.array(removed, pa.int64()),
                        pa.array(texts_kept, pa.binary()).cast(pa.string()),
                    ],
                    names=["doc_id", "n_words", "n_removed", "kept"],
                )

    return with_ranges(texts, ranges).select("doc_id", "text", "ranges").mapInArrow(
        remove, "doc_id bigint, n_words bigint, n_removed bigint, kept string"
    )


def earlier_passages_job(spark, folder: str) -> DataFrame:
    """What remains of every document without passages seen earlier, as a digest."""
    cleaned = without_earlier_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
