"""Passages that occur more than once, at any place of a large corpus.

A window is a fixed number of consecutive symbols (bytes or words) of one text.  Comparing all
windows would move many times the corpus, so neighbouring windows are handled together: the least
hash of the short grams in a window is the window's key, equal windows have equal keys, and
consecutive windows with one key form a run.  A run is one small record (key, hash of its whole
content, document, place).

* Runs whose key occurs once in the corpus hold no repeated window.  Most runs end here.
* If all runs of a key have the same content, all their windows are repeated.
* Otherwise one run per content is cut out of its text and the windows of a key are compared
  with each other: keys with few runs within a task each, crowded keys as rows of windows spread
  over all tasks.

The result is exact, for every window of every text.  Rows with equal doc_id and equal text count
as copies that start at the same place; rows with equal doc_id and different texts are different
documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.bytetext import (
    BYTE_VALUES,
    binary_column,
    gram_hashes,
    mix,
    prefix_sums,
    sliding_minimum,
    text_chunks,
    word_hashes,
    word_spans,
)
from shopflow.llm.storage import stored

#: Keys with more runs than this are compared as rows of windows.
CROWDED = 50_000
#: Cut-out texts that a task compares at a time, in bytes; a key's runs stay together.
SHARD_BYTES = 4 << 20
# A place holds 15 bits that tell rows of one doc_id apart, 40 bits of the run's first symbol and
# 8 bits of its number of windows less one.
_START_BITS, _COUNT_BITS = 40, 8
_MARK = -1
RUNS = "key bigint, content bigint, doc_id bigint, place bigint"
_RANGES = "doc_id bigint, tag int, begin bigint, end bigint"


@dataclass(frozen=True)
class Unit:
    """What a window is made of: ``window`` symbols, with keys from grams of ``gram`` symbols."""

    words: bool
    window: int
    gram: int

    def symbols(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbol hashes of a chunk and where each text's symbols start (with the end)."""
        if not self.words:
            return BYTE_VALUES[data], offsets
        starts, ends, at = word_spans(data, offsets)
        return word_hashes(data, starts, ends), at


def tagged_texts(docs: DataFrame, *more: Column) -> DataFrame:
    """doc_id, tag (tells rows of one doc_id apart) and text, with ``more`` columns."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        F.col("doc_id").cast("bigint"), (F.crc32(text.cast("binary")) % 32768).cast("int").alias("tag"), text.alias("text"), *more
    )


def _close_twins(grams: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Keys whose gram stands at two places so close that one run may hold equal windows."""
    reach = len(grams) - len(keys)
    padded = np.full(len(keys) + 2 * reach, np.iinfo(np.uint64).max)
    padded[reach : reach + len(keys)] = ~keys
    chosen = np.flatnonzero(~sliding_minimum(padded, reach + 1) == grams)
    order = np.argsort(grams[chosen], kind="stable")
    value, at = grams[chosen][order], chosen[order]
    twin = (value[1:] == value[:-1]) & (at[1:] - at[:-1] <= 2 * (reach + 1))
    return np.unique(value[1:][twin])


def _in_byte_order(data: np.ndarray, grams: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Keys that sort like the text from each window's least gram on: the gram's first four bytes,
    then half of its hash.  The first bit is turned, as Spark compares signed numbers."""
    windows = np.lib.stride_tricks.sliding_window_view(grams, width)
    least = np.concatenate([windows[starts[i : i + 4096]].argmin(axis=1) for i in range(0, len(starts), 4096)]) + starts
    head = np.ascontiguousarray(data[least[:, None] + np.arange(4)]).view(">u4").ravel().astype(np.uint64)
    return (head ^ np.uint64(1 << 31)) << np.uint64(32) | grams[least] >> np.uint64(32)


def window_runs(texts: DataFrame, unit: Unit) -> DataFrame:
    """key, content, doc_id and place of every run of windows.  Keys of byte windows sort like the
    text at the run's least gram.

    A run that may hold the same window twice, as in text that loops, is followed by a mark with
    another content, so that its key is always compared window by window."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tags = batch.column(1).to_numpy().astype(np.int64)
            for first, last, data, offsets in text_chunks(batch.column(2)):
                symbols, at = unit.symbols(data, offsets)
                sums = prefix_sums(symbols)
                whole = gram_hashes(sums, unit.window)
                if not len(whole):
                    continue
                grams = gram_hashes(sums, unit.gram)
                keys = sliding_minimum(grams, unit.window - unit.gram + 1)
                texts_here = np.flatnonzero(np.diff(at) >= unit.window)
                begin, end = at[texts_here], at[texts_here + 1] - unit.window + 1
                if not len(begin):
                    continue
                change = np.ones(len(keys), bool)
                np.not_equal(keys[1:], keys[:-1], out=change[1:])
                change[begin] = True
                change[end[end < len(keys)]] = True
                starts = np.flatnonzero(change)
                counts = np.diff(np.append(starts, len(keys)))
                own = np.searchsorted(begin, starts, "right") - 1
                inside = (own >= 0) & (starts < end[own])
                starts, counts, own = starts[inside], counts[inside], own[inside]
                # Two windows that touch determine a run's content, so long runs are split.
                pieces = -(-counts // unit.window)
                if pieces.max() > 1:
                    piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                    starts, counts, own = (np.repeat(x, pieces) for x in (starts, counts, own))
                    starts = starts + piece * unit.window
                    counts = np.minimum(counts - piece * unit.window, unit.window)
                content = mix(whole[starts] + mix(whole[starts + counts - 1] + counts.astype(np.uint64)))
                rows = texts_here[own]
                looped = np.flatnonzero(np.isin(keys[starts], _close_twins(grams, keys)))
                place = (tags[first + rows] << (_START_BITS + _COUNT_BITS)) | ((starts - at[rows]) << _COUNT_BITS) | (counts - 1)
                key = keys[starts] if unit.words or not len(starts) else _in_byte_order(data, grams, starts, unit.window - unit.gram + 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.append(key, key[looped]).view(np.int64)),
                        pa.array(np.append(content, ~content[looped]).view(np.int64)),
                        batch.column(0).take(pa.array(first + np.append(rows, rows[looped]))),
                        pa.array(np.append(place, np.full(len(looped), _MARK))),
                    ],
                    names=["key", "content", "doc_id", "place"],
                )

    return texts.mapInArrow(find, RUNS)


def _ranges(runs: DataFrame, unit: Unit) -> DataFrame:
    """The symbols covered by all windows of each run."""
    start = F.shiftright("place", _COUNT_BITS).bitwiseAND(F.lit((1 << _START_BITS) - 1))
    count = F.col("place").bitwiseAND(F.lit((1 << _COUNT_BITS) - 1))
    return runs.select(
        "doc_id",
        F.shiftright("place", _START_BITS + _COUNT_BITS).cast("int").alias("tag"),
        start.alias("begin"),
        (start + count + unit.window).alias("end"),
    )


def _segments(texts: DataFrame, runs: DataFrame, unit: Unit) -> DataFrame:
    """Cut the text of each run out of its document: key, copies, doc_id, place, segment."""
    wanted = (
        runs.withColumn("tag", F.shiftright("place", _START_BITS + _COUNT_BITS).cast("int"))
        .groupBy("doc_id", "tag")
        .agg(F.collect_list(F.struct("key", "copies", "place")).alias("runs"))
        .select(F.col("doc_id").alias("_id"), F.col("tag").alias("_tag"), "runs")
    )
    found = texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("tag") == F.col("_tag")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch.column(2)
            limits = runs.offsets.to_numpy()
            flat = runs.flatten()
            places = flat.field(2).to_numpy()
            begin = (places >> _COUNT_BITS) & ((1 << _START_BITS) - 1)
            size = (places & ((1 << _COUNT_BITS) - 1)) + unit.window
            for first, last, data, offsets in text_chunks(batch.column(1)):
                a, b = int(limits[first] - limits[0]), int(limits[last] - limits[0])
                if a == b:
                    continue
                rows = np.repeat(np.arange(last - first), np.diff(limits[first : last + 1]))
                if unit.words:
                    starts, ends, at = word_spans(data, offsets)
                    low = starts[at[rows] + begin[a:b]]
                    high = ends[at[rows] + begin[a:b] + size[a:b] - 1]
                else:
                    low = offsets[rows] + begin[a:b]
                    high = low + size[a:b]
                lengths = high - low
                at_end = np.cumsum(lengths)
                picked = data[np.arange(at_end[-1]) + np.repeat(low - at_end + lengths, lengths)]
                yield pa.RecordBatch.from_arrays(
                    [
                        *(flat.field(i).slice(a, b - a) for i in range(2)),
                        batch.column(0).take(pa.array(first + rows)),
                        flat.field(2).slice(a, b - a),
                        binary_column(picked, np.append(0, at_end)),
                    ],
                    names=["key", "copies", "doc_id", "place", "segment"],
                )

    return found.select("doc_id", "text", "runs").mapInArrow(
        cut, "key bigint, copies bigint, doc_id bigint, place bigint, segment binary"
    )


@dataclass
class Shard:
    """Cut-out texts with all runs of their keys, as symbols."""

    symbols: np.ndarray
    at: np.ndarray  # where each segment starts, with the end
    key: np.ndarray
    copies: np.ndarray
    document: np.ndarray  # order of (doc_id, tag); a null doc_id comes first
    begin: np.ndarray  # first symbol of the segment in its document


def _shard(rows: pa.Table, unit: Unit) -> Shard:
    segment = rows.column(4).combine_chunks()
    offsets = np.frombuffer(segment.buffers()[1], np.int32)[segment.offset : segment.offset + len(segment) + 1].astype(np.int64)
    data = np.frombuffer(segment.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    symbols, at = unit.symbols(data, offsets - offsets[0])
    place = rows.column(3).to_numpy()
    ids = rows.column(2).combine_chunks()
    ids = np.where(ids.is_null().to_numpy(zero_copy_only=False), np.iinfo(np.int64).min, ids.fill_null(0).to_numpy())
    tag = place >> (_START_BITS + _COUNT_BITS)
    _, by_id = np.unique(ids, return_inverse=True)
    _, document = np.unique(by_id * 32768 + tag, return_inverse=True)
    begin = (place >> _COUNT_BITS) & ((1 << _START_BITS) - 1)
    return Shard(symbols, at, rows.column(0).to_numpy(), rows.column(1).to_numpy(), document, begin)


def _compare(segments: DataFrame, unit: Unit, repeated: Callable[[Shard], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Ranges of repeated windows, from ``repeated``: segment and offset of each such window."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        size = 0

        def result(rows: pa.Table) -> pa.RecordBatch:
            shard = _shard(rows, unit)
            segment, offset = repeated(shard)
            order = np.lexsort((offset, segment))
            segment, offset = segment[order], offset[order]
            fresh = np.ones(len(segment), bool)
            fresh[1:] = (segment[1:] != segment[:-1]) | (offset[1:] != offset[:-1] + 1)
            first = np.flatnonzero(fresh)
            final = np.append(first[1:], len(segment))[: len(first)] - 1
            owner = segment[first]
            tag = (rows.column(3).to_numpy() >> (_START_BITS + _COUNT_BITS)).astype(np.int32)
            return pa.RecordBatch.from_arrays(
                [
                    rows.column(2).combine_chunks().take(pa.array(owner)),
                    pa.array(tag[owner]),
                    pa.array(shard.begin[owner] + offset[first]),
                    pa.array(shard.begin[owner] + offset[final] + unit.window),
                ],
                names=["doc_id", "tag", "begin", "end"],
            )

        for batch in batches:
            held.append(pa.Table.from_batches([batch]))
            size += batch.nbytes
            if size > SHARD_BYTES:
                rows = pa.concat_tables(held)
                key = rows.column(0).to_numpy()
                last = int(np.searchsorted(key, key[-1]))  # the last key may go on
                if last:
                    yield result(rows.slice(0, last))
                held, size = [rows.slice(last)], rows.slice(last).nbytes if last else -size
        if held and (rows := pa.concat_tables(held)).num_rows:
            yield result(rows)

    return segments.repartition("key").sortWithinPartitions("key").mapInArrow(compare, _RANGES)


def _compare_rows(segments: DataFrame, unit: Unit, earlier_only: bool) -> DataFrame:
    """The same for crowded keys, with one row per window."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard = _shard(pa.Table.from_batches([batch]), unit)
            hashes = gram_hashes(prefix_sums(shard.symbols), unit.window)
            n = np.diff(shard.at) - unit.window + 1
            owner = np.repeat(np.arange(len(n)), n)
            offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            tag = batch.column(3).to_numpy() >> (_START_BITS + _COUNT_BITS)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(hashes[shard.at[owner] + offset].view(np.int64)),
                    pa.array(shard.copies[owner]),
                    batch.column(2).take(pa.array(owner)),
                    pa.array(tag[owner].astype(np.int32)),
                    pa.array(shard.begin[owner] + offset),
                ],
                names=["window", "copies", "doc_id", "tag", "begin"],
            )

    rows = segments.mapInArrow(windows, "window bigint, copies bigint, doc_id bigint, tag int, begin bigint")
    place = F.struct("doc_id", "tag", "begin")
    known = rows.groupBy("window").agg(F.sum("copies").alias("n"), F.min(place).alias("first")).where("n > 1")
    found = rows.join(known, "window")
    if earlier_only:
        found = found.where(~place.eqNullSafe(F.col("first")))
    return found.select("doc_id", "tag", "begin", (F.col("begin") + unit.window).alias("end"))


def repeated_ranges(
    texts: DataFrame,
    runs: DataFrame,
    keys: DataFrame,
    unit: Unit,
    repeated: Callable[[Shard], tuple[np.ndarray, np.ndarray]],
    earlier_only: bool,
) -> DataFrame:
    """Ranges of symbols (doc_id, tag, begin, end; they may overlap) covered by windows that also
    occur elsewhere, or, with ``earlier_only``, at an earlier place by doc_id and position.

    ``keys`` has the keys with at least two runs: key, n, and content if all runs share it."""
    hits = stored(
        runs.join(keys.select("key", "n", F.col("content").isNull().alias("mixed")), "key").where(F.col("place") != _MARK),
        "repeated-runs",
    )
    place = F.struct("doc_id", "place")
    groups = hits.groupBy("key", "content").agg(
        F.count(F.lit(1)).alias("copies"), F.min(place).alias("first"), F.first("mixed").alias("mixed"), F.first("n").alias("n")
    )
    # Copies of a whole run: all of their windows are repeated, but for the first one's if only
    # later places count.
    copied = hits.join(groups.where("copies > 1").select("key", "content", "first"), ["key", "content"])
    if earlier_only:
        copied = copied.where(~place.eqNullSafe(F.col("first")))
    chosen = groups.where("mixed").select("key", "copies", "first.doc_id", "first.place", "n")
    crowded = F.col("n") > CROWDED
    parts = [
        _ranges(copied, unit),
        _compare(_segments(texts, chosen.where(~crowded), unit), unit, repeated),
    ]
    if hits.where(F.col("mixed") & crowded).limit(1).count():
        parts.append(_compare_rows(_segments(texts, chosen.where(crowded), unit), unit, earlier_only))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return stored(out, "repeated-ranges")


def with_ranges(texts: DataFrame, ranges: DataFrame) -> DataFrame:
    """Every text with the list of its ranges (null if it has none)."""
    listed = ranges.groupBy("doc_id", "tag").agg(F.collect_list(F.struct("begin", "end")).alias("ranges")).select(
        F.col("doc_id").alias("_id"), F.col("tag").alias("_tag"), "ranges"
    )
    return texts.join(listed, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("tag") == F.col("_tag")), "left").drop(
        "_id", "_tag", "tag"
    )


def kept_symbols(count: int, ranges: np.ndarray) -> np.ndarray:
    """Which of ``count`` symbols no range (rows of begin, end) covers."""
    depth = np.zeros(count + 1, np.int32)
    np.add.at(depth, ranges[:, 0], 1)
    np.add.at(depth, ranges[:, 1], -1)
    return np.cumsum(depth[:-1]) == 0
