"""Repeated byte strings found with a growing family of sparse suffix arrays.

Of every text the suffixes that start at the least 32-byte gram of some 200-byte window are kept,
so a string of 200 bytes has the same kept suffix wherever it stands.  A new batch of texts gets a
suffix array: one entry per kept suffix with its document and place, sorted by the suffix's first
four bytes and then by a hash of its first 32.  The array is scanned together with the levels
that exist; suffixes that begin alike are where long matches can be, and the windows around them
are then compared (``repeats.py``).  Levels of equal generation merge into the next generation, so
an entry is rewritten only log(batches) times.  Levels stay in shared storage, and a later batch,
also of another session, is matched against all texts before it.

A null text is empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.bytetext import gram_hashes, prefix_sums, text_chunks
from shopflow.llm.repeats import RUNS, Shard, Unit, kept_symbols, repeated_ranges, tagged_texts, window_runs, with_ranges
from shopflow.llm.storage import written

MATCH_BYTES = 200
BYTES = Unit(words=False, window=MATCH_BYTES, gram=32)


class SuffixFamily:
    """Suffix arrays of all batches so far.

    ``levels`` lists (generation, folder) from old to new; a family made from the list of an
    earlier one goes on where that one stopped."""

    def __init__(self, spark: SparkSession, levels: Iterable[tuple[int, str]] = ()):
        self.spark = spark
        self.levels = list(levels)

    def _read(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(RUNS).parquet(*folders)

    def suffixes(self) -> DataFrame:
        """All entries: key, content (hash of the windows around the suffix), doc_id and place."""
        return self._read([folder for _, folder in self.levels])

    def add(self, texts: DataFrame) -> DataFrame:
        """Write the suffix array of a batch (from ``tagged_texts``) and scan it with the levels.

        Returns the keys of the batch that the family holds at least twice: key, n, and content if
        all agree."""
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (generation, new), (_, old) = self.levels.pop(), self.levels.pop()
            # Document and place split a suffix with very many entries over several tasks.
            order = ["key", "doc_id", "place"]
            merged = self._read([old, new]).repartitionByRange(*order).sortWithinPartitions(*order)
            self.levels.append((generation + 1, written(merged, "suffix-array")))
        fresh = written(window_runs(texts, BYTES).sortWithinPartitions("key"), "suffix-array")
        scanned = self._read([fresh]).withColumn("fresh", F.lit(True))
        if self.levels:
            scanned = scanned.unionByName(self.suffixes().withColumn("fresh", F.lit(False)))
        self.levels.append((0, fresh))
        return (
            scanned.groupBy("key")
            .agg(
                F.count(F.lit(1)).alias("n"),
                F.when(F.min("content") == F.max("content"), F.min("content")).alias("content"),
                F.max("fresh").alias("fresh"),
            )
            .where("n > 1 AND fresh")
            .drop("fresh")
        )

    def matches(self, texts: DataFrame, keys: DataFrame) -> DataFrame:
        """Byte ranges (doc_id, tag, begin, end) that repeat, by the keys that ``add`` returned.

        ``texts`` holds the texts of all batches; a new batch may also repeat parts of old texts."""
        return repeated_ranges(texts, self.suffixes(), keys, BYTES, _repeated_windows, False)


def _repeated_windows(shard: Shard) -> tuple[np.ndarray, np.ndarray]:
    """Segment and offset of every window found at least twice in the shard."""
    n = np.diff(shard.at) - MATCH_BYTES + 1
    owner = np.repeat(np.arange(len(n)), n)
    offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    hashes = gram_hashes(prefix_sums(shard.symbols), MATCH_BYTES)[shard.at[owner] + offset]
    order = np.argsort(hashes)
    ranked = hashes[order]
    equal = np.zeros(len(ranked) + 1, bool)
    np.equal(ranked[1:], ranked[:-1], out=equal[1:-1])
    twice = order[equal[1:] | equal[:-1]]
    return owner[twice], offset[twice]


def without_repeats(docs: DataFrame, batches: int = 3, whole_characters: bool = False) -> DataFrame:
    """Remove every byte covered by a 200-byte string that also starts anywhere else.

    Returns all columns of ``docs`` as the struct ``row``, n_bytes, n_removed, n_spans (maximal
    removed stretches) and kept (the other bytes, in order).  With ``whole_characters`` a removed
    stretch gives back the parts of characters at its ends, so that what is kept is valid text.
    The texts join the suffix family in ``batches`` parts; the result is the same for any number."""
    texts = tagged_texts(docs)
    family = SuffixFamily(docs.sparkSession)
    part = F.pmod(F.xxhash64("doc_id"), F.lit(batches))
    found = [family.add(texts.where(part == i)) for i in range(batches)]
    # A key found again by a later batch has more entries then, and that count holds.
    keys = reduce(DataFrame.unionByName, found).groupBy("key").agg(F.max_by("content", "n").alias("content"), F.max("n").alias("n"))
    ranges = family.matches(texts, keys)

    def remove(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            lists = batch.column(2)
            for first, last, data, offsets in text_chunks(batch.column(1)):
                removed, spans, texts_kept = [], [], []
                for i in range(first, last):
                    own = data[offsets[i - first] : offsets[i - first + 1]]
                    keep = np.ones(len(own), bool)
                    if lists[i].is_valid:
                        found = lists[i].values
                        keep = kept_symbols(len(own), np.column_stack([found.field(0).to_numpy(), found.field(1).to_numpy()]))
                        if whole_characters:
                            keep = _whole_characters(own, keep)
                    removed.append(int(len(own) - keep.sum()))
                    spans.append(int((~keep[1:] & keep[:-1]).sum() + (not keep[:1].all())))
                    texts_kept.append(own[keep].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, last - first),
                        pa.array(np.diff(offsets)),
                        pa.array(removed, pa.int64()),
                        pa.array(spans, pa.int64()),
                        pa.array(texts_kept, pa.binary()),
                    ],
                    names=["row", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    rest = [f for f in docs.schema.fields if f.name != "text"]
    row = F.struct(*[F.col(f"`{f.name}`") for f in rest])
    types = ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in rest)
    return with_ranges(tagged_texts(docs, row.alias("row")), ranges).select("row", "text", "ranges").mapInArrow(
        remove, f"row struct<{types}>, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    )


def cleaned_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with their repeated passages cut out of the text; a column n_chars
    gives the new length."""
    cleaned = without_repeats(docs, whole_characters=True).withColumn("text", F.col("kept").cast("string"))
    made = {"text": F.col("text"), "n_chars": F.char_length("text").cast("bigint")}
    return cleaned.select(*[made.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def _whole_characters(data: np.ndarray, keep: np.ndarray) -> np.ndarray:
    """Keep a character if any of its bytes is kept."""
    character = np.cumsum(data & 0xC0 != 0x80) - 1
    return np.bincount(character, weights=keep)[character] > 0


def repeated_bytes_job(spark, folder: str) -> DataFrame:
    """What remains of every document without its repeated byte strings, as a digest."""
    cleaned = without_repeats(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return cleaned.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
