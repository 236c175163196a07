"""Packing of token sequences for training, as vector bin packing.

A sequence has three limits: tokens, segments (pieces of examples) and tokens that bear loss.
Every task packs the examples of its own partition; they are shuffled only when an order is asked
for, which the numbers of the sequences then follow.  Examples are cut to what a sequence can hold;
full pieces are sequences of their own, and the others wait in a pool.  The open sequence takes the
piece whose needs point most in the direction of the room that is left (greatest dot product of
needs and room, both as shares of the limits).  When no piece fits any more, the head of one is cut
off to fill the rest exactly.  A partition's last, incomplete sequence is split into sequences whose
lengths are powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.bytetext import text_chunks
from shopflow.llm.tokens import piece_tokenizer

#: Pieces that wait for a place; more give a better fit and cost more time per choice.
POOL = 512
_PARTITION_SHIFT = 33  # a task numbers its sequences below 2^33


@dataclass(frozen=True)
class Limits:
    tokens: int = 1024
    segments: int = 256
    loss_tokens: int = 1024


class Packer:
    """Places examples into sequences; ``placed`` collects one row per piece: example, start,
    length, sequence, offset."""

    def __init__(self, limits: Limits, first_sequence: int = 0):
        self.limits = limits
        self.sequence = first_sequence
        self.placed: list[tuple[int, int, int, int, int]] = []
        # Waiting pieces: example, start, tokens, tokens that bear loss (always the last ones).
        self.pool = np.zeros((POOL, 4), np.int64)
        self.waiting = 0

    def add(self, example: int, tokens: int, prompt: int = 0) -> None:
        """Add an example of which all tokens after the first ``prompt`` bear loss."""
        start = 0
        while start < tokens:
            quiet = max(0, prompt - start)
            length = min(tokens - start, self.limits.tokens, quiet + self.limits.loss_tokens)
            if length == self.limits.tokens:
                self._place(example, start, length, 0)
                self.sequence += 1
            else:
                if self.waiting == len(self.pool):
                    self._fill()
                self.pool[self.waiting] = example, start, length, max(0, length - quiet)
                self.waiting += 1
            start += length

    def _place(self, example: int, start: int, length: int, offset: int) -> None:
        self.placed.append((int(example), int(start), int(length), self.sequence, offset))

    def _fill(self) -> int:
        """Fill one sequence from the pool and close it; returns the tokens it holds."""
        limits = np.array([self.limits.tokens, self.limits.segments, self.limits.loss_tokens])
        room = limits.copy()
        while self.waiting and room[0] and room[1]:
            pieces = self.pool[: self.waiting]
            fits = (pieces[:, 2] <= room[0]) & (pieces[:, 3] <= room[2])
            share = room / limits / limits
            value = pieces[:, 2] * share[0] + pieces[:, 3] * share[2]
            best = int(np.argmax(np.where(fits, value, -1.0)))
            offset = int(limits[0] - room[0])
            example, start, length, loss = pieces[best].tolist()
            if fits[best]:
                self._place(example, start, length, offset)
                self.waiting -= 1
                self.pool[best] = self.pool[self.waiting]
            else:
                head = int(min(room[0], length - loss + room[2]))
                if not head:
                    break
                self._place(example, start, head, offset)
                quiet = max(0, length - loss - head)
                self.pool[best] = example, start + head, length - head, length - head - quiet
                length, loss = head, max(0, head - (length - loss))
            room -= [length, 1, loss]
        self.sequence += 1
        return int(limits[0] - room[0])

    def finish(self) -> None:
        """Empty the pool; a last sequence that is not full is split at powers of two."""
        while self.waiting:
            before = len(self.placed)
            held = self._fill()
            if held == self.limits.tokens or self.waiting:
                continue
            pieces, self.placed = self.placed[before:], self.placed[:before]
            self.sequence -= 1
            offset, room = 0, 1 << (held.bit_length() - 1)
            for example, start, length, _, _ in pieces:
                while length:
                    part = min(length, room - offset)
                    self._place(example, start, part, offset)
                    start, length, offset, held = start + part, length - part, offset + part, held - part
                    if offset == room:
                        self.sequence += 1
                        offset, room = 0, 1 << max(0, held.bit_length() - 1)


def _cut_prompts(data: np.ndarray, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Offsets that cut every text in two, after its first ``lengths`` code points."""
    points = np.flatnonzero((data & 0xC0) != 0x80)
    after = np.searchsorted(points, offsets[:-1]) + np.clip(lengths, 0, len(points))
    cuts = np.minimum(np.append(points, len(data))[np.minimum(after, len(points))], offsets[1:])
    return np.append(np.column_stack([offsets[:-1], cuts]).ravel(), offsets[-1])


def pack_documents(
    docs: DataFrame,
    limits: Limits = Limits(),
    tokenizer: str | None = None,
    order: str | None = None,
    prompt: str | None = None,
) -> DataFrame:
    """Tokenize the column ``text`` of every row, end it with id 0, and pack all ids.

    Returns one row per piece: doc_id, start (ids of the document before it), length, doc_tokens,
    sequence_id, offset (in the sequence), loss_tokens (ids of the piece that bear loss) and ids
    (unsigned 32-bit little-endian).  A null text is empty and packs as its end mark; repeated rows
    are packed each.  ``tokenizer`` names a tokenizer file that every executor can read.  With
    ``order``, the name of a column, sequence_id follows that column, give or take the pieces that
    wait for a place.

    ``prompt`` names a column with the length of the prompt that ``text`` begins with, in code points
    (null for none).  Prompt and answer are tokenized apart, and the prompt's ids bear no loss."""
    if order is not None:
        docs = docs.repartitionByRange(order).sortWithinPartitions(order)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = piece_tokenizer(tokenizer)
        packer = Packer(limits, TaskContext.get().partitionId() << _PARTITION_SHIFT)
        examples: dict[int, tuple[int | None, np.ndarray, int]] = {}  # doc_id, ids, ids of the prompt
        number = 0

        def rows() -> pa.RecordBatch:
            """The pieces placed so far.  Ids are kept only for examples still in the pool."""
            placed, packer.placed = packer.placed, []
            held = [examples[p[0]] for p in placed]
            columns = np.array(placed, np.int64).reshape(-1, 5)
            quiet = np.array([h[2] for h in held], np.int64) - columns[:, 1]
            waiting = set(packer.pool[: packer.waiting, 0].tolist())
            for done in [e for e in examples if e not in waiting]:
                del examples[done]
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([h[0] for h in held], pa.int64()),
                    pa.array(columns[:, 1]),
                    pa.array(columns[:, 2]),
                    pa.array([len(h[1]) for h in held], pa.int64()),
                    pa.array(columns[:, 3]),
                    pa.array(columns[:, 4]),
                    pa.array(columns[:, 2] - np.clip(quiet, 0, columns[:, 2])),
                    pa.array([h[1][p[1] : p[1] + p[2]].tobytes() for h, p in zip(held, placed)], pa.binary()),
                ],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "loss_tokens", "ids"],
            )

        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for first, last, data, offsets in text_chunks(batch.column(1)):
                if prompt is None:
                    ids, at = coder.encode(data, offsets)
                    starts, quiet = at, np.zeros(last - first, np.int64)
                else:
                    lengths = batch.column(2).slice(first, last - first).to_numpy(zero_copy_only=False)
                    ids, at = coder.encode(data, _cut_prompts(data, offsets, lengths))
                    starts, quiet = at[::2], at[1::2] - at[:-1:2]
                for i in range(first, last):
                    own = np.append(ids[starts[i - first] : starts[i - first + 1]], np.uint32(0))
                    examples[number] = doc_ids[i], own, int(quiet[i - first])
                    packer.add(number, len(own), int(quiet[i - first]))
                    number += 1
                if packer.placed:
                    yield rows()
        packer.finish()
        if packer.placed:
            yield rows()

    lengths = [] if prompt is None else [F.coalesce(F.col(prompt).cast("bigint"), F.lit(0))]
    return docs.select(F.col("doc_id").cast("bigint"), "text", *lengths).mapInArrow(
        pack,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
        "loss_tokens bigint, ids binary",
    )


def packed_pieces_job(spark, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids", "loss_tokens")
