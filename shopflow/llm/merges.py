"""Byte-level BPE encoding and decoding by replaying merges over many words at once.

A task collects the distinct words of a stretch of text that it has not seen yet and lays them out
as one row of tokens, at first one per byte.  An index from each mergeable pair to the places where
it stands is worked through in rank order: all places of the best pair are merged together, and only
the pairs beside them are looked up again.  Texts are then written from the words' ids.  Nothing is
shuffled, and a task holds one stretch of text and a bounded table of known words.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How texts are split into words before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pieces of text that are looked at together, and bytes of pieces and ids that a task remembers.
STRETCH, REMEMBERED = 1 << 19, 96 << 20
#: Texts with more characters than this are split bit by bit.
LONG_TEXT = 1 << 23
#: Bytes of results that are handed on at a time.
_OUTPUT_BYTES = 4 << 20
_NO_PAIR = np.iinfo(np.int64).max
_loaded: dict[str, MergeReplay] = {}
_tokens: dict[str, dict[int, bytes]] = {}


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes to ranks, from a file with one base64 token and its rank per line; without a path
    the vocabulary for many languages in the folder named by TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Merges:
    """The pairs of tokens that a vocabulary merges, each into the token that its bytes spell."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.size = ranks, max(ranks.values()) + 1
        self.bytes = np.array([ranks[bytes([value])] for value in range(256)], np.int64)
        pairs = {
            left * self.size + right: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if (left := ranks.get(token[:cut])) is not None and (right := ranks.get(token[cut:])) is not None
        }
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[pair] for pair in self.pairs.tolist()], np.int64)
        #: Tokens that take part in a merge with a lower rank than their own, or the same.
        lefts, rights = np.divmod(self.pairs, self.size)
        self.hasty = set(lefts[self.merged <= lefts].tolist()) | set(rights[self.merged <= rights].tolist())

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged token of each pair, or ``_NO_PAIR``."""
        if not len(self.pairs):
            return np.full(len(left), _NO_PAIR)
        pair = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.merged[at], _NO_PAIR)

    def replay(self, words: list[bytes]) -> list[bytes]:
        """The ids of every word, as little-endian unsigned 32-bit integers.

        In each word the pair with the lowest rank is merged first, the leftmost of equal ones first,
        until no pair is left to merge."""
        data = np.frombuffer(b"".join(words), np.uint8)
        limits = np.cumsum([0, *map(len, words)])
        first = np.zeros(len(data) + 1, bool)
        first[limits] = True
        token = np.append(self.bytes[data], 0)
        after, before = np.arange(1, len(data) + 2), np.arange(-1, len(data))
        best = np.full(len(data) + 1, _NO_PAIR)  # rank of the pair that starts at a place
        best[:-1] = np.where(first[1:], _NO_PAIR, self.ranks_of(token[:-1], token[1:]))
        fresh = np.zeros(len(data) + 1, bool)

        places = np.flatnonzero(best != _NO_PAIR)
        places = places[np.argsort(best[places], kind="stable")]
        found, starts = np.unique(best[places], return_index=True)
        ends = [*starts[1:].tolist(), len(places)]
        index = {rank: places[a:b].tolist() for rank, a, b in zip(found.tolist(), starts.tolist(), ends)}
        waiting = list(index)
        heapify(waiting)
        while waiting:
            rank = heappop(waiting)
            left = np.array(index.pop(rank), np.int64)
            left = np.sort(left[best[left] == rank])
            if not len(left):
                continue
            if rank in self.hasty:  # a new pair may come before the next place in the same word
                word = np.searchsorted(limits, left, "right")
                leftmost = np.append(True, word[1:] != word[:-1])
                left, rest = left[leftmost], left[~leftmost]
                if len(rest):
                    index[rank] = rest.tolist()
                    heappush(waiting, rank)
            elif len(left) > 1:  # of places that overlap, every second one is merged
                apart = np.append(True, left[1:] != after[left[:-1]])
                runs = np.flatnonzero(apart)
                left = left[(np.arange(len(left)) - runs[np.cumsum(apart) - 1]) % 2 == 0]
            middle = after[left]
            right = after[middle]
            token[left], after[left], before[right], best[middle], token[middle] = rank, right, left, _NO_PAIR, -1
            fresh[left] = True
            earlier = before[left[~first[left]]]
            touched = np.concatenate([left, earlier[~fresh[earlier]]])
            fresh[left] = False
            beside = after[touched]
            ranks = np.where(first[beside], _NO_PAIR, self.ranks_of(token[touched], token[beside]))
            best[touched] = ranks
            pairs = ranks != _NO_PAIR
            for new, place in zip(ranks[pairs].tolist(), touched[pairs].tolist()):
                if new in index:
                    index[new].append(place)
                else:
                    index[new] = [place]
                    heappush(waiting, new)
        live = token[:-1] >= 0
        ids = token[:-1][live].astype("<u4").tobytes()
        cuts = (4 * np.append(0, np.cumsum(live))[limits]).tolist()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]


class MergeReplay:
    """Ids of texts under one vocabulary, with a table of the pieces seen so far.

    A text is cut before single spaces, where words always end, and the table has the ids of such
    pieces.  A key without a space stands for itself after a space; one that ends in a space stands
    for what comes before that."""

    def __init__(self, ranks: dict[bytes, int]):
        self.merges, self.words = Merges(ranks), regex.compile(SPLIT_PATTERN)
        self.known: dict[str, bytes] = {}
        self.held = 0
        #: White space around a space may belong to one word.
        self.wide = re.compile(r"\s (?!\S)")

    def _pieces(self, text: str) -> Iterator[str]:
        if len(text) > LONG_TEXT or self.wide.search(text):
            return (match[0] + " " for match in self.words.finditer(text))
        first, *others = text.split(" ")
        return chain([first + " "], others)

    def _learn(self, pieces: set[str]) -> None:
        if self.held > REMEMBERED:
            self.known.clear()
            self.held = 0
        new = [piece for piece in pieces if piece not in self.known]
        split = [self.words.findall(piece[:-1] if piece.endswith(" ") else " " + piece) for piece in new]
        ids: dict[str, bytes] = {}
        unknown = []
        for word in set(chain.from_iterable(split)):
            data = word.encode()
            rank = self.merges.ranks.get(data)  # a word that is a token stays whole
            if rank is None:
                unknown.append((word, data))
            else:
                ids[word] = rank.to_bytes(4, "little")
        ids.update(zip((word for word, _ in unknown), self.merges.replay([data for _, data in unknown])))
        for piece, words in zip(new, split):
            self.known[piece] = b"".join(map(ids.__getitem__, words))
            self.held += 8 * len(piece) + 150

    def _stretches(self, texts: Iterable[str | None]) -> Iterator[list[tuple[list[str], bool]]]:
        """Pieces to look at together: parts of texts, each with whether its text ends there."""
        waiting: list[tuple[list[str], bool]] = []
        size = 0
        for text in texts:
            pieces = self._pieces(text or "")
            ended = False
            while not ended:
                part = list(islice(pieces, STRETCH))
                ended = len(part) < STRETCH
                waiting.append((part, ended))
                size += len(part)
                if size >= STRETCH:
                    yield waiting
                    waiting, size = [], 0
        yield waiting

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        ids: list[bytes] = []
        for stretch in self._stretches(texts):
            self._learn(set().union(*(pieces for pieces, _ in stretch)))
            for pieces, ended in stretch:
                ids.append(b"".join(map(self.known.__getitem__, pieces)))
                if ended:
                    yield b"".join(ids)
                    ids = []


def merge_replay(path: str | None = None) -> MergeReplay:
    """The vocabulary of a file, loaded once per worker."""
    key = path or ""
    if key not in _loaded:
        _loaded[key] = MergeReplay(read_ranks(path))
    return _loaded[key]


def tokens_by_id(path: str | None = None) -> dict[int, bytes]:
    """Ids to token bytes, loaded once per worker."""
    key = path or ""
    if key not in _tokens:
        _tokens[key] = {rank: token for token, rank in read_ranks(path).items()}
    return _tokens[key]


def _with_columns(batch: pa.RecordBatch, rows: Iterable[tuple[bytes, ...]], names: list[str]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` with binary columns after the others, a few megabytes at a time."""
    first, held, size = 0, [], 0
    for number, row in enumerate(rows, 1):
        held.append(row)
        size += sum(map(len, row))
        if size > _OUTPUT_BYTES or number == batch.num_rows:
            made = [pa.array(column, pa.binary()) for column in zip(*held)]
            columns = [*batch.slice(first, len(held)).columns, *made]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, *names])
            first, held, size = number, [], 0


def decoded(ids: bytes | None, tokens: dict[int, bytes]) -> bytes:
    """The bytes that ids (little-endian unsigned 32-bit integers) stand for."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


def encode_texts(docs: DataFrame, vocabulary: str | None = None, read_back: bool = False) -> DataFrame:
    """doc_id and the ``ids`` of every whole ``text`` (little-endian unsigned 32-bit integers).

    A null text is empty and has no ids; repeated rows are encoded each.  ``vocabulary`` names a file
    of ranks that every executor can read.  Special tokens are never written: their strings in a text
    are ordinary text.  Letters and digits are those of the installed ``regex``, so characters newer
    than another splitter's tables may be split differently there.  With ``read_back`` a column
    ``decoded`` has the bytes that the ids stand for, to be compared with the text."""
    names = ["ids", "decoded"] if read_back else ["ids"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = merge_replay(vocabulary)
        tokens = tokens_by_id(vocabulary) if read_back else {}
        for batch in batches:
            found = coder.encode(text.as_py() for text in batch.column(1))
            rows = ((ids, decoded(ids, tokens)) if read_back else (ids,) for ids in found)
            yield from _with_columns(batch.select([0]), rows, names)

    schema = "doc_id bigint, " + ", ".join(f"{name} binary" for name in names)
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """doc_id, ids and ``decoded``, the bytes that the ids stand for.

    Ids cut at any place give bytes, which need not be whole characters.  Null ids are none; an id
    that is not in the vocabulary fails."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = tokens_by_id(vocabulary)
        for batch in batches:
            yield from _with_columns(batch, ((decoded(ids.as_py(), tokens),) for ids in batch.column(1)), ["decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, ids binary, decoded binary")


def encoded_texts_job(spark, folder: str) -> DataFrame:
    """Every document encoded and decoded again, as digests: doc_id, n_tokens, ids_sha256 and
    decoded_sha256."""
    rows = encode_texts(spark.read.parquet(f"{folder}/documents.parquet"), read_back=True)
    return rows.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
