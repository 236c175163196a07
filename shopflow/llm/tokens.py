"""Token ids of whole texts, with a cache of word pieces.

The byte-level vocabulary splits text before white space that follows other characters and
between a letter or digit and ASCII punctuation, so the pieces between such places have the same
ids wherever they stand.  Pieces are found and hashed for a whole chunk at once; only pieces not
in the cache go through the tokenizer.  The cache is a fixed-size table, so memory is bounded.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from shopflow.llm.bytetext import WHITE_SPACE, word_hashes

_SLOTS = 1 << 21
_LONGEST_CACHED = 255
_byte = np.arange(256)
_LETTER = ((_byte | 0x20) >= ord("a")) & ((_byte | 0x20) <= ord("z")) | (_byte >= 0x30) & (_byte <= 0x39)
_LETTER &= _byte < 128
_PUNCTUATION = (_byte > 0x20) & (_byte < 0x7F) & ~_LETTER
#: The vocabulary writes byte values that are not printable as the characters from U+0100 on.
_BYTE_CHARACTERS = np.arange(256, dtype="<u2")
_BYTE_CHARACTERS[[*range(0x21), *range(0x7F, 0xA1), 0xAD]] = 0x100 + np.arange(68)
_loaded: dict[str, PieceTokenizer] = {}


def piece_tokenizer(path: str | None = None) -> PieceTokenizer:
    """The tokenizer of a file, loaded once per worker; without a path the byte-level vocabulary
    in the folder named by TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    if path not in _loaded:
        _loaded[path] = PieceTokenizer(path)
    return _loaded[path]


def _piece_starts(data: np.ndarray, offsets: np.ndarray, special: list[bytes]) -> np.ndarray:
    """Where pieces start: at every text, at white space after another character, and at
    punctuation after a letter or digit.  The string of a special token is a piece of its own, as it
    has one id.  A character of two or more bytes that may itself be
    white space (U+0085, U+00A0, and those starting with E1, E2 or E3) never ends a piece."""
    space = WHITE_SPACE[data]
    cut = np.zeros(len(data), bool)
    cut[1:] = space[1:] & ~space[:-1] | _PUNCTUATION[data[1:]] & _LETTER[data[:-1]]
    wide = np.zeros(len(data), bool)
    if len(data) > 2:
        wide[2:] |= (data[:-2] == 0xC2) & ((data[1:-1] == 0x85) | (data[1:-1] == 0xA0))
        wide[3:] |= (data[:-3] >= 0xE1) & (data[:-3] <= 0xE3) & (data[1:-2] >= 0x80) & (data[2:-1] >= 0x80)
    # U+001C to U+001F are white space to some readers and not to others.
    wide[1:] |= (data[:-1] >= 0x1C) & (data[:-1] <= 0x1F)
    cut &= ~wide
    raw = data.tobytes()
    for token in special:
        at = raw.find(token)
        while at >= 0:
            end = at + len(token)
            if np.searchsorted(offsets, at, "right") == np.searchsorted(offsets, end - 1, "right"):
                cut[at + 1 : end] = False
                cut[at] = True
                cut[end : end + 1] = True
            at = raw.find(token, at + 1)
    cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    return np.flatnonzero(cut)


class PieceTokenizer:
    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.keys = np.zeros(_SLOTS, np.uint64)
        self.place = np.zeros(_SLOTS, np.int64)  # start in ``ids`` times 256, plus the length
        self.ids = np.zeros(1 << 20, np.uint32)
        self.used = 0

    def _encode(self, data: np.ndarray, starts: list[int], ends: list[int]) -> list[list[int]]:
        """Ids of each piece.  A word with at most one space before it is one unit of the
        vocabulary's splitter, so it goes straight to the merge model."""
        raw = data.tobytes()
        characters = _BYTE_CHARACTERS[data].tobytes().decode("utf-16-le")
        merge = self.model.tokenize
        out: list[list[int]] = []
        rest = []
        for i, (a, b) in enumerate(zip(starts, ends)):
            text = raw[a:b].decode("utf-8", "replace")
            if (text[1:] if text[0] == " " else text).isalpha():
                out.append([t.id for t in merge(characters[a:b])])
            else:
                out.append([])
                rest.append((i, text))
        encoded = self.tokenizer.encode_batch_fast([text for _, text in rest], add_special_tokens=False)
        for (i, _), text in zip(rest, encoded):
            out[i] = text.ids
        return out

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a chunk, one after another, and where each text's ids start (with
        the total at the end)."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        starts = _piece_starts(data, offsets, self.special)
        ends = np.append(starts[1:], len(data))
        keys = word_hashes(data, starts, ends)
        slots = (keys & np.uint64(_SLOTS - 1)).astype(np.int64)
        if self.used > 1 << 25:  # start over rather than grow without end
            self.keys[:] = 0
            self.used = 0
        place = self.place[slots]
        missing = np.flatnonzero(self.keys[slots] != keys)
        if len(missing):
            new, first, back = np.unique(keys[missing], return_index=True, return_inverse=True)
            at = missing[first]
            coded = self._encode(data, starts[at].tolist(), ends[at].tolist())
            lengths = np.fromiter(map(len, coded), np.int64, len(coded))
            flat = np.fromiter(chain.from_iterable(coded), np.uint32, int(lengths.sum()))
            while self.used + len(flat) > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros(len(self.ids), np.uint32)])
            begin = self.used + np.cumsum(lengths) - lengths
            self.ids[self.used : self.used + len(flat)] = flat
            short = lengths <= _LONGEST_CACHED
            self.place[slots[at[short]]] = begin[short] * 256 + lengths[short]
            self.keys[slots[at[short]]] = keys[at[short]]
            self.used += len(flat)
            sizes = place & 255
            begins = place >> 8
            sizes[missing] = lengths[back]
            begins[missing] = begin[back]
        else:
            sizes, begins = place & 255, place >> 8
        ends_at = np.cumsum(sizes)
        picked = np.arange(ends_at[-1]) + np.repeat(begins - ends_at + sizes, sizes)
        return self.ids[picked], np.append(0, ends_at)[np.searchsorted(starts, offsets)]
