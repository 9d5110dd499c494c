"""Byte-level BPE token ids of whole text batches, each distinct piece encoded once.

The tokenizer first splits a text into words, numbers, punctuation and white
space, and merges bytes only inside those. So a text can be cut wherever such a
split is certain, each distinct piece encoded by the ``tokenizers`` library a
single time, and the ids strung together: the ids equal those of the whole text.
"""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from reviewscope.llm.words import Texts, hash_runs

_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1)]] = True
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[[*b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"]] = True
_SPACE = np.zeros(256, bool)
_SPACE[[*b" \t\n\r"]] = True
#: Bytes that are certainly no white space when they end a character of one or two bytes.
_SOLID = np.zeros(256, bool)
_SOLID[0x21:0x7F] = True


def cut_points(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sorted byte positions where a piece starts; no token spans any of them."""
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    latin = np.zeros(n, bool)  # ends a letter of U+00C0 to U+00FF
    latin[1:] = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    solid = _SOLID[data] | latin
    space = _SPACE[data]
    lone = np.zeros(n, bool)  # one space character between two others
    lone[1:-1] = space[1:-1] & solid[:-2] & (_SOLID[data[2:]] | (data[2:] == 0xC3))
    start = lone.copy()
    start[1:] |= lone[:-1] & (data[:-1] != 0x20)
    start[1:] |= (_LETTER[data[:-1]] | latin[:-1]) & _PUNCTUATION[data[1:]]
    start[bounds[:-1][bounds[:-1] < n]] = True
    return np.flatnonzero(start)


#: Pieces that the tokenizer's own splitting leaves whole.
_WHOLE = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch
#: The character that stands for each byte in a byte-level vocabulary: printable
#: Latin-1 characters for themselves, the other bytes in order from U+0100 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_NAMES = np.arange(256, dtype="<u2")
BYTE_NAMES[sorted({*range(256)} - {*_PRINTABLE})] = range(0x100, 0x144)
_SLOT_BITS = 21


class Encoder:
    """Token ids of text columns, as the library's ``encode`` gives them, with a bounded memory of pieces already encoded.

    As there, the name of a special token inside a text becomes that token, unless
    ``plain_names`` is set: then names are ordinary text.
    """

    def __init__(self, path: str, most_pieces: int = 2_000_000, plain_names: bool = False):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = plain_names
        names = [] if plain_names else [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.longest_name = max(map(len, names), default=0)
        self.names = re.compile(b"|".join(re.escape(x) for x in sorted(names, key=len, reverse=True))) if names else None
        self.merge = self.tokenizer.model.tokenize
        self.most_pieces = most_pieces
        self._forget()

    def _forget(self) -> None:
        self.key = np.zeros(1 << _SLOT_BITS, np.uint64)  # by slot: the last piece met there, and its number
        self.number = np.full(1 << _SLOT_BITS, -1, np.int64)
        self.start = np.zeros(1, np.int64)  # by number: where its ids start
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, data: np.ndarray, starts: list[int], ends: list[int]) -> None:
        """Append the ids of new pieces to the memory."""
        raw, named = data.tobytes(), BYTE_NAMES[data].tobytes()
        found: list[list[int]] = []
        for a, b in zip(starts, ends):
            if _WHOLE(text := raw[a:b].decode("utf-8", "replace")):
                found.append([t.id for t in self.merge(named[2 * a:2 * b].decode("utf-16-le"))])
            else:
                found.append(self.tokenizer.encode(text, add_special_tokens=False).ids)
        size = np.fromiter(map(len, found), np.int64, len(found))
        self.start = np.concatenate([self.start, self.start[-1] + np.cumsum(size)])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(size.sum()))])

    def piece_starts(self, texts: Texts) -> np.ndarray:
        """Sorted byte positions that no token spans; the name of a special token is a piece of its own."""
        starts = cut_points(texts.data, texts.bounds)
        found = [m.span() for m in self.names.finditer(texts.data.tobytes())] if self.names else []
        if found:
            first, end = np.array(found).T
            whole = np.searchsorted(texts.bounds, first, side="right") == np.searchsorted(texts.bounds, end - 1, side="right")
            first, end = first[whole], end[whole]
            inside = np.searchsorted(first, starts, side="left") > np.searchsorted(end, starts, side="right")
            starts = np.union1d(starts[~inside], np.append(first, end[end < len(texts.data)]))
        return starts

    def encode(self, column: pa.Array | Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the ids before each text (one entry more than texts)."""
        texts = column if isinstance(column, Texts) else Texts(column)
        starts = self.piece_starts(texts)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        ends = np.append(starts[1:], len(texts.data))
        hashes = hash_runs(texts.data, starts, ends)
        if len(self.start) > self.most_pieces:
            self._forget()
        slot = (hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
        number = np.where(self.key[slot] == hashes, self.number[slot], -1)
        new = np.flatnonzero(number < 0)
        if len(new):
            distinct, first, which = np.unique(hashes[new], return_index=True, return_inverse=True)
            number[new] = len(self.start) - 1 + which
            self._learn(texts.data, starts[new[first]].tolist(), ends[new[first]].tolist())
            self.key[slot[new]], self.number[slot[new]] = hashes[new], number[new]
        size = self.start[number + 1] - self.start[number]
        before = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(self.start[number] - before[:-1], size) + np.arange(before[-1])]
        return ids, before[np.searchsorted(starts, texts.bounds)]


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The process's encoder for a tokenizer file, loaded once per Python worker."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]
