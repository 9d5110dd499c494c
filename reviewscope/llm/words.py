"""Vectorized word splitting and hashing over whole Arrow batches of texts.

A word is a maximal run of bytes other than space and the control characters
tab to carriage return. Those separators are single ASCII bytes, so splitting
the UTF-8 bytes gives the same words as splitting the characters.
"""

from __future__ import annotations

import ctypes
import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

SEPARATORS = b" \t\n\x0b\x0c\r"
#: Longer byte runs are hashed by hashlib, so one huge word costs no loop over its bytes.
LONG_RUN = 1024

_INSIDE = np.ones(256, bool)
_INSIDE[list(SEPARATORS)] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


class Texts:
    """The bytes of a column of texts; a null text is empty."""

    def __init__(self, column: pa.Array, lower: bool = False):
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = column.cast(pa.large_binary())
        if column.null_count:
            column = column.fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        self.data = data[bounds[0]:bounds[-1]] if len(bounds) else data[:0]
        self.bounds = bounds - bounds[0] if len(bounds) else np.zeros(1, np.int64)
        if lower:
            self.data = _LOWER[self.data]

    @classmethod
    def from_bytes(cls, data: np.ndarray, bounds: np.ndarray, lower: bool = False) -> Texts:
        """Texts that lie in ``data`` one after the other."""
        texts = cls.__new__(cls)
        texts.data, texts.bounds = _LOWER[data] if lower else data, bounds.astype(np.int64)
        return texts

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Byte start and end of each word, and the words before each text (one entry more than texts)."""
        inside = _INSIDE[self.data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        cuts = self.bounds[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(inside))]
        first[cuts] = inside[cuts]
        last[cuts - 1] = inside[cuts - 1]
        starts = np.flatnonzero(first)
        return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, self.bounds)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte run; equal runs have equal hashes."""
    size = ends - starts
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    out = size.astype(np.uint64)
    live, at = np.arange(len(starts)), starts
    long = np.flatnonzero(size > LONG_RUN)
    if len(long):
        live = np.flatnonzero(size <= LONG_RUN)
        at = starts[live]
    left = size[live]
    while len(live):
        word = eight[at]
        short = left < 8
        word[short] &= (np.uint64(1) << (left[short].astype(np.uint64) * np.uint64(8))) - np.uint64(1)
        out[live] = mix(out[live] * np.uint64(0x9E3779B97F4A7C15) + word)
        more = left > 8
        live, at, left = live[more], at[more] + 8, left[more] - 8
    for i in long:
        out[i] = int.from_bytes(hashlib.blake2b(data[starts[i]:ends[i]].tobytes(), digest_size=8).digest(), "little")
    return out


def hash_windows(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` consecutive word hashes."""
    n = max(0, len(words) - width + 1)
    out = np.full(n, width, np.uint64)
    for k in range(width):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + words[k:k + n])
    return out


def frees_memory(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """Make a function for ``mapInArrow`` give the memory it no longer needs back to the system when it ends.

    Spark keeps Python workers for later tasks. What they hold on to is missing
    for the rest of the executor.
    """
    def freeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
        if trim:
            trim(0)

    return freeing


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``most_bytes`` of text, or a single longer text."""
    values = batch.column(column).cast(pa.large_binary())
    bounds = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1]
    at = 0
    while at < len(values):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most_bytes, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to
