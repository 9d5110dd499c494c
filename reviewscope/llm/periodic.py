"""Find stretches of words that repeat with a period, and collapse them to one period.

The words are read in order, and whenever a block of a power of two is complete,
a catcher is set on it: each word that follows, over the next two block lengths,
is tested as the start of the same block again. Two blocks in a row that return
at one distance are a square, and squares at the same distance that touch merge
into a run, whose two ends are then found word by word. A period has the block size
just below it, so every size needs one comparison for each word. The comparisons
of all words and texts of a batch are made at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reviewscope.llm.frames import map_texts
from reviewscope.llm.words import Texts, hash_runs, mix

BATCH_BYTES = 2 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _caught(blocks: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Squares with periods from ``size`` to under its double: first and last place equal to that one period before, and period.

    ``blocks`` has the hash of ``size`` words from each place on.
    """
    returned = np.zeros(len(blocks) + 2 * size, bool)
    complete = blocks[:max(0, len(blocks) - size):size]
    returned[size:len(blocks)] = blocks[size:] == np.repeat(complete, size)[:max(0, len(blocks) - size)]
    square = returned[:-size] & returned[size:]
    before, after = np.zeros(len(square), bool), np.zeros(len(square), bool)
    before[size:], after[:-size] = square[:-size], square[size:]
    ends = []
    for edge in (square & ~before, square & ~after):
        at = np.flatnonzero(edge)
        ends.append(at[np.argsort(at % size, kind="stable")])  # squares of one period follow each other
    return ends[0], ends[1] + 2 * size, size + ends[0] % size


def _stretched(words: np.ndarray, at: np.ndarray, period: np.ndarray, most: int, step: int) -> np.ndarray:
    """How many words from each place on, ``most`` at most, equal those one period before, going up or down."""
    offset = np.arange(most)
    out = np.zeros(len(at), np.int64)
    some = max(1, (1 << 20) // most)
    for a in range(0, len(at), some):
        place = at[a:a + some, None] + step * offset
        inside = (place >= period[a:a + some, None]) & (place < len(words))
        place = np.where(inside, place, 0)
        equal = inside & (words[place] == words[place - np.where(inside, period[a:a + some, None], 0)])
        out[a:a + some] = np.where(equal.all(1), most, np.argmin(equal, 1))
    return out


def find_runs(words: np.ndarray, longest: int, exponent: int = 4, least: int = 6) -> np.ndarray:
    """Maximal runs in a sequence of word hashes, as rows of start, length and smallest period, ordered by start and period.

    A run repeats its period ``exponent`` times or more, has ``least`` words or
    more, and lies within a text of at most ``longest`` words. Texts are parted by
    hashes that occur once.
    """
    found = np.zeros((0, 3), np.int64)
    blocks, size = words, 1
    while exponent * size <= longest:
        first, end, period = _caught(blocks, size)
        # What lies within a run of a smaller period has that period.
        order = np.argsort(found[:, 0], kind="stable")
        reach = np.append(-1, np.maximum.accumulate(found[order, 0] + found[order, 1]))
        new = reach[np.searchsorted(found[order, 0], first - period, side="right")] < end
        first, end, period = first[new], end[new], period[new]
        first = first - _stretched(words, first - 1, period, size, -1)
        end = end + _stretched(words, end, period, size, 1)
        start = first - period
        long = end - start >= np.maximum(least, exponent * period)
        rows = np.concatenate([found, np.stack([start, end - start, period], 1)[long]])
        rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
        same = (rows[1:, :2] == rows[:-1, :2]).all(1)  # a multiple of the period
        found = rows[np.append(True, ~same)[:len(rows)]]
        blocks, size = mix(blocks[:-size] * _ODD + blocks[size:]) if len(blocks) > size else blocks[:0], 2 * size
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def text_runs(texts: Texts, **options: int) -> list[np.ndarray]:
    """The runs of each text, counting its words from 0."""
    starts, ends, before = texts.words()
    hashes = hash_runs(texts.data, starts, ends)
    number = np.arange(len(texts))
    parted = np.insert(hashes, before[1:], mix(~number.astype(np.uint64)))  # one hash of its own after each text
    runs = find_runs(parted, int(np.diff(before).max(initial=0)), **options)
    first = before[:-1] + number
    edges = np.searchsorted(runs[:, 0], np.append(first, len(parted)))
    return [runs[a:b] - [at, 0, 0] for a, b, at in zip(edges, edges[1:], first)]


def strongest(runs: list[list[int]]) -> list[int] | None:
    """The run with the most repeats of its period, compared exactly; ties go to the smaller start, then period."""
    best = None
    for run in runs:
        if best is None or run[1] * best[2] > best[1] * run[2]:
            best = run
    return best


def collapse(text: bytes, runs: np.ndarray) -> bytes:
    """The words of the text joined by single spaces, without those after the first period of a run."""
    words = text.split()
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
    return b" ".join(words)


_RUN = "struct<start: bigint, length: bigint, period: bigint>"


def periodic_runs(documents: DataFrame, exponent: int = 4, least: int = 6) -> DataFrame:
    """The documents with their periodic runs of words instead of ``text``.

    Adds ``runs`` (start, length and period in words, by start, then period),
    ``strongest``, the run with the most repeats (null without runs), and
    ``collapsed``, the text with each run cut to its first period. A null or empty
    text has no runs and collapses to an empty one. Very long texts are searched
    whole, in memory that grows with their length. Repeated rows and other
    columns stay as they are; no rows give no rows.
    """
    fields = [pa.field(n, pa.int64()) for n in ("start", "length", "period")]

    def run(part: pa.RecordBatch) -> list[pa.Array]:
        texts = Texts(part.column("text"))
        found = text_runs(texts, exponent=exponent, least=least)
        rows = np.concatenate([*found, np.zeros((0, 3), np.int64)])
        listed = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()),
                                          pa.StructArray.from_arrays([pa.array(rows[:, k]) for k in range(3)], fields=fields))
        top = [strongest(x.tolist()) for x in found]
        raw, bounds = texts.data.tobytes(), texts.bounds.tolist()
        return [listed, pa.array([x and dict(zip(("start", "length", "period"), x)) for x in top], pa.struct(fields)),
                pa.array([collapse(raw[a:b], x).decode() for a, b, x in zip(bounds, bounds[1:], found)], pa.string())]

    return map_texts(documents, "text", f"runs array<{_RUN}>, strongest {_RUN}, collapsed string", run, most_bytes=BATCH_BYTES)
