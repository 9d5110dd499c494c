"""Remove passages that occurred earlier in the corpus, found by merging Burrows-Wheeler transforms.

Every window of ``LENGTH`` bytes belongs to its smallest 50-byte gram, its
anchor. Equal windows have equal anchors, so only the surroundings of anchors
that occur twice can repeat, and they meet in the task of their anchor. There,
each shard of surroundings gets a Burrows-Wheeler transform over 50-byte
symbols. The transforms are merged by refining how their suffixes interleave,
one symbol deeper each time, without sorting the suffixes again. Suffixes that
still share their prefix after two symbols are one repeated string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.llm.chunks import chunk_texts, joined_totals, rows_of, text_chunks, total_counts
from reviewscope.llm.words import Texts, mix
from reviewscope.sources.store import spool

LENGTH, SYMBOL = 100, 50
DEPTH = LENGTH // SYMBOL
#: Bytes of surroundings in a shard, and after which the shards at hand are merged.
SHARD_BYTES, MERGED_BYTES = 1 << 19, 3 << 19
#: Windows are anchored in blocks that fit a processor's cache; a multiple of 128.
BLOCK = 1 << 14
_BASE = 0x9E3779B97F4A7C15


def grams(data: np.ndarray) -> np.ndarray:
    """A hash of the ``SYMBOL`` bytes from each position on, as far as there are that many."""
    def joined(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
        n = max(0, len(right) - size)
        return left[:n] * np.uint64(pow(_BASE, size, 1 << 64)) + right[size:]
    one = data.astype(np.uint64) + np.uint64(1)
    two = joined(one, one, 1)
    four = joined(two, two, 2)
    eight = joined(four, four, 4)
    sixteen = joined(eight, eight, 8)
    return mix(joined(joined(joined(sixteen, sixteen, 16), sixteen, 32), two, 48))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of the ``width`` values from each position on."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[:len(values) - (width - size)], values[width - size:]) if size < width else values


def _anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window, its smallest gram with the gram's place in the last 7 bits, and whether the gram occurs there twice."""
    hashes = grams(data) & ~np.uint64(127)
    place = np.arange(len(hashes), dtype=np.uint64) & np.uint64(127)
    least = _smallest(hashes | place, LENGTH - SYMBOL + 1)
    other = _smallest(hashes | (np.uint64(127) - place), LENGTH - SYMBOL + 1)
    return least, (least ^ other) & np.uint64(127) != np.uint64(127)


def anchored_windows(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive windows with one anchor: first and last window, anchor, and how often it occurs there (1 or 2).

    Runs end with their block, so an anchor near its end can come twice.
    """
    found = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]]
    last_starts = np.maximum(texts.bounds[1:] - LENGTH, texts.bounds[:-1] - 1)  # no window crosses into the next text
    for at in range(0, len(texts.data) - LENGTH + 1, BLOCK):
        least, tied = _anchors(texts.data[at:at + BLOCK + LENGTH - 1])
        a, b = np.searchsorted(texts.bounds[1:], at, side="right"), np.searchsorted(texts.bounds[:-1], at + len(least))
        edge = np.zeros(len(least) + 1, np.int8)
        starts, ends = np.clip(texts.bounds[a:b] - at, 0, len(least)), np.clip(last_starts[a:b] + 1 - at, 0, len(least))
        filled = starts < ends
        edge[starts[filled]] += 1
        edge[ends[filled]] -= 1
        inside = np.cumsum(edge[:-1], dtype=np.int8) > 0
        new = np.append(True, (least[1:] != least[:-1]) | (inside[1:] != inside[:-1]))
        new[starts[filled]] = True
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(least)) - 1
        twice = np.logical_or.reduceat(tied, first)
        kept = inside[first]
        for column, values in zip(found, (first + at, last + at, mix(least[first] >> np.uint64(7)), 1 + twice.astype(np.int64))):
            column.append(values[kept])
    return tuple(map(np.concatenate, found))


class Transform:
    """The Burrows-Wheeler transform of a shard of strings.

    ``order`` has the suffixes by their next symbols, ``DEPTH`` at most. ``before``
    has the symbol before each of them, 0 where there is none. ``short`` is the
    number of suffixes without a whole symbol, which come first.
    """

    def __init__(self, symbols: np.ndarray, room: np.ndarray):
        # room: bytes from each position to the end of its string; the end itself is a suffix.
        follows = np.zeros(len(room), bool)
        follows[SYMBOL:] = room[:-SYMBOL] == room[SYMBOL:] + SYMBOL
        before = np.zeros(len(room), np.uint32)
        before[SYMBOL:] = np.where(follows[SYMBOL:], symbols[:len(room) - SYMBOL], 0)
        short = np.flatnonzero(room < SYMBOL)
        self.short, self.order = len(short), np.arange(len(room))
        for _ in range(DEPTH):
            known = before[self.order]
            self.order = np.concatenate([short, _sorted(self.order, known) - SYMBOL])
        self.before = before[self.order]


def _sorted(values: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """The values with a symbol, in the order of the symbols and otherwise as they were."""
    some = np.flatnonzero(symbols)
    for shift in (0, 16):  # 16-bit keys are sorted by counting
        keys = (symbols[some] >> np.uint32(shift)).astype(np.uint16)
        some = some[np.argsort(keys, kind="stable")]
    return values[some]


def merge(shards: list[Transform]) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the suffixes of all shards: the shard of each suffix in the common order, and its repeated interval.

    Each step deepens the order by one symbol: what precedes the suffixes in
    their present order gives the next one. Suffixes stay in one interval as
    long as the symbols and the intervals they came from are equal.
    """
    shard = np.repeat(np.arange(len(shards)), [len(s.order) for s in shards])
    interval = np.zeros(len(shard), np.int64)
    short = np.repeat(np.arange(len(shards)), [s.short for s in shards])
    before = np.empty(len(shard), np.uint32)
    for _ in range(DEPTH):
        for k, s in enumerate(shards):
            before[shard == k] = s.before
        next_ = _sorted(np.arange(len(shard)), before)
        new = np.append(True, (before[next_[1:]] != before[next_[:-1]]) | (interval[next_[1:]] != interval[next_[:-1]]))[:len(next_)]
        interval = np.concatenate([np.zeros(len(short), np.int64), np.cumsum(new)])
        shard = np.concatenate([short, shard[next_]])
    return shard, interval


def repeated_windows(strings: list[bytes], shard_bytes: int = SHARD_BYTES) -> list[np.ndarray]:
    """For each string, the starts of its windows that also start earlier, in it or in a string before it."""
    sizes = np.array([len(s) for s in strings]) + 1
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8)
    room = np.repeat(ends, sizes) - 1 - np.arange(len(data))
    whole = np.flatnonzero(room >= SYMBOL)
    symbols = np.zeros(len(data), np.uint32)
    symbols[whole] = np.unique(grams(data)[whole], return_inverse=True)[1] + 1  # numbered in the order of their hashes
    cuts = np.unique(np.append(ends[np.searchsorted(ends, np.arange(shard_bytes, ends[-1], shard_bytes))], ends[-1]))
    starts = np.append(0, cuts[:-1])
    shards = [Transform(symbols[a:b], room[a:b]) for a, b in zip(starts, cuts)]
    shard, interval = merge(shards)
    suffix = np.empty(len(shard), np.int64)
    for k, (s, start) in enumerate(zip(shards, starts)):
        suffix[shard == k] = s.order + start
    long = room[suffix] >= LENGTH
    suffix, interval = suffix[long], interval[long]
    first = np.full(int(interval.max(initial=0)) + 1, len(data))
    np.minimum.at(first, interval, suffix)
    again = np.sort(suffix[suffix != first[interval]])
    edges = np.searchsorted(again, np.append(0, ends))
    return [again[a:b] - (end - size) for a, b, end, size in zip(edges, edges[1:], ends, sizes)]


def _anchor_counts(row: dict) -> tuple[np.ndarray, np.ndarray]:
    _, _, anchor, times = anchored_windows(chunk_texts(row))
    distinct, which = np.unique(anchor, return_inverse=True)
    return distinct, np.bincount(which, times, len(distinct)).astype(np.int64)


def _surroundings(left: pa.Table, right: pa.Table) -> pa.Table:
    """The surroundings of a chunk's anchors that occur twice in the corpus; ``content`` is null for copies within the chunk."""
    row = next(rows_of(left.to_batches()))
    texts = chunk_texts(row)
    first, last, anchor, _ = anchored_windows(texts)
    _, which = np.unique(anchor, return_inverse=True)
    some = joined_totals(right)[which] > 1 if len(which) else np.zeros(0, bool)
    first, end, anchor = first[some], last[some] + LENGTH, anchor[some]
    text = np.searchsorted(texts.bounds, first, side="right") - 1
    raw = texts.data.tobytes()
    # Equal surroundings in this chunk travel once; the others are copies of the first of them.
    doc_ids = pa.array(row["doc_ids"], pa.int64()).take(pa.array(text))
    place = np.lexsort((first, text, doc_ids.fill_null(0).to_numpy(), doc_ids.is_null().to_numpy(zero_copy_only=False)))
    known, own = set(), [None] * len(first)
    for i, a, b in zip(place.tolist(), first[place].tolist(), end[place].tolist()):
        surrounding = raw[a:b]
        if surrounding not in known:
            known.add(surrounding)
            own[i] = surrounding
    return pa.table([pa.array(anchor.view(np.int64)), pa.array(own, pa.binary()), doc_ids,
                     pa.array(np.full(len(first), row["chunk"])), pa.array(text), pa.array(first - texts.bounds[text]), pa.array(end - first)],
                    names=["anchor", "content", "doc_id", "chunk", "text", "start", "size"])


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated spans from surroundings sorted by anchor, content and place."""
    held: list[tuple] = []  # surroundings of anchors that have different ones
    group: list[tuple] = []  # of the present anchor
    size, anchor, content = 0, None, None

    def merged() -> pa.RecordBatch:
        held.sort(key=lambda x: x[:4])
        spans = []
        for (_, chunk, text, start, own), windows in zip(held, repeated_windows([x[-1] for x in held])):
            if len(windows):
                breaks = np.flatnonzero(np.diff(windows) > LENGTH)
                firsts, lasts = windows[np.append(0, breaks + 1)], windows[np.append(breaks, len(windows) - 1)]
                spans += [(chunk, text, start + a, start + b + LENGTH) for a, b in zip(firsts.tolist(), lasts.tolist())]
        return _batch(spans)

    def _batch(spans: list[tuple]) -> pa.RecordBatch:
        columns = zip(*spans) if spans else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(list(x), pa.int64()) for x in columns], names=["chunk", "text", "start", "end"])

    for batch in batches:
        copies = []
        for key, own, doc_id, chunk, text, start, length in zip(*(c.to_pylist() for c in batch.columns)):
            if own is None:
                copies.append((chunk, text, start, start + length))
                continue
            if key != anchor:
                if len(group) > 1 or group and len(group[0][-1]) > LENGTH:
                    held += group
                    size += sum(len(x[-1]) for x in group)
                    if size >= MERGED_BYTES:
                        yield merged()
                        held, size = [], 0
                group, anchor, content = [], key, None
            if own == content:
                copies.append((chunk, text, start, start + length))
            else:
                content = own
                group.append(((doc_id is None, doc_id or 0), chunk, text, start, own))
        yield _batch(copies)
    held += group
    if held:
        yield merged()


def _removed(chunks: DataFrame, spans: DataFrame) -> DataFrame:
    """Each text with its spans merged, as ``removed`` (starts and ends in turn), and what is left of it."""
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        row = next(rows_of(left.to_batches()))
        texts = chunk_texts(row)
        text, start, end = (right.column(n).to_numpy() for n in ("text", "start", "end"))
        change = np.zeros(len(texts.data) + 1, np.int32)
        np.add.at(change, texts.bounds[text] + start, 1)
        np.add.at(change, texts.bounds[text] + end, -1)
        gone = np.cumsum(change[:-1], dtype=np.int32) > 0
        rows = []
        for doc_id, a, b in zip(row["doc_ids"], texts.bounds[:-1].tolist(), texts.bounds[1:].tolist()):
            edges = np.flatnonzero(np.diff(gone[a:b], prepend=False, append=False))
            rows.append({"doc_id": doc_id, "n_bytes": b - a, "removed": edges, "kept": texts.data[a:b][~gone[a:b]].tobytes()})
        return pa.Table.from_pylist(rows, schema=pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("removed", pa.list_(pa.int64())), ("kept", pa.binary())]))

    return (chunks.groupBy("chunk").cogroup(spans.groupBy("chunk"))
                  .applyInArrow(run, "doc_id long, n_bytes long, removed array<long>, kept binary"))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Each document without the bytes of any ``LENGTH``-byte string that also starts earlier.

    Earlier is in a document with a smaller doc_id, or before in the same one; a
    null id is the largest, and rows that repeat an id follow each other as they
    were read. Returns ``doc_id``, ``n_bytes``, ``removed`` (the start and end of
    each removed run, in turn) and ``kept`` (the remaining UTF-8 bytes). Null
    texts are empty. Columns other than ``doc_id`` and ``text`` play no part.
    """
    chunks = text_chunks(documents)
    totals = total_counts(chunks, _anchor_counts).select("chunk", "part", "n", "totals")
    around = (chunks.groupBy("chunk").cogroup(totals.groupBy("chunk"))
                    .applyInArrow(_surroundings, "anchor long, content binary, doc_id long, chunk long, text long, start long, size long"))
    place = ["anchor", "content", F.asc_nulls_last("doc_id"), "chunk", "text", "start"]
    spans = around.repartition("anchor").sortWithinPartitions(*place).mapInArrow(_spans, "chunk long, text long, start long, end long")
    return _removed(chunks, spool(spans))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each text of the documents table is repeated from earlier ones, and a digest of the rest."""
    found = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        (F.size("removed") / 2).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
