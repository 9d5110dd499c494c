"""Pack tokenized documents into fixed-length sequences with few gaps.

Only the number of pieces of each length matters for a packing, so the plan is
made from that histogram (as many entries as a sequence has tokens, at any data
size) and then applied to all pieces at once. Martello and Toth's reduction
first fixes sequences that are provably as good as any other choice; best fit,
longest first, packs the remainder.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewscope.llm.tokens import encoder
from reviewscope.llm.words import frees_memory, slices
from reviewscope.sources.store import spool

#: Text that is encoded at once; the encoder's arrays take some twenty times as much memory.
BATCH_BYTES = 2 << 20
#: Sequences of the same make-up: how many, and the piece lengths in order.
Group = tuple[int, tuple[int, ...]]


def reduce_by_dominance(counts: np.ndarray) -> list[Group]:
    """Fix sequences that dominate every other sequence with the same longest piece.

    ``counts[s]`` is the number of pieces of length s; fixed pieces are taken
    out of it. A piece stays alone if nothing fits beside it. It is paired with
    the longest piece that fits if the pair is full, or if no set of further
    pieces that fits holds more: then any packing can be changed to hold this
    sequence without needing more sequences.
    """
    capacity, fixed, changed = len(counts) - 1, [], True
    while changed:
        changed = False
        for size in range(capacity, 0, -1):
            while counts[size]:
                counts[size] -= 1  # the others
                left = capacity - size
                fitting = np.flatnonzero(counts[:left + 1])
                counts[size] += 1
                if not len(fitting):
                    times, make_up = int(counts[size]), (size,)
                else:
                    partner = int(fitting[-1])
                    if partner < left and _best_set(counts, fitting, left, size) > partner:
                        break
                    times = int(counts[size]) // 2 if partner == size else int(min(counts[size], counts[partner]))
                    make_up = (size, partner)
                for s in make_up:
                    counts[s] -= times
                fixed.append((times, make_up))
                changed = True
    return fixed


def _best_set(counts: np.ndarray, fitting: np.ndarray, left: int, size: int) -> int:
    """The most that two of the fitting pieces hold; ``left`` if three fit, which is not examined."""
    have = counts[fitting] - (fitting == size)
    smallest = np.repeat(fitting, np.minimum(have, 3))[:3]
    if len(smallest) == 3 and smallest.sum() <= left:
        return left + 1
    if len(smallest) < 2 or smallest[:2].sum() > left:
        return 0
    second = np.searchsorted(fitting, left - fitting, side="right") - 1
    pairs = [(a, int(fitting[k]) if fitting[k] != a or n > 1 else int(fitting[k - 1]) if k else 0)
             for a, n, k in zip(fitting.tolist(), have.tolist(), second.tolist()) if k >= 0]
    return max((a + b for a, b in pairs if b), default=0)


def best_fit(counts: np.ndarray) -> list[Group]:
    """Pack the remaining pieces, longest first, each where it leaves the least room."""
    capacity = len(counts) - 1
    room: list[list[Group]] = [[] for _ in range(capacity + 1)]  # by free tokens
    for size in range(capacity, 0, -1):
        n = int(counts[size])
        while n:
            free = next((r for r in range(size, capacity) if room[r]), capacity)
            times, make_up = room[free].pop() if free < capacity else (n, ())
            each = min(free // size, n)
            used = min(times, n // each)
            if used < times and free < capacity:
                room[free].append((times - used, make_up))
            room[free - each * size].append((used, (*make_up, *[size] * each)))
            n -= used * each
        counts[size] = 0
    return [group for groups in room for group in groups]


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[Group]:
    """A packing of ``histogram`` (length to number of pieces) as groups of equal sequences."""
    counts = np.zeros(capacity + 1, np.int64)
    for size, n in histogram.items():
        counts[size] = n
    return reduce_by_dominance(counts) + best_fit(counts)


def count_equal(values: np.ndarray, met: np.ndarray) -> np.ndarray:
    """For each value, how many equal ones came before, with those that ``met`` counts by value; they are added to it."""
    order = np.argsort(values, kind="stable")
    counts = np.bincount(values, minlength=len(met))
    before = np.empty(len(values), np.int64)
    before[order] = np.arange(len(values)) - np.repeat(np.cumsum(counts) - counts, counts)
    before += met[values]
    met += counts
    return before


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int, end_id: int, with_ids: bool = False) -> DataFrame:
    """Each document's token ids with ``end_id`` appended, cut into pieces of ``capacity`` where longer.

    All pieces but the first are full. Null texts are empty and give one piece
    with the end id alone. ``_task`` is the task that made a piece, and ``_nth`` counts
    its earlier pieces of equal length.
    """
    added = "piece int, start long, length long, ids_crc32 long, _task int, _nth long" + ", ids array<int>" * with_ids
    schema = StructType([documents.schema["doc_id"], *StructType.fromDDL(added)])

    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, met = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for part in slices(batch, "text", BATCH_BYTES):
                ids, before = encoder(tokenizer_file).encode(part.column("text"))
                ids = np.insert(ids, before[1:], end_id).astype("<u4")
                before = before + np.arange(len(before))
                size = np.diff(before)
                pieces = -(-size // capacity)
                row = np.repeat(np.arange(len(size)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                first = size - (pieces - 1) * capacity
                start = np.where(piece, first[row] + (piece - 1) * capacity, 0)
                length = np.where(piece, capacity, first[row])
                at = before[row] + start
                raw = memoryview(ids).cast("B")
                crc = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(at.tolist(), (at + length).tolist())]
                columns = [part.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()),
                           pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64()),
                           pa.array(np.full(len(row), task), pa.int32()), pa.array(count_equal(length, met))]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.append(at, len(ids)), pa.int32()), pa.array(ids.view(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return documents.select("doc_id", "text").mapInArrow(run, schema)


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2, with_ids: bool = False) -> DataFrame:
    """One row per piece with its ``sequence_id`` and ``offset`` there; with ``with_ids`` also its token ids.

    Sequences are filled without gaps from 0. Repeated rows are packed as often
    as they occur. Columns other than ``doc_id`` and ``text`` play no part.
    """
    pieces = spool(token_pieces(documents, tokenizer_file, capacity, end_id, with_ids))
    histogram = {size: n for size, n in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    groups = plan_sequences(histogram, capacity)
    lengths = sorted(histogram)
    next_piece = dict(zip(lengths, accumulate((histogram[size] for size in lengths), initial=0)))  # in the order of lengths
    first_of = np.zeros(capacity + 1, np.int64)  # by length: the number of its first piece
    first_of[lengths] = [next_piece[size] for size in lengths]
    slots, sequence = [], 0
    for times, make_up in groups:
        offset = 0
        for size in make_up:
            slots.append((next_piece[size], sequence, offset))
            next_piece[size] += times
            offset += size
        sequence += times
    table = np.array(sorted(slots), np.int64).reshape(-1, 3)
    # Numbered by length, then task: only counts are shuffled, never the pieces.
    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    counts = pieces.groupBy("_task", "length").agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.select("_task", "length", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    numbered = pieces.join(F.broadcast(counts), ["_task", "length"]).withColumn("_number", F.col("_before") + F.col("_nth"))
    kept = [field for field in pieces.schema if field.name not in ("_task", "_nth")]
    schema = StructType([*kept, *StructType.fromDDL("sequence_id long, offset long")])

    @frees_memory
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch.column("_number").to_numpy() + first_of[batch.column("length").to_numpy()]
            slot = table[np.searchsorted(table[:, 0], number, side="right") - 1]
            columns = [batch.column(name) for name in schema.names[:-2]]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(slot[:, 1] + number - slot[:, 0]), pa.array(slot[:, 2])], names=schema.names)

    return numbered.mapInArrow(place, schema)


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the documents table into sequences of 1,024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer)
