"""Exact top-k inner products by a bit-sliced index.

Each block of vectors keeps every attribute, coarsely quantised, as bitmaps: one
for each binary digit. For a query the bitmaps are added up by bitmap arithmetic
into a rough score for all rows at once. The k best rough scores are found from
the most significant slice downward; rows within the rounding error of the last
one are the boundary, and their exact scores decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewscope.sources.store import spool

BLOCK_ROWS = 1 << 15
QUERY_ROWS = 256
ATTRIBUTE_BITS = 7
WEIGHT_BITS = 5


class BitSlicedIndex:
    """Bitmaps over the rows of an integer matrix."""

    def __init__(self, names: np.ndarray, values: np.ndarray):
        self.names, self.values = names, values
        self.low = values.min(0)
        spread = int((values.max(0) - self.low).max())
        self.shift = max(0, spread.bit_length() - ATTRIBUTE_BITS)
        rough = (values - self.low) >> self.shift
        self.words = -(-len(names) // 64)
        self.all = self._bitmap(np.ones(len(names), bool))
        self.slices = [[self._bitmap((rough[:, d] >> b) & 1 == 1) for b in range(ATTRIBUTE_BITS)] for d in range(values.shape[1])]

    def _bitmap(self, flags: np.ndarray) -> np.ndarray:
        packed = np.zeros(self.words * 8, np.uint8)
        bits = np.packbits(flags, bitorder="little")
        packed[:len(bits)] = bits
        return packed.view("<u8")

    def _add(self, total: list[np.ndarray], number: list[np.ndarray], at: int) -> None:
        """Add a sliced number, shifted by ``at`` digits, to a sliced total."""
        carry = None
        for k in range(at, len(total)):
            a = total[k]
            if k - at < len(number):
                b = number[k - at]
                half = a ^ b
                if carry is None:
                    total[k], carry = half, a & b
                else:
                    total[k], carry = half ^ carry, (a & b) | (half & carry)
            elif carry is None or not carry.any():
                return
            else:
                total[k], carry = a ^ carry, a & carry

    def top(self, query: np.ndarray, own: int | None, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Names and exact scores of the k best rows other than ``own``, ties to the smaller name."""
        size = np.abs(query)
        cut = max(0, int(size.max()).bit_length() - WEIGHT_BITS)
        weight = size >> cut
        digits = int(weight.sum() * ((1 << ATTRIBUTE_BITS) - 1)).bit_length()
        total = [np.zeros(self.words, "<u8") for _ in range(digits)]
        for d in np.flatnonzero(weight):
            number = self.slices[d] if query[d] > 0 else [self.all & ~x for x in self.slices[d]]
            for j in range(WEIGHT_BITS):
                if weight[d] >> j & 1:
                    self._add(total, number, j)
        # What rounding the attributes and the weights can change, in units of the rough score.
        top = (1 << ATTRIBUTE_BITS) - 1
        unit = 1 << (self.shift + cut)
        error = (int(size.sum()) * ((1 << self.shift) - 1) + int((size - (weight << cut)).sum()) * (top << self.shift)) // unit + 2
        wanted = k + int((self.names == own).sum())
        last = self._kth(total, wanted)
        rows = self._at_least(total, last - error)
        scores = self.values[rows] @ query
        other = self.names[rows] != own
        rows, scores = rows[other], scores[other]
        best = np.lexsort((self.names[rows], -scores))[:k]
        return self.names[rows[best]], scores[best]

    def _kth(self, total: list[np.ndarray], k: int) -> int:
        """The k-th largest rough score, from the most significant slice downward; 0 if there are fewer rows."""
        if k >= len(self.names):
            return 0
        equal, above, value = self.all, 0, 0
        for b in range(len(total) - 1, -1, -1):
            ones = equal & total[b]
            n = int(np.bitwise_count(ones).sum())
            if above + n >= k:
                equal, value = ones, value | 1 << b
            else:
                equal, above = equal & ~total[b], above + n
        return value

    def _at_least(self, total: list[np.ndarray], least: int) -> np.ndarray:
        """Rows whose rough score is at least ``least``."""
        if least <= 0:
            return np.arange(len(self.names))
        equal, above = self.all, np.zeros(self.words, "<u8")
        for b in range(len(total) - 1, -1, -1):
            if least >> b & 1:
                equal = equal & total[b]
            else:
                above, equal = above | (equal & total[b]), equal & ~total[b]
        return np.flatnonzero(np.unpackbits((above | equal).view(np.uint8), bitorder="little")[:len(self.names)])


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Whole-number vectors in blocks of up to ``rows`` rows of equal length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made = TaskContext.get().partitionId(), 0
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def flush(width: int) -> pa.RecordBatch:
            nonlocal made
            names, values = (np.concatenate(x) for x in zip(*held.pop(width)))
            made += 1
            return pa.RecordBatch.from_pydict({"block": [(task << 32) + made], "width": [width], "names": [names.astype("<i8").tobytes()],
                                               "numbers": [values.astype("<i8").tobytes()]},
                                              pa.schema([("block", pa.int64()), ("width", pa.int32()), ("names", pa.binary()), ("numbers", pa.binary())]))

        for batch in batches:
            lists = batch.column("vector").cast(pa.large_list(pa.float64()))
            sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            flat = lists.flatten().to_numpy(zero_copy_only=False)
            ends = np.cumsum(sizes)
            bad = np.diff(np.searchsorted(np.flatnonzero(~np.isfinite(flat)), np.append(0, ends))) > 0
            names = batch.column("vec_id").to_numpy(zero_copy_only=False)
            for width in np.unique(sizes[(sizes > 0) & ~bad]).tolist():
                chosen = np.flatnonzero((sizes == width) & ~bad)
                for at in range(0, len(chosen), rows):
                    some = chosen[at:at + rows]
                    values = np.floor(flat[(ends[some] - width)[:, None] + np.arange(width)] * 1024).astype(np.int64)
                    held.setdefault(width, []).append((names[some], values))
                    if sum(len(x) for x, _ in held[width]) >= rows:
                        yield flush(width)
        for width in [*held]:
            yield flush(width)

    return vectors.filter("vec_id IS NOT NULL AND vector IS NOT NULL").mapInArrow(run, "block long, width int, names binary, numbers binary")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k best rows of ``vectors`` for each query: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Both have ``vec_id`` and ``vector``; components x count as floor(1024 x).
    Rows with a null id, a null vector, or a null or non-finite component take
    no part, and a query meets only vectors of its own length and other ids.
    Queries go in blocks to every block of vectors.
    """
    index = spool(_blocks(vectors, BLOCK_ROWS))
    asked = _blocks(queries, QUERY_ROWS).select("width", F.col("names").alias("asked"), F.col("numbers").alias("weights"))
    places = index.groupBy("width").agg(F.collect_list("block").alias("places"))  # one number for each block
    sent = asked.join(places, "width").select(F.explode("places").alias("block"), "asked", "weights")
    pairs = index.join(sent, "block")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = None, None
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                width = row["width"].as_py()
                if row["block"].as_py() != block:
                    block = row["block"].as_py()
                    held = BitSlicedIndex(np.frombuffer(row["names"].as_buffer(), "<i8"), np.frombuffer(row["numbers"].as_buffer(), "<i8").reshape(-1, width))
                names = np.frombuffer(row["asked"].as_buffer(), "<i8")
                found = [held.top(q, name, k) for name, q in zip(names, np.frombuffer(row["weights"].as_buffer(), "<i8").reshape(-1, width))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(names, [len(x) for x, _ in found])), *[pa.array(np.concatenate(x)) for x in zip(*found)]],
                    names=["query_id", "vec_id", "score"])

    found = pairs.mapInArrow(run, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_vectors(vectors, vectors.filter("vec_id % 100 = 0"))
