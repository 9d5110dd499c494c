"""Helpers shared by the text operators: map over texts, and running totals over a global order."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from reviewscope.llm.words import Texts, frees_memory, slices
from reviewscope.sources.store import spool

TextFunction = Callable[[pa.RecordBatch], list[pa.Array]]


def map_texts(df: DataFrame, text: str, added: str, function: TextFunction, keep: bool = False,
              most_bytes: int = 2 << 20) -> DataFrame:
    """Replace column ``text`` by the columns that ``function`` makes from each batch, or add them to it (``keep``).

    ``added`` declares the new columns as a DDL string. Batches are cut to
    about ``most_bytes`` of text first; every text stays whole.
    """
    kept = [name for name in df.columns if keep or name != text]
    schema = StructType([df.schema[name] for name in kept] + StructType.fromDDL(added).fields)

    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = schema.names
        for batch in batches:
            for part in slices(batch, text, most_bytes):
                made = function(part)
                yield pa.RecordBatch.from_arrays([part.column(name) for name in kept] + made, names=names)

    return df.mapInArrow(run, schema)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as no column of ``df`` has."""
    while name.lower() in map(str.lower, df.columns):
        name = f"_{name}"
    return name


def count_words(part: pa.RecordBatch) -> list[pa.Array]:
    """Words of each text in column ``text``."""
    _, _, before = Texts(part.column("text")).words()
    return [pa.array(np.diff(before), pa.int64())]


def running_total(df: DataFrame, order: list, size: str, total: str) -> DataFrame:
    """Add ``total``: the sum of ``size`` over all rows that come before, in the given order.

    Rows are dealt out by ranges of the order, summed within each range, and
    shifted by the sums of the ranges before; only one figure for each
    partition reaches the driver, and no key needs to fit in one task.
    """
    spark = df.sparkSession
    fields = [*df.schema.fields, StructField("_range", LongType()), StructField("_within", LongType())]
    schema = StructType(fields)

    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, so_far = TaskContext.get().partitionId(), 0
        for batch in batches:
            sizes = pc.fill_null(batch.column(size), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            ends = so_far + np.cumsum(sizes)
            columns = [*batch.columns, pa.array(np.full(len(sizes), number)), pa.array(ends - sizes)]
            so_far = int(ends[-1]) if len(ends) else so_far
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    within = spool(df.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, schema))
    return shift_ranges(within, size, total)


def shift_ranges(within: DataFrame, size: str, total: str) -> DataFrame:
    """Turn running totals within ranges (``_within``) into totals over all ranges, in order of ``_range``."""
    ends = F.max(F.col("_within") + F.coalesce(F.col(size), F.lit(0)))
    shifts, shift = [], 0
    for number, amount in sorted(within.groupBy("_range").agg(ends).collect()):
        shifts.append((number, shift))
        shift += amount
    starts = within.sparkSession.createDataFrame(shifts, "_range long, _shift long")
    return (within.join(F.broadcast(starts), "_range")  # one row for each partition
                  .withColumn(total, F.col("_within") + F.col("_shift")).drop("_range", "_within", "_shift"))
