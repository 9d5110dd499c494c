"""Corpora as chunks of whole texts, and counts of hashed items over all chunks.

A chunk sends its distinct items, packed, to the tasks that add up their
counts, and gets the totals back in the same order. Rows are few and large, and
an item that is very frequent is sent once by each chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.llm.words import Texts, frees_memory, slices
from reviewscope.sources.store import spool

CHUNK_BYTES = 8 << 20
#: After so many texts a chunk ends too; a batch more still leaves a text's number below 2 ** 21.
CHUNK_ROWS = 1 << 20
#: The items of about so many bytes of text are counted in one task.
PART_BYTES = 12 << 20


def pack(values: np.ndarray) -> bytes:
    """Compress 64-bit numbers, equal bytes of all numbers together."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True) if len(values) else b""


def unpack(packed: bytes, n: int) -> np.ndarray:
    if not n:
        return np.zeros(0, np.uint64)
    planes = np.frombuffer(pa.decompress(packed, 8 * n, codec="zstd"), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).reshape(-1).view("<u8")


def text_chunks(documents: DataFrame) -> DataFrame:
    """Store the texts of ``documents`` (``doc_id``, ``text``) in chunks of some megabytes, compressed; a null text is empty."""
    fields = pa.schema([("chunk", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("n_bytes", pa.int64()), ("data", pa.binary())])

    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size, rows = TaskContext.get().partitionId() << 20, [], 0, 0

        def flush() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            texts = Texts(table.column("text"))
            row = {"chunk": number, "doc_ids": table.column("doc_id").to_pylist(),
                   "sizes": np.diff(texts.bounds), "n_bytes": len(texts.data),
                   "data": pa.compress(texts.data.tobytes(), codec="zstd", asbytes=True) if len(texts.data) else b""}
            return pa.RecordBatch.from_pylist([row], schema=fields)

        for batch in batches:
            for part in slices(batch, "text"):
                held.append(part)
                size, rows = size + part.column("text").nbytes, rows + part.num_rows
                if size >= CHUNK_BYTES or rows >= CHUNK_ROWS:
                    yield flush()
                    number, held, size, rows = number + 1, [], 0, 0
        if held:
            yield flush()

    return spool(documents.select("doc_id", "text").mapInArrow(run, "chunk long, doc_ids array<long>, sizes array<long>, n_bytes long, data binary"))


def chunk_texts(row: dict, lower: bool = False) -> Texts:
    """The texts of a chunk."""
    data = np.frombuffer(pa.decompress(row["data"], row["n_bytes"], codec="zstd"), np.uint8) if row["n_bytes"] else np.zeros(0, np.uint8)
    return Texts.from_bytes(data, np.cumsum([0, *row["sizes"]]), lower)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(name)[i].as_py() for name in batch.schema.names}


def split_by_part(items: np.ndarray, parts: int) -> list[tuple[int, int, int]]:
    """Each part that has some of the ascending ``items``, with the first and the end of its items."""
    part = ((items >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    found, first = np.unique(part, return_index=True)
    edges = [*first.tolist(), len(items)]
    return list(zip(found.tolist(), edges, edges[1:]))


def total_counts(chunks: DataFrame, count: Callable[[dict], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """For each chunk and part, the counts over all chunks of the chunk's items, in order.

    ``count`` gives a chunk's distinct items, ascending and spread over all 64-bit
    numbers, and their counts. One row of each part also has the total
    (``even_total``) and the number (``even_items``) of its even items that were counted.
    """
    parts = max(1, -(-(chunks.agg(F.sum("n_bytes")).first()[0] or 0) // PART_BYTES))
    sent = pa.schema([("part", pa.int64()), ("chunk", pa.int64()), ("n", pa.int64()), ("items", pa.binary()), ("counts", pa.binary())])
    back = pa.schema([("chunk", pa.int64()), ("part", pa.int64()), ("n", pa.int64()), ("totals", pa.binary()),
                      ("even_total", pa.int64()), ("even_items", pa.int64())])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            items, counts = count(row)
            yield pa.RecordBatch.from_pylist(
                [{"part": p, "chunk": row["chunk"], "n": b - a, "items": pack(np.diff(items[a:b], prepend=np.uint64(0))), "counts": pack(counts[a:b])}
                 for p, a, b in split_by_part(items, parts)], schema=sent)

    def add(table: pa.Table) -> pa.Table:
        rows = table.select(["part", "chunk", "n"]).to_pylist()
        items = np.concatenate([np.cumsum(unpack(x.as_py(), r["n"]), dtype=np.uint64) for r, x in zip(rows, table.column("items"))])
        counts = np.concatenate([unpack(x.as_py(), r["n"]) for r, x in zip(rows, table.column("counts"))])
        distinct, which = np.unique(items, return_inverse=True)
        total = np.zeros(len(distinct), np.int64)
        np.add.at(total, which, counts.astype(np.int64))
        even = total[distinct & np.uint64(1) == 0]
        edges = np.cumsum([0, *[r["n"] for r in rows]])
        return pa.Table.from_pylist(
            [{"chunk": r["chunk"], "part": r["part"], "n": r["n"], "totals": pack(total[which[a:b]]),
              "even_total": 0 if a else int(even.sum()), "even_items": 0 if a else int((even > 0).sum())}
             for r, a, b in zip(rows, edges.tolist(), edges[1:].tolist())], schema=back)

    items = chunks.mapInArrow(send, "part long, chunk long, n long, items binary, counts binary")
    return spool(items.groupBy("part").applyInArrow(add, "chunk long, part long, n long, totals binary, even_total long, even_items long"))


def joined_totals(found: pa.Table) -> np.ndarray:
    """The totals of one chunk's items, in order, from its rows of all parts."""
    rows = sorted(found.to_pylist(), key=lambda r: r["part"])
    return np.concatenate([unpack(r["totals"], r["n"]) for r in rows]).astype(np.int64) if rows else np.zeros(0, np.int64)
