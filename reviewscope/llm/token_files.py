"""Token ids of a corpus in compressed files: a range asymmetric numeral system with static tables.

A file set is a Parquet folder. Each row is a segment of whole documents, in
ascending ``doc_id`` order, with one frequency table that all of the segment's
blocks share. A block codes its ids in interleaved lanes, which are coded and
decoded together as vectors. It starts from its own lane states (a checkpoint),
so blocks decode in any order, and a checksum guards each of them.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewscope.llm.frames import shift_ranges
from reviewscope.llm.tokens import encoder
from reviewscope.llm.words import slices
from reviewscope.sources.store import new_folder

TABLE_BITS = 20
LANES = 1024
BLOCK_TOKENS = 1 << 18
SEGMENT_TOKENS = 1 << 22
_LOW = np.uint64(1 << 31)
_BITS, _WORD = np.uint64(TABLE_BITS), np.uint64(32)
_MASK = np.uint64((1 << TABLE_BITS) - 1)

FILE_SCHEMA = ("_range long, _within long, n_tokens long, doc_ids array<long>, sizes array<long>, symbols binary, frequencies binary, "
               "blocks array<struct<n_tokens: int, crc32: long, states: binary, words: binary>>")


def frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale positive counts to sum up to the table size, each at least 1."""
    scaled = np.maximum(1, counts * (1 << TABLE_BITS) // counts.sum())
    while over := int(scaled.sum()) - (1 << TABLE_BITS):
        if over < 0:
            scaled[np.argmax(scaled)] -= over
        else:
            largest = np.argsort(-scaled, kind="stable")[:over]
            scaled[largest[scaled[largest] > 1]] -= 1
    return scaled


def encode_block(codes: np.ndarray, frequency: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Final lane states and emitted 32-bit words of symbol numbers ``codes``."""
    state = np.full(LANES, _LOW, np.uint64)
    emitted = []
    for at in range((len(codes) - 1) // LANES * LANES, -1, -LANES):
        code = codes[at:at + LANES]
        x, f = state[:len(code)], frequency[code]
        full = x >= f << np.uint64(63 - TABLE_BITS)
        emitted.append(x[full].astype("<u4"))
        x = np.where(full, x >> _WORD, x)
        whole = x // f
        state[:len(code)] = (whole << _BITS) + (x - whole * f) + start[code]
    return state, np.concatenate(emitted[::-1]) if emitted else np.zeros(0, "<u4")


def decode_block(n: int, state: np.ndarray, words: np.ndarray, frequency: np.ndarray, start: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """The ``n`` symbol numbers of a block."""
    codes, used, state = np.empty(n, slots.dtype), 0, state.copy()
    for at in range(0, n, LANES):
        x = state[:min(LANES, n - at)]
        slot = x & _MASK
        code = slots[slot]
        x = frequency[code] * (x >> _BITS) + slot - start[code]
        low = np.flatnonzero(x < _LOW)
        x[low] = (x[low] << _WORD) | words[used:used + len(low)]
        used += len(low)
        state[:len(x)] = x
        codes[at:at + len(x)] = code
    return codes


def _segment(ids: np.ndarray) -> dict:
    """The coded columns of one segment."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    frequency = frequencies(counts[symbols]).astype(np.uint64)
    counts[symbols] = np.arange(len(symbols))
    codes = counts.astype(np.int32)[ids]
    start = np.cumsum(frequency) - frequency
    blocks = []
    for at in range(0, len(codes), BLOCK_TOKENS):
        part = codes[at:at + BLOCK_TOKENS]
        state, words = encode_block(part, frequency, start)
        state, words = state.astype("<u8").tobytes(), words.tobytes()
        blocks.append({"n_tokens": len(part), "crc32": zlib.crc32(words, zlib.crc32(state)), "states": state, "words": words})
    return {"symbols": zlib.compress(np.diff(symbols, prepend=0).astype("<u4").tobytes()),
            "frequencies": zlib.compress(frequency.astype("<u4").tobytes()), "blocks": blocks}


def decode_segment(row: dict) -> np.ndarray:
    """All ids of a segment; raises ValueError where a checksum fails."""
    symbols = np.cumsum(np.frombuffer(zlib.decompress(row["symbols"]), "<u4"), dtype=np.uint32)
    frequency = np.frombuffer(zlib.decompress(row["frequencies"]), "<u4").astype(np.uint64)
    start = np.cumsum(frequency) - frequency
    slots = np.repeat(np.arange(len(symbols), dtype=np.int32), frequency.astype(np.int64))
    parts = []
    for block in row["blocks"]:
        if zlib.crc32(block["words"], zlib.crc32(block["states"])) != block["crc32"]:
            raise ValueError(f"damaged block in the segment at token {row['_within']} of range {row['_range']}")
        parts.append(decode_block(block["n_tokens"], np.frombuffer(block["states"], "<u8"), np.frombuffer(block["words"], "<u4"), frequency, start, slots))
    return symbols[np.concatenate(parts)]


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Tokenize whole texts (null: empty), append ``end_id`` to each, and write a new file set at ``path``.

    Documents are in ascending ``doc_id`` order, nulls last. A segment ends with
    the document that fills it, so memory is bounded by the segment size or the
    longest document.
    """
    schema = StructType.fromDDL(FILE_SCHEMA)
    arrow = pa.schema([("_range", pa.int64()), ("_within", pa.int64()), ("n_tokens", pa.int64()),
                       ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("symbols", pa.binary()), ("frequencies", pa.binary()),
                       ("blocks", pa.list_(pa.struct([("n_tokens", pa.int32()), ("crc32", pa.int64()), ("states", pa.binary()), ("words", pa.binary())])))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, within, names, sizes, parts, held = TaskContext.get().partitionId(), 0, [], [], [], 0

        def flush() -> pa.RecordBatch:
            row = {"_range": number, "_within": within, "n_tokens": held,
                   "doc_ids": pa.concat_arrays(names).to_pylist(), "sizes": np.concatenate(sizes)}
            return pa.RecordBatch.from_pylist([row | _segment(np.concatenate(parts))], schema=arrow)

        for batch in batches:
            for part in slices(batch, "text"):
                ids, before = encoder(tokenizer_file).encode(part.column("text"))
                names.append(part.column("doc_id"))
                sizes.append(np.diff(before) + 1)
                parts.append(np.insert(ids, before[1:], end_id))
                held += len(parts[-1])
                if held >= SEGMENT_TOKENS:
                    yield flush()
                    within, names, sizes, parts, held = within + held, [], [], [], 0
        if held:
            yield flush()

    order = [F.asc_nulls_last("doc_id")]
    rows = documents.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order, "text")
    rows.mapInArrow(run, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a file set: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids`` (little-endian 32-bit)."""
    stored = spark.read.schema(FILE_SCHEMA).parquet(path)
    segments = shift_ranges(stored, "n_tokens", "first").select("first", "doc_ids", "sizes", "symbols", "frequencies", "blocks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                ids = decode_segment(row | {"_within": row["first"], "_range": "all"}).astype("<u4")
                size = np.array(row["sizes"])
                ends = np.cumsum(size)
                for at in range(0, len(size), 1000):
                    to = min(at + 1000, len(size))
                    edges = np.append(ends[at] - size[at], ends[at:to])
                    raw = ids[edges[0]:edges[-1]].tobytes()
                    values = pa.LargeBinaryArray.from_buffers(pa.large_binary(), to - at, [None, pa.py_buffer((4 * (edges - edges[0])).astype(np.int64)), pa.py_buffer(raw)])
                    yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"][at:to], pa.int64()), pa.array(row["first"] + edges[:-1]), pa.array(size[at:to]), values.cast(pa.binary())],
                                                     names=["doc_id", "start", "n_tokens", "ids"])

    return segments.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def token_file_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the documents table as token files, read them back, and return each document's place and checksum."""
    path = new_folder(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), path, tokenizer)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
