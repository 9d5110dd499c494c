"""Encode and decode texts with byte-level BPE, reusing the ids of chunks that documents share.

A hash rolls over the bytes of each text, and where it hits a pattern a chunk
ends, so equal passages give equal chunks wherever they stand. Each Python worker
encodes a distinct chunk once while it remembers it. Strung together, the ids can
be wrong around the joins, as words and white space go on there. So each join is
encoded again, as widely as needed to reach, on both sides, a place where the old
and the new ids must agree.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from reviewscope.llm.frames import map_texts
from reviewscope.llm.tokens import BYTE_NAMES, Encoder
from reviewscope.llm.words import Texts, hash_runs, mix

#: A chunk ends where this many top bits of the rolling hash are zero: after 1,024 bytes on average.
CUT_BITS = 10
#: Bytes under the rolling hash.
WINDOW = 16
#: Ids remembered by one worker.
MOST_IDS = 8_000_000
BATCH_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15


def chunk_starts(texts: Texts) -> np.ndarray:
    """Byte positions where chunks start: each text's start, and after each hit of the rolling hash."""
    data = texts.data
    rolled, size = data.astype(np.uint64) + np.uint64(1), 1
    while size < WINDOW:
        rolled = rolled[:-size] * np.uint64(pow(_BASE, size, 1 << 64)) + rolled[size:] if len(rolled) > size else rolled[:0]
        size *= 2
    hit = mix(rolled) >> np.uint64(64 - CUT_BITS) == 0
    hit[1:] &= rolled[1:] != rolled[:-1]  # a long run of one byte is one chunk
    at = np.flatnonzero(hit) + WINDOW
    at = at[at < len(data)]
    at = at[(data[at] & 0xC0) != 0x80]  # only between characters
    return np.union1d(texts.bounds[:-1][np.diff(texts.bounds) > 0], at)


def _gather(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Texts:
    """The given stretches of ``data`` as texts."""
    sizes = ends - starts
    bounds = np.append(0, np.cumsum(sizes))
    return Texts.from_bytes(data[np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])], bounds)


class ChunkCodec:
    """Ids of texts by way of remembered chunks, and texts of ids, for one byte-level tokenizer file."""

    def __init__(self, path: str, most_ids: int = MOST_IDS):
        self.encoder = Encoder(path)
        self.margin = max(2, self.encoder.longest_name)  # so near its edges, a chunk does not show where tokens end
        self.most_ids = most_ids
        self.known: dict[int, tuple[int, int, np.ndarray]] = {}  # by hash: a chunk's inner part, from and to, and its ids
        self.held = 0
        tokenizer = self.encoder.tokenizer
        letters = {chr(name): byte for byte, name in enumerate(BYTE_NAMES.tolist())}
        added = {i: t.content.encode() for i, t in tokenizer.get_added_tokens_decoder().items()}
        names = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
        content = [added[i] if i in added else bytes(map(letters.__getitem__, name)) for i, name in enumerate(names)]
        self.token_bytes = np.frombuffer(b"".join(content), np.uint8)
        self.token_start = np.cumsum([0, *map(len, content), 0])  # with an empty token at the end, for unknown ids

    def _learn(self, hashes: np.ndarray, chunks: Texts) -> None:
        """Encode new chunks and remember the ids between their first and last certain piece start."""
        ids, before = self.encoder.encode(chunks)
        token_at = self._places(ids)
        pieces = self.encoder.piece_starts(chunks)
        first = np.searchsorted(pieces, chunks.bounds[:-1] + self.margin)
        last = np.searchsorted(pieces, chunks.bounds[1:] - self.margin, side="right") - 1
        for key, a, b, start in zip(hashes.tolist(), first.tolist(), last.tolist(), chunks.bounds.tolist()):
            if a < b:
                own = ids[slice(*np.searchsorted(token_at, pieces[[a, b]]))].copy()
                self.known[key] = int(pieces[a]) - start, int(pieces[b]) - start, own
                self.held += len(own)
            else:
                self.known[key] = 0, 0, ids[:0]

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the ids before each text (one entry more than texts)."""
        starts = chunk_starts(texts)
        ends = np.append(starts[1:], len(texts.data))[:len(starts)]
        hashes, where, which = np.unique(hash_runs(texts.data, starts, ends), return_index=True, return_inverse=True)
        if self.held > self.most_ids:
            self.known, self.held = {}, 0
        new = np.array([i for i, key in enumerate(hashes.tolist()) if key not in self.known], np.int64)
        if len(new):
            self._learn(hashes[new], _gather(texts.data, starts[where[new]], ends[where[new]]))
        inner = [self.known[key] for key in hashes.tolist()]
        from_, to = (np.array([x[k] for x in inner], np.int64)[which] for k in (0, 1))
        some = np.flatnonzero(to > 0)
        # Between the inner parts lie the joins; each is encoded again as one stretch.
        join_starts = np.sort(np.append(texts.bounds[:-1], starts[some] + to[some]))
        join_ends = np.sort(np.append(texts.bounds[1:], starts[some] + from_[some]))
        ids, before = self.encoder.encode(_gather(texts.data, join_starts, join_ends))
        order = np.argsort(np.append(join_starts, starts[some] + from_[some]), kind="stable").tolist()
        bounds, number = before.tolist(), which[some].tolist()
        parts = [ids[bounds[i]:bounds[i + 1]] if i < len(join_starts) else inner[number[i - len(join_starts)]][2] for i in order]
        ids = np.concatenate(parts) if parts else ids
        return ids, np.searchsorted(self._places(ids), texts.bounds)

    def _places(self, ids: np.ndarray) -> np.ndarray:
        """The byte position of each token, and the end of the last."""
        return np.append(0, np.cumsum(np.diff(self.token_start)[ids]))

    def decode(self, ids: np.ndarray, before: np.ndarray) -> Texts:
        """The bytes of each text, given all ids and the ids before each text; unknown ids stand for nothing."""
        ids = np.minimum(ids.astype(np.int64), len(self.token_start) - 2)
        places, sizes = self._places(ids), np.diff(self.token_start)[ids]
        data = self.token_bytes[np.repeat(self.token_start[ids] - places[:-1], sizes) + np.arange(places[-1])]
        return Texts.from_bytes(data, places[before])


_codecs: dict[str, ChunkCodec] = {}


def codec(path: str) -> ChunkCodec:
    """The process's codec for a tokenizer file, so that chunks are remembered between tasks."""
    if path not in _codecs:
        _codecs[path] = ChunkCodec(path)
    return _codecs[path]


def encode_documents(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """The documents with ``ids array<int>`` instead of ``text``: the ids of the whole text, without added ones.

    A null or empty text has no ids. Very long texts are encoded whole. Rows that
    repeat, and other columns, stay as they are; no rows give no rows.
    """
    def run(part: pa.RecordBatch) -> list[pa.Array]:
        ids, before = codec(tokenizer_file).encode(Texts(part.column("text")))
        return [pa.ListArray.from_arrays(pa.array(before, pa.int32()), pa.array(ids.astype(np.int32)))]

    return map_texts(documents, "text", "ids array<int>", run, most_bytes=BATCH_BYTES)


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """The documents with ``text`` instead of ``ids``; null ids are none, bytes that are no UTF-8 become U+FFFD."""
    kept = [name for name in encoded.columns if name != "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = pc.fill_null(batch.column("ids"), [])
            ids = lists.flatten().to_numpy(zero_copy_only=False)
            before = np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False)))
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), pa.array(_strings(codec(tokenizer_file).decode(ids, before)))],
                                             names=[*kept, "text"])

    return encoded.mapInArrow(run, StructType([*(encoded.schema[n] for n in kept), StructField("text", StringType())]))


def _strings(texts: Texts) -> list[str]:
    raw, bounds = texts.data.tobytes(), texts.bounds.tolist()
    return [raw[a:b].decode("utf-8", "replace") for a, b in zip(bounds, bounds[1:])]


def document_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text of the documents table encoded and decoded again: the number of ids, and digests of ids and text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def digests(part: pa.RecordBatch) -> list[pa.Array]:
        ids, before = codec(path).encode(Texts(part.column("text")))
        raw, bounds = ids.astype("<u4"), before.tolist()
        return [pa.array(np.diff(before), pa.int64()),
                pa.array([hashlib.sha256(raw[a:b]).hexdigest() for a, b in zip(bounds, bounds[1:])], pa.string()),
                pa.array([hashlib.sha256(text.encode()).hexdigest() for text in _strings(codec(path).decode(ids, before))], pa.string())]

    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return map_texts(documents, "text", "n_tokens long, ids_sha256 string, decoded_sha256 string", digests, most_bytes=BATCH_BYTES)
