"""Score texts with a bigram language model smoothed by deleted interpolation.

A word's probability mixes its maximum-likelihood estimates after the previous
word, on its own, and as any word. The weights depend on how often the previous
word was seen, and are learned by expectation-maximisation on counts from which
the document at hand has been deleted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.llm.chunks import chunk_texts, joined_totals, pack, rows_of, text_chunks, total_counts, unpack
from reviewscope.llm.words import hash_runs, mix
from reviewscope.sources.store import spool

_END = np.uint64(0x5851F42D4C957F2D)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BUCKETS, _LEVELS, _FINE = 32, 128, 4


class Chunk:
    """The tokens of a chunk: words, then one end for each text."""

    def __init__(self, row: dict):
        texts = chunk_texts(row, lower=True)
        starts, ends, before = texts.words()
        words = np.insert(hash_runs(texts.data, starts, ends), before[1:], _END)
        self.bounds = before + np.arange(len(before))
        self.sizes = np.diff(self.bounds)
        self.text = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.held = np.array([x is not None and zlib.crc32(str(x).encode()) % 5 == 1 for x in row["doc_ids"]], bool)
        grams = np.concatenate([words & ~np.uint64(1), mix(self.previous(words) * _ODD + words) | np.uint64(1)])
        #: Distinct words (even) and pairs (odd) in ascending order, and the place there of each token's word and pair.
        self.grams, place = np.unique(grams, return_inverse=True)
        self.word, self.pair = place.reshape(2, -1)

    def previous(self, values: np.ndarray) -> np.ndarray:
        """Each token's value of the token before; a text starts after an end."""
        out = np.roll(values, 1)
        out[self.bounds[:-1]] = values[self.bounds[1:] - 1]
        return out

    def within_text(self, place: np.ndarray) -> np.ndarray:
        """How often each token's gram occurs in its own text."""
        _, which, times = np.unique(self.text * len(self.grams) + place, return_inverse=True, return_counts=True)
        return times[which]


def _training_counts(row: dict) -> tuple[np.ndarray, np.ndarray]:
    chunk = Chunk(row)
    learned = ~chunk.held[chunk.text]
    return chunk.grams, np.bincount(np.concatenate([chunk.word[learned], chunk.pair[learned]]), minlength=len(chunk.grams))


def _bucket(context: np.ndarray) -> np.ndarray:
    """0 for a context never seen, then one bucket for each doubling of its count."""
    return np.where(context > 0, np.minimum(np.log2(np.maximum(context, 1)).astype(np.int64) + 1, _BUCKETS - 1), 0)


def _level(ratio: np.ndarray) -> np.ndarray:
    """A rough logarithm of how much likelier than any word; 0 stands for an estimate of 0."""
    return np.where(ratio > 0, np.clip(np.rint(_FINE * np.log2(np.maximum(ratio, 1e-300))) + _LEVELS // 4, 1, _LEVELS - 1), 0).astype(np.int64)


def fit_weights(cells: np.ndarray, times: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Mixture weights (pair, word, any word) for each bucket, by expectation-maximisation over counted cells."""
    bucket, pair, word = cells // _LEVELS ** 2, cells // _LEVELS % _LEVELS, cells % _LEVELS
    ratio = np.stack([np.where(x > 0, 2.0 ** ((x - _LEVELS // 4) / _FINE), 0) for x in (pair, word)] + [np.ones(len(cells))], axis=1)
    weights = np.full((_BUCKETS, 3), 1 / 3)
    weights[0] = 0, 1 / 2, 1 / 2
    for _ in range(rounds):
        share = weights[bucket] * ratio
        share *= (times / share.sum(1))[:, None]
        new = np.stack([np.bincount(bucket, share[:, k], _BUCKETS) for k in range(3)], axis=1).astype(float)
        new += weights[0] * 1e-3 + 1e-3 * np.array([0, 0, 1.0])  # unseen buckets and words keep some weight
        new /= new.sum(1, keepdims=True)
        done = np.abs(new - weights).max() < 1e-7
        weights = new
        if done:
            break
    return weights


def _counted(chunks: DataFrame, totals: DataFrame, tokens: int, words: int) -> DataFrame:
    """Each chunk's token counts, and how its deleted estimates are spread over cells."""
    fields = pa.schema([("doc_ids", pa.list_(pa.int64())), ("held", pa.list_(pa.bool_())), ("sizes", pa.list_(pa.int64())),
                        ("word", pa.binary()), ("pair", pa.binary()), ("cells", pa.list_(pa.struct([("cell", pa.int64()), ("times", pa.int64())])))])

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        row = next(rows_of(left.to_batches()))
        chunk = Chunk(row)
        total = joined_totals(right)
        word, pair = total[chunk.word], total[chunk.pair]
        learned = ~chunk.held[chunk.text]
        own = chunk.within_text(chunk.word)
        others = word - own
        context = chunk.previous(others)[learned]
        seen = (pair - chunk.within_text(chunk.pair))[learned] / np.maximum(context, 1)
        alone = others[learned] / max(tokens, 1)
        cell = (_bucket(context) * _LEVELS + _level(seen * (words + 1))) * _LEVELS + _level(alone * (words + 1))
        cells, times = np.unique(cell, return_counts=True)
        return pa.Table.from_pylist([{"doc_ids": row["doc_ids"], "held": chunk.held, "sizes": chunk.sizes, "word": pack(word), "pair": pack(pair),
                                      "cells": [{"cell": c, "times": n} for c, n in zip(cells.tolist(), times.tolist())]}], schema=fields)

    return (chunks.groupBy("chunk")
                  .cogroup(totals.select("chunk", "part", "n", "totals").groupBy("chunk"))
                  .applyInArrow(run, "doc_ids array<long>, held array<boolean>, sizes array<long>, word binary, pair binary, "
                                     "cells array<struct<cell: long, times: long>>"))


def score_texts(documents: DataFrame) -> DataFrame:
    """One row per document with its log10 probability under the model (``score``) and under single words (``base_score``).

    The model learns from the documents whose ``crc32(doc_id)`` leaves another
    remainder than 1 by 5; a null id is learned from. Letters A to Z are lower-cased. Null texts
    are empty and have one token, the end. Columns other than ``doc_id`` and
    ``text`` play no part.
    """
    chunks = text_chunks(documents)
    totals = total_counts(chunks, _training_counts)
    tokens, words = (x or 0 for x in totals.agg(F.sum("even_total"), F.sum("even_items")).first())
    counted = spool(_counted(chunks, totals, tokens, words))
    cells = counted.select(F.explode("cells").alias("c")).groupBy("c.cell").agg(F.sum("c.times")).collect()  # at most one for each cell
    cells = np.array(cells, np.int64).reshape(-1, 2)
    weights = fit_weights(cells[:, 0], cells[:, 1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            size = np.array(row["sizes"])
            ends = np.cumsum(size)
            word, pair = (unpack(row[name], int(ends[-1])).astype(np.int64) for name in ("word", "pair"))
            context = np.roll(word, 1)
            context[ends - size] = word[ends - 1]
            weight = weights[_bucket(context)]
            chance = weight[:, 0] * pair / np.maximum(context, 1) + weight[:, 1] * word / max(tokens, 1) + weight[:, 2] / (words + 1)
            base = np.log10((word + 0.5) / (tokens + 0.5 * (words + 1)))
            sums = [np.add.reduceat(x, ends - size) for x in ((word > 0).astype(np.int64), base, np.log10(chance))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(row["held"], pa.bool_()), pa.array(size), pa.array(sums[0]),
                 pa.array(np.full(len(size), tokens)), pa.array(sums[1]), pa.array(sums[2])],
                names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return counted.select("doc_ids", "held", "sizes", "word", "pair").mapInArrow(
        run, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every text of the documents table."""
    return score_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"))
