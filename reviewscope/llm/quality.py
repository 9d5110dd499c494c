"""Keep or reject documents by weak supervision: rules vote, and their accuracies are learned.

Each rule looks at figures of a text and votes good, bad or abstains. The true
quality is hidden; expectation-maximisation estimates from the agreement of the
votes how often each rule is right, and so how likely each document is good.
Only the number of documents with each combination of votes is needed for that.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewscope.llm.frames import free_name, map_texts
from reviewscope.llm.words import Texts, hash_runs, hash_windows, mix
from reviewscope.sources.store import spool

FIGURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, n_distinct long, n_stops long"

_SYMBOL = np.zeros(256, bool)
_SYMBOL[[*b"#*$%&|<>"]] = True
_FIRST_BYTE = (np.arange(256) & 0xC0) != 0x80
_STOPS = np.zeros(256, bool)
_STOPS[[*b".!?"]] = True


def _repeats(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each entry, its place among equal entries of the same text (from 0), and how many there are."""
    key = mix(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key, kind="stable")
    new = np.ones(len(key), bool)
    new[1:] = key[order[1:]] != key[order[:-1]]
    firsts = np.flatnonzero(new)
    sizes = np.diff(np.append(firsts, len(key)))
    place = np.empty((2, len(key)), np.int64)
    place[0, order] = np.arange(len(key)) - np.repeat(firsts, sizes)
    place[1, order] = np.repeat(sizes, sizes)
    return place


def text_figures(part: pa.RecordBatch) -> list[pa.Array]:
    """The columns of ``FIGURES`` for each text in column ``text``."""
    texts = Texts(part.column("text"))
    data, n = texts.data, len(texts)
    starts, ends, before = texts.words()
    n_words = np.diff(before)
    of_word = np.repeat(np.arange(n), n_words)

    def per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), texts.bounds))

    separators = np.frombuffer(b" \t\n\x0b\x0c\r", np.uint8)
    chars = per_text(_FIRST_BYTE[data] & ~np.isin(data, separators))
    words = hash_runs(data, starts, ends)
    distinct = np.bincount(of_word[_repeats(words, of_word)[0] == 0], minlength=n)

    windows = hash_windows(words, 3)
    inside = np.flatnonzero(of_word[:len(windows)] == of_word[2:]) if len(windows) else np.zeros(0, np.int64)
    again = inside[_repeats(windows[inside], of_word[inside])[1] > 1]
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[again + k] = True

    breaks = np.flatnonzero(data == 10)
    line_starts = np.union1d(texts.bounds[:-1], breaks + 1)
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))
    line_ends = line_ends - (data[line_ends - 1] == 10)
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    of_line = np.searchsorted(texts.bounds, line_starts, side="right") - 1
    repeated = _repeats(hash_runs(data, line_starts, line_ends), of_line)[0] > 0

    figures = [n_words, chars, per_text(_SYMBOL[data]), np.bincount(of_line[repeated], minlength=n),
               np.bincount(of_word[covered], minlength=n), np.bincount(of_line, minlength=n), distinct, per_text(_STOPS[data])]
    return [pa.array(x, pa.int64()) for x in figures]


def _vote(bad: Column, good: Column) -> Column:
    return F.when(bad, "-").when(good, "+").otherwise("0")


def votes() -> Column:
    """One character per rule: ``+`` good, ``-`` bad, ``0`` abstains."""
    words = F.greatest("n_words", F.lit(1))
    length = F.col("word_chars") / words
    spread = F.col("n_distinct") / F.pow(words, 0.8)  # about level for prose of any length
    return F.concat(
        _vote(F.col("n_words") < 50, F.col("n_words") >= 100),
        _vote(F.col("n_repeat_words") > 0.3 * words, F.col("n_repeat_words") < 0.1 * words),
        _vote(F.col("n_symbols") > 0.1 * words, F.col("n_symbols") < 0.02 * words),
        _vote((length < 3) | (length > 8), length.between(4, 7)),
        _vote(F.col("n_dup_lines") > 0.3 * F.col("n_lines"), (F.col("n_lines") > 1) & (F.col("n_dup_lines") == 0)),
        _vote((F.col("n_stops") == 0) | (F.col("n_stops") > 0.5 * words), F.col("n_stops").between(0.03 * words, 0.3 * words)),
        _vote(spread < 1, spread > 1.6))


def fit_votes(counts: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """The probability that a document is good, for each combination of votes.

    Each rule votes independently given the quality; its chances of each vote
    under either quality are fitted by expectation-maximisation from a start at
    the majority vote, with one made-up document for each possible vote.
    """
    if not counts:
        return {}
    kinds = "-0+"
    n = np.array([*counts.values()], float)
    marks = np.array([[kinds.index(x) for x in pattern] for pattern in counts])
    shown = np.eye(3)[marks]  # combination, rule, vote
    good = 1 / (1 + np.exp(-(marks - 1.0).sum(1)))
    for _ in range(rounds):
        log = np.zeros((2, len(n)))
        for side, share in enumerate((1 - good, good)):
            chance = np.einsum("p,prv->rv", n * share, shown) + 1
            chance /= chance.sum(1, keepdims=True)
            log[side] = np.einsum("prv,rv->p", shown, np.log(chance)) + np.log((n * share).sum() + 1)
        before, good = good, 1 / (1 + np.exp(np.clip(log[0] - log[1], -700, 700)))
        if np.abs(good - before).max() < 1e-6:
            break
    return dict(zip(counts, good.tolist()))


def _judged(figures: DataFrame, chances: dict[str, float], least: float) -> DataFrame:
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    table = figures.sparkSession.createDataFrame([*chances.items()], "_votes string, quality double")
    return (figures.withColumn("_votes", votes()).join(F.broadcast(table), "_votes")  # 3^7 rows at most
                   .withColumn("base_failed", failed)
                   .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least)).drop("_votes"))


def _chances(figures: DataFrame) -> dict[str, float]:
    return fit_votes({p: n for p, n in figures.groupBy(votes()).count().collect()})  # 3^7 rows at most


def judge_documents(documents: DataFrame, least: float = 0.5) -> DataFrame:
    """One row per document: its figures, its probability of being good, and whether it is kept.

    Documents under 50 words, or with over half their words in repeated
    three-word runs, fail whatever the votes. Null texts have no words.
    """
    figures = spool(map_texts(documents.select("doc_id", "text"), "text", FIGURES, text_figures))
    return _judged(figures, _chances(figures), least)


def keep_good_documents(documents: DataFrame, least: float = 0.5) -> DataFrame:
    """The kept documents, with their own columns, judged as by :func:`judge_documents`.

    Documents with a null or empty text are never kept. Equal rows are judged alike
    and all kept or all dropped; very long texts are judged whole; no rows give no rows.
    """
    chances = _chances(map_texts(documents.select("text"), "text", FIGURES, text_figures))
    name = free_name(documents, "figures")
    fields = StructType.fromDDL(FIGURES).names

    def figures(part: pa.RecordBatch) -> list[pa.Array]:
        return [pa.StructArray.from_arrays(text_figures(part), names=fields)]

    rows = map_texts(documents, "text", f"{name} struct<{FIGURES.replace(' long', ': bigint')}>", figures, keep=True)
    whole = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row")
    return _judged(rows.select(whole, f"{name}.*"), chances, least).filter("kept").select("row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document of the documents table."""
    judged = judge_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")
