"""Mix sources of documents to target weights by Pareto order sampling.

Every source gets a target number of words. A source's documents are all taken
as often as the target allows in whole copies; the rest of the target is drawn
without replacement: documents are ranked by the odds of a random number
divided by the odds of their inclusion probability, and taken in that order
until the words are used up (Rosén's Pareto sampling, with its fixed size
counted in words). A document longer than what is left is passed over, and
those after it fill the rest.

Longer documents are more likely to be drawn than short ones, by up to as much as
leaves every probability between 0 and 1, and so that the words expected from a
source are still its target.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.llm.frames import count_words, map_texts, running_total
from reviewscope.sources.store import spool

#: A text of so many characters lies half way between the least and the most preferred.
PREFERRED_LENGTH = 2000
#: So many words of a source, or as many as its gap, are searched for fillers at a time.
_STRETCH = 1 << 20


def _draw(seed: int) -> Column:
    """A number between 0 and 1 that depends on the document alone, so that reruns agree."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11)
    return (bits.cast("double") + 0.5) / float(1 << 53)


def _pull() -> Column:
    """How strongly a document is preferred, from 0 for an empty text towards 1 for a very long one."""
    length = F.coalesce(F.length("text"), F.lit(0))
    return length / (length + PREFERRED_LENGTH)


def _odds(p: Column) -> Column:
    return p / (1 - p)


def source_targets(sources: DataFrame, weights: Sequence[float], most_copies: float) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources in code-point order, null last, take the weights in turn and share
    the sum of all sizes. A target above ``most_copies`` times its source is cut
    to that, and the excess goes to the others by weight, until none is above.
    """
    ranked = running_total(sources.withColumn("one", F.lit(1)), [F.asc_nulls_last("source")], "one", "rank")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = spool(ranked.select("source", "source_size", F.get(cycle, (F.col("rank") % len(weights)).cast("int")).alias("weight"),
                                 (F.col("source_size") * float(most_copies)).alias("most")))
    level, capped_before = 0.0, -1
    while True:
        capped = F.col("most") <= F.col("weight") * level if capped_before >= 0 else F.lit(False)
        total, full, weight, count = ranked.agg(
            F.sum("source_size"), F.sum(F.when(capped, F.col("most")).otherwise(0.0)),
            F.sum(F.when(capped, 0.0).otherwise(F.col("weight"))), F.count(F.when(capped, 1))).first()
        if count == capped_before or not weight:
            return ranked.select("source", "source_size", F.least("most", F.col("weight") * level).alias("target"))
        level, capped_before = (total - full) / weight, count


def _ranked(documents: DataFrame, shares: DataFrame) -> DataFrame:
    """Documents with their source's shares, whole copies, inclusion probability beyond these and Pareto rank (null: nothing left to draw)."""
    s = shares.select(F.col("source").alias("_source"), *[c for c in shares.columns if c != "source"])
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    odd = F.col("ratio") - F.col("whole")
    probability = odd + odd * (1 - odd) * (F.col("pull") - F.col("mean_pull"))
    return (documents.join(s, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
                     .withColumn("ratio", ratio).withColumn("whole", F.floor("ratio"))
                     .withColumn("probability", probability)
                     .withColumn("rank", F.when(odd > 0, _odds(F.col("draw")) / _odds(F.col("probability")))))


def _that_fit(stretch: pa.Table) -> pa.Table:
    """Of one source's documents, by rank, each that fits into what those before it left of the gap."""
    stretch = stretch.sort_by("rank")
    gap, fits = stretch["gap"][0].as_py(), []
    for size in stretch["size"].to_pylist():
        fits.append(size <= gap)
        gap -= size if fits[-1] else 0
    return stretch.select(["source", "rank", "size"]).filter(pa.array(fits))


def _fillers(line: DataFrame, filled: DataFrame) -> DataFrame:
    """The documents (``source``, ``rank``) beyond ``last_rank`` that fill each source's ``gap``.

    By rank, every document that still fits is taken, until none does. The last
    one is then exchanged for the one that comes nearest to the target, which
    may exceed it. The gap is smaller than the document that did not fit, so
    there are never more fillers than that one has words.
    """
    rest = spool(_with(line, filled.select("source", "last_rank"))
                 .filter(F.col("last_rank").isNull() | (F.col("rank") > F.col("last_rank"))).select("source", "rank", "size", "before"))
    taken = rest.select("source", "rank", "size").limit(0)
    gaps = filled.select("source", "gap", F.lit(None).cast("double").alias("reached"))
    while True:
        # What was passed over is longer than the gap, and stays so.
        fitting = _with(rest, gaps).filter((F.col("size") <= F.col("gap")) & (F.col("reached").isNull() | (F.col("rank") > F.col("reached"))))
        fitting = fitting.withColumn("stretch", F.floor(F.col("before") / F.greatest("gap", F.lit(_STRETCH))))
        first = fitting.groupBy("source").agg(F.min("stretch").alias("first"))
        found = spool(_with(fitting, first).filter("stretch = first").select("source", "rank", "size", "gap")
                      .groupBy("source").applyInArrow(_that_fit, taken.schema))
        if found.isEmpty():
            break
        taken = taken.union(found)
        used = found.groupBy("source").agg(F.sum("size").alias("used"), F.max("rank").alias("last"))
        gaps = spool(_with(gaps, used, "left").select(
            "source", (F.col("gap") - F.coalesce("used", F.lit(0))).alias("gap"), F.coalesce("last", "reached").alias("reached")))
    last = spool(taken.groupBy("source").agg(F.max(F.struct("rank", "size")).alias("last")))
    taken = _with(taken, last).filter("rank < last.rank").select("source", "rank")
    gaps = _with(gaps, last, "left").select("source", (F.col("gap") + F.coalesce("last.size", F.lit(0))).alias("gap"))
    while True:
        off = F.abs(F.col("size") - F.col("gap"))
        chosen = taken.select(F.col("source").alias("_source"), F.col("rank").alias("_rank"))
        free = rest.join(chosen, F.col("source").eqNullSafe(F.col("_source")) & (F.col("rank") == F.col("_rank")), "left_anti")
        best = spool(_with(free, gaps).filter(off < F.col("gap"))
                     .groupBy("source").agg(F.min(F.struct(off.alias("off"), "rank", "size")).alias("best")))
        if best.isEmpty():
            return spool(taken)
        taken = taken.union(best.select("source", "best.rank"))
        gaps = _with(gaps, best).select("source", (F.col("gap") - F.col("best.size")).alias("gap"))


def sampling_plan(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), most_copies: float = 3,
                  seed: int = 7) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What to take from each source, the fillers, and the documents' sizes and draws.

    The plan has one row per source: its size and target in words, and
    ``last_rank``, up to which documents get one more copy. The fillers
    (``source``, ``rank``) get one more copy too.
    """
    drawn = documents.select("doc_id", "source", "text", _draw(seed).alias("draw"), _pull().alias("pull"))
    sizes = spool(map_texts(drawn, "text", "size long", count_words))
    pulls = sizes.groupBy("source").agg(F.coalesce(F.try_divide(F.sum(F.col("size") * F.col("pull")), F.sum("size")), F.lit(0.0)).alias("mean_pull"))
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_copies)
    targets = spool(_with(targets, pulls))
    wanted = F.col("target") - F.col("whole") * F.col("source_size")
    left = (_ranked(sizes, targets).filter("rank IS NOT NULL AND size > 0")
            .groupBy("source", "rank").agg(F.sum("size").alias("size"), F.max(wanted).alias("wanted")))
    line = spool(running_total(left, [F.asc_nulls_last("source"), F.asc("rank")], "size", "before"))
    starts = line.groupBy("source").agg(F.min("before").alias("start"))
    line = _with(line, starts).withColumn("before", F.col("before") - F.col("start"))
    fits = F.col("before") + F.col("size") <= F.col("wanted")
    filled = spool(line.groupBy("source").agg(
        F.max(F.when(fits, F.col("rank"))).alias("last_rank"),
        (F.max("wanted") - F.coalesce(F.sum(F.when(fits, F.col("size"))), F.lit(0))).alias("gap")))
    return spool(_with(targets, filled.drop("gap"), "left")), _fillers(line, filled), sizes


def _with(df: DataFrame, by_source: DataFrame, how: str = "inner") -> DataFrame:
    """Join figures for each source; a null source is a source."""
    right = by_source.withColumnRenamed("source", "_source")
    return df.join(right, F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")


def _copies(documents: DataFrame, plan: DataFrame, fillers: DataFrame) -> DataFrame:
    extra = fillers.select(F.col("source").alias("_source"), F.col("rank").alias("_rank"))
    ranked = _ranked(documents, plan)
    more = (F.col("rank") <= F.col("last_rank")) | F.col("_rank").isNotNull()
    return (ranked.join(extra, F.col("source").eqNullSafe(F.col("_source")) & (F.col("rank") == F.col("_rank")), "left")
                  .withColumn("copies", F.col("whole") + F.when(more, 1).otherwise(0)).drop("_source", "_rank"))


def mixed_sizes(documents: DataFrame, **options) -> DataFrame:
    """One row per document: its size in words, its source's size and target, and the words taken.

    Null texts have no words. Repeated rows are drawn together. Columns other
    than ``doc_id``, ``source`` and ``text`` play no part.
    """
    plan, fillers, sizes = sampling_plan(documents, **options)
    return _copies(sizes, plan, fillers).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
        "source", F.col("copies").cast("int").alias("copies"))


def mix_sources(documents: DataFrame, **options) -> DataFrame:
    """The mixed documents: each row as often as the mix takes it, with its own columns.

    Only the plan, one row for each source, and the few fillers are joined to the texts.
    """
    plan, fillers, _ = sampling_plan(documents, **options)
    rows = documents.select("source", _draw(options.get("seed", 7)).alias("draw"), _pull().alias("pull"), F.struct("*").alias("row"))
    copies = _copies(rows, plan, fillers).select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
    return copies.select("row.*")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix the documents table with weights 5, 2, 1 and at most three copies of a source."""
    return mixed_sizes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
