"""Reusable grouping, ranking and flagging operators.

All of them are declarative DataFrame transformations. Global totals that a
per-group row needs (a share of the whole, a pooled baseline, the spread of
group rates) are attached as scalar subqueries over the grouped result, so
Spark computes them as one small aggregate instead of funnelling every group
through a single-partition window or a cross join.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewscope.functions.metrics import pct, round_mean
from reviewscope.sources.store import materialize

ABOVE = "Above threshold"
NORMAL = "Normal"


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  rank_column: str | None = None) -> DataFrame:
    """Keep the first row of each key group under ``order``.

    ``row_number`` followed by an equality filter on 1 is planned as a
    window group limit, which already trims each group to one row before the
    shuffle, so a hot key does not move all its rows to one task.
    """
    name = rank_column or "__rank"
    w = Window.partitionBy(*keys).orderBy(*order)
    out = df.withColumn(name, F.row_number().over(w)).filter(F.col(name) == 1)
    return out if rank_column else out.drop(name)


def rate_by(df: DataFrame, keys: Sequence[str], flag: Column,
            total: str = "total_orders", flagged: str = "negative_orders",
            rate: str = "negative_rate") -> DataFrame:
    """Per group: row count, rows where ``flag`` holds and their exact rate."""
    return (df.groupBy(*keys)
              .agg(F.count(F.lit(1)).alias(total), F.count_if(flag).alias(flagged))
              .withColumn(rate, pct(F.col(flagged), F.col(total))))


def share_of_total(counts: DataFrame, count_col: str, share_col: str) -> DataFrame:
    """Add each group's exact share of the summed ``count_col``.

    The grouped counts (one row per group) are checkpointed first, so the
    total and the shares read them once instead of recomputing the input.
    """
    counts = materialize(counts)
    whole = counts.agg(F.sum(count_col)).scalar()
    return counts.withColumn(share_col, pct(F.col(count_col), whole))


def bucketize(rules: Sequence[tuple[str, Column]], otherwise: str) -> tuple[Column, Column]:
    """Label rows by the first rule that holds; return (label, ordinal) columns.

    ``rules`` is an ordered sequence of (label, predicate); a row that matches
    none (including a NULL input) gets ``otherwise``. The ordinal follows the
    rule order and sorts the buckets in reporting order.
    """
    label = None
    ordinal = None
    for i, (name, predicate) in enumerate(rules):
        label = F.when(predicate, F.lit(name)) if label is None else label.when(predicate, F.lit(name))
        ordinal = F.when(predicate, F.lit(i)) if ordinal is None else ordinal.when(predicate, F.lit(i))
    return label.otherwise(F.lit(otherwise)), ordinal.otherwise(F.lit(len(rules)))


def fill_months(counts: DataFrame, span: DataFrame, month_col: str = "month",
                defaults: dict | None = None) -> DataFrame:
    """Left-join monthly counts onto a gap-free calendar.

    ``span`` is a one-row DataFrame with ``first_month`` and ``last_month``
    dates; every month between them (inclusive) appears once. Missing counts
    take the values in ``defaults``.
    """
    calendar = span.select(
        F.explode(F.sequence(F.col("first_month"), F.col("last_month"),
                             F.expr("INTERVAL 1 MONTH"))).alias(month_col))
    out = calendar.join(counts, month_col, "left")
    for column, value in (defaults or {}).items():
        out = out.withColumn(column, F.coalesce(F.col(column), F.lit(value)).cast(counts.schema[column].dataType))
    return out


def flag_over_baseline(rates: DataFrame, rate_col: str, baseline: Column,
                       multiplier: float | Decimal | str = "1.5", status_col: str = "status") -> DataFrame:
    """Flag groups whose rounded rate exceeds the rounded baseline times ``multiplier``.

    The comparison is exact in decimals and strict; the product is not rounded.
    """
    factor = F.lit(Decimal(str(multiplier)))
    return rates.withColumn(
        status_col,
        F.when(F.col(rate_col) > baseline * factor, F.lit(ABOVE)).otherwise(F.lit(NORMAL)))


def exceeds_spread(r: Column, n: Column, s: Column, q: Column, sigmas: float | Decimal | int = 1) -> Column:
    """True when the integer ``r`` exceeds the mean by ``sigmas`` sample deviations, compared exactly.

    The group has ``n`` values with sum ``s`` and sum of squares ``q``: that is when
    ``d = n*r - s`` is positive and ``d^2 (n-1) > sigmas^2 n (n*q - s^2)``. One value has no deviation.
    """
    big = "decimal(38,0)"
    count, total = n.cast(big), s.cast(big)
    d = count * r.cast(big) - total
    k = Decimal(str(sigmas))
    return (n >= 2) & (d > 0) & (d * d * (count - 1) > F.lit(k * k) * count * (count * q.cast(big) - total * total))


def flag_over_spread(rates: DataFrame, rate_col: str, sigmas: float | Decimal | int = 1,
                     mean_col: str = "avg_rate", stddev_col: str = "stddev_rate",
                     status_col: str = "status") -> DataFrame:
    """Flag groups whose rate exceeds the unweighted mean plus ``sigmas`` sample deviations.

    Mean and deviation are taken over the rates of the given groups, each
    group once, by :func:`exceeds_spread`. One group is never flagged. The displayed
    mean and deviation are rounded to two places.
    """
    r = (F.col(rate_col) * 100).cast("long")
    stats = rates.agg(F.struct(
        F.count(F.lit(1)).alias("n"),
        F.sum(r).alias("s"),
        F.sum(r * r).alias("q"),
    ).alias("stats")).scalar()
    big = "decimal(38,0)"
    n, s, q = stats["n"].cast(big), stats["s"].cast(big), stats["q"].cast(big)
    spread = n * q - s * s
    above = exceeds_spread(r, stats["n"], stats["s"], stats["q"], sigmas)
    variance = (spread.cast("double") / (n * (n - 1)).cast("double"))
    return (rates
            .withColumn(mean_col, round_mean(stats["s"], stats["n"] * 100, 2, "decimal(5,2)"))
            .withColumn(stddev_col, F.when(stats["n"] >= 2, F.round(F.sqrt(variance) / 100, 2)))
            .withColumn(status_col, F.when(above, F.lit(ABOVE)).otherwise(F.lit(NORMAL))))
