"""Whether a segment has more negative reviews than chance explains.

If reviews had nothing to do with segments, a segment's orders would be a random
draw from all orders of its factor, and its negative orders would follow the
hypergeometric distribution.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewscope import NEGATIVE_MAX
from reviewscope.functions.metrics import is_negative
from reviewscope.operators.general import ABOVE
from reviewscope.sources.store import materialize

#: Smaller chances are reported as 0.
SMALLEST = 1e-300
_BLOCK = 4096


def _stirling_rest(n: int) -> float:
    """What Stirling's formula leaves out of log(n!)."""
    if n < 16:
        return math.lgamma(n + 1) - (n + 0.5) * math.log(n) + n - 0.5 * math.log(2 * math.pi)
    return (1 / 12 - (1 / 360 - 1 / (1260 * n * n)) / (n * n)) / n


def _deviance(x: int, mean: float) -> float:
    """x log(x / mean) + mean - x, without losing digits where x is near the mean."""
    e = (x - mean) / mean
    return mean * ((1 + e) * math.log1p(e) - e)


def _log_binomial(x: int, n: int, p: float) -> float:
    """Log of the chance of x successes in n trials, exact to almost all digits for any size."""
    if x in (0, n):
        return n * (math.log(p) if x else math.log1p(-p))
    return (_stirling_rest(n) - _stirling_rest(x) - _stirling_rest(n - x) - _deviance(x, n * p) - _deviance(n - x, n * (1 - p))
            + 0.5 * math.log(n / (2 * math.pi * x * (n - x))))


def chance_of_at_least(k: int, drawn: int, negative: int, total: int) -> float:
    """Chance that ``drawn`` of ``total`` orders, ``negative`` of them negative, include ``k`` or more negative ones."""
    least = max(0, drawn + negative - total)
    if k <= least:
        return 1.0
    upper = k * total >= drawn * negative  # sum the tail that falls off from its first term
    x = k if upper else k - 1
    p = drawn / total
    first = _log_binomial(x, negative, p) + _log_binomial(drawn - x, total - negative, p) - _log_binomial(drawn, total, p)
    end, step = (min(drawn, negative), 1) if upper else (least, -1)
    term = whole = 1.0
    while x != end and term > 1e-18 * whole:
        at = np.arange(x, max(x - _BLOCK, end) if step < 0 else min(x + _BLOCK, end), step, dtype=float)
        if upper:
            ratios = (negative - at) * (drawn - at) / ((at + 1) * (total - negative - drawn + at + 1))
        else:
            ratios = at * (total - negative - drawn + at) / ((negative - at + 1) * (drawn - at + 1))
        terms = term * np.cumprod(ratios)
        term, whole, x = float(terms[-1]), whole + float(terms.sum()), x + step * len(at)
    log = first + math.log(whole)
    value = math.exp(min(log, 0.0)) if upper else -math.expm1(min(log, 0.0))
    return value if value >= SMALLEST else 0.0


@F.pandas_udf(T.DoubleType())
def _p_value(k: pd.Series, drawn: pd.Series, negative: pd.Series, total: pd.Series) -> pd.Series:
    return pd.Series([chance_of_at_least(*map(int, row)) for row in zip(k, drawn, negative, total)], dtype="float64")


def factor_segments(factor: str, pairs: DataFrame, segment: str, outliers: DataFrame, several: bool,
                    negative_max: int = NEGATIVE_MAX) -> DataFrame:
    """A factor's segments with their orders, the totals of the factor's distinct orders, and whether ``outliers`` flags them.

    ``pairs`` has each order once for each of its segments; ``several`` says that it can have more than one.
    """
    pairs = pairs.select("order_id", F.col(segment).alias("segment"), is_negative(negative_max=negative_max).alias("negative"))
    groups = materialize(pairs.groupBy("segment").agg(F.count(F.lit(1)).alias("orders"), F.count_if("negative").alias("negative_orders")))
    if several:
        whole = pairs.select("order_id", "negative").distinct().agg(
            F.count(F.lit(1)).alias("all_orders"), F.count_if("negative").alias("all_negative"))
        whole = materialize(whole)
    else:
        whole = groups.agg(F.sum("orders").alias("all_orders"), F.sum("negative_orders").alias("all_negative"))
    totals = whole.select(F.struct("all_orders", "all_negative")).scalar()
    above = outliers.filter(F.col("status") == ABOVE).select(F.col(segment).alias("above"), F.lit(True).alias("flagged"))
    return (groups.join(above, F.col("segment").eqNullSafe(F.col("above")), "left")
                  .select(F.lit(factor).alias("factor"), "segment", "orders", "negative_orders", totals["all_orders"].alias("all_orders"),
                          totals["all_negative"].alias("all_negative"), F.coalesce("flagged", F.lit(False)).alias("flagged")))


def segment_significance(factors: list[DataFrame]) -> DataFrame:
    """Each segment of :func:`factor_segments` with its chance (``p_value``) and the chance corrected for testing all segments.

    The correction is Benjamini and Hochberg's. Segments with equal counts have
    equal chances, so these are computed and ranked once for each pair of counts.
    """
    segments = materialize(reduce(DataFrame.unionByName, factors))
    kinds = ["factor", "orders", "negative_orders"]
    counted = segments.groupBy(*kinds, "all_orders", "all_negative").agg(F.count(F.lit(1)).alias("n"))
    tested = materialize(counted.withColumn("p_value", _p_value("negative_orders", "orders", "all_negative", "all_orders")))
    factor = Window.partitionBy("factor")
    as_low = F.sum("n").over(factor.orderBy("p_value"))
    corrected = (tested.withColumn("q_value", F.col("p_value") * F.sum("n").over(factor) / as_low)
                       .withColumn("q_value", F.min("q_value").over(factor.orderBy(F.col("p_value").desc()))))
    return (segments.join(corrected.select(*kinds, "p_value", "q_value"), kinds)
                    .select("factor", "segment", "orders", "negative_orders", "p_value", "q_value", "flagged"))
