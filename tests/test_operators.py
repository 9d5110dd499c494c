"""Exact arithmetic of rates, means and the spread flag against plain Python."""

import random
import statistics
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from reviewscope.functions.metrics import pct, round_mean
from reviewscope.operators.general import ABOVE, flag_over_spread


def _half_up(x: Decimal, places: str) -> Decimal:
    return x.quantize(Decimal(places), rounding=ROUND_HALF_UP)


def test_pct_matches_exact_decimal(spark):
    rng = random.Random(7)
    pairs = [(0, 1), (23, 160), (1, 3), (2, 3), (23, 4000), (5, 5)]
    pairs += [(rng.randint(0, n), n) for n in (rng.randint(1, 10 ** 9) for _ in range(3000))]
    df = spark.createDataFrame(pairs, "k long, n long")
    got = {(r.k, r.n): r.p for r in df.select("k", "n", pct("k", "n").alias("p")).collect()}
    for k, n in pairs:
        assert got[(k, n)] == _half_up(Decimal(100 * k) / Decimal(n), "0.01"), (k, n)


def test_pct_of_zero_is_null(spark):
    assert spark.range(1).select(pct(F.lit(0), F.lit(0)).alias("p")).first().p is None


def test_round_mean_rounds_half_away_from_zero(spark):
    rows = [(-335, 1000), (335, 1000), (-1, 3), (2, 3), (-5, 2), (0, 4), (7, 0)]
    df = spark.createDataFrame(rows, "s long, n long")
    got = [r.m for r in df.select(round_mean("s", "n").alias("m")).collect()]
    assert got == [Decimal("-0.34"), Decimal("0.34"), Decimal("-0.33"), Decimal("0.67"),
                   Decimal("-2.50"), Decimal("0.00"), None]


def test_spread_flag_matches_brute_force(spark):
    rng = random.Random(3)
    for size in (1, 2, 5, 40):
        rates = [Decimal(rng.randint(0, 3000)) / 100 for _ in range(size)]
        rates[0] = rates[-1]
        df = spark.createDataFrame([(i, r) for i, r in enumerate(rates)], "g int, negative_rate decimal(5,2)")
        got = {r.g: r.status for r in flag_over_spread(df, "negative_rate").collect()}
        if size == 1:
            assert got == {0: "Normal"}
            continue
        mean = sum(rates) / len(rates)
        sd = Decimal(statistics.stdev([float(r) for r in rates]))
        for i, r in enumerate(rates):
            # Away from exact ties a float deviation decides the same way.
            if abs((r - mean) - sd) > Decimal("1e-9"):
                assert (got[i] == ABOVE) == (r > mean + sd), (rates, i)
