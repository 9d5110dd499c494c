"""Negative-review rates with the other factors held equal, from a logistic model over factor levels."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewscope import NEGATIVE_MAX
from reviewscope.functions.metrics import is_negative
from reviewscope.plans.analyses import _gap_bucket
from reviewscope.plans.relations import order_category_pairs
from reviewscope.sources.store import spool

FACTORS = ("delivery", "state", "payment_type", "category")


def order_levels(paid: DataFrame, customers: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame, translation: DataFrame,
                 negative_max: int = NEGATIVE_MAX) -> DataFrame:
    """Orders counted by their levels: an array for each factor, ``n`` orders, ``negative`` of them.

    An order has one level of each factor, which may be NULL, but any number of categories.
    """
    pairs = order_category_pairs(paid, items, products, translation)
    categories = pairs.groupBy("order_id").agg(F.sort_array(F.collect_set("category")).alias("category"))
    state = orders.select("order_id", "customer_id").distinct().join(customers.select("customer_id", F.col("customer_state").alias("state")), "customer_id")
    rows = paid.join(state.drop("customer_id"), "order_id").join(categories, "order_id", "left")
    levels = [F.array(_gap_bucket()[0]).alias("delivery"), F.array("state").alias("state"), F.array("payment_type").alias("payment_type"),
              F.coalesce("category", F.array().cast("array<string>")).alias("category")]
    return (rows.select(*levels, is_negative(negative_max=negative_max).alias("bad")).groupBy(*FACTORS)
                .agg(F.count(F.lit(1)).alias("n"), F.count_if("bad").alias("negative")))


def _named(factor: str) -> Column:
    """The levels of the factor, each with a ``word`` for it that no other factor has."""
    return F.transform(factor, lambda level: F.struct(level.alias("level"), F.coalesce(F.concat(F.lit(f"{factor}="), level), F.lit(factor)).alias("word")))


def adjusted_factor_rates(levels: DataFrame, penalty: float = 0.0001) -> DataFrame:
    """Raw and adjusted negative rate of each level of each factor, from orders counted by :func:`order_levels`.

    The log-odds of a negative review are an intercept plus a weight for each level, fitted
    with half of ``penalty`` times the squared weights. The adjusted rate is the
    mean prediction over all orders, each given exactly this level of the factor and
    keeping its others. If all or no orders are negative, it is the raw rate.
    """
    spark = levels.sparkSession
    levels = spool(levels.select("n", "negative", *[_named(f).alias(f) for f in FACTORS]).withColumn("words", F.concat(*[F.col(f"{f}.word") for f in FACTORS])))
    total, negative = levels.agg(F.sum("n"), F.sum("negative")).first()
    raw = reduce(DataFrame.union, [
        levels.select(F.lit(f).alias("factor"), F.explode(f).alias("x"), "n", "negative")
        for f in FACTORS]).groupBy("factor", "x.level", "x.word").agg(F.sum("n").alias("orders"), F.sum("negative").alias("negative"))
    raw = raw.withColumn("raw_rate", 100 * F.col("negative") / F.col("orders"))
    if not total or negative in (0, total):
        return raw.select("factor", "level", "orders", "raw_rate", F.col("raw_rate").alias("adjusted_rate"))
    vectors = CountVectorizer(inputCol="words", outputCol="features", binary=True, vocabSize=2 ** 31 - 1).fit(levels)
    outcomes = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("negative").alias("weight")),
                                 F.struct(F.lit(0.0).alias("label"), (F.col("n") - F.col("negative")).alias("weight"))))
    examples = vectors.transform(levels).select("features", outcomes.alias("x")).select("features", "x.label", F.col("x.weight").cast("double").alias("weight"))
    model = LogisticRegression(weightCol="weight", regParam=penalty, standardization=False, maxIter=1000, tol=1e-10).fit(examples.filter("weight > 0"))
    # One weight per level of a factor, of which there are few.
    weights = spark.createDataFrame([*zip(vectors.vocabulary, model.coefficients.toArray().tolist())], "word string, weight double")
    weight_of = weights.agg(F.map_from_entries(F.collect_list(F.struct("word", "weight")))).scalar()
    scores = [F.aggregate(F.col(f"{f}.word"), F.lit(0.0), lambda total, word: total + F.element_at("weight_of", word)).alias(f) for f in FACTORS]
    scored = spool(levels.withColumn("weight_of", weight_of).select("n", *scores))
    parts = []
    for factor in FACTORS:
        others = reduce(lambda a, b: a + b, [F.col(f) for f in FACTORS if f != factor]) + F.lit(float(model.intercept))
        own = raw.join(weights, "word").filter(F.col("factor") == factor).agg(F.collect_list(F.struct("word", "weight"))).scalar()
        parts.append(scored.groupBy(others.alias("rest")).agg(F.sum("n").alias("n")).select("rest", "n", F.explode(own).alias("x"))
                           .groupBy("x.word").agg((100 * F.sum(F.col("n") / (1 + F.exp(-F.col("rest") - F.col("x.weight")))) / total).alias("adjusted_rate")))
    return (raw.join(reduce(DataFrame.union, parts), "word").select("factor", "level", "orders", "raw_rate", "adjusted_rate")
               .orderBy("factor", F.col("level").asc_nulls_last()))
