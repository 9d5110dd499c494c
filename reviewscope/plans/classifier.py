"""Predicting a negative review from delivery, location, payment, seller and category facts.

Examples are the dated reviewed delivered orders; the label is a negative
score. Features never use the review of the scored order: the expectation
gap (with late and missing-gap flags), delivery duration, item count,
customer state and primary payment type (one-hot), and, for the order's
sellers and category labels, their smoothed negative rates among other
training orders (largest and mean over the order, and how many there are). A logistic regression is trained on orders purchased before the split
date and scores the rest.

Seller and category rates are grouped aggregates joined back by key, so no
order's items are ever gathered into one array or one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.functions.metrics import is_negative
from reviewscope.plans.relations import category_labels, order_totals

SPLIT_DATE = dt.date(2021, 7, 1)
PRIOR_WEIGHT = 20.0


def _order_rate_features(pairs: DataFrame, key: str, examples: DataFrame, prefix: str) -> DataFrame:
    """Largest and mean negative rate of an order's ``key`` values, and how many there are.

    Rates come from training orders (``known`` = 1), without the order itself, and are
    shrunk toward the ``prior``, the rate of all other training orders.
    """
    pairs = pairs.join(examples.select("order_id", "known", "own", "prior"), "order_id")
    counts = pairs.filter("known = 1").groupBy(key).agg(F.sum("own").alias("negative"), F.count(F.lit(1)).alias("n"))
    others = F.coalesce("n", F.lit(0)) - F.col("known")
    rate = (F.coalesce("negative", F.lit(0)) - F.col("own") + F.col("prior") * PRIOR_WEIGHT) / (others + PRIOR_WEIGHT)
    return (pairs.join(counts, key, "left").withColumn("rate", rate).groupBy("order_id")
                 .agg(F.max("rate").alias(f"{prefix}_max"), F.avg("rate").alias(f"{prefix}_mean"), F.count(F.lit(1)).cast("double").alias(f"{prefix}_count")))


def negative_review_examples(facts: DataFrame, orders: DataFrame, customers: DataFrame, primary: DataFrame,
                             items: DataFrame, products: DataFrame, translation: DataFrame,
                             split_date: dt.date = SPLIT_DATE) -> DataFrame:
    """One row per dated reviewed order: features, ``label`` and purchase date."""
    purchased = (orders.dropDuplicates(["order_id"])
                       .select("order_id", F.col("order_purchase_timestamp").cast("date").alias("purchased")))
    base = (facts.join(purchased, "order_id")
                 .select("order_id", "customer_id", "purchased", "expectation_gap", "delivery_duration",
                         is_negative().cast("double").alias("label")))
    known = (F.col("purchased") < F.lit(split_date)).cast("int")
    base = base.withColumn("known", known).withColumn("own", F.col("known") * F.col("label"))
    total = base.agg(F.struct(F.sum("own").alias("negative"), F.sum("known").alias("n")).alias("total")).scalar()
    base = base.withColumn("prior", F.coalesce(F.try_divide(total["negative"] - F.col("own"), total["n"] - F.col("known")), F.lit(0.0)))
    sellers = items.select("order_id", "seller_id").distinct()
    labels = (items.select("order_id", "product_id").distinct()
                   .join(category_labels(products, translation), "product_id")
                   .select("order_id", "category").distinct())
    seller_feats = _order_rate_features(sellers, "seller_id", base, "seller")
    category_feats = _order_rate_features(labels, "category", base, "category")
    totals = order_totals(items).select("order_id", "item_count")
    gap = F.col("expectation_gap")
    feats = (base.join(customers.select("customer_id", "customer_state"), "customer_id", "left")
                 .join(primary, "order_id", "left").join(totals, "order_id", "left")
                 .join(seller_feats, "order_id", "left").join(category_feats, "order_id", "left"))
    return feats.select(
        "order_id", "purchased", "label",
        F.coalesce(gap, F.lit(0)).cast("double").alias("gap"),
        F.greatest(F.coalesce(gap, F.lit(0)), F.lit(0)).cast("double").alias("days_late"),
        F.coalesce(gap > 0, F.lit(False)).cast("double").alias("late"),
        gap.isNull().cast("double").alias("gap_missing"),
        F.col("delivery_duration").cast("double").alias("duration"),
        F.coalesce("item_count", F.lit(0)).cast("double").alias("item_count"),
        *[F.coalesce(c, "prior").alias(c) for c in ("seller_max", "seller_mean", "category_max", "category_mean")],
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("seller_count", "category_count")],
        F.coalesce("customer_state", F.lit("?")).alias("state"),
        F.coalesce("payment_type", F.lit("?")).alias("payment"))


NUMERIC_FEATURES = ["gap", "days_late", "late", "gap_missing", "duration", "item_count", "seller_max",
                    "seller_mean", "seller_count", "category_max", "category_mean", "category_count"]


def negative_review_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCols=["state", "payment"], outputCols=["state_ix", "payment_ix"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["state_ix", "payment_ix"], outputCols=["state_vec", "payment_vec"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=NUMERIC_FEATURES + ["state_vec", "payment_vec"], outputCol="features"),
        LogisticRegression(labelCol="label", featuresCol="features", regParam=0.001, maxIter=100),
    ])


def train_negative_review_model(examples: DataFrame, split_date: dt.date = SPLIT_DATE) -> PipelineModel:
    return negative_review_pipeline().fit(examples.filter(F.col("purchased") < F.lit(split_date)))


def score_orders(model: PipelineModel, examples: DataFrame, split_date: dt.date = SPLIT_DATE) -> DataFrame:
    """``order_id``, ``p_negative`` and ``label`` for orders purchased on or after the split date."""
    scored = model.transform(examples.filter(F.col("purchased") >= F.lit(split_date)))
    return scored.select("order_id", vector_to_array("probability")[1].alias("p_negative"), "label")


def test_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of ``p_negative`` against the label."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="p_negative", labelCol="label",
                                              metricName="areaUnderROC")
    return evaluator.evaluate(scored)
