"""Rows that must not change any analysis: an older extra review, a repeated item, a later extra payment.

The extra rows are made up for the test and added to a scratch copy of the smallest tables.
"""

import pytest
from pyspark.sql import functions as F

from reviewscope import jobs
from reviewscope.schema import LOAD_ORDER
from tests.conftest import tables_dir

UNCHANGED = ["monthly_negative_rate", "score_distribution", "negative_rate_by_gap", "negative_rate_by_duration",
             "monthly_late_share", "state_outliers", "seller_outliers", "category_outliers", "payment_mix",
             "negative_rate_by_payment", "average_gap_by_payment", "payment_outliers", "late_share_by_payment"]


@pytest.fixture(scope="module")
def perturbed(spark, tmp_path_factory):
    src = tables_dir("sf0.001")
    dst = str(tmp_path_factory.mktemp("perturbed"))
    for spec in LOAD_ORDER:
        df = spark.read.parquet(f"{src}/{spec.name}.parquet")
        if spec.name == "order_reviews":
            older = (df.filter(F.col("review_answer_timestamp").isNotNull()).limit(200)
                       .withColumn("review_id", F.concat(F.lit("extra"), F.col("review_id").substr(6, 27)))
                       .withColumn("review_score", F.when(F.col("review_score") <= 2, 5).otherwise(1).cast("smallint"))
                       .withColumn("review_answer_timestamp",
                                   F.col("review_answer_timestamp") - F.expr("INTERVAL 30 DAYS")))
            df = df.unionByName(older)
        elif spec.name == "order_items":
            df = df.unionByName(df.limit(300))
        elif spec.name == "order_payments":
            later = (df.groupBy("order_id").agg(F.max("payment_sequential").alias("s")).limit(300)
                       .select("order_id", (F.col("s") + 1).cast("smallint").alias("payment_sequential"),
                               F.lit("voucher").alias("payment_type"), F.lit(1).cast("smallint").alias("payment_installments"),
                               F.lit(1).cast("decimal(8,2)").alias("payment_value")))
            df = df.unionByName(later)
        df.write.parquet(f"{dst}/{spec.name}.parquet")
    return dst


@pytest.mark.parametrize("name", UNCHANGED)
def test_extra_rows_change_nothing(spark, perturbed, name):
    base = getattr(jobs, name)(spark, tables_dir("sf0.001")).collect()
    assert getattr(jobs, name)(spark, perturbed).collect() == base


def test_perturbation_is_not_empty(spark, perturbed):
    base = spark.read.parquet(f"{tables_dir('sf0.001')}/order_reviews.parquet").count()
    assert spark.read.parquet(f"{perturbed}/order_reviews.parquet").count() > base
