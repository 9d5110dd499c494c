"""One wide row per order, so that later analyses need no joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewscope.functions.metrics import delivery_duration, expectation_gap, purchase_month
from reviewscope.plans.relations import category_labels, latest_reviews, primary_payments, unique_orders


def _item_facts(items: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """Item count, totals, sellers and category labels per order; equal item rows count once."""
    labelled = items.distinct().join(category_labels(products, translation), "product_id", "left")
    return labelled.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"), F.sum("price").cast("decimal(17,2)").alias("price_total"),
        F.sum("freight_value").cast("decimal(16,2)").alias("freight_total"),
        F.array_sort(F.collect_set("seller_id")).alias("sellers"), F.array_sort(F.collect_set("category")).alias("categories"))


def order_mart(orders: DataFrame, customers: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame,
               products: DataFrame, translation: DataFrame) -> DataFrame:
    """Every order, whatever its status, with its buyer, delivery, payment, items and latest review.

    ``purchase_number`` is the order's place among all orders of the same person.
    Values without a source row are NULL, ``item_count`` is then 0 and the lists are empty.
    """
    buyers = customers.select("customer_id", "customer_unique_id", "customer_state")
    person = F.col("customer_unique_id")
    # Orders without a known buyer are spread over tasks by their own ids.
    earlier = (Window.partitionBy(person, F.when(person.isNull(), F.col("order_id")))
                     .orderBy(F.col("order_purchase_timestamp").asc_nulls_last(), "order_id"))
    placed = (unique_orders(orders)
              .select("order_id", "customer_id", "order_status", "order_purchase_timestamp", purchase_month().alias("month"),
                      expectation_gap().alias("expectation_gap"), delivery_duration().alias("delivery_duration"))
              .join(buyers, "customer_id", "left")
              .withColumn("purchase_number", F.when(person.isNotNull(), F.row_number().over(earlier)).cast("long")))
    paid = payments.distinct().groupBy("order_id").agg(F.sum("payment_value").cast("decimal(18,2)").alias("payment_total"))
    nothing = F.array().cast("array<string>")
    return (placed.join(primary_payments(payments), "order_id", "left").join(paid, "order_id", "left")
                  .join(_item_facts(items, products, translation), "order_id", "left")
                  .join(latest_reviews(reviews).select("order_id", "review_score"), "order_id", "left")
                  .select("order_id", "order_status", "month", "customer_unique_id", "customer_state", "purchase_number",
                          "expectation_gap", "delivery_duration", "payment_type", "payment_total",
                          F.coalesce("item_count", F.lit(0)).cast("long").alias("item_count"), "price_total", "freight_total",
                          F.coalesce("sellers", nothing).alias("sellers"), F.coalesce("categories", nothing).alias("categories"),
                          F.col("review_score").cast("smallint").alias("review_score")))
