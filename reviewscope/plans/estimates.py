"""Sketch-based estimates per customer state: distinct buyers and delivery-gap quantiles.

Both use mergeable sketches (HyperLogLog++ and a quantile summary) that
combine partially before the shuffle, so a state holding a third of all
orders costs no more than its map-side sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.functions.metrics import expectation_gap
from reviewscope.plans.relations import delivered_orders


def approx_distinct_buyers_by_state(orders: DataFrame, customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct persons per customer state among delivered orders (relative error ``rsd``)."""
    joined = delivered_orders(orders).select("customer_id").join(
        customers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id")
    return joined.groupBy("customer_state").agg(
        F.approx_count_distinct("customer_unique_id", rsd).cast("long").alias("buyers"))


def delivery_gap_quantiles_by_state(orders: DataFrame, customers: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile gap per state; rank error at most count / ``accuracy``."""
    dated = (delivered_orders(orders)
             .filter(F.col("order_delivered_customer_date").isNotNull()
                     & F.col("order_estimated_delivery_date").isNotNull())
             .select("customer_id", expectation_gap().alias("gap")))
    joined = dated.join(customers.select("customer_id", "customer_state"), "customer_id")
    q = F.percentile_approx("gap", [0.5, 0.9, 0.99], accuracy)
    g = joined.groupBy("customer_state").agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
    return g.select("customer_state", "orders", F.col("q")[0].cast("int").alias("p50_gap"),
                    F.col("q")[1].cast("int").alias("p90_gap"), F.col("q")[2].cast("int").alias("p99_gap"))
