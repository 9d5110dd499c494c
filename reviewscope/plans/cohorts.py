"""Buyers followed by the month of their first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewscope.functions.metrics import pct, purchase_month, round_mean
from reviewscope.plans.relations import delivered_orders, order_totals


def cohort_retention_value(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Per cohort and month since its first purchase: buyers who bought again, and what the cohort has spent so far.

    Only delivered orders count. Every month up to the latest purchase has a row, also
    without purchases. ``value_per_buyer`` adds up item prices, without freight.
    """
    bought = (delivered_orders(orders).select("order_id", "customer_id", purchase_month().alias("month"))
              .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
              .join(order_totals(items).select("order_id", "price_total"), "order_id", "left")
              .groupBy("customer_unique_id", "month").agg(F.coalesce(F.sum("price_total"), F.lit(0)).alias("spent")))
    cohort = F.min("month").over(Window.partitionBy("customer_unique_id"))
    since = F.months_between("month", "cohort").cast("int")
    active = (bought.withColumn("cohort", cohort).groupBy("cohort", since.alias("months_since"))
                    .agg(F.count(F.lit(1)).alias("active_buyers"), F.sum("spent").alias("revenue"), F.max("month").alias("month")))
    last = bought.agg(F.max("month")).scalar()
    grid = (active.filter("months_since = 0").select("cohort", F.col("active_buyers").alias("cohort_buyers"))
                  .withColumn("months_since", F.explode(F.sequence(F.lit(0), F.months_between(last, "cohort").cast("int")))))
    filled = (grid.join(active.drop("month"), ["cohort", "months_since"], "left").fillna(0, ["active_buyers"])
                  .withColumn("revenue", F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)")))
    so_far = F.sum("revenue").over(Window.partitionBy("cohort").orderBy("months_since"))
    return (filled.withColumn("cents", (so_far * 100).cast("long"))
                  .select("cohort", "months_since", "cohort_buyers", "active_buyers", pct("active_buyers", "cohort_buyers").alias("retention"), "revenue",
                          round_mean("cents", F.col("cohort_buyers") * 100).alias("value_per_buyer"))
                  .orderBy("cohort", "months_since"))
