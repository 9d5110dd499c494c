"""Connected groups of orders that share review ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.operators.components import connected_components


def linked_review_order_groups(reviews: DataFrame) -> DataFrame:
    """Orders in groups of two or more linked by shared review ids, with the group's smallest order id and size.

    Chains may have any length: each shared review links its orders to the
    smallest of them, and the links are followed to the end.
    """
    pairs = reviews.select("review_id", "order_id").distinct()
    smallest = pairs.groupBy("review_id").agg(F.min("order_id").alias("b"))
    edges = pairs.join(smallest, "review_id").select(F.col("order_id").alias("a"), "b")
    labels = connected_components(edges).select(F.col("node").alias("order_id"), F.col("component").alias("group_id"))
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "group_id").select("order_id", "group_id", "group_size")
