"""Negative-review rate by how far an order travelled.

Customers and sellers are placed at the centroid of their zip prefix
(coordinates are aggregated to one row per prefix before any join, so no
join multiplies rows). An order's distance is the largest great-circle
distance from its customer to any of its located sellers; orders with no
located customer or seller are ``unknown``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewscope import NEGATIVE_MAX
from reviewscope.functions.metrics import is_negative
from reviewscope.operators.general import bucketize, rate_by
from reviewscope.plans.relations import attach_location

EARTH_RADIUS_KM = 6371.0
DISTANCE_BUCKETS = ("0-100 km", "100-500 km", "500-1000 km", "1000+ km", "unknown")


def great_circle_km(lat1, lng1, lat2, lng2) -> Column:
    """Haversine distance in kilometres between two points given in degrees."""
    p1, p2 = F.radians(F.col(lat1).cast("double")), F.radians(F.col(lat2).cast("double"))
    dlat = p2 - p1
    dlng = F.radians(F.col(lng2).cast("double")) - F.radians(F.col(lng1).cast("double"))
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def negative_rate_by_distance(facts: DataFrame, customers: DataFrame, sellers: DataFrame, items: DataFrame,
                              centroids: DataFrame, negative_max: int = NEGATIVE_MAX) -> DataFrame:
    """Order count and negative rate of dated reviewed orders by distance band."""
    cust = (attach_location(customers.select("customer_id", "customer_zip_code_prefix"),
                            "customer_zip_code_prefix", centroids)
            .select("customer_id", F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng")))
    sell = (attach_location(sellers.select("seller_id", "seller_zip_code_prefix"), "seller_zip_code_prefix", centroids)
            .select("seller_id", F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng")))
    order_sellers = items.select("order_id", "seller_id").distinct()
    legs = (facts.select("order_id", "customer_id", "review_score")
                 .join(cust, "customer_id", "left")
                 .join(order_sellers, "order_id", "left")
                 .join(sell, "seller_id", "left")
                 .withColumn("km", great_circle_km("c_lat", "c_lng", "s_lat", "s_lng")))
    per_order = legs.groupBy("order_id").agg(F.max("km").alias("km"), F.first("review_score").alias("review_score"))
    km = F.col("km")
    label, ordinal = bucketize([("unknown", km.isNull()), ("0-100 km", km < 100), ("100-500 km", km < 500),
                                ("500-1000 km", km < 1000)], "1000+ km")
    ordinal = F.when(km.isNull(), len(DISTANCE_BUCKETS)).otherwise(ordinal)
    rates = rate_by(per_order.withColumns({"distance_bucket": label, "__ord": ordinal}),
                    ["distance_bucket", "__ord"], is_negative(negative_max=negative_max), total="order_count")
    return rates.orderBy("__ord").select("distance_bucket", "order_count", "negative_rate")
