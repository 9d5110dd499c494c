"""Order populations shared by the analyses.

Every analysis works at one of a few grains: an order with its chosen review,
an order with a delivery date, an on-time order, an (order, seller) pair, an
(order, category) pair or an order with its primary payment. These functions
build them once, keyed by ``order_id`` so that the joins between them stay
co-partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.functions.metrics import delivery_duration, expectation_gap, purchase_month
from reviewscope.operators.general import first_per_key

DELIVERED = "delivered"
UNCATEGORIZED = "uncategorized"

REVIEW_COLUMNS = [
    "review_id", "order_id", "review_score", "review_comment_title",
    "review_comment_message", "review_creation_date", "review_answer_timestamp",
]
ORDER_COLUMNS = [
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
]


def unique_orders(orders: DataFrame) -> DataFrame:
    """One row per ``order_id``; rows sharing an id are exact copies."""
    return orders.dropDuplicates(["order_id"])


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Distinct orders whose status is exactly ``delivered`` (case and spaces matter)."""
    return unique_orders(orders.filter(F.col("order_status") == DELIVERED))


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """Each order's most recently answered review, with ``rn`` (always 1).

    A NULL answer time loses to any time; ties go to the smallest review id.
    Scores must not be filtered before this choice.
    """
    order = [F.col("review_answer_timestamp").desc_nulls_last(), F.col("review_id").asc_nulls_last()]
    chosen = first_per_key(reviews.select(*REVIEW_COLUMNS), ["order_id"], order, rank_column="rn")
    return chosen.select(*REVIEW_COLUMNS, "rn")


def primary_payments(payments: DataFrame) -> DataFrame:
    """Each order's payment type on its lowest ``payment_sequential``.

    Ties on the sequence go to the smallest type, NULL last. A hash aggregate
    over a struct minimum combines partially before the shuffle, so an order
    with very many payments costs no more than its map-side partials.
    """
    pick = F.min(F.struct(
        F.col("payment_sequential").isNull().alias("seq_missing"),
        F.col("payment_sequential").alias("seq"),
        F.col("payment_type").isNull().alias("type_missing"),
        F.col("payment_type").alias("payment_type"),
    )).alias("first")
    return (payments.groupBy("order_id").agg(pick)
                    .select("order_id", F.col("first.payment_type").alias("payment_type")))


def reviewed_orders(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Delivered orders with their chosen review; no delivery-date condition."""
    chosen = latest_reviews(reviews).select("order_id", "review_id", "review_score")
    return delivered_orders(orders).select(*ORDER_COLUMNS).join(chosen, "order_id")


def delivery_facts(reviewed: DataFrame) -> DataFrame:
    """Reviewed orders with a delivery date, their purchase month, gap and duration in days.

    The gap runs from the promised date to the delivery date and is NULL when
    the promise is missing; such rows stay.
    """
    return (reviewed
            .filter(F.col("order_delivered_customer_date").isNotNull())
            .select("order_id", "customer_id", "review_id", "review_score",
                    purchase_month().alias("month"),
                    expectation_gap().alias("expectation_gap"),
                    delivery_duration().alias("delivery_duration")))


def on_time_orders(facts: DataFrame) -> DataFrame:
    """Dated reviewed orders delivered on or before the promised day (NULL gap excluded)."""
    return (facts.filter(F.col("expectation_gap") <= 0)
                 .select("order_id", "customer_id", "review_score", "expectation_gap"))


def with_distinct(orders: DataFrame, items: DataFrame, column: str) -> DataFrame:
    """Each order with each distinct value that its items have in ``column``.

    The items are shuffled once, by order: repeats are dropped in the partitions of that join.
    """
    return orders.join(items.select("order_id", column), "order_id").distinct()


def order_seller_pairs(on_time: DataFrame, items: DataFrame) -> DataFrame:
    """One row per on-time order and distinct seller among its items."""
    return with_distinct(on_time.select("order_id", "review_score"), items, "seller_id").select("order_id", "seller_id", "review_score")


def category_labels(products: DataFrame, translation: DataFrame) -> DataFrame:
    """``product_id`` with its category label: English name, else source name, else ``uncategorized``.

    The translation is a short lookup list; Spark broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    names = translation.select("product_category_name", "product_category_name_english")
    return (products.select("product_id", "product_category_name")
                    .join(names, "product_category_name", "left")
                    .select("product_id",
                            F.coalesce("product_category_name_english", "product_category_name",
                                       F.lit(UNCATEGORIZED)).alias("category")))


def order_category_pairs(on_time: DataFrame, items: DataFrame, products: DataFrame,
                         translation: DataFrame) -> DataFrame:
    """One row per on-time order and distinct category label of its products.

    Items whose product is missing drop out; two source categories sharing an
    English name give one label.
    """
    order_products = with_distinct(on_time.select("order_id", "review_score"), items, "product_id")
    return (order_products.join(category_labels(products, translation), "product_id")
                          .select("order_id", "category", "review_score").distinct())


def payment_facts(facts: DataFrame, primary: DataFrame) -> DataFrame:
    """Dated reviewed orders with their primary payment type; orders with no payment drop out."""
    return (facts.select("order_id", "review_score", "expectation_gap")
                 .join(primary, "order_id")
                 .select("order_id", "review_score", "payment_type", "expectation_gap"))


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """One location per zip prefix: exact mean of its samples to eight places, and the sample count."""
    g = geolocation.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix")).agg(
        F.sum("geolocation_lat").alias("lat_sum"),
        F.sum("geolocation_lng").alias("lng_sum"),
        F.count(F.lit(1)).alias("samples"),
        F.count("geolocation_lat").alias("lat_n"),
        F.count("geolocation_lng").alias("lng_n"),
    )

    def mean(total, n):
        exact = F.col(total) / F.col(n).cast("decimal(20,0)")
        return F.when(F.col(n) > 0, F.round(exact, 8).cast("decimal(12,8)"))

    return g.select("zip_code_prefix", mean("lat_sum", "lat_n").alias("lat"),
                    mean("lng_sum", "lng_n").alias("lng"), "samples")


def attach_location(df: DataFrame, zip_column: str, centroids: DataFrame) -> DataFrame:
    """Add ``lat`` and ``lng`` of the zip centroid without changing the row count.

    Centroids are one row per prefix, so the left join cannot multiply rows.
    """
    c = centroids.select(F.col("zip_code_prefix").alias("__zip"), "lat", "lng")
    return df.join(c, df[zip_column] == c["__zip"], "left").drop("__zip")


def order_totals(items: DataFrame) -> DataFrame:
    """Item count, price total and freight total per order; exact repeated item rows count once."""
    return (items.distinct().groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum("price").cast("decimal(17,2)").alias("price_total"),
        F.sum("freight_value").cast("decimal(16,2)").alias("freight_total")))
