"""Where orders are held up: parcels with the carriers, who causes late deliveries, orders that never arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewscope import NEGATIVE_MAX
from reviewscope.functions.metrics import expectation_gap, is_negative, pct, purchase_month
from reviewscope.operators.general import share_of_total
from reviewscope.plans.relations import DELIVERED, latest_reviews, unique_orders
from reviewscope.sources.store import materialize

SHIPPED = "shipped"


def carrier_load(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per day and customer state: parcels handed to carriers, how many of them arrive late, and parcels in transit.

    Every state has a row for every day between the first and the last handover.
    Each parcel counts on the two days on which it changes hands, and running
    sums over these daily changes give the parcels in transit.
    """
    handed, arrived = (F.col(c).cast("date") for c in ("order_delivered_carrier_date", "order_delivered_customer_date"))
    status = F.col("order_status")
    sent = handed.isNotNull() & ((status == SHIPPED) | ((status == DELIVERED) & arrived.isNotNull()))
    held = F.coalesce(arrived > handed, F.lit(True))
    late = F.coalesce(expectation_gap() > 0, F.lit(False))

    def change(day, handed_over, late_orders, in_transit):
        return F.struct(day.alias("day"), handed_over.cast("long").alias("handed_over"), late_orders.cast("long").alias("late_orders"),
                        in_transit.cast("long").alias("in_transit"))

    changes = (unique_orders(orders.filter(sent))
               .select("customer_id", F.array(change(handed, F.lit(1), late, held),
                                              change(F.when(held, arrived), F.lit(0), F.lit(0), F.lit(-1))).alias("changes"))
               .join(customers.select("customer_id", "customer_state"), "customer_id")
               .select("customer_state", F.inline("changes")).filter("day IS NOT NULL"))
    sums = [F.sum(c).alias(c) for c in ("handed_over", "late_orders", "in_transit")]
    daily = materialize(changes.groupBy("customer_state", "day").agg(*sums))
    span = daily.filter("handed_over > 0").agg(F.struct(F.min("day").alias("first"), F.max("day").alias("last"))).scalar()
    calendar = (daily.select("customer_state").distinct().withColumn("span", span)
                     .select("customer_state", F.explode(F.sequence("span.first", "span.last")).alias("day"),
                             *[F.lit(0).cast("long").alias(c) for c in ("handed_over", "late_orders", "in_transit")]))
    filled = daily.unionByName(calendar).groupBy("customer_state", "day").agg(*sums)
    so_far = Window.partitionBy("customer_state").orderBy("day")
    return (filled.withColumn("in_transit", F.sum("in_transit").over(so_far)).filter(F.col("day") <= span["last"])
                  .select("day", "customer_state", "handed_over", "late_orders", "in_transit").orderBy("day", "customer_state"))


def late_delivery_causes(reviewed: DataFrame, items: DataFrame, negative_max: int = NEGATIVE_MAX) -> DataFrame:
    """Per month and cause: late orders, their share of the month's orders and their negative rate.

    The seller's deadline is the latest shipping limit of the order's items. The
    carrier caused a delay if the seller met it, the seller if handing over in time
    would have kept the promise, and ``both`` if neither alone did; without items
    or a handover the cause is ``unknown``.
    """
    deadlines = items.groupBy("order_id").agg(F.max("shipping_limit_date").cast("date").alias("deadline"))
    gap = F.col("gap")
    overrun = F.datediff(F.col("handed"), F.col("deadline"))
    cause = (F.when(overrun.isNull(), "unknown").when(overrun <= 0, "carrier").when(overrun >= gap, "seller").otherwise("both"))
    orders = (reviewed.filter("order_delivered_customer_date IS NOT NULL")
                      .select("order_id", purchase_month().alias("month"), expectation_gap().alias("gap"), "review_score",
                              F.col("order_delivered_carrier_date").cast("date").alias("handed"))
                      .join(deadlines, "order_id", "left"))
    counts = (orders.groupBy("month", F.when(gap > 0, cause).alias("cause"))
                    .agg(F.count(F.lit(1)).alias("late_orders"), F.count_if(is_negative(negative_max=negative_max)).alias("negative")))
    return (counts.withColumn("all_orders", F.sum("late_orders").over(Window.partitionBy("month"))).filter("cause IS NOT NULL")
                  .select("month", "cause", "late_orders", pct("late_orders", "all_orders").alias("month_share"),
                          pct("negative", "late_orders").alias("negative_rate"))
                  .orderBy("month", "cause"))


def undelivered_order_reviews(orders: DataFrame, reviews: DataFrame, negative_max: int = NEGATIVE_MAX) -> DataFrame:
    """Orders of every status by the last step they reached, with their negative rate and share of all negative orders."""
    last_step = (F.when(F.col("order_delivered_customer_date").isNotNull(), "delivered")
                  .when(F.col("order_delivered_carrier_date").isNotNull(), "shipped")
                  .when(F.col("order_approved_at").isNotNull(), "approved").otherwise("purchased"))
    chosen = latest_reviews(reviews).select("order_id", "review_score", F.lit(True).alias("reviewed"))
    counts = (unique_orders(orders).select("order_id", "order_status", last_step.alias("last_step")).join(chosen, "order_id", "left")
              .groupBy("order_status", "last_step")
              .agg(F.count(F.lit(1)).alias("orders"), F.count("reviewed").alias("reviewed_orders"),
                   F.count_if(is_negative(negative_max=negative_max)).alias("negative_orders"))
              .withColumn("negative_rate", pct("negative_orders", "reviewed_orders")))
    return share_of_total(counts, "negative_orders", "negative_share").orderBy("order_status", "last_step")
