"""The negative-review analyses: trends, delivery buckets, outliers and payment checks.

Each function takes the relations it needs and returns a small, ordered
result DataFrame. "Negative" means ``review_score <= negative_max`` and every
rate is an exact percentage with two decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewscope import NEGATIVE_MAX
from reviewscope.functions.metrics import expectation_gap, is_negative, pct, purchase_month, round_mean
from reviewscope.operators.general import (
    bucketize,
    fill_months,
    flag_over_baseline,
    flag_over_spread,
    rate_by,
    share_of_total,
)
from reviewscope.plans.relations import delivered_orders
from reviewscope.sources.store import materialize

GAP_BUCKETS = ("Early", "On time", "Late 1-3 days", "Late 4-7 days", "Late 8-14 days", "Late 15+ days")
DURATION_BUCKETS = ("0-7 days", "8-14 days", "15-21 days", "22-30 days", "30+ days")


def monthly_negative_rate(orders: DataFrame, reviewed: DataFrame,
                          negative_max: int = NEGATIVE_MAX) -> DataFrame:
    """Negative rate by purchase month over a gap-free calendar.

    The calendar spans the purchase months of all orders of any status; a
    month without reviewed orders shows 0, 0 and 0.00.
    """
    counts = (reviewed.groupBy(purchase_month().alias("month"))
                      .agg(F.count(F.lit(1)).alias("reviewed_orders"),
                           F.count_if(is_negative(negative_max=negative_max)).alias("negative_orders")))
    span = orders.agg(F.min(purchase_month()).alias("first_month"),
                      F.max(purchase_month()).alias("last_month"))
    filled = fill_months(counts, span, defaults={"reviewed_orders": 0, "negative_orders": 0})
    return (filled.select("month", "reviewed_orders", "negative_orders",
                          F.coalesce(pct("negative_orders", "reviewed_orders"),
                                     F.lit(0).cast("decimal(5,2)")).alias("negative_rate"))
                  .orderBy("month"))


def score_distribution(reviewed: DataFrame) -> DataFrame:
    """Count and share of each review score (NULL and out-of-range scores included)."""
    counts = reviewed.groupBy("review_score").agg(F.count(F.lit(1)).alias("review_count"))
    return (share_of_total(counts, "review_count", "percentage")
            .orderBy(F.col("review_score").asc_nulls_last()))


def _gap_bucket(gap="expectation_gap"):
    g = F.col(gap)
    return bucketize([
        ("Early", g < 0),
        ("On time", g == 0),
        ("Late 1-3 days", g.between(1, 3)),
        ("Late 4-7 days", g.between(4, 7)),
        ("Late 8-14 days", g.between(8, 14)),
    ], "Late 15+ days")


def _duration_bucket(duration="delivery_duration"):
    d = F.col(duration)
    return bucketize([
        ("0-7 days", d <= 7),
        ("8-14 days", d.between(8, 14)),
        ("15-21 days", d.between(15, 21)),
        ("22-30 days", d.between(22, 30)),
    ], "30+ days")


def _bucket_rates(facts: DataFrame, bucket, name: str, negative_max: int) -> DataFrame:
    label, ordinal = bucket
    rates = rate_by(facts.withColumns({name: label, "__ord": ordinal}), [name, "__ord"],
                    is_negative(negative_max=negative_max), total="order_count")
    return rates.orderBy("__ord").select(name, "order_count", "negative_rate")


def negative_rate_by_gap(facts: DataFrame, negative_max: int = NEGATIVE_MAX) -> DataFrame:
    """Negative rate by days late against the promise; a NULL gap falls in ``Late 15+ days``."""
    return _bucket_rates(facts, _gap_bucket(), "expectation_bucket", negative_max)


def negative_rate_by_duration(facts: DataFrame, negative_max: int = NEGATIVE_MAX) -> DataFrame:
    """Negative rate by days from purchase to delivery; negative durations fall in ``0-7 days``."""
    return _bucket_rates(facts, _duration_bucket(), "duration_bucket", negative_max)


def monthly_late_share(facts: DataFrame, negative_max: int = NEGATIVE_MAX) -> DataFrame:
    """Share of late deliveries beside the negative rate per purchase month (no gap filling)."""
    g = facts.groupBy("month").agg(
        F.count(F.lit(1)).alias("reviewed_orders"),
        F.count_if(F.col("expectation_gap") > 0).alias("late"),
        F.count_if(is_negative(negative_max=negative_max)).alias("negative"))
    return (g.select("month", "reviewed_orders", pct("late", "reviewed_orders").alias("late_share"),
                     pct("negative", "reviewed_orders").alias("negative_rate"))
             .orderBy("month"))


def _pooled_rate(groups: DataFrame, flagged: str = "negative_orders", total: str = "total_orders"):
    """Pooled rate over all groups, as a scalar subquery.

    The outlier analyses checkpoint their per-segment groups first (one row
    per segment), so this subquery and the main query both read that small
    table instead of recomputing the joins beneath it.
    """
    return groups.agg(pct(F.sum(flagged), F.sum(total))).scalar()


def state_outliers(on_time: DataFrame, customers: DataFrame, min_orders: int = 10,
                   multiplier="1.5", negative_max: int = NEGATIVE_MAX) -> DataFrame:
    """Customer states whose on-time negative rate exceeds the pooled on-time rate times ``multiplier``.

    The baseline pools every on-time order with a customer, before small states are dropped.
    """
    joined = on_time.select("customer_id", "review_score").join(
        customers.select("customer_id", "customer_state"), "customer_id")
    groups = materialize(rate_by(joined, ["customer_state"], is_negative(negative_max=negative_max)))
    return outliers_from_groups(groups, min_orders, multiplier)


def outliers_from_groups(groups: DataFrame, min_orders: int = 10, multiplier="1.5") -> DataFrame:
    """State flags from per-state ``total_orders``, ``negative_orders`` and ``negative_rate``.

    The baseline pools all given states before the small ones are dropped.
    """
    baseline = _pooled_rate(groups)
    kept = groups.filter(F.col("total_orders") >= min_orders).withColumn("on_time_baseline_rate", baseline)
    flagged = flag_over_baseline(kept, "negative_rate", F.col("on_time_baseline_rate"), multiplier)
    return (flagged.select("customer_state", "total_orders", "negative_orders", "negative_rate",
                           "on_time_baseline_rate", "status")
                   .orderBy(F.col("negative_rate").desc(), F.col("customer_state").asc_nulls_last()))


def seller_outliers(seller_pairs: DataFrame, min_orders: int = 30, sigmas=1,
                    negative_max: int = NEGATIVE_MAX) -> DataFrame:
    """Sellers whose on-time negative rate exceeds the unweighted seller mean by ``sigmas`` deviations.

    Mean and deviation are over the rounded rates of the sellers kept after the volume cut.
    """
    groups = materialize(rate_by(seller_pairs, ["seller_id"], is_negative(negative_max=negative_max)))
    kept = groups.filter(F.col("total_orders") >= min_orders)
    return (flag_over_spread(kept, "negative_rate", sigmas)
            .select("seller_id", "total_orders", "negative_orders", "negative_rate",
                    "avg_rate", "stddev_rate", "status")
            .orderBy(F.col("negative_rate").desc(), F.col("seller_id").asc_nulls_last()))


def category_outliers(category_pairs: DataFrame, min_orders: int = 30, multiplier="1.5",
                      negative_max: int = NEGATIVE_MAX) -> DataFrame:
    """Categories whose on-time negative rate exceeds the baseline times ``multiplier``.

    The baseline counts each order of the pairs once, before small categories are dropped.
    """
    neg = is_negative(negative_max=negative_max)
    groups = materialize(rate_by(category_pairs, ["category"], neg))
    orders = category_pairs.select("order_id", neg.alias("neg")).distinct()
    baseline = materialize(orders.agg(pct(F.count_if("neg"), F.count(F.lit(1))).alias("b"))).scalar()
    kept = groups.filter(F.col("total_orders") >= min_orders).withColumn("baseline_rate", baseline)
    return (flag_over_baseline(kept, "negative_rate", F.col("baseline_rate"), multiplier)
            .select("category", "total_orders", "negative_orders", "negative_rate", "baseline_rate", "status")
            .orderBy(F.col("negative_rate").desc(), F.col("category").asc_nulls_last()))


def orders_missing_first_payment(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Delivered orders with no payment numbered 1, including orders with no payment at all."""
    firsts = payments.filter(F.col("payment_sequential") == 1).select("order_id")
    missing = delivered_orders(orders).select("order_id").join(firsts, "order_id", "left_anti")
    return missing.agg(F.count(F.lit(1)).alias("orders_missing_seq_1"))


def orders_without_payment(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Delivered orders with no payment row."""
    missing = delivered_orders(orders).select("order_id").join(
        payments.select("order_id"), "order_id", "left_anti")
    return missing.agg(F.count(F.lit(1)).alias("orders_no_payment"))


def payment_mix(paid: DataFrame) -> DataFrame:
    """Count and share of each primary payment type among paid dated reviewed orders."""
    counts = paid.groupBy("payment_type").agg(F.count(F.lit(1)).alias("reviewed_orders"))
    return (share_of_total(counts, "reviewed_orders", "pct_of_orders")
            .orderBy(F.col("reviewed_orders").desc(), F.col("payment_type").asc_nulls_last()))


def negative_rate_by_payment(paid: DataFrame, negative_max: int = NEGATIVE_MAX) -> DataFrame:
    """Negative rate per primary payment type, late orders included."""
    return (rate_by(paid, ["payment_type"], is_negative(negative_max=negative_max), total="reviewed_orders")
            .select("payment_type", "reviewed_orders", "negative_rate")
            .orderBy(F.col("negative_rate").desc(), F.col("payment_type").asc_nulls_last()))


def average_gap_by_payment(paid: DataFrame) -> DataFrame:
    """Exact mean signed gap per primary payment type; NULL gaps are ignored."""
    g = paid.groupBy("payment_type").agg(
        F.sum(F.col("expectation_gap").cast("long")).alias("gap_sum"),
        F.count("expectation_gap").alias("gap_n"))
    return (g.select("payment_type", round_mean("gap_sum", "gap_n").alias("avg_expectation_gap"))
             .orderBy(F.col("avg_expectation_gap").asc_nulls_last(), F.col("payment_type").asc_nulls_last()))


def payment_outliers(paid: DataFrame, multiplier="1.5", negative_max: int = NEGATIVE_MAX) -> DataFrame:
    """On-time paid orders: payment types whose rate exceeds the paid on-time baseline times ``multiplier``.

    There is no minimum volume; the baseline covers only orders with a payment.
    """
    on_time = paid.filter(F.col("expectation_gap") <= 0)
    groups = materialize(rate_by(on_time, ["payment_type"], is_negative(negative_max=negative_max)))
    baseline = _pooled_rate(groups)
    flagged = flag_over_baseline(groups.withColumn("baseline_rate", baseline),
                                 "negative_rate", F.col("baseline_rate"), multiplier)
    return (flagged.select("payment_type", F.col("total_orders").alias("reviewed_orders"),
                           "negative_rate", "baseline_rate", "status")
                   .orderBy(F.col("negative_rate").desc(), F.col("payment_type").asc_nulls_last()))


def late_share_by_payment(orders: DataFrame, primary: DataFrame) -> DataFrame:
    """Late share per primary payment type over delivered dated orders, reviewed or not."""
    dated = (delivered_orders(orders)
             .filter(F.col("order_delivered_customer_date").isNotNull())
             .select("order_id", expectation_gap().alias("gap")))
    g = dated.join(primary, "order_id").groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("total_orders"), F.count_if(F.col("gap") > 0).alias("late"))
    return (g.select("payment_type", "total_orders", pct("late", "total_orders").alias("late_share"))
             .orderBy(F.col("late_share").desc(), F.col("payment_type").asc_nulls_last()))


def repeat_purchase_rate(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of persons (``customer_unique_id``) with two or more delivered orders; NULL with none."""
    people = (delivered_orders(orders).select("order_id", "customer_id")
              .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
              .groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("n")))
    return people.agg(pct(F.count_if(F.col("n") >= 2), F.count(F.lit(1))).alias("repeat_purchase_rate"))


def shared_review_ids(reviews: DataFrame) -> DataFrame:
    """Review ids attached to two or more distinct orders, with that number of orders."""
    return (reviews.select("review_id", "order_id").distinct()
                   .groupBy("review_id").agg(F.count(F.lit(1)).alias("order_count"))
                   .filter(F.col("order_count") >= 2))


def seller_late_share(facts: DataFrame, items: DataFrame, min_orders: int = 30,
                      negative_max: int = NEGATIVE_MAX) -> DataFrame:
    """Per seller, over dated reviewed orders (late ones included): late share beside negative rate.

    An order counts once for each distinct seller in it; sellers under
    ``min_orders`` orders are dropped. Separates sellers who ship late from
    sellers whose on-time orders are still poorly rated. Late share descending,
    ties by seller.
    """
    sellers = items.select("order_id", "seller_id").distinct()
    pairs = facts.select("order_id", "review_score", "expectation_gap").join(sellers, "order_id")
    g = pairs.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("expectation_gap") > 0).alias("late_orders"),
        F.count_if(is_negative(negative_max=negative_max)).alias("negative_orders"),
        F.count_if(is_negative(negative_max=negative_max) & (F.col("expectation_gap") <= 0)).alias("on_time_negative"),
        F.count_if(F.col("expectation_gap") <= 0).alias("on_time_orders"))
    return (g.filter(F.col("total_orders") >= min_orders)
             .select("seller_id", "total_orders", pct("late_orders", "total_orders").alias("late_share"),
                     pct("negative_orders", "total_orders").alias("negative_rate"),
                     pct("on_time_negative", "on_time_orders").alias("on_time_negative_rate"))
             .orderBy(F.col("late_share").desc(), F.col("seller_id").asc_nulls_last()))


def seller_state_late_share(facts: DataFrame, items: DataFrame, sellers: DataFrame, customers: DataFrame,
                            min_orders: int = 30, negative_max: int = NEGATIVE_MAX) -> DataFrame:
    """Late share and negative rate per shipping route (seller state to customer state).

    Over dated reviewed orders, an order counts once for each distinct route
    among its items; orders whose customer or sellers are unknown drop out,
    and routes under ``min_orders`` orders are dropped. Shows which routes
    miss the promised date and whether their buyers rate them down for it.
    A route holding most orders is combined map-side before its shuffle.
    Late share descending, ties by seller state then customer state (NULL last).
    """
    seller_states = (items.select("order_id", "seller_id").distinct()
                          .join(sellers.select("seller_id", "seller_state"), "seller_id"))
    routes = (facts.select("order_id", "customer_id", "review_score", "expectation_gap")
                   .join(customers.select("customer_id", "customer_state"), "customer_id")
                   .join(seller_states, "order_id")
                   .select("order_id", "seller_state", "customer_state", "review_score", "expectation_gap")
                   .distinct())
    g = routes.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("expectation_gap") > 0).alias("late_orders"),
        F.count_if(is_negative(negative_max=negative_max)).alias("negative_orders"))
    return (g.filter(F.col("total_orders") >= min_orders)
             .select("seller_state", "customer_state", "total_orders",
                     pct("late_orders", "total_orders").alias("late_share"),
                     pct("negative_orders", "total_orders").alias("negative_rate"))
             .orderBy(F.col("late_share").desc(), F.col("seller_state").asc_nulls_last(),
                      F.col("customer_state").asc_nulls_last()))


def repeat_buyer_negative_rate(reviewed: DataFrame, customers: DataFrame,
                               negative_max: int = NEGATIVE_MAX) -> DataFrame:
    """Does a negative first order make a person's second order more often negative?

    Over persons with two or more reviewed delivered orders, the first two by
    purchase time (ties by order id) are compared: one row for persons whose
    first order was negative and one for the others, with the negative rate
    of their second orders. The top two per person are kept by a window group
    limit, so a person with very many orders never moves them all.
    """
    people = reviewed.select("order_id", "customer_id", "order_purchase_timestamp", "review_score").join(
        customers.select("customer_id", "customer_unique_id"), "customer_id")
    w = Window.partitionBy("customer_unique_id").orderBy("order_purchase_timestamp", "order_id")
    firsts = people.withColumn("k", F.row_number().over(w)).filter(F.col("k") <= 2)
    neg = is_negative(negative_max=negative_max)
    pairs = firsts.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.when(F.col("k") == 1, neg)).alias("first_negative"),
        F.max(F.when(F.col("k") == 2, neg)).alias("second_negative")).filter(F.col("n") == 2)
    g = pairs.groupBy("first_negative").agg(F.count(F.lit(1)).alias("persons"),
                                            F.count_if("second_negative").alias("second_negative_orders"))
    return (g.select(F.col("first_negative").alias("first_order_negative"), "persons", "second_negative_orders",
                     pct("second_negative_orders", "persons").alias("second_negative_rate"))
             .orderBy("first_order_negative"))


CANCELED_STATUSES = ("canceled", "unavailable")


def cancellation_share_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of orders canceled or unavailable per customer state and purchase month.

    Such orders never reach a delivery review, so a state whose negative rate
    looks normal may still lose many orders before delivery. Statuses match
    exactly; orders without a customer drop out. By state (NULL last), then month.
    """
    o = (orders.dropDuplicates(["order_id"])
               .select("customer_id", "order_status", purchase_month().alias("month"))
               .join(customers.select("customer_id", "customer_state"), "customer_id"))
    g = o.groupBy("customer_state", "month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("order_status").isin(*CANCELED_STATUSES)).alias("canceled_orders"))
    return (g.select("customer_state", "month", "orders", "canceled_orders",
                     pct("canceled_orders", "orders").alias("cancel_share"))
             .orderBy(F.col("customer_state").asc_nulls_last(), "month"))
