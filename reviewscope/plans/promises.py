"""Delivery promises: what past deliveries would have promised, and how likely open orders are to be late.

Both jobs turn past deliveries into counts per customer state and number of days
before anything is compared with them, so no order is ever joined to single other orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewscope.functions.metrics import delivery_duration, pct, purchase_month, round_mean
from reviewscope.plans.relations import DELIVERED, delivered_orders, unique_orders

STATE = "customer_state"


def _with_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return orders.join(customers.select("customer_id", STATE), "customer_id")


def _promised_days() -> Column:
    return delivery_duration(delivered="order_estimated_delivery_date")


def delivery_promise_backtest(orders: DataFrame, customers: DataFrame, kept_percent: int = 95) -> DataFrame:
    """Per purchase month and state: how late orders were, and would have been with promises drawn from earlier deliveries.

    ``suggested_days`` is the shortest time within which ``kept_percent`` of the state's
    orders delivered before the month had arrived. It and ``suggested_late_share`` are
    NULL without such orders. Later deliveries never change ``suggested_days``.
    """
    dated = delivered_orders(orders).filter("order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL")
    days = _with_state(dated, customers).select(
        STATE, purchase_month().alias("month"), purchase_month("order_delivered_customer_date").alias("delivered"),
        delivery_duration().alias("duration"), _promised_days().alias("promised"))
    counts = days.groupBy(STATE, "month", "delivered", "duration").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("promised").cast("long")).alias("promised"), F.count_if(F.col("duration") > F.col("promised")).alias("late"))
    own = counts.groupBy(STATE, "month", "duration").agg(*[F.sum(c).alias(c) for c in ("n", "promised", "late")])
    last = counts.agg(F.max("month")).scalar()
    after = F.when(F.add_months("delivered", 1) <= last, F.sequence(F.add_months("delivered", 1), last, F.expr("INTERVAL 1 MONTH")))
    known = (counts.groupBy(STATE, "delivered", "duration").agg(F.sum("n").alias("n")).withColumn("month", F.explode(after))
                   .groupBy(STATE, "month", "duration").agg(F.sum("n").alias("n")))
    group = Window.partitionBy(STATE, "month")
    suggested = (known.withColumns({"upto": F.sum("n").over(group.orderBy("duration")), "all": F.sum("n").over(group)})
                      .filter(100 * F.col("upto") >= kept_percent * F.col("all"))
                      .groupBy(F.col(STATE).alias("_state"), F.col("month").alias("_month")).agg(F.min("duration").alias("suggested_days")))
    joined = own.join(suggested, F.col(STATE).eqNullSafe(F.col("_state")) & (F.col("month") == F.col("_month")), "left")
    found = joined.groupBy("month", STATE, "suggested_days").agg(
        *[F.sum(c).alias(c) for c in ("n", "promised", "late")],
        F.sum(F.when(F.col("duration") > F.col("suggested_days"), F.col("n")).otherwise(0)).alias("missed"))
    return (found.select("month", STATE, F.col("n").alias("orders"), round_mean("promised", "n").alias("avg_promised_days"),
                         pct("late", "n").alias("late_share"), "suggested_days",
                         F.when(F.col("suggested_days").isNotNull(), pct("missed", "n")).alias("suggested_late_share"))
                 .orderBy("month", F.col(STATE).asc_nulls_last()))


def open_order_late_risk(orders: DataFrame, customers: DataFrame, closed: tuple[str, ...] = ("canceled", "unavailable")) -> DataFrame:
    """Orders still under way on the day of the latest purchase, with the chance that each misses its promise.

    Compared are the state's orders delivered by then that took longer than the
    open order has lasted already; ``late_risk`` is the percentage of them that took longer
    than promised, too. Without any, it is 100 if the promise has passed, else NULL.
    """
    today = orders.agg(F.max("order_purchase_timestamp").cast("date")).scalar()
    delivered = F.col("order_delivered_customer_date").cast("date")
    status = F.coalesce("order_status", F.lit(""))
    placed = _with_state(unique_orders(orders), customers)
    history = (placed.filter((status == DELIVERED) & (delivered <= today)).groupBy(STATE, delivery_duration().alias("days"))
                     .agg(F.count(F.lit(1)).alias("n")).groupBy(F.col(STATE).alias("_state"))
                     .agg(F.collect_list(F.struct("days", "n")).alias("counts"), F.min("days").alias("least"), F.max("days").alias("most")))
    # longer[i]: orders that took more than least - 1 + i days
    longer = F.expr("transform(sequence(least - 1, most), d -> aggregate(filter(counts, c -> c.days > d), 0L, (a, c) -> a + c.n))")
    history = history.select("_state", "least", "most", longer.alias("longer"))

    def took_longer(days: str) -> Column:
        place = F.least(F.greatest(F.expr(f"{days} - least + 1"), F.lit(0)), F.expr("most - least + 1"))
        return F.coalesce(F.get("longer", place), F.lit(0))

    under_way = (delivered > today) | (delivered.isNull() & (status != DELIVERED))
    days = placed.filter(F.col("order_estimated_delivery_date").isNotNull() & ~status.isin(*closed) & under_way).select(
        "order_id", STATE, F.datediff(today, F.col("order_purchase_timestamp").cast("date")).alias("elapsed_days"), _promised_days().alias("promised_days"))
    found = (days.join(history, F.col(STATE).eqNullSafe(F.col("_state")), "left")  # one row per state
                 .withColumn("at_least", F.greatest("elapsed_days", "promised_days"))
                 .withColumns({"comparable_orders": took_longer("elapsed_days"), "_late": took_longer("at_least")}))
    risk = F.when(F.col("comparable_orders") > 0, pct("_late", "comparable_orders")).when(F.col("elapsed_days") >= F.col("promised_days"), F.lit(100))
    return (found.select("order_id", STATE, "elapsed_days", "promised_days", "comparable_orders", risk.cast("decimal(5,2)").alias("late_risk"))
                 .orderBy(F.col("late_risk").desc_nulls_last(), "order_id"))
