"""Month by month, which sellers become, stay or cease to be flagged for negative reviews of on-time orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope import NEGATIVE_MAX
from reviewscope.functions.metrics import is_negative, pct, purchase_month
from reviewscope.operators.general import exceeds_spread
from reviewscope.plans.relations import with_distinct
from reviewscope.sources.store import materialize


def seller_watch_history(orders: DataFrame, facts: DataFrame, items: DataFrame, window_months: int = 12, min_orders: int = 30,
                         sigmas=1, negative_max: int = NEGATIVE_MAX) -> DataFrame:
    """Sellers flagged in a month or in the one before, with their figures and the ``change``.

    A month looks at on-time orders purchased in it or in the ``window_months`` - 1
    months before, so later orders never change it. Sellers are flagged as
    in :func:`reviewscope.plans.analyses.seller_outliers`. ``change`` is ``new``, ``ongoing``,
    ``cleared`` (enough orders, no longer flagged) or ``unrated`` (too few orders).
    Orders are counted per seller and month first; only those counts slide.
    """
    on_time = facts.filter("expectation_gap <= 0").select("order_id", "month", "review_score")
    monthly = (with_distinct(on_time, items, "seller_id").groupBy("seller_id", "month")
               .agg(F.count(F.lit(1)).alias("n"), F.count_if(is_negative(negative_max=negative_max)).alias("negative")))
    last = orders.agg(F.max(purchase_month())).scalar()
    ends = F.sequence("month", F.least(F.add_months("month", window_months - 1), last), F.expr("INTERVAL 1 MONTH"))
    windows = (monthly.withColumn("month", F.explode(ends)).groupBy("month", "seller_id")
                      .agg(F.sum("n").alias("total_orders"), F.sum("negative").alias("negative"))
                      .withColumn("negative_rate", pct("negative", "total_orders")).drop("negative"))
    windows = materialize(windows)  # one row per seller and month
    kept = windows.filter(F.col("total_orders") >= min_orders).withColumn("r", (F.col("negative_rate") * 100).cast("long"))
    spread = kept.groupBy("month").agg(F.count(F.lit(1)).alias("n"), F.sum("r").alias("s"), F.sum(F.col("r") * F.col("r")).alias("q"))
    flagged = kept.join(spread, "month").filter(exceeds_spread(F.col("r"), F.col("n"), F.col("s"), F.col("q"), sigmas))
    now = flagged.select("month", "seller_id", F.lit(True).alias("now"), F.lit(False).alias("before"))
    before = now.select(F.add_months("month", 1).alias("month"), "seller_id", F.lit(False).alias("now"), F.lit(True).alias("before"))
    watched = (now.unionByName(before.filter(F.col("month") <= last)).groupBy("month", "seller_id")
                  .agg(F.max("now").alias("now"), F.max("before").alias("before")))
    change = (F.when(F.col("now") & F.col("before"), "ongoing").when(F.col("now"), "new")
               .when(F.col("total_orders") >= min_orders, "cleared").otherwise("unrated"))
    return (watched.join(windows, ["month", "seller_id"], "left")
                   .select("month", "seller_id", F.coalesce("total_orders", F.lit(0)).alias("total_orders"), "negative_rate", change.alias("change"))
                   .orderBy("month", "seller_id"))
