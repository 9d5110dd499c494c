"""Calculations that combine the analyses: coverage, bands, signal strength,
lift, flagged volume, population reconciliation, cutoff sensitivity, baselines
and the final factor ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewscope import NEGATIVE_MAX
from reviewscope.functions.metrics import expectation_gap, is_negative, pct, ratio
from reviewscope.operators.general import ABOVE, bucketize, share_of_total
from reviewscope.plans import analyses
from reviewscope.plans.relations import DELIVERED, unique_orders
from reviewscope.sources.store import materialize

COVERAGE_CLASSES = ("translated", "untranslated", "uncategorized")


def category_coverage(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Products split into translated, untranslated and uncategorized, all three always present."""
    named = (translation.filter(F.col("product_category_name_english").isNotNull())
                        .select("product_category_name").distinct()
                        .withColumn("__translated", F.lit(True)))
    p = products.select("product_category_name").join(named, "product_category_name", "left")
    totals = p.agg(
        F.count(F.lit(1)).alias("all"),
        F.count_if(F.col("__translated")).alias("translated"),
        F.count_if(F.col("product_category_name").isNotNull() & F.col("__translated").isNull()).alias("untranslated"),
        F.count_if(F.col("product_category_name").isNull()).alias("uncategorized"))
    rows = totals.unpivot("all", list(COVERAGE_CLASSES), "coverage", "products")
    return rows.select("coverage", "products", pct("products", "all").alias("percentage"))


def score_bands(reviewed: DataFrame) -> DataFrame:
    """Shares of negative (<= 2), neutral (3), positive (>= 4) and unscored reviews."""
    s = F.col("review_score")
    label, ordinal = bucketize([("negative", s <= 2), ("neutral", s == 3), ("positive", s >= 4)], "unscored")
    counts = (reviewed.withColumns({"band": label, "__ord": ordinal})
                      .groupBy("band", "__ord").agg(F.count(F.lit(1)).alias("review_count")))
    return share_of_total(counts, "review_count", "percentage").orderBy("__ord").select(
        "band", "review_count", "percentage")


def delivery_signal_comparison(gap_rates: DataFrame, duration_rates: DataFrame) -> DataFrame:
    """Name the delivery signal whose bucket rates swing further, in percentage points."""
    rates = (gap_rates.select(F.lit("expectation_gap").alias("signal"), "negative_rate")
             .unionByName(duration_rates.select(F.lit("delivery_duration").alias("signal"), "negative_rate")))
    g = rates.groupBy("signal").agg(F.min("negative_rate").alias("min_rate"),
                                    F.max("negative_rate").alias("max_rate"))
    g = g.withColumn("swing_pp", (F.col("max_rate") - F.col("min_rate")).cast("decimal(5,2)"))
    # At most two rows, one per signal, so an unpartitioned window is bounded.
    everything = Window.partitionBy()
    top = F.max("swing_pp").over(everything)
    at_top = F.count_if(F.col("swing_pp") == top).over(everything)
    return g.select(
        "signal", "min_rate", "max_rate", "swing_pp",
        ratio("max_rate", "min_rate").alias("multiplier"),
        ((F.col("swing_pp") == top) & (at_top == 1)).alias("is_stronger"),
    ).orderBy("signal")


def late_order_concentration(facts: DataFrame, negative_max: int = NEGATIVE_MAX) -> DataFrame:
    """Each timing class's share of orders beside its share of all negative reviews."""
    g = F.col("expectation_gap")
    label, ordinal = bucketize([("early", g < 0), ("on_time", g == 0), ("late", g > 0)], "unknown")
    counts = (facts.withColumns({"timing": label, "__ord": ordinal})
                   .groupBy("timing", "__ord")
                   .agg(F.count(F.lit(1)).alias("orders"),
                        F.count_if(is_negative(negative_max=negative_max)).alias("negative_orders")))
    counts = materialize(counts)
    totals = counts.agg(F.struct(F.sum("orders").alias("orders"),
                                 F.sum("negative_orders").alias("negative"))).scalar()
    return (counts.orderBy("__ord").select(
        "timing", "orders", "negative_orders",
        pct("orders", totals["orders"]).alias("order_share"),
        pct("negative_orders", totals["negative"]).alias("negative_share")))


def segment_lift(states: DataFrame, categories: DataFrame, payments: DataFrame) -> DataFrame:
    """Each evaluated segment's rate as a multiple of its own factor's baseline."""
    rows = (states.select(F.lit("state").alias("factor"), F.col("customer_state").alias("segment"),
                          "negative_rate", F.col("on_time_baseline_rate").alias("baseline_rate"))
            .unionByName(categories.select(F.lit("category").alias("factor"), F.col("category").alias("segment"),
                                           "negative_rate", "baseline_rate"))
            .unionByName(payments.select(F.lit("payment_type").alias("factor"),
                                         F.col("payment_type").alias("segment"),
                                         "negative_rate", "baseline_rate")))
    return rows.withColumn("lift", ratio("negative_rate", "baseline_rate"))


def _flag_summary(factor: str, result: DataFrame, volume: str, pairs: DataFrame | None = None, segment: str | None = None) -> DataFrame:
    """evaluated/flagged/segment_orders of one outlier result, plus distinct orders behind its flags.

    ``pairs`` has the orders of each ``segment`` where an order can have several; otherwise
    the orders of the flagged segments are distinct already. The result is read
    twice, so it is stored once; it has one row per segment.
    """
    above = F.col("status") == ABOVE
    result = materialize(result) if pairs is not None else result
    summary = result.agg(F.count(F.lit(1)).alias("evaluated"), F.count_if(above).alias("flagged"),
                         F.coalesce(F.sum(F.when(above, F.col(volume))), F.lit(0)).cast("long").alias("segment_orders"))
    distinct_orders = F.col("segment_orders")
    if pairs is not None:
        flagged = result.filter(above).select(F.col(segment).alias("__seg"))
        behind = pairs.join(flagged, pairs[segment].eqNullSafe(flagged["__seg"]), "left_semi")
        distinct_orders = behind.select("order_id").distinct().agg(F.count(F.lit(1))).scalar()
    return summary.select(F.lit(factor).alias("factor"), "evaluated", "flagged", "segment_orders", distinct_orders.alias("distinct_orders"))


def flagged_impact(on_time: DataFrame, seller_pairs: DataFrame, category_pairs: DataFrame, states: DataFrame, sellers: DataFrame,
                   categories: DataFrame, payments: DataFrame) -> DataFrame:
    """Volume of on-time orders behind each factor's flagged segments."""
    parts = [
        _flag_summary("state", states, "total_orders"),
        _flag_summary("seller", sellers, "total_orders", seller_pairs, "seller_id"),
        _flag_summary("category", categories, "total_orders", category_pairs, "category"),
        _flag_summary("payment_type", payments, "reviewed_orders"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    base = on_time.agg(F.count(F.lit(1))).scalar()
    return out.withColumn("pct_of_on_time", pct("segment_orders", base))


FUNNEL_STAGES = ("all_orders", "delivered", "reviewed", "dated", "on_time",
                 "reviewed_paid", "delivered_dated_paid")


def population_funnel(orders: DataFrame, reviews: DataFrame, payments: DataFrame) -> DataFrame:
    """Distinct orders at each population used by the analyses, in one pass over the orders."""
    reviewed_ids = reviews.select("order_id").distinct().withColumn("__reviewed", F.lit(True))
    paid_ids = payments.select("order_id").distinct().withColumn("__paid", F.lit(True))
    o = (unique_orders(orders)
         .select("order_id", "order_status", "order_delivered_customer_date", expectation_gap().alias("gap"))
         .join(reviewed_ids, "order_id", "left").join(paid_ids, "order_id", "left"))
    delivered = F.col("order_status") == DELIVERED
    reviewed = delivered & F.col("__reviewed").isNotNull()
    dated = F.col("order_delivered_customer_date").isNotNull()
    paid = F.col("__paid").isNotNull()
    counts = o.agg(
        F.count(F.lit(1)).alias("all_orders"),
        F.count_if(delivered).alias("delivered"),
        F.count_if(reviewed).alias("reviewed"),
        F.count_if(reviewed & dated).alias("dated"),
        F.count_if(reviewed & dated & (F.col("gap") <= 0)).alias("on_time"),
        F.count_if(reviewed & dated & paid).alias("reviewed_paid"),
        F.count_if(delivered & dated & paid).alias("delivered_dated_paid"))
    return counts.unpivot([], list(FUNNEL_STAGES), "stage", "orders")


def min_volume_sensitivity(seller_pairs: DataFrame, category_pairs: DataFrame,
                           cutoffs: Sequence[int] = (10, 30)) -> DataFrame:
    """Evaluated and flagged sellers and categories at each minimum-volume cutoff."""
    parts = []
    for cutoff in cutoffs:
        for factor, result in (("seller", analyses.seller_outliers(seller_pairs, min_orders=cutoff)),
                               ("category", analyses.category_outliers(category_pairs, min_orders=cutoff))):
            parts.append(result.agg(
                F.lit(factor).alias("factor"), F.lit(int(cutoff)).alias("min_orders"),
                F.count(F.lit(1)).alias("evaluated"),
                F.count_if(F.col("status") == ABOVE).alias("flagged")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def baseline_comparison(on_time: DataFrame, category_pairs: DataFrame, sellers: DataFrame,
                        negative_max: int = NEGATIVE_MAX) -> DataFrame:
    """Three statements of the on-time baseline side by side."""
    neg = is_negative(negative_max=negative_max)
    by_order = on_time.agg(F.lit("order_pooled").alias("method"),
                           pct(F.count_if(neg), F.count(F.lit(1))).alias("rate"))
    by_pair = category_pairs.agg(F.lit("order_category_pooled").alias("method"),
                                 pct(F.count_if(neg), F.count(F.lit(1))).alias("rate"))
    seller_mean = sellers.agg(F.lit("seller_unweighted_mean").alias("method"),
                              F.max("avg_rate").cast("decimal(5,2)").alias("rate"))
    return by_order.unionByName(by_pair).unionByName(seller_mean)


def factor_ranking(gap_rates: DataFrame, facts: DataFrame, states: DataFrame, sellers: DataFrame,
                   categories: DataFrame, payments: DataFrame) -> DataFrame:
    """Rank the five factors: those affecting orders first, then by peak rate, then by volume."""
    late = gap_rates.filter(F.col("expectation_bucket").startswith("Late")).agg(
        F.lit("delivery_delay").alias("factor"), F.max("negative_rate").alias("peak_rate"))
    affected_late = facts.agg(F.count_if(F.col("expectation_gap") > 0)).scalar()
    rows = late.withColumn("affected_orders", affected_late.cast("long"))

    def flagged(name: str, result: DataFrame, volume: str) -> DataFrame:
        above = F.col("status") == ABOVE
        return result.agg(F.lit(name).alias("factor"),
                          F.max(F.when(above, F.col("negative_rate"))).alias("peak_rate"),
                          F.coalesce(F.sum(F.when(above, F.col(volume))), F.lit(0)).cast("long")
                           .alias("affected_orders"))

    for name, result, volume in (("state", states, "total_orders"), ("seller", sellers, "total_orders"),
                                 ("category", categories, "total_orders"),
                                 ("payment_type", payments, "reviewed_orders")):
        rows = rows.unionByName(flagged(name, result, volume))
    # Five rows, one per factor: an unpartitioned window is bounded.
    w = Window.partitionBy().orderBy((F.col("affected_orders") > 0).desc(),
                                     F.col("peak_rate").desc_nulls_last(),
                                     F.col("affected_orders").desc(), F.col("factor").asc())
    return rows.withColumn("priority", F.row_number().over(w)).orderBy("priority")
