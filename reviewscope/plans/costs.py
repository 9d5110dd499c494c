"""Negative-review rate by how much of an order's value is freight.

Price and freight are per item, so they are rolled up to the order first
(exact repeated item rows once). The freight share is freight over price
plus freight; band edges are compared exactly in decimals. Orders without
items, with a NULL price total or with a zero value are ``unknown``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope import NEGATIVE_MAX
from reviewscope.functions.metrics import is_negative
from reviewscope.operators.general import bucketize, rate_by
from reviewscope.plans.relations import order_totals

FREIGHT_BANDS = ("under 10%", "10-20%", "20-30%", "30% and over", "unknown")


def negative_rate_by_freight_share(facts: DataFrame, items: DataFrame,
                                   negative_max: int = NEGATIVE_MAX) -> DataFrame:
    """Order count and negative rate of dated reviewed orders by freight share band."""
    totals = order_totals(items).select("order_id", "price_total", "freight_total")
    o = facts.select("order_id", "review_score").join(totals, "order_id", "left")
    value = F.col("price_total") + F.col("freight_total")
    ten_times_freight = F.col("freight_total") * 10
    label, ordinal = bucketize([
        ("unknown", value.isNull() | (value <= 0)),
        ("under 10%", ten_times_freight < value),
        ("10-20%", ten_times_freight < value * 2),
        ("20-30%", ten_times_freight < value * 3),
    ], "30% and over")
    ordinal = F.when(value.isNull() | (value <= 0), len(FREIGHT_BANDS)).otherwise(ordinal)
    rates = rate_by(o.withColumns({"freight_band": label, "__ord": ordinal}), ["freight_band", "__ord"],
                    is_negative(negative_max=negative_max), total="order_count")
    return rates.orderBy("__ord").select("freight_band", "order_count", "negative_rate")
