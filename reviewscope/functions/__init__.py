"""Column expressions shared by the analyses: exact rates, delivery gaps, buckets."""

from reviewscope.functions.metrics import (
    delivery_duration,
    expectation_gap,
    is_negative,
    pct,
    purchase_month,
    round_mean,
    ratio,
)

__all__ = [
    "delivery_duration", "expectation_gap", "is_negative", "pct",
    "purchase_month", "round_mean", "ratio",
]
