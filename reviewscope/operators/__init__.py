"""General DataFrame operators that know nothing about marketplaces."""

from reviewscope.operators.general import (
    bucketize,
    fill_months,
    first_per_key,
    flag_over_baseline,
    flag_over_spread,
    rate_by,
    share_of_total,
    ABOVE,
    NORMAL,
)

__all__ = [
    "bucketize", "fill_months", "first_per_key", "flag_over_baseline",
    "flag_over_spread", "rate_by", "share_of_total", "ABOVE", "NORMAL",
]
