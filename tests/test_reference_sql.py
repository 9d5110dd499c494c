"""Each query with a reference SQL statement must return exactly that statement's rows."""

import pytest

from reviewscope import jobs
from reviewscope.plans import reference_sql, reference_sql_names
from tests.conftest import duckdb_over, tables_dir

ORDERED = {
    "monthly_negative_rate", "score_distribution", "negative_rate_by_gap", "negative_rate_by_duration",
    "monthly_late_share", "state_outliers", "seller_outliers", "category_outliers", "payment_mix",
    "negative_rate_by_payment", "average_gap_by_payment", "payment_outliers", "late_share_by_payment",
    "encoding_probe", "daily_review_counts", "factor_ranking", "delivery_signal_comparison",
    "negative_rate_by_distance", "negative_rate_by_freight_share",
    "seller_late_share", "seller_state_late_share", "repeat_buyer_negative_rate", "cancellation_share_by_state",
}


def _norm(value):
    if isinstance(value, float):
        return round(value, 6)
    return value


def _rows(rows):
    return [tuple(_norm(v) for v in r) for r in rows]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, name, folder):
    root = tables_dir(folder)
    result = getattr(jobs, name)(spark, root)
    got = _rows(result.collect())
    con = duckdb_over(root)
    cur = con.execute(reference_sql(name))
    want = _rows(cur.fetchall())
    assert [d[0] for d in cur.description] == result.columns
    if name in ORDERED:
        assert got == want
    else:
        assert sorted(got, key=repr) == sorted(want, key=repr)
