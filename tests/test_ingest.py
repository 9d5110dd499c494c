"""Text parsing, conforming and CSV round trips, checked against plain Python parsers."""

import datetime as dt
import re

import pytest

from reviewscope import jobs
from reviewscope.plans import quality
from tests.conftest import tables_dir

ORDER_TIMES = ["order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
               "order_delivered_customer_date", "order_estimated_delivery_date"]


def _parse(text):
    """Reference parser: M/d/yyyy H:mm or yyyy-MM-dd HH:mm:ss, spaces trimmed; (value, failed)."""
    t = text.strip()
    if t == "":
        return None, False
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})", t)
    if m:
        mo, d, y, h, mi = map(int, m.groups())
        s = 0
    else:
        m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})", t)
        if not m:
            return None, True
        y, mo, d, h, mi, s = map(int, m.groups())
    try:
        return dt.datetime(y, mo, d, h, mi, s), False
    except ValueError:
        return None, True


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_landing_timestamps_matches_reference_parser(spark, folder):
    root = tables_dir(folder)
    raw = {r.order_id: r for r in spark.read.parquet(f"{root}/landing_orders.parquet").collect()}
    got = jobs.parse_landing_timestamps(spark, root).collect()
    assert len(got) == spark.read.parquet(f"{root}/landing_orders.parquet").count()
    ambiguous = _ambiguous(spark, root)
    for row in got:
        if row.order_id in ambiguous:
            continue
        src = raw[row.order_id]
        errors = 0
        for c in ORDER_TIMES:
            value, failed = _parse(src[c])
            errors += failed
            if c == "order_estimated_delivery_date" and value is not None:
                value = value.date()
            assert row[c] == value, (c, src[c], row[c])
        assert row.parse_errors == errors


_AMBIGUOUS = {}


def _ambiguous(spark, root):
    """Order ids sent more than once with different text (their rows cannot be matched by id)."""
    if root not in _AMBIGUOUS:
        df = spark.read.parquet(f"{root}/landing_orders.parquet")
        _AMBIGUOUS[root] = {r.order_id for r in df.distinct().groupBy("order_id").count()
                            .filter("count > 1").collect()}
    return _AMBIGUOUS[root]


def _score(text):
    t = text.strip()
    if not re.fullmatch(r"[+-]?\d+(\.0+)?", t):
        return None
    v = int(t.split(".")[0])
    return v if -32768 <= v <= 32767 else None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_conform_landing_reviews_scores_and_errors(spark, folder):
    root = tables_dir(folder)
    raw = {r.review_id: r for r in spark.read.parquet(f"{root}/landing_reviews.parquet").collect()}
    for row in jobs.conform_landing_reviews(spark, root).collect():
        if row.review_id is None:
            continue
        src = raw[row.review_id]
        want = _score(src.review_score) if src.review_score != "" else None
        assert row.review_score == want, src.review_score
        assert ("review_score" in (row.error or "").split(",")) == (want is None)


def test_repair_is_idempotent(spark):
    root = tables_dir("odd")
    products = spark.read.parquet(f"{root}/products.parquet")
    once = quality.repair_orphan_categories(products, spark.read.parquet(f"{root}/category_translation.parquet"))
    twice = quality.repair_orphan_categories(products, once)
    assert sorted(once.collect(), key=repr) == sorted(twice.collect(), key=repr)
