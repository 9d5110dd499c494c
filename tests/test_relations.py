"""Edge rows for the shared relations and the delivery buckets. All rows here are made up for the test."""

import datetime as dt

from reviewscope.plans import analyses as A
from reviewscope.plans import relations as R
from reviewscope.schema import ORDER_PAYMENTS, ORDER_REVIEWS, ORDERS

D = dt.datetime


def _reviews(spark, rows):
    return spark.createDataFrame(rows, ORDER_REVIEWS.struct)


def test_latest_review_prefers_answered_then_latest_then_smallest_id(spark):
    rows = [
        ("r2", "o1", 5, None, None, dt.date(2020, 1, 1), D(2020, 1, 3)),
        ("r1", "o1", 1, None, None, dt.date(2020, 1, 1), D(2020, 1, 3)),
        ("r0", "o1", 3, None, None, dt.date(2020, 1, 1), None),
        ("r9", "o2", 2, None, None, dt.date(2020, 1, 1), None),
        ("r8", "o2", 4, None, None, dt.date(2020, 1, 1), None),
        ("r5", "o3", 4, None, None, dt.date(2020, 1, 1), D(2020, 1, 1)),
        ("r5", "o3", 4, None, None, dt.date(2020, 1, 1), D(2020, 1, 1)),
    ]
    got = {r.order_id: (r.review_id, r.rn) for r in R.latest_reviews(_reviews(spark, rows)).collect()}
    assert got == {"o1": ("r1", 1), "o2": ("r8", 1), "o3": ("r5", 1)}


def test_older_extra_review_changes_nothing(spark):
    base = [("r1", "o1", 5, None, None, dt.date(2020, 1, 1), D(2020, 1, 5))]
    older = base + [("r0", "o1", 1, None, None, dt.date(2020, 1, 1), D(2020, 1, 2))]
    a = R.latest_reviews(_reviews(spark, base)).collect()
    b = R.latest_reviews(_reviews(spark, older)).collect()
    assert a == b


def test_primary_payment_is_lowest_sequence_then_smallest_type(spark):
    rows = [("o1", 3, "voucher", 1, None), ("o1", 2, "credit_card", 1, None),
            ("o2", 1, None, 1, None), ("o2", 1, "boleto", 1, None),
            ("o3", 1, None, 1, None)]
    df = spark.createDataFrame(rows, ORDER_PAYMENTS.struct)
    got = {r.order_id: r.payment_type for r in R.primary_payments(df).collect()}
    assert got == {"o1": "credit_card", "o2": "boleto", "o3": None}


def _order(oid, delivered, promised, status="delivered", purchased=D(2020, 1, 1, 10)):
    return (oid, "c" + oid, status, purchased, None, None, delivered, promised)


def test_gap_buckets_and_on_time_edges(spark):
    orders = spark.createDataFrame([
        _order("a", D(2020, 1, 10, 23, 59), dt.date(2020, 1, 10)),   # on the promised day, late in it
        _order("b", D(2020, 1, 9), dt.date(2020, 1, 10)),
        _order("c", D(2020, 1, 12), dt.date(2020, 1, 10)),
        _order("d", D(2020, 1, 30), None),                          # no promise: NULL gap
        _order("e", D(2020, 2, 10), dt.date(2020, 1, 10)),
        _order("f", None, dt.date(2020, 1, 10)),                    # never delivered
        _order("g", D(2020, 1, 10), dt.date(2020, 1, 10), status="delivered "),
        _order("a", D(2020, 1, 10, 23, 59), dt.date(2020, 1, 10)),   # exact repeat
    ], ORDERS.struct)
    reviews = _reviews(spark, [(f"r{o}", o, s, None, None, dt.date(2020, 1, 1), D(2020, 3, 1))
                               for o, s in zip("abcdefg", [1, 5, 2, 2, 1, 5, 1])])
    facts = R.delivery_facts(R.reviewed_orders(orders, reviews))
    buckets = {r.expectation_bucket: (r.order_count, r.negative_rate) for r in A.negative_rate_by_gap(facts).collect()}
    assert buckets == {"Early": (1, 0), "On time": (1, 100), "Late 1-3 days": (1, 100),
                       "Late 15+ days": (2, 100)}
    on_time = {r.order_id for r in R.on_time_orders(facts).collect()}
    assert on_time == {"a", "b"}
    late = {r.month: r.late_share for r in A.monthly_late_share(facts).collect()}
    assert late == {dt.date(2020, 1, 1): 40}


def test_duration_buckets_keep_negative_and_start_thirty_plus_at_31(spark):
    p = D(2020, 1, 1, 12)
    orders = spark.createDataFrame([
        _order("a", D(2019, 12, 30), dt.date(2020, 2, 1), purchased=p),
        _order("b", D(2020, 1, 31), dt.date(2020, 2, 1), purchased=p),
        _order("c", D(2020, 2, 1), dt.date(2020, 2, 1), purchased=p),
    ], ORDERS.struct)
    reviews = _reviews(spark, [(f"r{o}", o, 5, None, None, dt.date(2020, 1, 1), D(2020, 3, 1)) for o in "abc"])
    facts = R.delivery_facts(R.reviewed_orders(orders, reviews))
    got = [(r.duration_bucket, r.order_count) for r in A.negative_rate_by_duration(facts).collect()]
    assert got == [("0-7 days", 1), ("22-30 days", 1), ("30+ days", 1)]
