"""Small made-up cases at the edges: bucket bounds, volume cutoffs, exact flags, shared labels, empty tables."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from reviewscope.operators.general import flag_over_baseline
from reviewscope.plans import analyses as A
from reviewscope.plans import relations as R
from reviewscope.plans import synthesis as S
from reviewscope.schema import (CATEGORY_TRANSLATION, CUSTOMERS, ORDER_ITEMS, ORDER_PAYMENTS, ORDER_REVIEWS, ORDERS,
                                PRODUCTS)


def _facts(spark, gaps=(), durations=()):
    rows = [(f"o{i}", "c", 5, None, dt.date(2021, 1, 1), g, 1) for i, g in enumerate(gaps)]
    rows += [(f"d{i}", "c", 5, None, dt.date(2021, 1, 1), 0, d) for i, d in enumerate(durations)]
    return spark.createDataFrame(rows, "order_id string, customer_id string, review_score smallint, review_id string, "
                                       "month date, expectation_gap int, delivery_duration int")


def test_gap_bucket_bounds(spark):
    got = dict((r[0], r[1]) for r in A.negative_rate_by_gap(_facts(spark, gaps=(1, 3, 4, 7, 8, 14, 15))).collect())
    assert got == {"Late 1-3 days": 2, "Late 4-7 days": 2, "Late 8-14 days": 2, "Late 15+ days": 1}


def test_duration_bucket_bounds(spark):
    got = [(r[0], r[1]) for r in A.negative_rate_by_duration(_facts(spark, durations=(-1, 7, 8, 15, 21, 22, 30, 31))).collect()]
    assert got == [("0-7 days", 2), ("8-14 days", 1), ("15-21 days", 2), ("22-30 days", 2), ("30+ days", 1)]


def test_a_rate_equal_to_the_product_is_normal(spark):
    df = spark.createDataFrame([(Decimal("13.56"), Decimal("9.04")), (Decimal("13.57"), Decimal("9.04"))],
                               "negative_rate decimal(5,2), b decimal(5,2)")
    got = [r.status for r in flag_over_baseline(df, "negative_rate", F.col("b")).collect()]
    assert got == ["Normal", "Above threshold"]


def test_volume_cutoffs_are_inclusive(spark):
    on_time = spark.createDataFrame(
        [(f"{s}{i}", f"c{s}{i}", 5, -1) for s, n in (("x", 9), ("y", 10)) for i in range(n)],
        "order_id string, customer_id string, review_score smallint, expectation_gap int")
    customers = spark.createDataFrame([(f"c{s}{i}", "u", 1, "c", s.upper()) for s, n in (("x", 9), ("y", 10))
                                       for i in range(n)], CUSTOMERS.struct)
    assert [r.customer_state for r in A.state_outliers(on_time, customers).collect()] == ["Y"]
    pairs = spark.createDataFrame([(f"{s}{i}", s, 5) for s, n in (("a", 29), ("b", 30)) for i in range(n)],
                                  "order_id string, seller_id string, review_score smallint")
    assert [r.seller_id for r in A.seller_outliers(pairs).collect()] == ["b"]
    cats = pairs.withColumnRenamed("seller_id", "category")
    assert [r.category for r in A.category_outliers(cats).collect()] == ["b"]


def test_two_source_categories_with_one_english_name_give_one_label(spark):
    on_time = spark.createDataFrame([("o1", "c1", 1, 0)], "order_id string, customer_id string, review_score smallint, "
                                                          "expectation_gap int")
    items = spark.createDataFrame([("o1", 1, "p1", "s", None, None, Decimal("1")), ("o1", 2, "p2", "s", None, None,
                                                                                    Decimal("1"))], ORDER_ITEMS.struct)
    products = spark.createDataFrame([("p1", "casa", *[None] * 7), ("p2", "lar", *[None] * 7)], PRODUCTS.struct)
    translation = spark.createDataFrame([("casa", "home"), ("lar", "home")], CATEGORY_TRANSLATION.struct)
    assert R.order_category_pairs(on_time, items, products, translation).collect() == [("o1", "home", 1)]


def test_empty_tables(spark):
    empty = {s.name: spark.createDataFrame([], s.struct)
             for s in (ORDERS, ORDER_REVIEWS, ORDER_PAYMENTS, CUSTOMERS, PRODUCTS, CATEGORY_TRANSLATION, ORDER_ITEMS)}
    orders, reviews = empty["shop_orders"], empty["order_reviews"]
    reviewed = R.reviewed_orders(orders, reviews)
    facts = R.delivery_facts(reviewed)
    on_time = R.on_time_orders(facts)
    assert A.monthly_negative_rate(orders, reviewed).count() == 0
    assert A.negative_rate_by_gap(facts).count() == 0
    assert A.state_outliers(on_time, empty["customers"]).count() == 0
    assert A.seller_outliers(R.order_seller_pairs(on_time, empty["order_items"])).count() == 0
    assert A.repeat_purchase_rate(orders, empty["customers"]).collect() == [(None,)]
    assert A.orders_without_payment(orders, empty["order_payments"]).collect() == [(0,)]
    coverage = S.category_coverage(empty["products"], empty["category_translation"]).collect()
    assert [(r.coverage, r.products, r.percentage) for r in coverage] == [
        ("translated", 0, None), ("untranslated", 0, None), ("uncategorized", 0, None)]
    funnel = {r.stage: r.orders for r in S.population_funnel(orders, reviews, empty["order_payments"]).collect()}
    assert set(funnel.values()) == {0} and len(funnel) == 7
