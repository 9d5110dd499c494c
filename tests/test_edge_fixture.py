"""Eleven hand-built orders that pin the edge semantics of every analysis.

All rows are made up for the test. Product p1 translates to 'toys', p2 has the
untranslated category 'jogos' and p3 has no category.
"""

import datetime as dt
from decimal import Decimal

import pytest

from reviewscope.plans import analyses as A
from reviewscope.plans import quality
from reviewscope.plans import relations as R
from reviewscope.plans import synthesis as S
from reviewscope.schema import (CATEGORY_TRANSLATION, CUSTOMERS, ORDER_ITEMS, ORDER_PAYMENTS, ORDER_REVIEWS, ORDERS,
                                PRODUCTS, SELLERS)
from reviewscope.sources.store import replace_table, write_table


def t(md, hm="00:00"):
    m, d = map(int, md.split("-"))
    h, mi = map(int, hm.split(":"))
    return dt.datetime(2021, m, d, h, mi)


def day(md):
    return None if md is None else t(md).date()


ORDERS_ROWS = [
    # order, person, state, status, purchased, delivered, promised
    ("o1", "u1", "AA", "delivered", t("01-05"), t("01-12"), day("01-15")),
    ("o2", "u1", "AA", "delivered", t("01-07"), t("01-15", "23:59"), day("01-15")),
    ("o3", "u2", "BB", "delivered", t("01-10"), t("01-24"), day("01-21")),
    ("o4", "u3", "BB", "delivered", t("03-01"), t("03-31"), day("03-17")),
    ("o5", "u4", "BB", "delivered", t("03-01", "23:59"), t("04-01"), day("03-17")),
    ("o6", "u5", "AA", "delivered", t("03-02"), t("03-20"), None),
    ("o7", "u6", "AA", "delivered", t("03-03"), None, day("03-20")),
    ("o8", "u7", "BB", "delivered", t("03-04"), t("03-12"), day("03-10")),
    ("o9", "u8", "BB", "delivered", t("03-05"), t("03-08"), day("03-20")),
    ("o10", "u9", "BB", "delivered", t("03-06"), t("03-08"), day("03-20")),
    ("o11", "u9", "BB", "canceled", t("04-02"), None, day("04-20")),
]
REVIEWS_ROWS = [  # review, order, score, answered
    ("r1", "o1", 1, t("01-13")), ("r2", "o1", 5, t("01-14")), ("r3", "o2", 2, t("01-16")), ("r4", "o2", 5, None),
    ("r5", "o3", 1, t("01-25")), ("r6", "o3", 4, t("01-25")), ("r7", "o4", 2, t("04-02")), ("r7", "o5", 2, t("04-02")),
    ("r8", "o6", 3, t("03-21")), ("r9", "o7", 1, t("03-25")), ("r10", "o9", 4, None), ("r11", "o10", 5, t("03-10")),
    ("r12", "o11", 1, t("04-21")),
]
PAYMENTS_ROWS = [("o1", 1, "credit_card"), ("o2", 2, "voucher"), ("o2", 3, "credit_card"), ("o3", 1, "boleto"),
                 ("o4", 1, "credit_card"), ("o5", 1, "boleto"), ("o6", 1, "credit_card"), ("o7", 1, "credit_card"),
                 ("o8", 1, "voucher"), ("o10", 1, "credit_card"), ("o11", 1, "boleto")]
SELLER_STATES = [("s1", "XX"), ("s2", "XX"), ("s3", "YY")]
ITEMS_ROWS = [("o1", "p1", "s1"), ("o1", "p1", "s1"), ("o2", "p1", "s1"), ("o2", "p2", "s2"), ("o3", "p1", "s1"),
              ("o4", "p2", "s2"), ("o5", "p2", "s2"), ("o6", "p1", "s1"), ("o7", "p1", "s1"), ("o8", "p1", "s1"),
              ("o9", "p3", "s3"), ("o11", "p1", "s1")]


@pytest.fixture(scope="module")
def fx(spark):
    orders = spark.createDataFrame(
        [(o, "c" + o, s, p, None, None, dl, pr) for o, _, _, s, p, dl, pr in ORDERS_ROWS], ORDERS.struct)
    customers = spark.createDataFrame([("c" + o, u, 1000, "city", st) for o, u, st, *_ in ORDERS_ROWS],
                                      CUSTOMERS.struct)
    reviews = spark.createDataFrame([(r, o, s, None, None, dt.date(2021, 1, 1), a) for r, o, s, a in REVIEWS_ROWS],
                                    ORDER_REVIEWS.struct)
    payments = spark.createDataFrame([(o, q, p, 1, Decimal("10.00")) for o, q, p in PAYMENTS_ROWS],
                                     ORDER_PAYMENTS.struct)
    items = spark.createDataFrame([(o, i + 1, p, s, t("01-01"), Decimal("5.00"), Decimal("1.00"))
                                   for i, (o, p, s) in enumerate(ITEMS_ROWS)], ORDER_ITEMS.struct)
    products = spark.createDataFrame([("p1", "brinquedos", *[None] * 7), ("p2", "jogos", *[None] * 7),
                                      ("p3", None, *[None] * 7)], PRODUCTS.struct)
    translation = spark.createDataFrame([("brinquedos", "toys"), ("jogos", None)], CATEGORY_TRANSLATION.struct)
    seller_table = spark.createDataFrame([(sid, 1000, "city", st) for sid, st in SELLER_STATES], SELLERS.struct)
    reviewed = R.reviewed_orders(orders, reviews)
    facts = R.delivery_facts(reviewed)
    on_time = R.on_time_orders(facts)
    primary = R.primary_payments(payments)
    return {
        "products": products, "translation": translation, "orders": orders, "customers": customers, "items": items, "seller_table": seller_table, "reviews": reviews, "payments": payments, "reviewed": reviewed,
        "facts": facts, "on_time": on_time, "primary": primary, "paid": R.payment_facts(facts, primary),
        "sellers": R.order_seller_pairs(on_time, items),
        "categories": R.order_category_pairs(on_time, items, products, translation),
    }


def rows(df):
    return [tuple(r) for r in df.collect()]


def D(x):
    return Decimal(x)


def M(m):
    return dt.date(2021, m, 1)


def test_monthly_calendar_includes_canceled_months(fx):
    assert rows(A.monthly_negative_rate(fx["orders"], fx["reviewed"])) == [
        (M(1), 3, 2, D("66.67")), (M(2), 0, 0, D("0.00")), (M(3), 6, 3, D("50.00")), (M(4), 0, 0, D("0.00"))]


def test_score_distribution_uses_the_latest_review(fx):
    assert rows(A.score_distribution(fx["reviewed"])) == [
        (1, 2, D("22.22")), (2, 3, D("33.33")), (3, 1, D("11.11")), (4, 1, D("11.11")), (5, 2, D("22.22"))]


def test_negative_rate_by_gap_buckets(fx):
    assert rows(A.negative_rate_by_gap(fx["facts"])) == [
        ("Early", 3, D("0.00")), ("On time", 1, D("100.00")), ("Late 1-3 days", 1, D("100.00")),
        ("Late 8-14 days", 1, D("100.00")), ("Late 15+ days", 2, D("50.00"))]


def test_negative_rate_by_duration_buckets(fx):
    assert rows(A.negative_rate_by_duration(fx["facts"])) == [
        ("0-7 days", 3, D("0.00")), ("8-14 days", 2, D("100.00")), ("15-21 days", 1, D("0.00")),
        ("22-30 days", 1, D("100.00")), ("30+ days", 1, D("100.00"))]


def test_monthly_late_share_treats_a_null_gap_as_not_late(fx):
    assert rows(A.monthly_late_share(fx["facts"])) == [(M(1), 3, D("33.33"), D("66.67")),
                                                       (M(3), 5, D("40.00"), D("40.00"))]


def test_state_outliers_against_the_pooled_rate(fx):
    assert rows(A.state_outliers(fx["on_time"], fx["customers"], min_orders=1)) == [
        ("AA", 2, 1, D("50.00"), D("25.00"), "Above threshold"), ("BB", 2, 0, D("0.00"), D("25.00"), "Normal")]


def test_seller_outliers_exactly_on_the_threshold(fx):
    assert rows(A.seller_outliers(fx["sellers"], min_orders=1)) == [
        ("s2", 1, 1, D("100.00"), D("50.00"), 50.0, "Normal"), ("s1", 2, 1, D("50.00"), D("50.00"), 50.0, "Normal"),
        ("s3", 1, 0, D("0.00"), D("50.00"), 50.0, "Normal")]


def test_category_outliers_flag_on_the_rounded_baseline(fx):
    assert rows(A.category_outliers(fx["categories"], min_orders=1)) == [
        ("jogos", 1, 1, D("100.00"), D("33.33"), "Above threshold"),
        ("toys", 2, 1, D("50.00"), D("33.33"), "Above threshold"),
        ("uncategorized", 1, 0, D("0.00"), D("33.33"), "Normal")]


def test_default_cutoffs_return_nothing(fx):
    assert rows(A.state_outliers(fx["on_time"], fx["customers"])) == []
    assert rows(A.seller_outliers(fx["sellers"])) == []
    assert rows(A.category_outliers(fx["categories"])) == []


def test_orders_missing_first_or_any_payment(fx):
    assert rows(A.orders_missing_first_payment(fx["orders"], fx["payments"])) == [(2,)]
    assert rows(A.orders_without_payment(fx["orders"], fx["payments"])) == [(1,)]


def test_payment_mix_rates_gaps_and_outliers(fx):
    assert rows(A.payment_mix(fx["paid"])) == [("credit_card", 4, D("57.14")), ("boleto", 2, D("28.57")),
                                              ("voucher", 1, D("14.29"))]
    assert rows(A.negative_rate_by_payment(fx["paid"])) == [("boleto", 2, D("100.00")), ("voucher", 1, D("100.00")),
                                                           ("credit_card", 4, D("25.00"))]
    assert rows(A.average_gap_by_payment(fx["paid"])) == [("credit_card", D("-0.33")), ("voucher", D("0.00")),
                                                         ("boleto", D("9.00"))]
    assert rows(A.payment_outliers(fx["paid"])) == [("voucher", 1, D("100.00"), D("33.33"), "Above threshold"),
                                                   ("credit_card", 2, D("0.00"), D("33.33"), "Normal")]


def test_late_share_by_payment_counts_unreviewed_orders(fx):
    assert rows(A.late_share_by_payment(fx["orders"], fx["primary"])) == [
        ("boleto", 2, D("100.00")), ("voucher", 2, D("50.00")), ("credit_card", 4, D("25.00"))]


def test_repeat_purchase_rate_and_shared_review_ids(fx):
    assert rows(A.repeat_purchase_rate(fx["orders"], fx["customers"])) == [(D("11.11"),)]
    assert rows(A.shared_review_ids(fx["reviews"])) == [("r7", 2)]


def test_seller_state_late_share_counts_an_order_once_per_route(fx):
    # o2's two sellers share a state; o10 has no items and drops out.
    got = rows(A.seller_state_late_share(fx["facts"], fx["items"], fx["seller_table"], fx["customers"], min_orders=1))
    assert got == [("XX", "BB", 3, D("100.00"), D("100.00")), ("XX", "AA", 3, D("0.00"), D("33.33")),
                   ("YY", "BB", 1, D("0.00"), D("0.00"))]
    assert rows(A.seller_state_late_share(fx["facts"], fx["items"], fx["seller_table"], fx["customers"])) == []


def test_category_coverage_counts_a_missing_english_name_as_untranslated(fx):
    assert sorted(rows(S.category_coverage(fx["products"], fx["translation"]))) == [
        ("translated", 1, D("33.33")), ("uncategorized", 1, D("33.33")), ("untranslated", 1, D("33.33"))]


def test_score_bands(fx):
    assert rows(S.score_bands(fx["reviewed"])) == [("negative", 5, D("55.56")), ("neutral", 1, D("11.11")), ("positive", 3, D("33.33"))]


def test_delivery_signals_that_tie_are_both_not_stronger(fx):
    facts = fx["facts"]
    assert rows(S.delivery_signal_comparison(A.negative_rate_by_gap(facts), A.negative_rate_by_duration(facts))) == [
        ("delivery_duration", D("0.00"), D("100.00"), D("100.00"), None, False), ("expectation_gap", D("0.00"), D("100.00"), D("100.00"), None, False)]


def test_late_order_concentration(fx):
    assert rows(S.late_order_concentration(fx["facts"])) == [
        ("early", 3, 0, D("37.50"), D("0.00")), ("on_time", 1, 1, D("12.50"), D("25.00")),
        ("late", 3, 3, D("37.50"), D("75.00")), ("unknown", 1, 0, D("12.50"), D("0.00"))]


@pytest.fixture(scope="module")
def flags(fx):
    """Outlier results with every segment evaluated."""
    return (A.state_outliers(fx["on_time"], fx["customers"], min_orders=1), A.seller_outliers(fx["sellers"], min_orders=1),
            A.category_outliers(fx["categories"], min_orders=1), A.payment_outliers(fx["paid"]))


def test_segment_lift(flags):
    states, _, categories, payments = flags
    lifts = {(r.factor, r.segment): r.lift for r in S.segment_lift(states, categories, payments).collect()}
    assert lifts == {("state", "AA"): D("2.00"), ("state", "BB"): 0, ("category", "jogos"): D("3.00"), ("category", "toys"): D("1.50"),
                     ("category", "uncategorized"): 0, ("payment_type", "voucher"): D("3.00"), ("payment_type", "credit_card"): 0}


def test_flagged_impact_counts_an_order_in_two_flagged_categories_once(fx, flags):
    assert sorted(rows(S.flagged_impact(fx["on_time"], fx["sellers"], fx["categories"], *flags))) == [
        ("category", 3, 2, 3, 2, D("75.00")), ("payment_type", 2, 1, 1, 1, D("25.00")), ("seller", 3, 0, 0, 0, D("0.00")),
        ("state", 2, 1, 2, 2, D("50.00"))]


def test_a_missing_state_is_a_segment_that_can_be_flagged(fx, flags):
    unknown = fx["customers"].replace("AA", None, "customer_state")
    states = A.state_outliers(fx["on_time"], unknown, min_orders=1)
    assert rows(S.segment_lift(states, flags[2].limit(0), flags[3].limit(0)))[0] == ("state", None, D("50.00"), D("25.00"), D("2.00"))
    assert ("state", 2, 1, 2, 2, D("50.00")) in rows(S.flagged_impact(fx["on_time"], fx["sellers"], fx["categories"], states, *flags[1:]))


def test_min_volume_sensitivity(fx):
    assert sorted(rows(S.min_volume_sensitivity(fx["sellers"], fx["categories"], (1, 2)))) == [
        ("category", 1, 3, 2), ("category", 2, 1, 1), ("seller", 1, 3, 0), ("seller", 2, 1, 0)]


def test_baseline_comparison(fx, flags):
    assert dict(rows(S.baseline_comparison(fx["on_time"], fx["categories"], flags[1]))) == {
        "order_pooled": D("25.00"), "order_category_pooled": D("50.00"), "seller_unweighted_mean": D("50.00")}


def test_factor_ranking_breaks_ties_by_volume_then_name(fx, flags):
    ranked = S.factor_ranking(A.negative_rate_by_gap(fx["facts"]), fx["facts"], *flags).select("priority", "factor", "peak_rate", "affected_orders")
    assert rows(ranked) == [(1, "category", D("100.00"), 3), (2, "delivery_delay", D("100.00"), 3), (3, "payment_type", D("100.00"), 1),
                            (4, "state", D("50.00"), 2), (5, "seller", None, 0)]


def test_constraint_checks_name_each_broken_row(spark, fx):
    more = spark.createDataFrame([("o1", None, "x", None, None, None, None, None), ("o12", "nobody", "x", t("01-01"), None, None, None, None)], ORDERS.struct)
    tables = {"shop_orders": fx["orders"].union(more), "customers": fx["customers"]}
    nulls = {(r.table_name, r.column_name): r.violations for r in quality.not_null_violations(tables).collect()}
    assert {k: n for k, n in nulls.items() if n} == {("shop_orders", "customer_id"): 1, ("shop_orders", "order_purchase_timestamp"): 1}
    assert ("customers", "customer_id") in nulls
    assert rows(quality.primary_key_violations(tables)) == [("shop_orders", "o1", 2)]
    assert rows(quality.foreign_key_violations(tables)) == [("shop_orders", "customer_id", "nobody", 1)]
    assert sorted(rows(quality.table_row_counts(tables))) == [("customers", 11), ("shop_orders", 13)]


def test_encoding_probe_needs_the_composed_letter(spark):
    texts = ["não", "nao", "na\u0303o", "Ã", None, "irmã", "avelã", "amanhã"]  # made up for the test
    reviews = spark.createDataFrame([(x,) for x in texts], "review_comment_message string")
    assert rows(quality.encoding_probe(reviews)) == [("amanhã",), ("avelã",), ("irmã",)]


def test_locations_are_means_that_multiply_no_rows(spark):
    samples = spark.createDataFrame([(1, D("1.00000000"), D("2.00000000")), (1, D("1.00000001"), D("2.00000000")), (1, D("1.00000001"), None), (2, None, None)],
                                    "geolocation_zip_code_prefix int, geolocation_lat decimal(12,8), geolocation_lng decimal(12,8)")
    centroids = R.zip_centroids(samples)
    assert sorted(rows(centroids)) == [(1, D("1.00000001"), D("2.00000000"), 3), (2, None, None, 1)]
    places = spark.createDataFrame([("a", 1), ("b", 1), ("c", 9), ("d", None)], "id string, zip int")
    assert sorted(rows(R.attach_location(places, "zip", centroids))) == [
        ("a", 1, D("1.00000001"), D("2.00000000")), ("b", 1, D("1.00000001"), D("2.00000000")), ("c", 9, None, None), ("d", None, None, None)]


def test_order_totals_count_repeated_item_rows_once(fx):
    totals = {r.order_id: tuple(r)[1:] for r in R.order_totals(fx["items"].union(fx["items"].limit(1))).collect()}
    assert totals["o1"] == (2, D("10.00"), D("2.00")) and totals["o9"] == (1, D("5.00"), D("1.00")) and "o10" not in totals


def test_write_table_appends_and_replace_table_replaces(spark, scratch_dir):
    path = f"{scratch_dir}/numbers"
    write_table(spark.range(3), path)
    write_table(spark.range(2), path)
    assert spark.read.parquet(path).count() == 5
    replace_table(spark.read.parquet(path).distinct(), path)
    assert sorted(rows(spark.read.parquet(path))) == [(0,), (1,), (2,)]


def test_repairing_the_stored_translation(fx, scratch_dir):
    path = f"{scratch_dir}/translation"
    write_table(fx["translation"].filter("product_category_name <> 'jogos'"), path)
    for _ in range(2):  # the second time changes nothing
        assert sorted(rows(quality.repair_stored_categories(fx["products"], path))) == [("brinquedos", "toys"), ("jogos", None)]
