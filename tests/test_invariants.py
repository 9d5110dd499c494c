"""Totals that must reconcile across analyses, and independence from session settings."""

import pytest

from reviewscope import jobs
from tests.conftest import tables_dir


@pytest.fixture(scope="module")
def root():
    return tables_dir("sf0.01")


def _count(df):
    return df.count()


def test_trends_total_their_population(spark, root):
    reviewed = _count(jobs.reviewed_orders(spark, root))
    dated = _count(jobs.delivery_facts(spark, root))
    assert sum(r.reviewed_orders for r in jobs.monthly_negative_rate(spark, root).collect()) == reviewed
    assert sum(r.review_count for r in jobs.score_distribution(spark, root).collect()) == reviewed
    assert sum(r.order_count for r in jobs.negative_rate_by_gap(spark, root).collect()) == dated
    assert sum(r.order_count for r in jobs.negative_rate_by_duration(spark, root).collect()) == dated
    assert sum(r.reviewed_orders for r in jobs.monthly_late_share(spark, root).collect()) == dated


def test_early_plus_on_time_is_the_on_time_population(spark, root):
    gap = {r.expectation_bucket: r.order_count for r in jobs.negative_rate_by_gap(spark, root).collect()}
    assert gap["Early"] + gap["On time"] == _count(jobs.on_time_orders(spark, root))


def test_payment_counts_are_ordered(spark, root):
    missing_first = jobs.orders_missing_first_payment(spark, root).first()[0]
    without = jobs.orders_without_payment(spark, root).first()[0]
    assert missing_first >= without
    a15 = sum(r.total_orders for r in jobs.late_share_by_payment(spark, root).collect())
    a11 = sum(r.reviewed_orders for r in jobs.payment_mix(spark, root).collect())
    assert a15 >= a11


def test_funnel_shrinks(spark, root):
    f = {r.stage: r.orders for r in jobs.population_funnel(spark, root).collect()}
    assert f["all_orders"] >= f["delivered"] >= f["reviewed"] >= f["dated"] >= f["on_time"]
    assert f["reviewed_paid"] <= f["delivered_dated_paid"]


@pytest.mark.parametrize("name", ["negative_rate_by_gap", "monthly_negative_rate", "state_outliers",
                                  "parse_landing_timestamps"])
def test_session_time_zone_changes_nothing(spark, root, name):
    before = sorted(map(repr, getattr(jobs, name)(spark, root).collect()))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        after = sorted(map(repr, getattr(jobs, name)(spark, root).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after


def test_partition_count_changes_nothing(spark, root):
    before = jobs.seller_outliers(spark, root).collect()
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        after = jobs.seller_outliers(spark, root).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after
