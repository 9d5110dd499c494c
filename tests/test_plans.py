"""Plans of the batch analyses stay JVM-side, avoid cartesian products and prune scans."""

import re

import pytest

from reviewscope import jobs
from tests.conftest import tables_dir

BATCH = ["monthly_negative_rate", "negative_rate_by_gap", "state_outliers", "seller_outliers",
         "category_outliers", "payment_outliers", "late_share_by_payment", "factor_ranking",
         "flagged_impact", "population_funnel", "zip_centroids", "order_totals", "seller_late_share",
         "seller_state_late_share"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH)
def test_no_python_or_cartesian_nodes(spark, name):
    plan = _plan(getattr(jobs, name)(spark, tables_dir("sf0.001")))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan, node


def test_review_scan_reads_only_needed_columns(spark):
    plan = _plan(jobs.negative_rate_by_gap(spark, tables_dir("sf0.001")))
    assert "review_comment_message" not in plan
    assert "PushedFilters: [IsNotNull(order_status), EqualTo(order_status,delivered)" in plan


def test_hot_keys_are_reduced_before_their_shuffle(spark):
    root = tables_dir("sf0.001")
    latest = _plan(jobs.latest_reviews(spark, root))
    assert latest.count("WindowGroupLimit") >= 2
    primary = _plan(jobs.primary_payments(spark, root))
    assert "partial_min" in primary
    sellers = spark.read.parquet(f"{root}/order_items.parquet").groupBy("seller_id").count()
    assert "partial_count" in _plan(sellers)


def test_items_are_shuffled_once_for_the_sellers_of_orders(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pairs = _plan(jobs.order_seller_pairs(spark, tables_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    # Repeats of a seller are dropped in the partitions of the join by order.
    assert "SortMergeJoin" in pairs and not re.search(r"hashpartitioning\([^)]*seller_id", pairs)


def test_routes_are_counted_map_side_and_deduplicated_without_a_shuffle(spark):
    plan = _plan(jobs.seller_state_late_share(spark, tables_dir("sf0.001")))
    # A route holding most orders sends one partial count per map task, not its rows.
    partial = re.search(r"Exchange hashpartitioning\(seller_state#\d+, customer_state#\d+, \d+\).*\n"
                        r".*HashAggregate\(keys=\[seller_state#\d+, customer_state#\d+\], functions=\[partial_count", plan)
    assert partial
    # The distinct routes of an order are found within the order's join partition.
    assert not re.search(r"Exchange hashpartitioning\(review_score", plan)


def test_bucketed_order_tables_join_without_shuffle(spark):
    import uuid

    from reviewscope.plans import analyses as A
    from reviewscope.schema import LOAD_ORDER
    from reviewscope.sources.store import store_bucketed
    from reviewscope.sources.tables import Marketplace
    root = tables_dir("sf0.001")
    database = "bucketed_" + uuid.uuid4().hex[:8]
    spark.sql(f"CREATE DATABASE {database}")
    store_bucketed({s.name: spark.read.parquet(f"{root}/{s.name}.parquet") for s in LOAD_ORDER}, database, 4)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        m = Marketplace(spark, database=database)
        plan = _plan(m.paid)
        assert "SortMergeJoin" in plan
        assert "Exchange hashpartitioning(order_id" not in plan
        flat = Marketplace(spark, root)
        assert A.negative_rate_by_gap(m.facts).collect() == A.negative_rate_by_gap(flat.facts).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
