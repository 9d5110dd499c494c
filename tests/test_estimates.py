"""Sketch estimates and review groups against exact brute-force answers."""

import pytest
from pyspark.sql import functions as F

from reviewscope import jobs
from reviewscope.plans.relations import delivered_orders
from tests.conftest import tables_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_buyers_within_tolerance(spark, folder):
    root = tables_dir(folder)
    orders = spark.read.parquet(f"{root}/shop_orders.parquet")
    customers = spark.read.parquet(f"{root}/customers.parquet")
    exact = {r.customer_state: r.n for r in delivered_orders(orders).join(customers, "customer_id")
             .groupBy("customer_state").agg(F.countDistinct("customer_unique_id").alias("n")).collect()}
    got = {r.customer_state: r.buyers for r in jobs.approx_distinct_buyers_by_state(spark, root).collect()}
    assert got.keys() == exact.keys()
    for state, n in exact.items():
        assert abs(got[state] - n) <= (2 if n < 40 else 0.05 * n), state


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gap_quantiles_are_near_rank(spark, folder):
    root = tables_dir(folder)
    orders = spark.read.parquet(f"{root}/shop_orders.parquet")
    customers = spark.read.parquet(f"{root}/customers.parquet")
    dated = (delivered_orders(orders)
             .filter(F.col("order_delivered_customer_date").isNotNull() & F.col("order_estimated_delivery_date").isNotNull())
             .join(customers, "customer_id")
             .select("customer_state", F.datediff(F.col("order_delivered_customer_date").cast("date"),
                                                  "order_estimated_delivery_date").alias("gap")))
    groups = {}
    for r in dated.collect():
        groups.setdefault(r.customer_state, []).append(r.gap)
    for row in jobs.delivery_gap_quantiles_by_state(spark, root).collect():
        gaps = sorted(groups[row.customer_state])
        n = len(gaps)
        assert row.orders == n
        tol = max(1, 0.01 * n)
        for q, value in ((0.5, row.p50_gap), (0.9, row.p90_gap), (0.99, row.p99_gap)):
            ranks = [i + 1 for i, g in enumerate(gaps) if g == value]
            assert ranks and min(abs(k - q * n) for k in ranks) <= tol + 1, (row, q)


def _components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_review = {}
    for review_id, order_id in pairs:
        by_review.setdefault(review_id, set()).add(order_id)
    for orders in by_review.values():
        orders = sorted(orders)
        for o in orders:
            find(o)
        for o in orders[1:]:
            parent[find(o)] = find(orders[0])
    groups = {}
    for review_id, orders in by_review.items():
        if len(orders) > 1:
            for o in orders:
                groups.setdefault(find(o), set()).add(o)
    return {o: (min(g), len(g)) for g in groups.values() for o in g}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_linked_groups_match_union_find(spark, folder):
    root = tables_dir(folder)
    pairs = [(r.review_id, r.order_id) for r in
             spark.read.parquet(f"{root}/order_reviews.parquet").select("review_id", "order_id").collect()]
    want = _components(pairs)
    got = {r.order_id: (r.group_id, r.group_size) for r in jobs.linked_review_order_groups(spark, root).collect()}
    assert got == want


def test_linked_groups_follow_chains(spark):
    # Made-up review rows: a chain o1-o2-o3 through two shared ids, and a lone order.
    from reviewscope.plans.graph import linked_review_order_groups
    rows = [("ra", "o3"), ("ra", "o2"), ("rb", "o2"), ("rb", "o1"), ("rc", "o9"), ("rc", "o9")]
    df = spark.createDataFrame(rows, "review_id string, order_id string")
    got = {r.order_id: (r.group_id, r.group_size) for r in linked_review_order_groups(df).collect()}
    assert got == {"o1": ("o1", 3), "o2": ("o1", 3), "o3": ("o1", 3)}


def test_classifier_beats_chance(spark):
    from reviewscope.plans import classifier
    root = tables_dir("sf0.1")
    examples = jobs.negative_review_examples(spark, root)
    model = classifier.train_negative_review_model(examples)
    scored = classifier.score_orders(model, examples)
    assert scored.filter("label = 1").count() >= 100
    assert classifier.test_auc(scored) >= 0.60
    assert scored.filter("p_negative < 0 or p_negative > 1").count() == 0


def test_long_chains_of_shared_reviews_are_one_group(spark):
    from reviewscope.plans.graph import linked_review_order_groups
    chain = [(f"r{i}", f"o{i + k:03d}") for i in range(300) for k in (0, 1)]
    df = spark.createDataFrame(chain + [("alone", "x1"), ("pair", "y1"), ("pair", "y2")], "review_id string, order_id string")
    groups = {(r.group_id, r.group_size) for r in linked_review_order_groups(df).collect()}
    assert groups == {("o000", 301), ("y1", 2)}
