"""Appending exports and landing batches: outcomes, stops and reruns, original text in the quarantine."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from reviewscope.plans import append
from reviewscope.schema import LOAD_ORDER, ORDERS, SPECS
from reviewscope.sources.tables import table_path

NOON = dt.datetime(2021, 1, 1, 12)


def export(spark, **rows):
    def typed(spec, row):
        return tuple(Decimal(x) if isinstance(t, DecimalType) and x is not None else x for x, (_, t) in zip(row, spec.columns))
    return {s.name: spark.createDataFrame([typed(s, row) for row in rows.get(s.name, [])], s.struct) for s in LOAD_ORDER}


def first_export(spark):
    return export(
        spark, category_translation=[("toys", "Toys")], sellers=[("s1", 1, "a", "SP")], customers=[("c1", "u1", 1, "a", "SP")],
        geolocation=[(1, 1, 1, "a", "SP")], products=[("p1", "toys", *[1] * 7)],
        shop_orders=[("o1", "c1", "shipped", NOON, None, None, None, None)], order_items=[("o1", 1, "p1", "s1", NOON, 5, 1)],
        order_payments=[("o1", 1, "boleto", 1, 6)], order_reviews=[("r1", "o1", 5, None, None, None, None)])


def second_export(spark):
    """Everything again, with one row for each outcome worked out by hand."""
    return export(
        spark, category_translation=[("toys", "Toys"), ("toys", "Other name")],
        sellers=[("s1", 1, "a", "SP"), ("s2", 1, "a", "SP"), ("s2", 1, "a", "SP"), ("s3", 1, "a", "SP"), ("s3", 2, "a", "SP")],
        customers=[("c1", "u1", 1, "a", "SP"), ("c2", "u2", 1, "a", "SP"), ("c3", None, 1, "a", "SP")],
        geolocation=[(1, 1, 1, "a", "SP"), (1, 1, 1, "a", "SP"), (2, 1, 1, None, "SP"), (2, 1, 1, None, "SP"), (2, None, 1, "a", "SP")],
        products=[("p1", "toys", *[1] * 7), ("p2", "new", *[1] * 7), ("p3", None, *[None] * 7)],
        shop_orders=[("o1", "c1", "delivered", NOON, None, None, None, None), ("o2", "c2", "shipped", NOON, None, None, None, None),
                     ("o3", "c3", "shipped", NOON, None, None, None, None)],
        order_items=[("o1", 1, "p1", "s1", NOON, 5, 1), ("o2", 1, "p2", "s2", NOON, 5, 1), ("o2", 2, "p2", "s3", NOON, 5, 1)],
        order_payments=[("o2", 1, "boleto", 1, 6), ("o3", 1, "boleto", 1, 6)], order_reviews=[("r1", "o2", 1, None, None, None, None)])


EXPECTED = {
    ("category_translation", "already_stored", 2), ("category_translation", "appended", 1),
    ("sellers", "already_stored", 1), ("sellers", "appended", 1), ("sellers", "duplicate_key", 2),
    ("customers", "already_stored", 1), ("customers", "appended", 1), ("customers", "not_null", 1),
    ("geolocation", "already_stored", 2), ("geolocation", "appended", 2), ("geolocation", "not_null", 1),
    ("products", "already_stored", 1), ("products", "appended", 2),
    ("shop_orders", "already_stored", 1), ("shop_orders", "appended", 1), ("shop_orders", "orphan", 1),
    ("order_items", "already_stored", 1), ("order_items", "appended", 1), ("order_items", "orphan", 1),
    ("order_payments", "appended", 1), ("order_payments", "orphan", 1), ("order_reviews", "appended", 1)}


def stored_rows(spark, root):
    return {s.name: sorted(map(str, spark.read.parquet(table_path(root, s.name)).select(*s.column_names).collect())) for s in LOAD_ORDER}


def test_rows_with_a_key_of_their_own_do_not_move(spark):
    spec = SPECS["sellers"]
    alone, others = append._alone_and_others(second_export(spark)[spec.name], spec.key)
    assert [r.seller_id for r in alone.collect()] == ["s1"]
    assert sorted(r.seller_id for r in others.collect()) == ["s2", "s2", "s3", "s3"]
    assert "Exchange hashpartitioning" not in alone._jdf.queryExecution().executedPlan().toString()


def test_landing_orders_keep_their_text_in_the_quarantine(spark, scratch_dir):
    """Landing rows made up for the test."""
    orders, rejected = f"{scratch_dir}/orders", f"{scratch_dir}/rejected"
    spark.createDataFrame([("o1", "c1", "shipped", NOON, None, None, None, None)], ORDERS.struct).write.parquet(orders)
    landing = spark.createDataFrame(
        [("o2", "c", "shipped", "2/30/2021 3:04", "", "", "", ""), ("o2", "c", "shipped", "n/a", "", "", "", ""), ("o1", "c", "delivered", "1/2/2021 3:04", "", "", "", ""),
         ("o3", "c", "shipped", "1/2/2021 3:04", "", "", "", ""), ("o3", "c", "shipped", "2021-01-02 03:04:00", "", "", "", "")], ORDERS.column_names)
    assert [r.order_id for r in append.append_landing_orders(spark, landing, orders, rejected).collect()] == ["o3"]
    found = {(r.reason, r.columns) for r in spark.read.parquet(rejected).collect()}
    assert found == {("invalid", "order_purchase_timestamp"), ("already_stored", None)}
    assert spark.read.parquet(rejected).filter(F.col("row").contains("2/30/2021 3:04")).count() == 1
    assert append.append_landing_orders(spark, landing.orderBy("order_id"), orders, rejected).count() == 0
    assert spark.read.parquet(orders).count() == 2 and spark.read.parquet(rejected).count() == 3
