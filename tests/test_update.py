"""Updating stored orders: added, changed, kept and rejected orders, a stopped run and a rerun."""

import datetime as dt

import pytest

from reviewscope.plans import update
from reviewscope.schema import ORDERS
from reviewscope.sources import store

BOUGHT = dt.datetime(2021, 1, 1, 12, 30, 45)


def stored_order(order_id, status, approved=None):
    return (order_id, "c1", status, BOUGHT, approved, None, None, dt.date(2021, 2, 1))


def landing_order(order_id, status, bought="1/1/2021 12:30", approved=None):
    return (order_id, "c1", status, bought, approved, None, None, "2/1/2021 0:00")


@pytest.fixture()
def case(spark, scratch_dir):
    orders = [stored_order("same", "shipped"), stored_order("moved", "shipped", BOUGHT), stored_order("moved", "shipped", BOUGHT),
              stored_order("other", "created"), stored_order("twice", "created"), stored_order("later", "created")]
    path = f"{scratch_dir}/orders"
    spark.createDataFrame(orders, ORDERS.struct).write.parquet(path)
    landing = [landing_order("same", "shipped"), landing_order("moved", "delivered"), landing_order("moved", "delivered"),
               landing_order("new", "created"), landing_order("twice", "shipped"), landing_order("twice", "delivered"),
               landing_order("later", "created", "1/1/2021 12:31"), landing_order("later", "created", "2/30/2021 3:04")]
    landing = spark.createDataFrame(landing, ", ".join(f"{c} string" for c in ORDERS.column_names))
    return landing, path, f"{scratch_dir}/quarantine"


def outcome(df):
    return {(r.order_id, r.order_status, r.order_purchase_timestamp, r.order_approved_at, r.change, r.previous_status) for r in df.collect()}


EXPECTED = {("moved", "delivered", BOUGHT, None, "changed", "shipped"), ("new", "created", BOUGHT.replace(second=0), None, "added", None),
            ("later", "created", dt.datetime(2021, 1, 1, 12, 31), None, "changed", "created")}


def check(spark, path, quarantine):
    found = sorted((r.order_id, r.order_status) for r in spark.read.parquet(path).collect())
    assert found == [("later", "created"), ("moved", "delivered"), ("new", "created"), ("other", "created"), ("same", "shipped"), ("twice", "created")]
    rejected = spark.read.parquet(quarantine).collect()
    assert sorted(r.reason for r in rejected) == ["conflicting_versions", "conflicting_versions", "invalid"]
    assert any("2/30/2021 3:04" in r.row for r in rejected)


def test_update_and_rerun(spark, case):
    landing, path, quarantine = case
    assert outcome(update.update_stored_orders(spark, landing, path, quarantine)) == EXPECTED
    check(spark, path, quarantine)
    assert outcome(update.update_stored_orders(spark, landing, path, quarantine)) == set()
    check(spark, path, quarantine)


@pytest.mark.parametrize("table_is_missing", [False, True])
def test_a_stopped_run_goes_on(spark, case, monkeypatch, table_is_missing):
    """Stopped before the table is replaced, or between the two renames that replace it."""
    landing, path, quarantine = case

    def stop(spark, make, path, name):
        if table_is_missing:
            fs, old = store._fs_path(spark, path)
            store.store_once(make(), f"{old.getParent().toString()}/_new-{name}")
            fs.rename(old, store._fs_path(spark, f"{old.getParent().toString()}/_replaced-x")[1])
        raise KeyboardInterrupt
    with monkeypatch.context() as patched:
        patched.setattr(update, "replace_once", stop)
        with pytest.raises(KeyboardInterrupt):
            update.update_stored_orders(spark, landing, path, quarantine)
    assert outcome(update.update_stored_orders(spark, landing, path, quarantine)) == EXPECTED
    check(spark, path, quarantine)
