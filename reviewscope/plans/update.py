"""Bringing stored orders up to date from a later export."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewscope.plans.append import Batch
from reviewscope.plans.ingest import conform_landing_orders, distinct_rows
from reviewscope.plans.relations import unique_orders
from reviewscope.schema import ORDERS
from reviewscope.sources.store import replace_once


def _kept_seconds(new: Column, old: Column) -> Column:
    """The stored time where the new one is the same cut to the minute, else the new one."""
    cut = (F.extract(F.lit("SECOND"), new) == 0) & (old >= new) & (old < new + F.expr("INTERVAL 1 MINUTE"))
    return F.when(cut, old).otherwise(new)


def classify_order_updates(landing: DataFrame, stored: DataFrame) -> DataFrame:
    """Conformed orders of a later export: what each changes, or the ``reason`` why it is rejected.

    ``change`` is ``added``, ``changed`` or, for orders stored just so, NULL. Rejected
    are ``invalid`` rows and all other rows of an order that come with different content.
    """
    names = ORDERS.column_names
    rows = distinct_rows(conform_landing_orders(landing, keep_text=True))
    valid = F.col("error").isNull()
    versions = rows.filter(valid).groupBy("order_id").count().filter("count > 1").select("order_id", F.lit(True).alias("_versions"))
    known = unique_orders(stored).select("order_id", F.struct(*names).alias("_stored"))
    rows = rows.join(versions, "order_id", "left").join(known, "order_id", "left")
    times = [c for c, t in ORDERS.columns if isinstance(t, T.TimestampNTZType)]
    rows = rows.withColumns({c: _kept_seconds(F.col(c), F.col("_stored")[c]) for c in times})
    differs = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.col("_stored")[c]) for c in names])
    reason = F.when(~valid, "invalid").when(F.col("_versions"), "conflicting_versions")
    change = F.when(reason.isNotNull(), None).when(F.col("_stored").isNull(), "added").when(differs, "changed")
    return rows.select(*names, change.alias("change"), F.col("_stored.order_status").alias("previous_status"),
                       reason.alias("reason"), "error", "original")


def update_stored_orders(spark: SparkSession, landing: DataFrame, orders_dir: str, quarantine_dir: str) -> DataFrame:
    """Add and replace stored orders as a later export has them; return those added or changed.

    An order is replaced whole. Times that the export only cuts to the minute keep
    their seconds. Rejected rows go to the quarantine with their original text and a
    reason. The export's effect is worked out and stored before the orders are
    touched, so a run that was stopped can be repeated and does nothing twice.
    """
    batch = Batch(spark, {"order_updates": landing}, quarantine_dir)
    rows = batch.classified(ORDERS, lambda: classify_order_updates(landing, spark.read.parquet(orders_dir)))
    changed = rows.filter("change IS NOT NULL").select(*ORDERS.column_names, "change", "previous_status")
    if not changed.isEmpty():
        def updated() -> DataFrame:
            stored = spark.read.parquet(orders_dir).select(*ORDERS.column_names)
            return stored.join(changed.select("order_id"), "order_id", "left_anti").unionByName(changed.select(*ORDERS.column_names))
        replace_once(spark, updated, orders_dir, f"{batch.name}-{batch.number}")
    return batch.finish(changed)
