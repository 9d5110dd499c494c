"""Appending later exports and landing batches to the stored tables.

A batch is named by its content. Each table of a batch is classified once, and
that classification is stored: the quarantine, the append and the report all read
it. So a run that was stopped anywhere goes on where it was, stores and
quarantines nothing twice, and reports the same as one that was not. Sending a
finished batch again classifies it anew against what is stored by then.

Beside the quarantined rows (``batch=<name>/load=<table>``), the quarantine folder
keeps these classifications under ``_batches``, which readers skip.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewscope.plans.ingest import conform_landing_orders, conform_landing_reviews, distinct_rows
from reviewscope.plans.quality import missing_categories, orphan_values
from reviewscope.schema import CATEGORY_TRANSLATION, LOAD_ORDER, ORDER_REVIEWS, ORDERS, PRODUCTS, TableSpec
from reviewscope.sources.store import append_once, committed_folders, is_committed, spool, store_once
from reviewscope.sources.tables import read_table, table_path

STORED = "already_stored"


def batch_name(tables: Mapping[str, DataFrame]) -> str:
    """A name for the rows of the given tables, whatever their order."""
    def figures(name: str, df: DataFrame) -> DataFrame:
        row = F.xxhash64(*df.columns)
        return df.agg(F.lit(name).alias("name"), F.count(F.lit(1)).alias("n"), F.sum(row.cast("decimal(20,0)")).alias("a"),
                      F.sum(F.xxhash64(row, F.lit(1)).cast("decimal(20,0)")).alias("b"))
    found = reduce(DataFrame.union, [figures(*item) for item in sorted(tables.items())]).collect()
    return hashlib.sha256(repr(sorted(map(tuple, found))).encode()).hexdigest()[:24]


class Batch:
    """One run over a batch: a new one, or the continuation of one that was stopped."""

    def __init__(self, spark: SparkSession, tables: Mapping[str, DataFrame], quarantine_dir: str):
        self.spark, self.name = spark, batch_name(tables)
        self.quarantine = f"{quarantine_dir.rstrip('/')}/batch={self.name}"
        runs = f"{quarantine_dir.rstrip('/')}/_batches/{self.name}"
        self.number = len(committed_folders(spark, f"{runs}/*/finished"))
        self.folder = f"{runs}/{self.number}"

    def classified(self, spec: TableSpec, classify: Callable[[], DataFrame], quarantined: str = "reason IS NOT NULL") -> DataFrame:
        """The table's rows as ``classify`` gives them, stored once; those that are ``quarantined`` go to the quarantine.

        ``classify`` gives the table's columns, ``reason``, ``error`` (failing columns) and ``original`` (the row as it came).
        """
        path = f"{self.folder}/{spec.name}"
        if not is_committed(self.spark, path):
            store_once(classify(), path)
        rows = self.spark.read.parquet(path)
        store_once(rows.filter(quarantined).select(F.lit(spec.name).alias("table_name"), "reason", F.col("error").alias("columns"), F.col("original").alias("row")),
                   f"{self.quarantine}/load={spec.name}")
        return rows

    def append(self, spec: TableSpec, classify: Callable[[], DataFrame], table_dir: str, quarantined: str = "reason IS NOT NULL") -> DataFrame:
        """Append the classified rows without a ``reason`` to the table and return all of them."""
        rows = self.classified(spec, classify, quarantined)
        accepted = rows.filter("reason IS NULL").select(*spec.column_names)
        if not accepted.isEmpty():
            append_once(accepted, table_dir, f"{self.name}-{self.number}")
        return rows

    def finish(self, report: DataFrame) -> DataFrame:
        """Store the report, which ends the run, and return it."""
        store_once(report, f"{self.folder}/finished")
        return self.spark.read.schema(report.schema).parquet(f"{self.folder}/finished")


def _alone_and_others(rows: DataFrame, key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows that surely are the only ones with their key, and all others.

    Only a number for each key is shuffled to tell them apart. Different keys
    with the same number are among the others, which are to be compared in full.
    """
    number = F.xxhash64(*key)
    shared = spool(rows.groupBy(number.alias("_number")).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("_number"))
    return tuple(rows.join(shared, number == F.col("_number"), how) for how in ("left_anti", "left_semi"))


def classify_rows(rows: DataFrame, spec: TableSpec, stored_root: str, stored: DataFrame | None = None) -> DataFrame:
    """Rows of a table with the ``reason`` why they can't be stored, if any; the first that holds of:

    ``already_stored`` (the key is stored; without a declared key, an equal row is),
    ``not_null`` (a required column is NULL), ``duplicate_key`` (several different
    rows hold the key) and ``orphan`` (a reference names no row stored under
    ``stored_root``). Equal rows count once, but each row of a table without a key counts.
    """
    spark, names = rows.sparkSession, list(spec.column_names)
    given = rows.select(*names)
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in spec.required])
    alone = None
    if spec.key and stored is None:
        alone, rows = _alone_and_others(given, spec.key)
    # Dealt out by key once: finding equal rows, stored keys and repeated keys then moves no row again.
    rows = (rows.repartition(*spec.key).distinct() if spec.key else given).withColumn("_missing", missing)
    reasons = []
    if stored is not None:
        keys = list(spec.key or names)
        known = stored.select(*[F.col(c).alias(f"_{c}") for c in keys]).distinct().withColumn("_stored", F.lit(True))
        # A declared key is required, so stored rows have no NULL in it.
        same = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"_{c}") if spec.key else F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys])
        rows = rows.join(known, same, "left").drop(*[f"_{c}" for c in keys])
        reasons.append(("_stored", STORED))
    reasons.append(("_missing", "not_null"))
    if spec.key:
        rows = rows.withColumn("_repeated", ~F.col("_missing") & (F.count_if(~F.col("_missing")).over(Window.partitionBy(*spec.key)) > 1))
        reasons.append(("_repeated", "duplicate_key"))
    if alone is not None:
        rows = rows.unionByName(alone.withColumns({"_missing": missing, "_repeated": F.lit(False)}))
    for i, ref in enumerate(spec.references):
        # Stored first, so that its size is known: a few orphans are sent to the rows, not the rows to them.
        orphans = spool(orphan_values(given, ref.column, read_table(spark, stored_root, ref.parent), ref.parent_column)
                        .select(F.col("value").alias("_value"), F.lit(True).alias(f"_orphan{i}")))
        rows = rows.join(orphans, F.col(ref.column) == F.col("_value"), "left").drop("_value")
        reasons.append((f"_orphan{i}", "orphan"))
    return rows.select(*names, F.coalesce(*[F.when(F.col(flag), F.lit(reason)) for flag, reason in reasons]).alias("reason"))


def _with_original(classified: DataFrame, spec: TableSpec) -> DataFrame:
    """Adds the original row where it is rejected, and drops the values of rows that are stored already."""
    stored = F.coalesce(F.col("reason") == STORED, F.lit(False))
    return classified.select(*[F.when(~stored, F.col(c)).alias(c) for c in spec.column_names], "reason", F.lit(None).cast("string").alias("error"),
                             F.when(F.col("reason").isNotNull() & ~stored, F.to_json(F.struct(*spec.column_names))).alias("original"))


def append_export(spark: SparkSession, tables: Mapping[str, DataFrame], stored_root: str, quarantine_dir: str) -> DataFrame:
    """Append a later export of all nine tables to those stored under ``stored_root``, parents first.

    Categories that products use but no translation names are added to the
    translation. Rejected rows go to the quarantine with table, reason and original
    values; rows already stored are only counted. Returns ``table_name``, ``outcome``
    (``appended`` or a reason of :func:`classify_rows`) and ``row_count``.
    """
    tables = {spec.name: tables[spec.name].select(*spec.column_names) for spec in LOAD_ORDER}
    batch = Batch(spark, tables, quarantine_dir)
    counts = []
    for spec in LOAD_ORDER:
        def classify(spec: TableSpec = spec) -> DataFrame:
            rows, stored = tables[spec.name], read_table(spark, stored_root, spec.name)
            if spec is CATEGORY_TRANSLATION:
                missing = missing_categories(tables[PRODUCTS.name], stored.select(*spec.column_names).union(rows))
                rows = rows.union(missing.select("product_category_name", F.lit(None).cast("string")))
            return _with_original(classify_rows(rows, spec, stored_root, stored), spec)
        rows = batch.append(spec, classify, table_path(stored_root, spec.name), f"reason != '{STORED}'")
        counts.append(rows.groupBy(F.lit(spec.name).alias("table_name"), F.coalesce("reason", F.lit("appended")).alias("outcome"))
                          .agg(F.count(F.lit(1)).alias("row_count")))
    return batch.finish(reduce(DataFrame.union, counts))


def classify_landing_orders(landing: DataFrame, stored: DataFrame) -> DataFrame:
    """Conformed orders with the ``reason`` why they are rejected, if any, the failing columns and the original text."""
    batch = distinct_rows(conform_landing_orders(landing, keep_text=True))
    versions = batch.groupBy("order_id").count().filter("count > 1").select("order_id", F.lit(True).alias("_versions"))
    known = stored.select("order_id").distinct().withColumn("_stored", F.lit(True))
    reason = (F.when(F.col("error").isNotNull(), "invalid").when(F.col("_stored"), STORED).when(F.col("_versions"), "conflicting_versions"))
    return (batch.join(versions, "order_id", "left").join(known, "order_id", "left")
                 .select(*ORDERS.column_names, reason.alias("reason"), "error", "original"))


def append_landing_orders(spark: SparkSession, landing: DataFrame, orders_dir: str, quarantine_dir: str) -> DataFrame:
    """Append the new, valid, unambiguous orders of a landing batch to the stored orders, and return them.

    Rejected, and written to the quarantine with their original text: rows that
    cannot be conformed (``invalid``, with the failing columns), orders already stored
    (``already_stored``) and every row of an order that the batch has with
    differing content (``conflicting_versions``). Equal rows count once.
    """
    batch = Batch(spark, {ORDERS.name: landing}, quarantine_dir)
    rows = batch.append(ORDERS, lambda: classify_landing_orders(landing, spark.read.parquet(orders_dir)), orders_dir)
    return batch.finish(rows.filter("reason IS NULL").select(*ORDERS.column_names))


def append_landing_reviews(spark: SparkSession, landing: DataFrame, reviews_dir: str, orders_dir: str, quarantine_dir: str) -> DataFrame:
    """Append the new valid reviews of a landing batch to the stored reviews, and return them.

    Rejected, as for orders: ``invalid`` rows, reviews of orders that are not stored
    (``unknown_order``) and pairs of review and order already stored.
    """
    def classify() -> DataFrame:
        orders = spark.read.parquet(orders_dir).select("order_id").distinct().withColumn("_known", F.lit(True))
        pairs = spark.read.parquet(reviews_dir).select("review_id", "order_id").distinct().withColumn("_stored", F.lit(True))
        reason = F.when(F.col("error").isNotNull(), "invalid").when(F.col("_known").isNull(), "unknown_order").when(F.col("_stored"), STORED)
        return (distinct_rows(conform_landing_reviews(landing, keep_text=True)).join(orders, "order_id", "left").join(pairs, ["review_id", "order_id"], "left")
                .select(*ORDER_REVIEWS.column_names, reason.alias("reason"), "error", "original"))

    batch = Batch(spark, {ORDER_REVIEWS.name: landing}, quarantine_dir)
    rows = batch.append(ORDER_REVIEWS, classify, reviews_dir)
    return batch.finish(rows.filter("reason IS NULL").select(*ORDER_REVIEWS.column_names))
