"""Streaming ingest of landing order exports dropped as CSV files into a folder.

A file source over the folder hands each micro-batch the paths of files it
has not processed yet (tracked in the checkpoint, so every file is processed
exactly once across stops and restarts). Each batch reads its files by
header name and conforms them.

An order sent twice with different content must be rejected entirely, even
when the two versions arrive in different files, so the store is
merge-on-read. Every batch logs, under its batch id, each version it saw of
each order and the valid rows of orders not already stored (candidates);
invalid rows and already-stored orders go to the quarantine. The appended
orders are the candidates whose order never showed a second version; the
current orders are the stored orders plus those. A replayed batch finds its
logs committed and writes nothing twice, and the result does not depend on
file order, batch sizes or restarts.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewscope.plans.ingest import conform_landing_orders, distinct_rows
from reviewscope.schema import ORDERS
from reviewscope.sources.csv import read_csv_text
from reviewscope.sources.store import append_once, materialize
from reviewscope.streaming.changelog import read_batches, write_batch

VERSIONS = T.StructType([T.StructField("order_id", T.StringType()), T.StructField("version", T.StringType())])
CANDIDATES = T.StructType(list(ORDERS.struct.fields) + [T.StructField("version", T.StringType())])


def landing_files(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Paths of new ``.csv`` files under ``source_dir``, oldest first; file contents are not read here."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    return (spark.readStream.format("binaryFile").schema(schema).option("pathGlobFilter", "*.csv")
                 .option("recursiveFileLookup", "true").option("maxFilesPerTrigger", files_per_batch)
                 .load(source_dir).select("path"))


def run_landing_ingest(spark: SparkSession, source_dir: str, orders_dir: str, out_dir: str, checkpoint: str,
                       files_per_batch: int = 1) -> None:
    """Ingest every landing file available now into the logs under ``out_dir``, then stop.

    Restart with the same ``checkpoint`` to continue with files that arrive later.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        paths = [r.path for r in batch.collect()]
        if not paths:
            return
        conformed = distinct_rows(conform_landing_orders(read_csv_text(spark, paths, ORDERS), keep_text=True))
        version = F.sha2(F.to_json(F.struct(*ORDERS.column_names, "error")), 256)
        stored = (spark.read.parquet(orders_dir).select("order_id").distinct()
                  .withColumn("__stored", F.lit(True)))
        classified = materialize(
            conformed.withColumn("version", version).join(stored, "order_id", "left")
                     .withColumn("reason", F.when(F.col("error").isNotNull(), "invalid")
                                 .when(F.col("__stored").isNotNull(), "already_stored")))
        write_batch(classified.select("order_id", "version"), f"{out_dir}/versions", batch_id)
        write_batch(classified.filter(F.col("reason").isNotNull())
                              .select(F.lit(ORDERS.name).alias("table_name"), "reason", F.col("error").alias("columns"),
                                      F.col("original").alias("row")),
                    f"{out_dir}/quarantine", batch_id)
        write_batch(classified.filter(F.col("reason").isNull()).select(*ORDERS.column_names, "version"),
                    f"{out_dir}/candidates", batch_id)

    q = (landing_files(spark, source_dir, files_per_batch).writeStream.foreachBatch(sink)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def conflicting_orders(spark: SparkSession, out_dir: str) -> DataFrame:
    """Orders seen with more than one distinct content so far; none of their rows is appended."""
    versions = read_batches(spark, f"{out_dir}/versions", VERSIONS).select("order_id", "version").distinct()
    return (versions.filter(F.col("order_id").isNotNull()).groupBy("order_id")
                    .agg(F.count(F.lit(1)).alias("versions")).filter(F.col("versions") > 1))


def appended_orders(spark: SparkSession, out_dir: str) -> DataFrame:
    """Orders the stream has appended so far: candidates with a single version, one row each."""
    candidates = read_batches(spark, f"{out_dir}/candidates", CANDIDATES)
    return (candidates.join(conflicting_orders(spark, out_dir), "order_id", "left_anti")
                      .dropDuplicates(["order_id"]).select(*ORDERS.column_names))


def current_orders(spark: SparkSession, orders_dir: str, out_dir: str) -> DataFrame:
    """The stored orders as readers see them: the stored table plus the appended orders."""
    return spark.read.parquet(orders_dir).select(*ORDERS.column_names).unionByName(appended_orders(spark, out_dir))


def store_appended_orders(spark: SparkSession, orders_dir: str, out_dir: str) -> DataFrame:
    """Add the appended orders to the stored ones, once all files of an export have come, and return them.

    From then on they are stored orders: a different version in a later file is rejected.
    Repeating the call adds nothing.
    """
    appended = appended_orders(spark, out_dir)
    last = read_batches(spark, f"{out_dir}/versions", VERSIONS).agg(F.max("batch_id")).first()[0]
    new = appended.join(spark.read.parquet(orders_dir).select("order_id"), "order_id", "left_anti").select(*ORDERS.column_names)
    append_once(new, orders_dir, f"landing-{hashlib.sha256(out_dir.encode()).hexdigest()[:16]}-{last}")
    return appended
