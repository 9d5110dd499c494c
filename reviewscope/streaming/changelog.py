"""Result tables written from ``foreachBatch``, each micro-batch once.

Each micro-batch writes its rows to ``<table>/batch_id=<n>``. A batch that
is replayed after a failure finds its folder already committed and writes
nothing again; one that was interrupted is written anew. Readers see only
committed folders, so restarts never double count. They take, per key, the
row of the highest batch (for upserted rows) or the rows of the highest batch
(for tables that each batch writes whole).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.operators.general import first_per_key
from reviewscope.sources.store import committed_folders, store_once


def batch_dir(table_dir: str, batch_id: int | str) -> str:
    return f"{table_dir.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows once; a replay of a committed batch is a no-op."""
    store_once(df, batch_dir(table_dir, batch_id))


def read_batches(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    """All committed batch rows with their ``batch_id``; empty when nothing is written yet."""
    folders = committed_folders(spark, batch_dir(table_dir, "*"))
    if not folders:
        return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(0).cast("long"))
    return spark.read.option("basePath", table_dir).parquet(*folders).select(*schema.fieldNames(), F.col("batch_id").cast("long"))


def latest_rows(spark: SparkSession, table_dir: str, schema, keys: Sequence[str]) -> DataFrame:
    """The newest row per key across committed batches."""
    rows = read_batches(spark, table_dir, schema)
    return first_per_key(rows, keys, [F.col("batch_id").desc()]).drop("batch_id")


def newest_batch(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    """The rows of the newest committed batch; empty when nothing is written yet."""
    folders = committed_folders(spark, batch_dir(table_dir, "*"))
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(max(folders, key=lambda folder: int(folder.rsplit("=", 1)[1])))
