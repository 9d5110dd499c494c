"""Stored tables as Parquet folders, and the shared folder for lineage cuts."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's checkpoint folder, from the session; it must be on shared storage."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the checkpoint folder and cut its lineage.

    A reliable checkpoint survives lost executors, unlike a cached or
    locally checkpointed copy.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path beside the checkpoints, on shared storage, that nothing uses yet."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


#: Halves ids written as hexadecimal text, which the default codec leaves as long as they are.
TABLE_CODEC = "zstd"


def spool(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Compute ``df`` once into a new Parquet folder beside the checkpoints and read it back.

    Like :func:`materialize`, but later reads skip unused columns and the
    planner knows the real size. Without ``compression``, the session's codec is used.
    """
    spark = df.sparkSession
    path = new_folder(spark, "spool")
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_committed(spark: SparkSession, table_dir: str) -> bool:
    """True when a completed write left its ``_SUCCESS`` marker in ``table_dir``."""
    return path_exists(spark, f"{table_dir.rstrip('/')}/_SUCCESS")


def store_once(df: DataFrame, path: str) -> None:
    """Store ``df`` at ``path`` unless a completed write is there already.

    What an interrupted write left at ``path`` is kept beside it, in a folder
    that readers of tables skip, so its rows are neither read nor lost.
    """
    spark = df.sparkSession
    if is_committed(spark, path):
        return
    fs, left = _fs_path(spark, path)
    if fs.exists(left):
        aside = _fs_path(spark, f"{left.getParent().toString()}/_interrupted-{uuid.uuid4().hex}")[1]
        if not fs.rename(left, aside):
            raise OSError(f"cannot set aside the interrupted write at {path}")
    df.write.parquet(path, compression=TABLE_CODEC)


def committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """The folders matching ``pattern`` that hold a completed write."""
    fs, p = _fs_path(spark, f"{pattern}/_SUCCESS")
    return sorted(status.getPath().getParent().toString() for status in fs.globStatus(p) or [])


def write_table(df: DataFrame, path: str, mode: str = "append") -> None:
    """Store ``df`` as a Parquet table; ``append`` adds files, so readers see whole commits only."""
    df.write.mode(mode).parquet(path)


def append_once(df: DataFrame, path: str, name: str) -> None:
    """Add the rows of ``df`` to the Parquet table at ``path`` once, however often it is called with this ``name``.

    The rows are first stored in a folder within the table that readers skip, and
    only then do its files move into the table, each by one rename. A call that
    repeats one that was stopped moves what is left and computes nothing again.
    """
    staged = f"{path.rstrip('/')}/_added-{name}"
    store_once(df, staged)
    fs, folder = _fs_path(df.sparkSession, staged)
    for status in fs.listStatus(folder):
        file = status.getPath().getName()
        if file.startswith("part-") and not fs.rename(status.getPath(), _fs_path(df.sparkSession, f"{path.rstrip('/')}/{name}-{file}")[1]):
            raise OSError(f"cannot move {file} into {path}")


def replace_table(df: DataFrame, path: str) -> None:
    """Store ``df`` at ``path`` in place of the table there, which ``df`` may read.

    The new table is complete before it takes the place of the old one, which
    stays beside it in a folder that readers skip.
    """
    spark, mark = df.sparkSession, uuid.uuid4().hex
    fs, old = _fs_path(spark, path)
    new, aside = (_fs_path(spark, f"{old.getParent().toString()}/_{word}-{mark}")[1] for word in ("new", "replaced"))
    write_table(df, new.toString(), "errorifexists")
    if fs.exists(old) and not fs.rename(old, aside) or not fs.rename(new, old):
        raise OSError(f"cannot replace the table at {path}")


def replace_once(spark: SparkSession, make: Callable[[], DataFrame], path: str, name: str) -> None:
    """Put the table that ``make`` gives in place of the one at ``path``, which it may read.

    A call that repeats one with this ``name`` that was stopped goes on where
    that was, also between the two renames, when ``path`` holds no table. The old table
    stays beside the new one in a folder that readers skip.
    """
    fs, old = _fs_path(spark, path)
    parent = old.getParent().toString()
    new, aside = (_fs_path(spark, f"{parent}/{folder}")[1] for folder in (f"_new-{name}", f"_replaced-{uuid.uuid4().hex}"))
    if not is_committed(spark, new.toString()):
        store_once(make(), new.toString())
    if fs.exists(old) and not fs.rename(old, aside) or not fs.rename(new, old):
        raise OSError(f"cannot replace the table at {path}")


ORDER_KEYED_TABLES = ("shop_orders", "order_items", "order_payments", "order_reviews")


def store_bucketed(tables: dict[str, DataFrame], database: str, buckets: int) -> None:
    """Store the tables in ``database``, the four order-keyed ones bucketed and sorted by ``order_id``.

    With equal bucket counts, de-duplicating orders, choosing the latest
    review, picking the primary payment and joining orders with their items,
    payments and reviews all run without a shuffle when the tables are read
    back through the catalog. Choose ``buckets`` so one bucket of the largest
    table is a comfortable task (a few hundred MB). An existing table is never
    replaced: storing into a database that already holds one fails.
    """
    for name, df in tables.items():
        writer = df.write.mode("errorifexists").format("parquet")
        if name in ORDER_KEYED_TABLES:
            writer = writer.bucketBy(buckets, "order_id").sortBy("order_id")
        writer.saveAsTable(f"{database}.{name}")
