"""Publishing the stored tables by name for SQL users, and profiling their columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.plans.relations import latest_reviews
from reviewscope.schema import LOAD_ORDER
from reviewscope.sources.tables import read_table

REVIEWS_VIEW = "deduped_reviews"
#: Longer values are told apart by their digest.
LONGEST_VALUE = 64


def publish_tables(spark: SparkSession, tables_dir: str) -> list[str]:
    """Make the nine tables and ``deduped_reviews``, the latest review of each order, readable by name in this session's SQL."""
    for spec in LOAD_ORDER:
        read_table(spark, tables_dir, spec.name).createOrReplaceTempView(spec.name)
    latest_reviews(spark.table("order_reviews")).createOrReplaceTempView(REVIEWS_VIEW)
    return [*(spec.name for spec in LOAD_ORDER), REVIEWS_VIEW]


def profile_columns(spark: SparkSession, names: list[str]) -> DataFrame:
    """Rows, NULLs and exact distinct values of every column of the named tables and views.

    All columns are counted together: each task first reduces them to its distinct
    values, so a column costs what its distinct values take, not its rows.
    """
    def values(name: str) -> DataFrame:
        table = spark.table(name)
        texts = [F.col(f"`{c}`").cast("string") for c in table.columns]
        short = [F.when(F.octet_length(x) > LONGEST_VALUE, F.concat(F.lit("#"), F.sha2(x, 256))).otherwise(x) for x in texts]
        return table.select(F.posexplode(F.array(*short)).alias("position", "value")).select(F.lit(name).alias("table_name"), F.col("position") + 1, "value")

    listed = [(name, column, i) for name in names for i, column in enumerate(spark.table(name).columns, 1)]
    columns = spark.createDataFrame(listed, "table_name string, column_name string, position int")
    counts = (reduce(DataFrame.union, map(values, names)).toDF("table_name", "position", "value")
              .groupBy("table_name", "position", "value").agg(F.count(F.lit(1)).alias("n")).groupBy("table_name", "position")
              .agg(F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_count"), F.count("value").alias("distinct_count")))
    return (columns.join(counts, ["table_name", "position"], "left").fillna(0, ["row_count", "null_count", "distinct_count"])
                   .select("table_name", "column_name", "position", "row_count", "null_count", "distinct_count").orderBy("table_name", "position"))
