"""Checks that re-state the declared constraints as queries over whole tables.

Parquet enforces no NOT NULL, key or reference constraint, so these jobs
find the rows that would break them. Each check is one aggregate or anti join
per table; only the small violation reports leave the executors.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.schema import LOAD_ORDER, TableSpec
from reviewscope.sources.store import replace_table


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _specs(tables: Mapping[str, DataFrame]) -> list[TableSpec]:
    return [s for s in LOAD_ORDER if s.name in tables]


def not_null_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows holding NULL in each required column; one row per required column, zeros included."""
    parts = []
    for spec in _specs(tables):
        counts = tables[spec.name].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in spec.required])
        parts.append(counts.unpivot([], list(spec.required), "column_name", "violations")
                           .select(F.lit(spec.name).alias("table_name"), "column_name", "violations"))
    return _union(parts)


def key_text(columns) -> F.Column:
    """Key columns as text joined by ``|``; a NULL part is written as empty."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])


def primary_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every primary key value held by two or more rows (exact repeats included)."""
    parts = []
    for spec in _specs(tables):
        if not spec.key:
            continue
        g = (tables[spec.name].groupBy(*spec.key).agg(F.count(F.lit(1)).alias("row_count"))
                              .filter(F.col("row_count") > 1))
        parts.append(g.select(F.lit(spec.name).alias("table_name"), key_text(spec.key).alias("key_value"),
                              "row_count"))
    return _union(parts)


def orphan_values(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Non-NULL values of the child's column that no parent row has, with their ``row_count``.

    Child rows are counted by value first, so a value that most rows hold is joined once.
    """
    values = child.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("row_count"))
    return values.join(parent.select(F.col(parent_column).alias("_parent")), F.col("value") == F.col("_parent"), "left_anti")


def foreign_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Child values with no parent row over every declared reference; NULL children pass."""
    parts = []
    for spec in _specs(tables):
        for ref in spec.references:
            if ref.parent not in tables:
                continue
            missing = orphan_values(tables[spec.name], ref.column, tables[ref.parent], ref.parent_column)
            parts.append(missing.select(F.lit(spec.name).alias("table_name"), F.lit(ref.column).alias("column_name"),
                                        F.col("value").cast("string").alias("value"), "row_count"))
    return _union(parts)


def missing_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Distinct non-NULL product categories that no translation row names exactly."""
    used = products.select("product_category_name").filter(F.col("product_category_name").isNotNull()).distinct()
    return used.join(translation.select("product_category_name"), "product_category_name", "left_anti")


def repair_orphan_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """The translation plus one row with a NULL English name per missing category; idempotent."""
    added = missing_categories(products, translation).withColumn(
        "product_category_name_english", F.lit(None).cast("string"))
    return translation.select("product_category_name", "product_category_name_english").unionByName(added)


def repair_stored_categories(products: DataFrame, translation_dir: str) -> DataFrame:
    """Replace the stored translation by the one :func:`repair_orphan_categories` gives, and return what is stored then."""
    spark = products.sparkSession
    stored = spark.read.parquet(translation_dir)
    if missing_categories(products, stored).isEmpty():
        return stored
    replace_table(repair_orphan_categories(products, stored), translation_dir)
    return spark.read.parquet(translation_dir)


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """All rows of each table, repeated rows included."""
    return _union([tables[s.name].agg(F.lit(s.name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
                   for s in _specs(tables)])


def encoding_probe(reviews: DataFrame, needle: str = "ã", n: int = 3) -> DataFrame:
    """The ``n`` smallest comments, in code point order, containing ``needle`` (composed, case-sensitive).

    This is a top-n report: each partition keeps its own ``n`` smallest before the merge.
    """
    msg = F.col("review_comment_message")
    return reviews.select(msg).filter(msg.contains(needle)).orderBy(msg).limit(n)
