"""The whole negative-review analysis over the stored tables, stored as result tables.

All results derive from one ``Marketplace``: each table is listed once, and
the shared order relations are checkpointed once and reused, so every result
sees the same snapshot and no relation is recomputed per result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.plans import analyses as A
from reviewscope.plans import synthesis as D
from reviewscope.sources.tables import Marketplace

SHARED_RELATIONS = ("reviewed", "facts", "on_time", "seller_pairs", "category_pairs", "primary", "paid")


def report_results(m: Marketplace) -> dict[str, DataFrame]:
    """Every stored result of the report, by name, in reporting order."""
    gap = A.negative_rate_by_gap(m.facts)
    states = A.state_outliers(m.on_time, m.customers)
    sellers = A.seller_outliers(m.seller_pairs)
    categories = A.category_outliers(m.category_pairs)
    payments = A.payment_outliers(m.paid)
    return {
        "monthly_negative_rate": A.monthly_negative_rate(m.orders, m.reviewed),
        "score_distribution": A.score_distribution(m.reviewed),
        "negative_rate_by_gap": gap,
        "negative_rate_by_duration": A.negative_rate_by_duration(m.facts),
        "monthly_late_share": A.monthly_late_share(m.facts),
        "state_outliers": states,
        "seller_outliers": sellers,
        "category_outliers": categories,
        "orders_missing_first_payment": A.orders_missing_first_payment(m.orders, m.payments),
        "orders_without_payment": A.orders_without_payment(m.orders, m.payments),
        "payment_mix": A.payment_mix(m.paid),
        "negative_rate_by_payment": A.negative_rate_by_payment(m.paid),
        "average_gap_by_payment": A.average_gap_by_payment(m.paid),
        "payment_outliers": payments,
        "late_share_by_payment": A.late_share_by_payment(m.orders, m.primary),
        "repeat_purchase_rate": A.repeat_purchase_rate(m.orders, m.customers),
        "shared_review_ids": A.shared_review_ids(m.reviews),
        "factor_ranking": D.factor_ranking(gap, m.facts, states, sellers, categories, payments),
    }


def negative_review_report(spark: SparkSession, tables_dir: str, database: str) -> DataFrame:
    """Store every result as ``<database>.<name>``, replacing earlier ones; return row counts."""
    m = Marketplace(spark, tables_dir).materialize(*SHARED_RELATIONS)
    counts = None
    for name, result in report_results(m).items():
        table = f"{database}.{name}"
        result.write.mode("overwrite").saveAsTable(table)
        part = spark.table(table).agg(F.lit(name).alias("report_name"), F.count(F.lit(1)).alias("row_count"))
        counts = part if counts is None else counts.unionByName(part)
    return counts
