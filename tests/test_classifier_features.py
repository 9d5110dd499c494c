from pyspark.sql import functions as F

from reviewscope import jobs
from reviewscope.plans.classifier import negative_review_examples
from tests.conftest import tables_dir


def test_an_orders_own_review_is_no_part_of_its_features(spark):
    m = jobs._m(spark, tables_dir("sf0.001"))

    def examples(facts):
        found = negative_review_examples(facts, m.orders, m.customers, m.primary, m.items, m.products, m.translation)
        return {r.order_id: r.asDict() for r in found.collect()}

    before = examples(m.facts)
    chosen = [i for i, r in sorted(before.items()) if r["seller_count"] and str(r["purchased"]) < "2021-07-01"][:3]
    for order_id in chosen:
        flipped = F.when(F.col("order_id") == order_id, F.when(F.col("review_score") <= 2, 5).otherwise(1)).otherwise(F.col("review_score"))
        after = examples(m.facts.withColumn("review_score", flipped))[order_id]
        assert after.pop("label") != before[order_id]["label"]
        assert after == {k: v for k, v in before[order_id].items() if k != "label"}
