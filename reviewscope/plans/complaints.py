"""The words that set apart the negative comments on flagged product categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewscope import NEGATIVE_MAX
from reviewscope.functions.metrics import is_negative, pct
from reviewscope.operators.general import ABOVE
from reviewscope.plans.analyses import category_outliers
from reviewscope.plans.relations import latest_reviews
from reviewscope.sources.store import spool

#: Runs of letters and combining marks.
WORD = r"[\p{L}\p{M}]+"


def category_complaint_terms(category_pairs: DataFrame, reviews: DataFrame, top: int = 20, negative_max: int = NEGATIVE_MAX) -> DataFrame:
    """For each category over its threshold, the ``top`` words by how much more often its negative comments have them.

    A word counts once per order, in lower case with its accents. ``other_share`` is the
    word's share among comments on orders without the category, 0 if there are none.
    Ties go to the smaller word. ``category_pairs`` is read several times, so store it first.
    """
    flagged = category_outliers(category_pairs, negative_max=negative_max).filter(F.col("status") == ABOVE).select("category", F.lit(True).alias("flagged"))
    messages = latest_reviews(reviews).filter(is_negative(negative_max=negative_max) & F.col("review_comment_message").isNotNull())
    words = F.array_distinct(F.transform(F.regexp_extract_all("review_comment_message", F.lit(WORD), F.lit(0)), F.lower))
    categories = (category_pairs.filter(is_negative(negative_max=negative_max)).join(flagged, "category", "left")
                                .groupBy("order_id").agg(F.collect_set(F.when(F.col("flagged"), F.col("category"))).alias("categories")))
    comments = spool(messages.select("order_id", words.alias("words")).join(categories, "order_id").select("words", "categories"))
    everywhere = comments.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("all_with"))
    sizes = comments.select(F.explode("categories").alias("category")).groupBy("category").agg(F.count(F.lit(1)).alias("own"))
    found = (comments.select("words", F.explode("categories").alias("category")).select("category", F.explode("words").alias("word"))
                     .groupBy("category", "word").agg(F.count(F.lit(1)).alias("comments"))
                     .join(everywhere, "word").join(sizes, "category").withColumn("others", comments.agg(F.count(F.lit(1))).scalar() - F.col("own")))
    shares = found.withColumns({"category_share": pct("comments", "own"),
                                "other_share": F.coalesce(pct(F.col("all_with") - F.col("comments"), "others"), F.lit(0).cast("decimal(5,2)"))})
    lifted = shares.withColumn("lift_pp", (F.col("category_share") - F.col("other_share")).cast("decimal(5,2)"))
    order = Window.partitionBy("category").orderBy(F.col("lift_pp").desc(), "word")
    return (lifted.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
                  .select("category", "word", "rank", "comments", "category_share", "other_share", "lift_pp").orderBy("category", "rank"))
