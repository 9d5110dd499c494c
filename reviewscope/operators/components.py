"""Connected components of a graph by alternating large-star and small-star steps.

Every step points nodes at the smallest neighbour known so far, so the number of
steps grows with the logarithm of the longest chain. A node with very many
neighbours is reduced to its minimum before any shuffle, and the join that
follows has one row for each node on its other side, so it can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.sources.store import spool


def _point_at_smallest(neighbours: DataFrame) -> DataFrame:
    """Add to each (a, b) the smallest node among a and its neighbours, as ``least``."""
    smallest = neighbours.groupBy("a").agg(F.min("b").alias("_b")).select("a", F.least("a", "_b").alias("least"))
    return neighbours.join(smallest, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of ``edges`` (``a``, ``b``).

    Edges may repeat and have either direction; rows with a null end or two
    equal ends add nothing.
    """
    links = spool(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                       .filter("a > b").distinct())  # from larger to smaller nodes
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _point_at_smallest(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _point_at_smallest(large).select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                                                   F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link"))
        links = spool(small.select("link.*").filter("a > b").distinct())
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.withColumn("component", F.col("node")))
