"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeside.llm.common import saved


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node``, ``component`` for every node of ``edges``, whose two columns ``a`` and ``b``
    hold the ends; ``component`` is the smallest node that can be reached.

    Every round points each node at the smallest neighbour, first among the larger and then
    among the smaller ones, until only stars around the smallest nodes remain.  The number of
    rounds grows with the logarithm of the longest path.  Edges with a null end are ignored.
    """
    now = saved(spark, edges.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    seen = None
    while True:
        mark = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == seen or not mark[0]:
            break
        seen = mark
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("_m")).select("a", F.least("a", "_m").alias("_m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("_m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("_m"))
        small = large.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("_m").alias("b")), F.struct(F.col("b").alias("a"), F.col("_m").alias("b")))).alias("e"))
        now = saved(spark, small.select("e.a", "e.b").where("a != b").distinct(), "edges")
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
