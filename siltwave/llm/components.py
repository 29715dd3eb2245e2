"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node of ``links`` (a, b long), the component named by its smallest node.

    Links are rewired towards smaller neighbours, in turns to larger and to
    smaller nodes, until every node hangs on the smallest of its component.
    The number of links never grows.  Each turn is checkpointed.
    """
    def pairs(df: DataFrame) -> DataFrame:
        return df.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    now = pairs(links).checkpoint()
    state = None
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        up = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("least", "a").alias("b")).distinct()
        least = up.groupBy("a").agg(F.min("b").alias("least"))
        down = up.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        now = pairs(down.unionByName(least.withColumnRenamed("least", "b"))).checkpoint()
        found = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(found) == state:
            break
        state = tuple(found)
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
