"""Connected components of a link table, found by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.session import new_work_path


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a frame to the shared work folder and read it back, so that later steps do not repeat it."""
    path = new_work_path(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (``a``, ``b``); the component is its smallest node.

    Each pass links all neighbours of a node, itself included, to the smallest of
    them. Long chains shrink by half or more, and a node with many neighbours is
    a minimum over partial minima.
    """
    edges = stored(links.select("a", "b").where("a <> b"), "links")
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        # Greater neighbours join the smallest one, then smaller neighbours do.
        up = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        up = up.union(least.where("least < a").select("a", F.col("least").alias("b"))).distinct()
        low = up.groupBy("a").agg(F.min("b").alias("least"))
        down = up.join(low, "a").select(F.when(F.col("b") > F.col("least"), F.col("b")).otherwise(F.col("a")).alias("a"), F.col("least").alias("b"))
        after = stored(down.where("a <> b").distinct(), "links")
        open_ends = after.select("a").join(after.select(F.col("b").alias("a")), "a", "left_semi")
        many = after.groupBy("a").count().where("count > 1")
        if open_ends.isEmpty() and many.isEmpty():
            break
        edges = after
    roots = after.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return after.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
