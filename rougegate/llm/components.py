"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rougegate.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, of every linked node.

    ``links`` has the long columns ``a`` and ``b``.  Large-star and small-star
    steps alternate: each joins nodes to the smallest neighbour known so far,
    until every node hangs directly under its root.  Only a count and a
    checksum of the links reach the driver.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("a"),
                                          F.least("a", "b").alias("b")).distinct()
    seen = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        # large star: every larger neighbour moves under the smallest one
        large = (both.join(least, "a").filter("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        # small star: a node's smaller neighbours move under the smallest of them
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = large.join(least, "a")
        edges = (joined.filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.select("a", F.col("m").alias("b"))).distinct().checkpoint())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        seen = state
