"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Each pass points every node and its neighbours at the smallest node among
    them, which about halves the depth of the remaining trees.  Links only
    move, so a pass keeps the table's size, and a node with many neighbours
    costs one aggregated row plus a join that Spark may split.  Ends when a
    pass changes nothing.
    """
    tree = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        # Larger neighbours move to the smallest neighbour of the node between them.
        both = tree.unionAll(tree.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Smaller neighbours, and the node itself, move to the smallest of them.
        small = large.groupBy("a").agg(F.min("b").alias("m"))
        moved = (large.join(small, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionAll(small.select("a", F.col("m").alias("b"))).distinct())
        tree = stored(moved)
        # Sums of hashes tell whether the set of links is the one before.
        now = tree.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = tree.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return tree.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)
