"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.shared import write_shared


def components(edges: DataFrame) -> DataFrame:
    """The component of every node in `edges` (columns a and b): node and root, its smallest node.

    Each round every node takes the smallest root among its neighbours' roots,
    then that node's own root, until no root changes. Rounds grow with the
    logarithm of a component's width. Every join reads tables in shared
    storage on both sides, so that Spark can split the partition of a node with many edges.
    """
    both = edges.where("a <> b").select("a", "b").union(edges.where("a <> b").select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = write_shared(both.distinct(), "edges")
    roots = write_shared(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")), "roots")
    while True:
        near = both.join(roots.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        near = near.join(roots, "node").select("node", "root", F.least("near", "root").alias("near"))
        jump = roots.select(F.col("node").alias("near"), F.col("root").alias("far"))
        moved = near.join(jump, "near", "left").select("node", F.col("root").alias("old"), F.least("near", "far").alias("root"))
        moved = write_shared(moved, "roots")
        roots = moved.select("node", "root")
        if moved.where("root <> old").isEmpty():
            return roots
