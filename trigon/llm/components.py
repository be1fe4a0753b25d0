"""Connected components of an edge table that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigon.storage import cut_lineage


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b: long), where root is the lowest node reachable.

    Each round passes every node's root to its neighbours and then replaces roots by their
    own roots, so the number of rounds grows with the logarithm of the longest path.
    Results are written each round. No edges: no rows.
    """
    both = cut_lineage(edges.select("a", "b").union(edges.select("b", "a")).where("a IS NOT NULL AND b IS NOT NULL AND a != b").distinct())
    known = cut_lineage(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m")).select("node", F.least("node", "m").alias("root")))
    while True:
        offered = both.join(known, F.col("a") == F.col("node")).groupBy("b").agg(F.min("root").alias("offer"))
        better = known.join(offered, F.col("node") == F.col("b")).select("node", F.least("root", "offer").alias("new"), F.col("root").alias("old"))
        above = known.select(F.col("node").alias("above"), F.col("root").alias("top"))
        after = cut_lineage(better.join(above, F.col("new") == F.col("above")).select("node", F.least("new", "top").alias("root"), "old"))
        changed = not after.where("root != old").isEmpty()
        known = after.drop("old")
        if not changed:
            return known
