"""Folding a new batch of follows into a stored graph.

The store holds the distinct edges with their support (triangles per edge) as
versioned Parquet. Merging a batch adds the edges not yet stored and raises the
support of every edge of each triangle those new edges close; the result is
written as a new version. A batch whose edges are all stored changes nothing, so
merging the same batch twice is a no-op.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigon.operators import triangles as T
from trigon.operators.edges import undirected_edges
from trigon.operators.incremental import triangles_with_new_edges
from trigon.operators.metrics import combine_scalars
from trigon.plans.follow_graph import follows
from trigon.sources.follows import follow_pairs
from trigon.storage import latest_version, scratch_path, write_version

DEFAULT_SPLIT = datetime.datetime(2026, 6, 1, tzinfo=datetime.timezone.utc)


def store_graph(edges: DataFrame, root: str) -> str:
    """Store distinct edges with their support as a new version under ``root``."""
    return write_version(T.edge_support(edges), root)


def merge_edges(spark: SparkSession, root: str, batch_edges: DataFrame) -> str:
    """Merge distinct edges into the store under ``root``; return the current version's path."""
    current_path = latest_version(spark, root)
    current = spark.read.parquet(current_path)
    new = batch_edges.select("u", "v").join(current.select("u", "v"), ["u", "v"], "left_anti")
    if new.isEmpty():
        return current_path
    closed = triangles_with_new_edges(current.select("u", "v"), new)
    sides = closed.select(
        F.explode(
            F.array(
                F.struct(F.col("a").alias("u"), F.col("b").alias("v")),
                F.struct(F.col("a").alias("u"), F.col("c").alias("v")),
                F.struct(F.col("b").alias("u"), F.col("c").alias("v")),
            )
        ).alias("e")
    ).select("e.u", "e.v")
    added = sides.groupBy("u", "v").agg(F.count(F.lit(1)).alias("added"))
    merged = (
        current.select("u", "v", "support")
        .unionByName(new.select("u", "v", F.lit(0).cast("long").alias("support")))
        .join(added, ["u", "v"], "left")
        .select("u", "v", (F.col("support") + F.coalesce(F.col("added"), F.lit(0))).cast("long").alias("support"))
    )
    return write_version(merged, root)


def graph_totals(spark: SparkSession, path: str, prefix: str) -> dict[str, DataFrame]:
    """Edge and triangle counts of a stored version, as one-row parts named with ``prefix``."""
    stored = spark.read.parquet(path)
    return {
        f"n_edges_{prefix}": stored.agg(F.count(F.lit(1))),
        f"n_triangles_{prefix}": stored.agg(F.expr("coalesce(sum(support), 0L) div 3")),
    }


def incremental_triangle_count(
    spark: SparkSession,
    tables: str,
    store: str | None = None,
    split: datetime.datetime = DEFAULT_SPLIT,
) -> DataFrame:
    """Counts before and after merging the follows that arrived from ``split`` on.

    Rows that arrived before ``split`` form the stored base (built if ``store`` has
    no version yet); the rest are the new batch. Returns one row
    ``(n_edges_before, n_triangles_before, n_edges_after, n_triangles_after)``.
    """
    root = store if store is not None else scratch_path(spark, "graph-store")
    f = follows(spark, tables)
    cut = F.timestamp_micros(F.lit(int(split.timestamp() * 1_000_000)))
    if latest_version(spark, root) is None:
        store_graph(undirected_edges(follow_pairs(f.where(F.col("ingested_at") < cut))), root)
    before = latest_version(spark, root)
    after = merge_edges(spark, root, undirected_edges(follow_pairs(f.where(F.col("ingested_at") >= cut))))
    return combine_scalars({**graph_totals(spark, before, "before"), **graph_totals(spark, after, "after")})
