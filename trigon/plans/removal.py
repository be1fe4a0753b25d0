"""Taking accounts out of a stored graph.

The store keeps the distinct edges and the number of triangles of every vertex, as versions
that hold both. Removing accounts takes away their edges, and from every other
account the triangles it shared with them; only those triangles are looked up, not
the whole graph. Accounts that the store no longer has change nothing, so a removal can be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigon.operators.edges import vertex_degrees
from trigon.operators.incremental import triangles_with_new_edges
from trigon.operators.skew import fixed_hot_keys, salted_join
from trigon.operators.triangles import TrianglePlan, vertex_triangle_counts
from trigon.plans.follow_graph import graph_edges, table
from trigon.storage import latest_version, mark_done, new_version_path, scratch_path


def _write(spark: SparkSession, root: str, edges: DataFrame, counts: DataFrame) -> str:
    path = new_version_path(root)
    edges.select("u", "v").write.parquet(f"{path}/edges")
    counts.select("vertex", "n_triangles").write.parquet(f"{path}/vertices")
    mark_done(spark, path)
    return path


def store_counts(edges: DataFrame, root: str) -> str:
    """Store distinct edges and each vertex's triangle count as a new version under ``root``."""
    plan = TrianglePlan(edges)
    return _write(edges.sparkSession, root, edges, vertex_triangle_counts(edges, plan.listing(), plan.degrees))


def remove_vertices(spark: SparkSession, root: str, vertices: DataFrame) -> str:
    """Take ``vertices`` (column ``vertex``) and their edges out of the store; return the current version's path.

    Other vertices stay, even if they are left without an edge. If the store has none of
    ``vertices``, it keeps its version.
    """
    current = latest_version(spark, root)
    edges, counts = (spark.read.parquet(f"{current}/{part}") for part in ("edges", "vertices"))
    removed = counts.join(vertices.select("vertex").distinct(), "vertex", "left_semi").select("vertex")
    if removed.isEmpty():
        return current
    hot = fixed_hot_keys(vertex_degrees(edges), "vertex", "degree")
    marked = edges
    for end, other in (("u", "v"), ("v", "u")):
        gone = removed.select(F.col("vertex").alias(end), F.lit(True).alias(f"{end}_gone"))
        marked = salted_join(marked, gone, end, hot, [other], "left")
    leaves = F.col("u_gone").isNotNull() | F.col("v_gone").isNotNull()
    kept, lost = marked.where(~leaves).select("u", "v"), marked.where(leaves).select("u", "v")
    corners = triangles_with_new_edges(kept, lost, hot=hot).select(F.explode(F.array("a", "b", "c")).alias("vertex"))
    fewer = corners.groupBy("vertex").agg(F.count(F.lit(1)).alias("lost"))
    left = counts.join(removed, "vertex", "left_anti").join(fewer, "vertex", "left")
    return _write(spark, root, kept, left.select("vertex", (F.col("n_triangles") - F.coalesce("lost", F.lit(0))).alias("n_triangles")))


def remove_suspended_accounts(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """``(vertex, n_triangles_before, n_triangles_after)`` of every vertex that stays when suspended accounts go.

    The graph is stored first if ``store`` has no version yet.
    """
    root = store if store is not None else scratch_path(spark, "account-store")
    before = latest_version(spark, root) or store_counts(graph_edges(spark, tables), root)
    suspended = table(spark, tables, "accounts").where("status = 'suspended'").select(F.col("user_id").alias("vertex"))
    after = remove_vertices(spark, root, suspended)
    counts = lambda path, name: spark.read.parquet(f"{path}/vertices").select("vertex", F.col("n_triangles").alias(name))
    return counts(after, "n_triangles_after").join(counts(before, "n_triangles_before"), "vertex").select(
        "vertex", "n_triangles_before", "n_triangles_after"
    )
