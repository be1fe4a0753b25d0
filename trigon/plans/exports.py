"""Jobs that write the follow graph out: edge tables, edge lists and key/value counts.

Each job writes to ``output`` and returns what it wrote, read back. Without an
``output`` the job writes to a new folder under the session's checkpoint
directory. Text outputs go to a new folder and fail if it exists; table outputs
are versioned, so a rebuild replaces the table as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigon.plans import follow_graph
from trigon.plans.edge_text import crawl_edges
from trigon.sources import follows as FS
from trigon.sources import text as P
from trigon.storage import read_latest, scratch_path, write_version


def _out(spark: SparkSession, output: str | None, name: str) -> str:
    return output if output is not None else scratch_path(spark, name)


def edge_count_records(spark: SparkSession, tables: str) -> DataFrame:
    """``(key, value)``: per-edge credited triangle counts keyed by 'u,v'."""
    per_edge = follow_graph.edge_triangle_counts(spark, tables)
    return per_edge.select(F.concat_ws(",", "u", "v").alias("key"), F.col("n_triangles").alias("value"))


def write_key_values(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write per-edge counts as ``u,v<TAB>n`` lines and return the lines read back as ``value``."""
    path = _out(spark, output, "edge-counts")
    P.write_key_values(edge_count_records(spark, tables), path)
    return P.scan_lines(spark, path)


def read_key_values(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write per-edge counts as key/value text, then load them back as ``(key, value)``."""
    path = _out(spark, output, "edge-counts")
    P.write_key_values(edge_count_records(spark, tables), path)
    return P.read_key_values(spark, path)


def export_edge_list(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write the distinct edges as ``u v`` lines, the edge-list input format, and return them as ``line``."""
    path = _out(spark, output, "edge-list")
    edges = follow_graph.graph_edges(spark, tables)
    P.write_lines(edges.select(F.concat_ws(" ", "u", "v").alias("value")), path)
    return P.scan_lines(spark, path).select(F.col("value").alias("line"))


def build_edge_table(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Build the edge table as a new version under ``output`` and return the current version."""
    root = _out(spark, output, "edge-table")
    write_version(FS.follow_edge_table(follow_graph.follows(spark, tables)), root)
    return read_latest(spark, root)


def clean_follow_events(
    spark: SparkSession, tables: str, output: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Write clean events and rejected rows (with a reason); return the clean table read back."""
    clean, rejected = FS.clean_follow_events(follow_graph.follows(spark, tables))
    clean_path = _out(spark, output, "clean-follows")
    rejected.write.mode("errorifexists").parquet(_out(spark, quarantine, "rejected-follows"))
    clean.write.mode("errorifexists").parquet(clean_path)
    return spark.read.parquet(clean_path)


def merge_edge_sources(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """``(u, v, in_follows, n_folders)``: the edges of the follow log and of the crawled files in one table.

    ``n_folders`` counts the crawl folders that have the edge. The table is written as a new version under
    ``output``, which replaces the one before as a whole. A bad id in a crawled line fails the job, and
    then the version before stays current.
    """
    root = _out(spark, output, "merged-edges")
    crawled = crawl_edges(follow_graph.table(spark, tables, "edge_lines")).groupBy("u", "v").agg(F.count(F.lit(1)).alias("n_folders"))
    followed = follow_graph.graph_edges(spark, tables).withColumn("in_follows", F.lit(True))
    merged = followed.join(crawled, ["u", "v"], "full").select(
        "u", "v", F.coalesce("in_follows", F.lit(False)).alias("in_follows"), F.coalesce("n_folders", F.lit(0)).cast("long").alias("n_folders")
    )
    write_version(merged, root)
    return read_latest(spark, root)
