"""Jobs over edge-list text held in tables of lines.

``edge_lines`` holds crawled edge-list files and ``upload_lines`` files uploaded by
users, one row per line with the file's ``path`` and the ``line_no``. The token
rules are those of ``trigon.functions.text``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigon.functions.text import LINE_BAD, LINE_EDGE, LINE_SKIPPED
from trigon.operators.edges import canonical_edges, distinct_edges
from trigon.operators.triangles import TrianglePlan
from trigon.plans.follow_graph import table
from trigon.sources import text as P
from trigon.storage import scratch_path


def folder_of(path: F.Column) -> F.Column:
    """A file's folder: its path up to the last '/'."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def parse_edges(spark: SparkSession, tables: str) -> DataFrame:
    """``(src, dst)`` for every edge line of ``edge_lines``; a bad id fails the job."""
    return P.parse_edges(table(spark, tables, "edge_lines").select(F.col("line").alias("value")))


def classify_uploads(spark: SparkSession, tables: str) -> DataFrame:
    """``upload_lines`` with each line's ``kind`` and, for edge lines, ``src`` and ``dst``."""
    return P.classify_edge_lines(table(spark, tables, "upload_lines"), "line")


def validate_edge_uploads(spark: SparkSession, tables: str) -> DataFrame:
    """Per uploaded file: line counts by kind, the first bad line and whether it can be counted."""
    c = classify_uploads(spark, tables)
    per_file = c.groupBy("path").agg(
        F.count(F.lit(1)).cast("long").alias("n_lines"),
        F.count_if(F.col("kind") == LINE_SKIPPED).cast("long").alias("n_skipped"),
        F.count_if(F.col("kind") == LINE_EDGE).cast("long").alias("n_edges"),
        F.count_if(F.col("kind") == LINE_BAD).cast("long").alias("n_bad"),
        F.min(F.when(F.col("kind") == LINE_BAD, F.col("line_no"))).cast("long").alias("first_bad_line"),
    )
    return per_file.withColumn("valid", F.col("n_bad") == 0)


def parse_edges_quarantine(spark: SparkSession, tables: str, quarantine: str | None = None) -> DataFrame:
    """``(path, line_no, src, dst)`` for every upload edge line; bad lines go to ``quarantine``.

    The quarantine table (Parquet, ``path, line_no, line``) is written before this
    returns; the job never fails because of a bad line. Good lines are kept even
    when their file has bad ones.
    """
    good, bad = P.split_edge_lines(table(spark, tables, "upload_lines"), "line")
    target = quarantine if quarantine is not None else scratch_path(spark, "upload-quarantine")
    bad.select("path", "line_no", "line").write.mode("errorifexists").parquet(target)
    return good.select("path", "line_no", "src", "dst")


def upload_triangle_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per uploaded file: valid, distinct edges and triangles; counts are null for invalid files.

    Every file is counted as its own graph in one plan keyed by path. Validity is
    joined only at the end, one row per path on each side, so a very large file
    never becomes a hot join key.
    """
    c = classify_uploads(spark, tables)
    validity = c.groupBy("path").agg((F.count_if(F.col("kind") == LINE_BAD) == 0).alias("valid"))
    edges = distinct_edges(canonical_edges(c.where(F.col("kind") == LINE_EDGE), carry=["path"]), by=["path"])
    n_edges = edges.groupBy("path").agg(F.count(F.lit(1)).cast("long").alias("n_edges"))
    n_tri = TrianglePlan(edges, by=["path"]).count()
    joined = validity.join(n_edges, "path", "left").join(n_tri, "path", "left")
    return joined.select(
        "path",
        "valid",
        F.when(F.col("valid"), F.coalesce(F.col("n_edges"), F.lit(0))).cast("long").alias("n_edges"),
        F.when(F.col("valid"), F.coalesce(F.col("n_triangles"), F.lit(0))).cast("long").alias("n_triangles"),
    )


def crawl_edges(lines: DataFrame, path: str = "path", line: str = "line") -> DataFrame:
    """``(folder, u, v)``: the distinct edges of each folder of edge-list files; a bad id fails the job."""
    parsed = P.parse_edges(lines.withColumn("folder", folder_of(F.col(path))), line, keep=["folder"])
    return distinct_edges(canonical_edges(parsed, carry=["folder"]), by=["folder"])


def triangle_count_per_folder(lines: DataFrame, path: str = "path", line: str = "line") -> DataFrame:
    """``(folder, n_edges, n_triangles)``: each folder of edge-list files counted as its own graph.

    A bad id anywhere fails the job. All folders are counted side by side in one
    plan keyed by folder; folders whose files hold no edge report zeros.
    """
    folders = lines.select(folder_of(F.col(path)).alias("folder")).distinct()
    edges = crawl_edges(lines, path, line)
    n_edges = edges.groupBy("folder").agg(F.count(F.lit(1)).cast("long").alias("n_edges"))
    n_tri = TrianglePlan(edges, by=["folder"]).count()
    return folders.join(n_edges, "folder", "left").join(n_tri, "folder", "left").select(
        "folder",
        F.coalesce(F.col("n_edges"), F.lit(0)).cast("long").alias("n_edges"),
        F.coalesce(F.col("n_triangles"), F.lit(0)).cast("long").alias("n_triangles"),
    )


def triangle_count_per_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """``(folder, n_edges, n_triangles)`` for each crawl snapshot folder of ``edge_lines``."""
    return triangle_count_per_folder(table(spark, tables, "edge_lines"))
