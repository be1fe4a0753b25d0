"""Approximate graph statistics for when exact counts cost too much.

Triangle estimates sample the closing step of the exact plan
(``trigon.operators.triangles``), which is its superlinear part. Every edge still
takes part in the degree-ordered adjacency, so no edge or time range is set aside;
only the intersections are sampled. An oriented edge ``a -> b`` is kept with
probability ``p_e``: always when ``a`` has at least ``dense_size`` out-neighbours
(such edges can close many triangles and dominate the variance), and with
probability ``fraction`` otherwise. Each triangle found at a kept edge counts
``1 / p_e`` (Horvitz-Thompson), so the estimates are unbiased, exactly 0 for a
graph without triangles, and repeatable for a fixed ``seed``: the draw is a hash
of the edge and the seed.

With ``X_e`` the triangles closed at edge ``e``, the relative standard error of
the count is ``sqrt((1 - p) / p * sum(X_e^2)) / T`` over the sampled stratum; it
falls as the graph grows, so large graphs can use a small ``fraction``.

Distinct edges are estimated with HyperLogLog++ over a hash of the canonical
pair, aggregated per task, so no shuffle of the edges is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trigon.operators.edges import canonical_edges
from trigon.operators.metrics import combine_scalars, wedge_counts
from trigon.operators.skew import salted_join
from trigon.operators.triangles import TrianglePlan

DEFAULT_FRACTION = 0.25
DEFAULT_DENSE_SIZE = 32
HASH_BUCKETS = 1 << 30


def _keep_probability(fraction: float, dense_size: int) -> Column:
    return F.when(F.size("nbrs") >= F.lit(dense_size), F.lit(1.0)).otherwise(F.lit(float(fraction)))


def sampled_closing_sets(
    plan: TrianglePlan, fraction: float = DEFAULT_FRACTION, seed: int = 0, dense_size: int = DEFAULT_DENSE_SIZE
) -> DataFrame:
    """``(a, b, common, weight)`` for the sampled oriented edges; ``weight = 1 / p_e``."""
    if not 0.0 < fraction <= 1.0:
        raise ValueError("fraction must be in (0, 1]")
    adj = plan.adjacency().where(F.col("a").isNotNull())
    tails = adj.select("a", "nbrs", F.explode("nbrs").alias("b")).withColumn(
        "p", _keep_probability(fraction, dense_size)
    )
    draw = F.pmod(F.xxhash64("a", "b", F.lit(seed)), F.lit(HASH_BUCKETS)).cast("double") / F.lit(float(HASH_BUCKETS))
    kept = tails.where(draw < F.col("p"))
    heads = adj.select(F.col("a").alias("b"), F.col("nbrs").alias("nbrs_b"))
    joined = salted_join(kept, heads, "b", plan.hot, ["a"])
    return joined.select(
        "a", "b", F.array_intersect("nbrs", "nbrs_b").alias("common"), (F.lit(1.0) / F.col("p")).alias("weight")
    )


def approx_triangle_count(
    edges: DataFrame, fraction: float = DEFAULT_FRACTION, seed: int = 0, dense_size: int = DEFAULT_DENSE_SIZE
) -> DataFrame:
    """One row ``n_triangles_estimate`` for a distinct edge table."""
    sampled = sampled_closing_sets(TrianglePlan(edges), fraction, seed, dense_size)
    return sampled.agg(
        F.coalesce(F.sum(F.size("common") * F.col("weight")), F.lit(0.0)).cast("double").alias("n_triangles_estimate")
    )


def approx_transitivity(
    edges: DataFrame, fraction: float = DEFAULT_FRACTION, seed: int = 0, dense_size: int = DEFAULT_DENSE_SIZE
) -> DataFrame:
    """One row ``transitivity_estimate``: ``3 T / W`` with ``T`` estimated and ``W`` exact, within [0, 1]."""
    plan = TrianglePlan(edges)
    sampled = sampled_closing_sets(plan, fraction, seed, dense_size)
    t = sampled.agg(F.coalesce(F.sum(F.size("common") * F.col("weight")), F.lit(0.0)).alias("t"))
    w = plan.degrees.agg(F.coalesce(F.sum(wedge_counts(plan.degrees)), F.lit(0)).cast("double").alias("w"))
    totals = combine_scalars({"t": t, "w": w}, dtype="double")
    ratio = F.lit(3.0) * F.col("t") / F.col("w")
    return totals.select(
        F.when(F.col("w") > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), ratio))).alias("transitivity_estimate")
    )


def approx_vertex_triangle_counts(
    edges: DataFrame, fraction: float = DEFAULT_FRACTION, seed: int = 0, dense_size: int = DEFAULT_DENSE_SIZE
) -> DataFrame:
    """``(vertex, n_triangles_estimate)`` for every vertex, 0 when no sampled triangle holds it."""
    plan = TrianglePlan(edges)
    sampled = sampled_closing_sets(plan, fraction, seed, dense_size)
    found = sampled.select("a", "b", "weight", F.explode("common").alias("c"))
    corners = found.select(F.explode(F.array("a", "b", "c")).alias("vertex"), "weight")
    per_vertex = corners.groupBy("vertex").agg(F.sum("weight").alias("n"))
    return plan.degrees.select("vertex").join(per_vertex, "vertex", "left").select(
        "vertex", F.coalesce(F.col("n"), F.lit(0.0)).cast("double").alias("n_triangles_estimate")
    )


def approx_edge_count(pairs: DataFrame, src: str = "src", dst: str = "dst", log_size: int = 16) -> DataFrame:
    """One row ``n_edges_estimate``: distinct undirected non-loop edges, from a HyperLogLog sketch.

    Repeats and reverse directions hash to the same canonical pair, so they do not
    raise the estimate. A sketch of ``2 ** log_size`` counters has a relative standard
    error of about ``0.9 / 2 ** (log_size / 2)``, under 0.4% by default.
    """
    canon = canonical_edges(pairs, src, dst)
    sketch = F.hll_sketch_agg(F.xxhash64("u", "v"), F.lit(log_size))
    return canon.agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias("n_edges_estimate"))
