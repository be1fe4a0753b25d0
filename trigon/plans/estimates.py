"""Approximate statistics of the follow graph.

The triangle estimates sample the closing step of the exact count; see
``trigon.operators.approx`` for the design and its error. The sampling rates
here were chosen so that the estimates meet their stated accuracy on graphs of
a few tens of thousands of edges; larger graphs meet it at lower rates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trigon.operators import approx as A
from trigon.plans.follow_graph import follows, graph_edges
from trigon.sources.follows import follow_pairs

# Global count: within 5% in at least 19 of 20 seeds.
COUNT_FRACTION = 0.25
COUNT_DENSE_SIZE = 32
# Per-vertex counts: 95% of vertices with 100+ triangles within 20%, mean error under 10 below.
VERTEX_FRACTION = 0.6
VERTEX_DENSE_SIZE = 12


def approx_triangle_count(spark: SparkSession, tables: str, seed: int = 0) -> DataFrame:
    """``(n_triangles_estimate)`` of the follow graph."""
    return A.approx_triangle_count(graph_edges(spark, tables), COUNT_FRACTION, seed, COUNT_DENSE_SIZE)


def approx_transitivity(spark: SparkSession, tables: str, seed: int = 0) -> DataFrame:
    """``(transitivity_estimate)``: estimated share of connected triples that are closed."""
    return A.approx_transitivity(graph_edges(spark, tables), COUNT_FRACTION, seed, COUNT_DENSE_SIZE)


def approx_vertex_triangle_counts(spark: SparkSession, tables: str, seed: int = 0) -> DataFrame:
    """``(vertex, n_triangles_estimate)`` for every vertex of the follow graph."""
    return A.approx_vertex_triangle_counts(graph_edges(spark, tables), VERTEX_FRACTION, seed, VERTEX_DENSE_SIZE)


def approx_edge_count(spark: SparkSession, tables: str) -> DataFrame:
    """``(n_edges_estimate)``: distinct undirected edges, without a full deduplication."""
    return A.approx_edge_count(follow_pairs(follows(spark, tables)))
