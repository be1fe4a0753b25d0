"""Accuracy of the approximate statistics against the exact jobs."""

from __future__ import annotations

from tests.conftest import tables_dir
from trigon.operators import approx as A
from trigon.plans import estimates, follow_graph


def exact_triangles(spark, tables):
    return follow_graph.triangle_count(spark, tables).collect()[0][0]


def test_triangle_estimate_within_five_percent(spark):
    tables = tables_dir("sf0.01")
    exact = exact_triangles(spark, tables)
    hits = 0
    for seed in range(20):
        est = estimates.approx_triangle_count(spark, tables, seed).collect()[0][0]
        hits += abs(est - exact) <= 0.05 * exact
    assert hits >= 19


def test_fixed_seed_repeats(spark):
    tables = tables_dir("sf0.001")
    first = estimates.approx_triangle_count(spark, tables, 7).collect()
    assert estimates.approx_triangle_count(spark, tables, 7).collect() == first


def test_no_triangles_gives_zero(spark):
    # A bipartite graph: even ids follow odd ids only.
    pairs = spark.createDataFrame([(2 * i, 2 * j + 1) for i in range(30) for j in range(i % 7, 20)], "src long, dst long")
    edges = pairs.selectExpr("least(src, dst) AS u", "greatest(src, dst) AS v").distinct()
    for seed in range(3):
        assert A.approx_triangle_count(edges, seed=seed).collect()[0][0] == 0.0
        assert A.approx_transitivity(edges, seed=seed).collect()[0][0] == 0.0


def test_transitivity_estimate(spark):
    tables = tables_dir("sf0.01")
    exact = follow_graph.graph_summary(spark, tables).select("transitivity").collect()[0][0]
    hits = 0
    for seed in range(5):
        est = estimates.approx_transitivity(spark, tables, seed).collect()[0][0]
        assert 0.0 <= est <= 1.0
        hits += abs(est - exact) <= 0.05 * exact
    assert hits >= 5


def test_vertex_estimates(spark):
    tables = tables_dir("sf0.01")
    exact = {r[0]: r[1] for r in follow_graph.vertex_triangle_counts(spark, tables).collect()}
    big = [v for v, t in exact.items() if t >= 100]
    small = [v for v, t in exact.items() if t < 100]
    for seed in range(3):
        est = {r[0]: r[1] for r in estimates.approx_vertex_triangle_counts(spark, tables, seed).collect()}
        assert set(est) == set(exact)
        assert min(est.values()) >= 0
        within = sum(abs(est[v] - exact[v]) <= 0.2 * exact[v] for v in big) / len(big)
        mae = sum(abs(est[v] - exact[v]) for v in small) / len(small)
        assert within >= 0.95
        assert mae <= 10


def test_edge_count_estimate(spark):
    for name in ["sf0.01", "odd"]:
        tables = tables_dir(name)
        exact = follow_graph.distinct_edges(spark, tables).count()
        est = estimates.approx_edge_count(spark, tables).collect()[0][0]
        assert abs(est - exact) <= 0.02 * exact
