"""Properties over many random graphs, counted side by side in one Spark job, and plan checks."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from trigon.operators.edges import canonical_edges, distinct_edges
from trigon.operators.triangles import TrianglePlan
from trigon.plans import follow_graph


def brute(edges):
    adj = {}
    for u, v in edges:
        if u is not None and v is not None and u != v:
            adj.setdefault(u, set()).add(v)
            adj.setdefault(v, set()).add(u)
    return sum(1 for a, b, c in combinations(sorted(adj), 3) if b in adj[a] and c in adj[a] and c in adj[b])


def counts_by_graph(spark, graphs):
    rows = [(g, s, d) for g, edges in enumerate(graphs) for s, d in edges]
    df = spark.createDataFrame(rows, "g int, src long, dst long")
    edges = distinct_edges(canonical_edges(df, carry=["g"]), by=["g"])
    got = {r.g: r.n_triangles for r in TrianglePlan(edges, by=["g"]).count().collect()}
    return [got.get(g, 0) for g in range(len(graphs))]


ids = st.integers(min_value=-3, max_value=9)
graph = st.lists(st.tuples(ids, ids), max_size=40)


@settings(max_examples=3, deadline=None)
@given(st.lists(graph, min_size=1, max_size=25))
def test_count_equals_brute_force(spark, graphs):
    assert counts_by_graph(spark, graphs) == [brute(g) for g in graphs]


def test_count_is_invariant_under_reversal_duplication_and_relabelling(spark):
    rng = random.Random(5)
    graphs = []
    for _ in range(20):
        n = rng.randint(3, 12)
        graphs.append([(rng.randrange(n), rng.randrange(n)) for _ in range(rng.randint(0, 40))])
    variants = []
    for g in graphs:
        perm = list(range(12))
        rng.shuffle(perm)
        variants.append([(d, s) for s, d in g])
        variants.append(g + g[: len(g) // 2])
        variants.append([(perm[s] * 1_000_000_007 - 5, perm[d] * 1_000_000_007 - 5) for s, d in g])
    base = counts_by_graph(spark, graphs)
    varied = counts_by_graph(spark, variants)
    assert varied == [c for c in base for _ in range(3)]


def test_complete_and_bipartite_graphs(spark):
    complete = [[(i, j) for i in range(n) for j in range(i + 1, n)] for n in range(1, 9)]
    bipartite = [[(2 * i, 2 * j + 1) for i in range(n) for j in range(n)] for n in range(1, 6)]
    got = counts_by_graph(spark, complete + bipartite)
    assert got[: len(complete)] == [n * (n - 1) * (n - 2) // 6 for n in range(1, 9)]
    assert got[len(complete):] == [0] * len(bipartite)


PLAN_FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


@pytest.mark.parametrize(
    "name",
    ["triangle_count", "triangle_count_keep_loops", "edge_support", "vertex_triangle_counts", "graph_summary", "wedges"],
)
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, name):
    df = getattr(follow_graph, name)(spark, tables_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in PLAN_FORBIDDEN:
        assert op not in plan


def test_scan_prunes_columns(spark):
    df = follow_graph.triangle_count(spark, tables_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line or "ReadSchema" in line]
    assert scans
    assert all("followed_at" not in line and "context" not in line for line in scans)


def test_hot_vertices_are_salted(spark):
    # One hub holds most edges; with a small per-task budget the hub is split over salts.
    spark.conf.set("trigon.skew.rowsPerTask", "5")
    try:
        hub = [(0, i) for i in range(1, 60)] + [(i, i + 1) for i in range(1, 59)]
        df = spark.createDataFrame(hub, "src long, dst long")
        edges = distinct_edges(canonical_edges(df))
        plan = TrianglePlan(edges)
        hot = plan.hot.collect()
        assert hot and hot[0][0] == 0 and hot[0][1] > 1
        assert plan.count().collect()[0][0] == brute(hub)
    finally:
        spark.conf.set("trigon.skew.rowsPerTask", "40")


def test_array_bound_under_degree_order(spark):
    edges = follow_graph.graph_edges(spark, tables_dir("sf0.01"))
    m = edges.count()
    longest = TrianglePlan(edges).adjacency().agg(F.max(F.size("nbrs"))).collect()[0][0]
    assert longest <= (2 * m) ** 0.5


def test_top_ten_is_limited_per_task_before_the_shuffle(spark):
    df = follow_graph.friend_recommendations(spark, tables_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") >= 2
