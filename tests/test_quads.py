"""Four-cliques and four-cycles against plain enumeration."""

from __future__ import annotations

from collections import Counter
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tests.graphs import edge_frame, hub_graph, neighbours, random_graph
from tests.test_pairs import shuffled_rows
from trigon.operators.quads import four_clique_counts, four_cycle_counts
from trigon.plans import follow_graph


def plain_cliques(edges) -> dict[int, int]:
    near = neighbours(edges)
    found = Counter({x: 0 for x in near})
    for u, v in edges:
        for a, b in combinations(sorted(x for x in near[u] & near[v] if x > v), 2):
            if b in near[a]:
                found.update((u, v, a, b))
    return dict(found)


def plain_cycles(edges) -> dict[int, int]:
    """Each pair of opposite corners, by its number of common neighbours."""
    near = neighbours(edges)
    return {a: sum(w * (w - 1) // 2 for w in Counter(c for b in near[a] for c in near[b] if c != a).values()) for a in near}


GRAPHS = [random_graph(1), random_graph(2), random_graph(3, 22), hub_graph(4), {(1, 2), (2, 3), (3, 4), (1, 4)}]


@pytest.mark.parametrize("edges", GRAPHS)
def test_four_cliques(spark, edges):
    got = {r.vertex: r.n_four_cliques for r in four_clique_counts(edge_frame(spark, edges)).collect()}
    assert got == plain_cliques(edges)


@pytest.mark.parametrize("edges", GRAPHS)
def test_four_cycles(spark, edges):
    got = {r.vertex: r.n_four_cycles for r in four_cycle_counts(edge_frame(spark, edges)).collect()}
    assert got == plain_cycles(edges)


@pytest.fixture
def whole_keys(spark):
    """No vertex counts as hot, so no list is split."""
    before = spark.conf.get("trigon.skew.rowsPerTask")
    spark.conf.set("trigon.skew.rowsPerTask", "1000000")
    yield
    spark.conf.set("trigon.skew.rowsPerTask", before)


def test_paths_of_rings_travel_as_lists(spark, whole_keys):
    # every one of 60 vertices is joined to 60 others, so there are far more paths than edges
    edges = spark.range(60).crossJoin(spark.range(100, 160).withColumnRenamed("id", "v")).select(F.col("id").alias("u"), "v")
    found = four_cycle_counts(edges)
    assert shuffled_rows(found) < 60 * 60 * 20
    assert {r.n_four_cycles for r in found.collect()} == {59 * 60 * 59 // 2}


def test_plain_cycles_are_rings():
    near = neighbours(GRAPHS[0])
    rings = Counter(x for ring in permutations(near, 4) if all(b in near[a] for a, b in zip(ring, ring[1:] + ring[:1])) for x in ring)
    assert {x: n // 8 for x, n in rings.items()} == {x: n for x, n in plain_cycles(GRAPHS[0]).items() if n}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_follow_graph(spark, dataset):
    tables = tables_dir(dataset)
    edges = {(r.u, r.v) for r in follow_graph.graph_edges(spark, tables).collect()}
    assert {r.vertex: r.n_four_cliques for r in follow_graph.four_clique_counts(spark, tables).collect()} == plain_cliques(edges)
    assert {r.vertex: r.n_four_cycles for r in follow_graph.four_cycle_counts(spark, tables).collect()} == plain_cycles(edges)
