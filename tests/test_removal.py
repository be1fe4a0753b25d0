"""Removing vertices from a stored graph."""

from __future__ import annotations

from itertools import combinations

import pytest

from tests.graphs import edge_frame, hub_graph, neighbours, random_graph
from trigon.plans import removal
from trigon.storage import scratch_path


def counts(edges, vertices) -> dict[int, int]:
    near = neighbours(edges)
    return {x: sum(b in near[a] for a, b in combinations(near[x], 2)) for x in vertices}


def stored(spark, path) -> tuple[set, dict[int, int]]:
    edges = {(r.u, r.v) for r in spark.read.parquet(f"{path}/edges").collect()}
    return edges, {r.vertex: r.n_triangles for r in spark.read.parquet(f"{path}/vertices").collect()}


@pytest.mark.parametrize("edges, gone", [(random_graph(5), {0, 3}), (hub_graph(6), {0, 9, 21, 777}), (hub_graph(7), {20})])
def test_counts_after_removals_equal_a_new_count(spark, edges, gone):
    root = scratch_path(spark, "test-removal")
    removal.store_counts(edge_frame(spark, edges), root)
    everyone = set(neighbours(edges))
    leaving = spark.createDataFrame([(x,) for x in [*gone, *gone]], "vertex long")
    path = removal.remove_vertices(spark, root, leaving)
    left = {e for e in edges if not gone & set(e)}
    assert stored(spark, path) == (left, counts(left, everyone - gone))
    assert removal.remove_vertices(spark, root, leaving) == path
    more = removal.remove_vertices(spark, root, spark.createDataFrame([(1,)], "vertex long"))
    left = {e for e in left if 1 not in e}
    assert stored(spark, more) == (left, counts(left, everyone - gone - {1}))
