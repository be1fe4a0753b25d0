"""Core numbers against peeling."""

from __future__ import annotations

import pytest

from tests.conftest import tables_dir
from tests.graphs import edge_frame, hub_graph, neighbours, random_graph
from trigon.operators.cores import core_numbers
from trigon.plans import follow_graph


def peeled(edges) -> dict[int, int]:
    near, core, k = neighbours(edges), {}, 1
    while near:
        weak = [x for x, ys in near.items() if len(ys) <= k]
        if not weak:
            k += 1
        for x in weak:
            core[x] = k
            for y in near.pop(x):
                near[y].discard(x)
    return core


@pytest.mark.parametrize("edges", [random_graph(1), random_graph(2), random_graph(3, 30), hub_graph(4), {(i, i + 1) for i in range(12)}])
def test_core_numbers_match_peeling(spark, edges):
    assert {r.vertex: r.core for r in core_numbers(edge_frame(spark, edges)).collect()} == peeled(edges)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_core_numbers_of_the_follow_graph(spark, dataset):
    edges = {(r.u, r.v) for r in follow_graph.graph_edges(spark, tables_dir(dataset)).collect()}
    got = follow_graph.core_numbers(spark, tables_dir(dataset))
    assert got.dtypes == [("vertex", "bigint"), ("core", "int")]
    assert {r.vertex: r.core for r in got.collect()} == peeled(edges)


def test_no_edges(spark):
    assert core_numbers(edge_frame(spark, {(1, 2)}).limit(0)).count() == 0
