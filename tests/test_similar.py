"""Similar neighbourhoods against a comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from tests.conftest import tables_dir
from tests.graphs import  neighbours
from trigon.plans import follow_graph


def plain_pairs(edges) -> dict[tuple[int, int], tuple[int, float]]:
    near = neighbours(edges)
    found = {}
    for u, v in combinations(sorted(near), 2):
        common, either = len(near[u] & near[v]), len(near[u] | near[v])
        if common >= 5 and 5 * common >= 2 * either:
            found[u, v] = (common, common / either)
    return found


def copied_accounts(seed: int) -> set[tuple[int, int]]:
    """Vertices from 1000 on take over most neighbours of another one."""
    rng = random.Random(seed)
    edges = {(i, rng.randrange(100, 300)) for i in range(60) for _ in range(12)}
    near = neighbours(edges)
    return edges | {(w, 1000 + i) for i in range(60) for w in near[i] if rng.random() < 0.7}


def test_follow_graph(spark):
    edges = {(r.u, r.v) for r in follow_graph.graph_edges(spark, tables_dir("sf0.001")).collect()}
    got = follow_graph.similar_contact_accounts(spark, tables_dir("sf0.001"))
    assert got.dtypes == [("u", "bigint"), ("v", "bigint"), ("n_common", "bigint"), ("similarity", "double")]
    assert {(r.u, r.v) for r in got.collect()} == set(plain_pairs(edges))
