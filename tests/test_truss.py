"""Truss numbers and triangle communities against brute-force versions."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tests.conftest import tables_dir
from trigon.plans import follow_graph
from trigon.storage import RoundTable, path_exists


def brute_truss(edges: set[tuple[int, int]]) -> dict[tuple[int, int], int]:
    remaining = set(edges)
    truss = {}
    k = 3
    while remaining:
        while True:
            adj = defaultdict(set)
            for u, v in remaining:
                adj[u].add(v)
                adj[v].add(u)
            weak = {(u, v) for u, v in remaining if len(adj[u] & adj[v]) < k - 2}
            if not weak:
                break
            for e in weak:
                truss[e] = k - 1
            remaining -= weak
        k += 1
    return truss


def brute_communities(edges: set[tuple[int, int]]) -> dict[tuple[int, int], tuple[int, int]]:
    adj = defaultdict(set)
    for u, v in edges:
        adj[u].add(v)
        adj[v].add(u)
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        for w in adj[u] & adj[v]:
            tri = [tuple(sorted(p)) for p in ((u, v), (u, w), (v, w))]
            for e in tri:
                parent.setdefault(e, e)
            roots = [find(e) for e in tri]
            low = min(roots)
            for r in roots:
                parent[r] = low
    return {e: min((x for x in parent if find(x) == find(e))) for e in parent}


def random_graph(seed: int) -> set[tuple[int, int]]:
    rng = random.Random(seed)
    n = rng.randint(4, 14)
    p = rng.random()
    return {(i, j) for i in range(n) for j in range(i + 1, n) if rng.random() < p}


def edge_frame(spark, edges):
    return spark.createDataFrame(sorted(edges), "u long, v long")


def test_only_the_latest_round_is_kept(spark):
    rounds = RoundTable(spark)
    first = rounds.save(spark.range(3)).inputFiles()[0]
    second = rounds.save(spark.range(4))
    assert second.count() == 4
    assert not path_exists(spark, first)


def test_truss_on_follow_graph(spark):
    edges = {(r.u, r.v) for r in follow_graph.graph_edges(spark, tables_dir("sf0.001")).collect()}
    got = {(r.u, r.v): r.truss for r in follow_graph.k_truss(spark, tables_dir("sf0.001")).collect()}
    assert got == brute_truss(edges)


def test_communities_on_follow_graph(spark):
    edges = {(r.u, r.v) for r in follow_graph.graph_edges(spark, tables_dir("sf0.001")).collect()}
    got = {
        (r.u, r.v): (r.community_u, r.community_v)
        for r in follow_graph.triangle_communities(spark, tables_dir("sf0.001")).collect()
    }
    assert got == brute_communities(edges)
