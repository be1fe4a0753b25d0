"""Random walks against the solution of their linear equations."""

from __future__ import annotations

import numpy as np
import pytest

from tests.conftest import tables_dir
from tests.graphs import edge_frame, hub_graph, random_graph
from trigon.operators.walks import closest, influence
from trigon.plans import follow_graph


def exact(links: set[tuple[int, int]], source: int | None = None) -> dict[int, float]:
    """The long-run shares; ends without links jump anywhere, as a walk that starts anywhere does."""
    names = sorted({x for link in links for x in link})
    at = {x: i for i, x in enumerate(names)}
    n = len(names)
    start = np.full(n, 1 / n) if source is None else np.eye(n)[at[source]]
    moves = np.zeros((n, n))
    for x, y in links:
        moves[at[y], at[x]] = 1
    out = moves.sum(axis=0)
    moves = np.where(out > 0, moves / np.maximum(out, 1), start[:, None])
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * moves, 0.15 * start)))


@pytest.mark.parametrize("links", [random_graph(2), hub_graph(4), {(1, 2), (2, 1), (3, 4)}])
def test_influence(spark, links):
    links = links | {(v, u) for u, v in links if (u + v) % 3 == 0}
    got = {r.vertex: r.score for r in influence(spark.createDataFrame(sorted(links), "x long, y long")).collect()}
    assert got == pytest.approx(exact(links), rel=0.001)


@pytest.mark.parametrize("edges", [random_graph(3, 30), hub_graph(4), {(1, 2), (2, 3), (8, 9)}])
def test_closest(spark, edges):
    source = 2
    shares = exact(edges | {(v, u) for u, v in edges}, source)
    got = {r.vertex: r.score for r in closest(edge_frame(spark, edges), source, least=0.01).collect()}
    assert got == pytest.approx({x: got.get(x, s) if abs(s - 0.01) < 0.0005 else s for x, s in shares.items() if x != source and (s >= 0.01 or x in got)}, rel=0.05)


def test_follow_graph(spark):
    edges = {(r.u, r.v) for r in follow_graph.graph_edges(spark, tables_dir("sf0.001")).collect()}
    source = max(v for _, v in edges)
    shares = exact(edges | {(v, u) for u, v in edges}, source)
    got = {r.vertex: r.score for r in follow_graph.closest_accounts(spark, tables_dir("sf0.001")).collect()}
    assert {x for x, s in shares.items() if s >= 0.00105 and x != source} <= set(got)
    assert got == pytest.approx({x: shares[x] for x in got}, rel=0.05)
