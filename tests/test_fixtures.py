"""Hand-built graphs and lines with known answers, including the loop and -1 cases."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F
from trigon.operators import edges as E
from trigon.operators import triangles as T
from trigon.operators.skew import MAX_HOT_KEYS, hot_keys

MIN = -(2**63)
MAX = 2**63 - 1

# name: (edges, count with loops dropped, count with loops kept)
GRAPHS = {
    "empty": ([], 0, 0),
    "one_edge": ([(1, 2)], 0, 0),
    "triangle": ([(1, 2), (1, 3), (2, 3)], 1, 1),
    "directed_cycle": ([(1, 2), (2, 3), (3, 1)], 1, 1),
    "duplicates": ([(1, 2), (1, 3), (2, 3), (2, 1), (3, 2), (3, 1), (1, 2)], 1, 1),
    "square": ([(1, 2), (2, 3), (3, 4), (4, 1)], 0, 0),
    "star": ([(0, 1), (0, 2), (0, 3), (0, 4), (0, 5)], 0, 0),
    "diamond": ([(1, 2), (1, 3), (2, 3), (2, 4), (3, 4)], 2, 2),
    "k4": ([(1, 2), (1, 3), (1, 4), (2, 3), (2, 4), (3, 4)], 4, 4),
    "two_components": ([(1, 2), (1, 3), (2, 3), (4, 5), (5, 6), (4, 6)], 2, 2),
    "numeric_order": ([(2, 10), (10, 100), (100, 2)], 1, 1),
    "extreme_ids": ([(MIN, 0), (0, MAX), (MAX, MIN)], 1, 1),
    "loop_only": ([(1, 1)], 0, 0),
    "loop_low": ([(1, 1), (1, 2)], 0, 1),
    "loop_high": ([(2, 2), (1, 2)], 0, 0),
    "triangle_loops": ([(1, 2), (1, 3), (2, 3), (1, 1), (2, 2), (3, 3)], 1, 4),
    "minus_one_apex": ([(-1, 2), (-1, 3), (2, 3)], 1, 1),
    "minus_one_phantom": ([(-1, 2), (-1, 3), (1, 2), (1, 3)], 0, 0),
    "minus_one_middle": ([(-2, -1), (-1, 3), (-2, 3)], 1, 1),
    "null_endpoint": ([(None, 1), (1, 2)], 0, 0),
}


def pairs(spark, rows):
    return spark.createDataFrame(rows, "src long, dst long")


@pytest.mark.parametrize("name", sorted(GRAPHS))
def test_triangle_count(spark, name):
    rows, drop, keep = GRAPHS[name]
    df = pairs(spark, rows)
    assert T.triangle_count(df).collect()[0].n_triangles == drop
    assert T.triangle_count(df, self_loops="keep").collect()[0].n_triangles == keep


@pytest.mark.parametrize("name", sorted(GRAPHS))
def test_per_edge_counts_sum_to_total(spark, name):
    rows, drop, _ = GRAPHS[name]
    edges = E.undirected_edges(pairs(spark, rows))
    per_edge = T.edge_triangle_counts(edges).collect()
    support = T.edge_support(edges).collect()
    assert sum(r.n_triangles for r in per_edge) == drop
    assert sum(r.support for r in support) == 3 * drop
    assert len(per_edge) == len(support) == edges.count()


def test_k4_stages(spark):
    edges = E.undirected_edges(pairs(spark, GRAPHS["k4"][0]))
    adj = {r.u: list(r.nbrs) for r in E.forward_adjacency(edges).collect()}
    assert adj == {1: [2, 3, 4], 2: [3, 4], 3: [4]}
    wedges = sorted(tuple(r) for r in T.wedges(edges).collect())
    assert wedges == [(1, 2, 3), (1, 2, 4), (1, 3, 4), (2, 3, 4)]
    assert T.pair_records(edges).count() == 10
    credited = sorted(tuple(r) for r in T.edge_triangle_counts(edges).collect())
    assert credited == [(1, 2, 0), (1, 3, 0), (1, 4, 0), (2, 3, 1), (2, 4, 1), (3, 4, 2)]


GOOD_LINES = {
    "1 2": (1, 2),
    "1\t2": (1, 2),
    "\t 1   2 \t": (1, 2),
    "1 2 0.5 x": (1, 2),
    "+5 007": (5, 7),
    "-3 4": (-3, 4),
    "9223372036854775807 -9223372036854775808": (MAX, MIN),
    "1 2\r": (1, 2),
}
SHORT_LINES = ["", "   ", "7", "1,2", "#comment"]
BAD_LINES = ["# Nodes: 4", "src dst", "1, 2", "1.0 2", "1e3 2", "1L 2", "9223372036854775808 1", "1\u00a02 3", "\u0661 \u0662"]


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_every_key_above_the_budget_is_split(spark):
    freq = spark.range(1, 3001).select(F.col("id").alias("k"), (F.col("id") * 10).alias("n"))
    hot = {r["_hot_k"]: r["_n_salts"] for r in hot_keys(freq, "k", "n").collect()}
    budget = max(40, sum(range(1, 3001)) * 10 / MAX_HOT_KEYS)
    assert hot == {k: math.ceil(k * 10 / budget) for k in range(1, 3001) if k * 10 > budget}
