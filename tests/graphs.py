"""Small graphs for comparisons with plain versions."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

Edges = set[tuple[int, int]]


def random_graph(seed: int, largest: int = 14) -> Edges:
    """Edges ``(u, v)``, ``u < v``, of a random graph with up to ``largest`` vertices; at least one edge."""
    rng = random.Random(seed)
    n = rng.randint(4, largest)
    p = rng.random()
    return {(i, j) for i in range(n) for j in range(i + 1, n) if rng.random() < p} or {(1, 2)}


def hub_graph(seed: int, hubs: int = 3, others: int = 40) -> Edges:
    """A few vertices joined to each other and to nearly all others, which have few edges among themselves."""
    rng = random.Random(seed)
    edges = {(i, j) for i in range(hubs) for j in range(i + 1, hubs + others) if rng.random() < 0.9}
    return edges | {tuple(sorted(rng.sample(range(hubs, hubs + others), 2))) for _ in range(others)}


def neighbours(edges: Edges) -> dict[int, set[int]]:
    near = defaultdict(set)
    for u, v in edges:
        near[u].add(v)
        near[v].add(u)
    return near


def edge_frame(spark: SparkSession, edges: Edges) -> DataFrame:
    return spark.createDataFrame(sorted(edges), "u long, v long")
