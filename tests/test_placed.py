"""Jobs in rounds must shuffle their links once, and drop the links that no longer matter."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tests.graphs import edge_frame, hub_graph
from tests.test_pairs import shuffled_rows
from trigon.operators import cores, skew, walks


def test_joins_with_a_placed_table_shuffle_only_the_small_side(spark):
    big = spark.range(5000).select(F.pmod("id", F.lit(50)).alias("x"), F.col("id").alias("y")).union(spark.range(3000).selectExpr("7L", "-id"))
    hot = skew.fixed_hot_keys(big.groupBy("x").agg(F.count(F.lit(1)).alias("n")), "x", "n")
    small = spark.range(40).select(F.col("id").alias("x"), (F.col("id") * 2).alias("part"))
    placed = skew.PlacedTable(big, "x", hot, ["y"])
    found, expected = placed.join(small), skew.salted_join(big, small, "x", hot, ["y"])
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.select(*found.columns).collect()))
    assert shuffled_rows(placed.join(small)) < 2000
    placed.close()


def test_a_small_circle_does_not_keep_all_links_in_the_rounds(spark, monkeypatch):
    draw = random.Random(5)
    links = {(x, y) for x in range(300) for y in draw.sample(range(300), 6) if x != y} | {(1000, 1001), (1001, 1000)}
    saved = []
    save = walks.RoundTable.save
    monkeypatch.setattr(walks.RoundTable, "save", lambda self, df: saved.append(1) or save(self, df))
    got = {r.vertex: r.score for r in walks.influence(spark.createDataFrame(sorted(links), "x long, y long")).collect()}
    assert len(saved) < 25
    out, score = {}, dict.fromkeys(got, 1 / len(got))
    for x, _ in links:
        out[x] = out.get(x, 0) + 1
    for _ in range(150):
        new = dict.fromkeys(got, 0.15 / len(got))
        for x, y in links:
            new[y] += 0.85 * score[x] / out[x]
        score = new
    assert all(abs(got[v] - score[v]) <= 0.001 * score[v] for v in got)


def test_core_rounds_do_not_shuffle_all_edges(spark, monkeypatch):
    sent = []
    join = cores.salted_join
    monkeypatch.setattr(cores, "salted_join", lambda big, *rest: sent.append(big.count()) or join(big, *rest))
    edges = edge_frame(spark, hub_graph(1))
    assert cores.core_numbers(edges).count() > 0
    assert all(n < 2 * edges.count() for n in sent)


def strip_and_clique(spark):
    """A row of 20 triangles, whose truss values fall over several rounds, and a clique, whose values stay."""
    strip = [(i, j) for i in range(21) for j in (i + 1, i + 2) if j < 22]
    return spark.createDataFrame(strip + [(i, j) for i in range(50, 58) for j in range(i + 1, 58)], "u long, v long")


def joined_rows(monkeypatch, module) -> list[int]:
    """Filled with the rows of the large side of every join that shuffles both sides."""
    sent, join = [], module.salted_join
    monkeypatch.setattr(module, "salted_join", lambda big, *rest: sent.append(big.count()) or join(big, *rest))
    return sent
