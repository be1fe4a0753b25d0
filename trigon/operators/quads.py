"""Groups and rings of four vertices, counted per vertex.

**Four-cliques.** Under degree order, every clique has one lowest vertex, its apex, and the other
three form a triangle among the apex's higher neighbours. The edges among those are
the triangles of the graph seen from their apex, so four-cliques are the triangles of many
small graphs, one for each apex, none with more than ``sqrt(2m)`` vertices. They are found in one
grouped ``TrianglePlan``, with its bounds and its split joins.

**Four-cycles.** A ring has one highest vertex ``a`` under degree order. Both of its neighbours in
the ring, and the vertex ``c`` opposite, are lower. A pair ``(a, c)`` with ``w`` such common
neighbours is the top and bottom of ``w (w - 1) / 2`` rings, so rings are never listed. Each edge
is extended from its lower end, which bounds the work by ``O(m^1.5)`` (Chiba and Nishizeki,
"Arboricity and subgraph listing algorithms", SIAM J. Comput. 1985): the pairs of a hub's
neighbours are never formed. Paths travel as lists, one for each edge to a top, and are counted where they meet.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trigon.operators.edges import half_edges
from trigon.operators.skew import dealt_lists, hot_keys, salted_join
from trigon.operators.triangles import TrianglePlan
from trigon.storage import cut_lineage

#: Paths of two edges that a task holds at once, and neighbours of a vertex in one row.
PATHS_AT_ONCE = 1_000_000
NEIGHBOURS_AT_ONCE = 100_000


def _summed(degrees: DataFrame, parts: DataFrame, name: str) -> DataFrame:
    """``(vertex, <name>)`` for every vertex, from partial counts ``(vertex, n)``; 0 without any."""
    sums = parts.groupBy("vertex").agg(F.sum("n").alias("n"))
    return degrees.select("vertex").join(sums, "vertex", "left").select("vertex", F.coalesce("n", F.lit(0)).cast("long").alias(name))


def _share(vertex: str, n: Column) -> Column:
    return F.struct(F.col(vertex).alias("vertex"), n.cast("long").alias("n"))


def four_clique_counts(edges: DataFrame) -> DataFrame:
    """``(vertex, n_four_cliques)``: groups of four joined vertices that contain each vertex, 0 included.

    ``edges`` are distinct ``(u, v)`` pairs with ``u < v``.
    """
    plan = TrianglePlan(edges)
    seen = plan.closing_sets().select(F.col("a").alias("apex"), "b", F.explode("common").alias("c"))
    links = cut_lineage(seen.select("apex", F.least("b", "c").alias("u"), F.greatest("b", "c").alias("v")))
    sets = TrianglePlan(links, by=["apex"]).closing_sets().withColumn("n", F.size("common")).where("n > 0")
    shares = F.concat(F.array(*[_share(x, F.col("n")) for x in ("apex", "a", "b")]), F.transform("common", lambda x: F.struct(x.alias("vertex"), F.lit(1).cast("long").alias("n"))))
    return _summed(plan.degrees, sets.select(F.inline(shares)), "n_four_cliques")


def _count_rings(paths: pa.Table) -> pa.Table:
    """``(vertex, n)``: rings by vertex, from rows ``(a, between, cs)`` that hold all paths of each pair ``(a, c)``."""
    lists = paths["cs"].combine_chunks()
    sizes = pc.list_value_length(lists).to_numpy()
    a, between, c = np.repeat(paths["a"].to_numpy(), sizes), np.repeat(paths["between"].to_numpy(), sizes), lists.flatten().to_numpy()
    order = np.lexsort((c, a))
    a, between, c = a[order], between[order], c[order]
    starts = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (c[1:] != c[:-1])]))
    w = np.diff(np.append(starts, len(a)))
    rings, others = w * (w - 1) // 2, np.repeat(w - 1, w)
    found = pa.table({"vertex": np.concatenate([a[starts], c[starts], between]), "n": np.concatenate([rings, rings, others])})
    sums = found.filter(pc.field("n") > 0).group_by("vertex").aggregate([("n", "sum")])
    return pa.table({"vertex": sums["vertex"], "n": sums["n_sum"]})


def four_cycle_counts(edges: DataFrame) -> DataFrame:
    """``(vertex, n_four_cycles)``: rings of four different vertices that contain each vertex, 0 included.

    ``edges`` are distinct ``(u, v)`` pairs with ``u < v``. Diagonals don't matter.
    """
    plan = TrianglePlan(edges)
    degrees = plan.degrees.select(F.col("vertex").alias("y"), "degree")
    ranked = salted_join(half_edges(edges), degrees, "y", plan.hot, ["x"]).select("x", F.struct("degree", "y").alias("rank"))
    own = plan.degrees.select(F.col("vertex").alias("x"), F.col("degree").alias("own"))
    near = cut_lineage(salted_join(ranked, own, "x", plan.hot, ["rank"]))
    above = near.where(F.col("rank") > F.struct(F.col("own").alias("degree"), F.col("x").alias("y")))
    tops = above.groupBy("x").agg(F.collect_list("rank").alias("tops"))
    chunk = F.pmod(F.xxhash64("rank.y"), F.ceil(F.col("own") / NEIGHBOURS_AT_ONCE))
    lists = near.groupBy("x", chunk.alias("chunk")).agg(F.collect_list("rank").alias("near"))
    # every neighbour of x meets x's neighbours that rank above both; an edge to such a top carries all of them
    met = salted_join(lists, tops, "x", plan.hot, ["chunk"]).select("x", "near", F.explode("tops").alias("top"))
    lower = F.transform(F.filter("near", lambda r: r < F.col("top")), lambda r: r["y"])
    paths = met.select(F.col("top.y").alias("a"), F.col("x").alias("between"), lower.alias("cs"))
    load = cut_lineage(above.groupBy(F.col("rank.y").alias("a")).agg(F.sum("own").alias("load")))
    groups = math.ceil((load.agg(F.sum("load")).first()[0] or 1) / PATHS_AT_ONCE)
    dealt = dealt_lists(paths, "a", "cs", hot_keys(load, "a", "load"))
    placed = dealt.select(F.pmod(F.xxhash64("a", "part"), F.lit(groups)).alias("group"), "a", "between", "cs")
    counted = placed.groupBy("group").applyInArrow(_count_rings, "vertex long, n long")
    return _summed(plan.degrees, counted, "n_four_cycles")
