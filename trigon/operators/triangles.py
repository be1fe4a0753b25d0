"""Triangle counting, listing and per-edge and per-vertex counts.

All exact results come from one plan:

1. take the distinct non-loop edges and the degree of every vertex;
2. point each edge from its lower ``(degree, id)`` end ``a`` to the higher end ``b``;
3. collect each vertex's out-neighbours into an array, ``nbrs``;
4. for every oriented edge ``a -> b``, the triangles through it are the vertices in
   ``nbrs(a) ∩ nbrs(b)``. Each triangle is found exactly once, at the edge joining
   its two lowest-ranked vertices.

Degree ordering bounds every out-neighbour array by ``sqrt(2m)`` for ``m`` edges,
and the total work by ``O(m^1.5)`` (Schank and Wagner, WEA 2005; Suri and
Vassilvitskii, WWW 2011), whatever the id order. Vertex lookups on the edge
table are salted for hot vertices (``trigon.operators.skew``), so a hub with a
third of all edges is spread over many tasks. No pair of neighbours is ever
materialised; only the intersections are.

The id-ordered stage operators (``wedges``, ``pair_records``, ``pair_stats``)
describe the classic three-job formulation. Their output is quadratic in the
forward degree of a low-id hub by definition, so they are not used for counting.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigon.operators.edges import (
    SELF_LOOPS_DROP,
    SELF_LOOPS_KEEP,
    canonical_edges,
    distinct_edges,
    forward_degrees,
    loop_vertices,
    vertex_degrees,
)
from trigon.operators.metrics import combine_scalars
from trigon.operators.skew import hot_keys, paired, salted_join
from trigon.storage import cut_lineage

#: Pairs that one task counts at once, where pairs are made and counted in place.
PAIRS_AT_ONCE = 2_000_000
FEWEST_BLOCKS = 8


class TrianglePlan:
    """The degree-oriented adjacency of one graph, shared by the triangle operators.

    ``edges`` are distinct ``(u, v)`` pairs with ``u < v``. With ``by``, each value
    of those columns is its own graph, and every result carries the group columns;
    groups are counted side by side in the same shuffles. Nothing runs until an
    action is called on one of the returned DataFrames.
    """

    def __init__(self, edges: DataFrame, degrees: DataFrame | None = None, by: Sequence[str] = ()):
        self.by = list(by)
        self.edges = edges.select(*self.by, "u", "v")
        self.degrees = degrees if degrees is not None else vertex_degrees(self.edges, self.by)
        self.hot = hot_keys(self.degrees, [*self.by, "vertex"], "degree")

    def _degree_of(self, df: DataFrame, end: str, alias: str) -> DataFrame:
        other = "v" if end == "u" else "u"
        lookup = self.degrees.select(*self.by, F.col("vertex").alias(end), F.col("degree").alias(alias))
        return salted_join(df, lookup, [*self.by, end], self.hot, [other])

    def oriented(self) -> DataFrame:
        """``(a, b)``: every edge pointed from its lower ``(degree, id)`` end to the higher."""
        with_du = self._degree_of(self.edges, "u", "du")
        with_both = self._degree_of(with_du, "v", "dv")
        forward = (F.col("du") < F.col("dv")) | ((F.col("du") == F.col("dv")) & (F.col("u") < F.col("v")))
        return with_both.select(
            *self.by,
            F.when(forward, F.col("u")).otherwise(F.col("v")).alias("a"),
            F.when(forward, F.col("v")).otherwise(F.col("u")).alias("b"),
        )

    def adjacency(self) -> DataFrame:
        """``(a, nbrs)``: out-neighbours under degree order; at most ``sqrt(2m)`` each."""
        return self.oriented().groupBy(*self.by, "a").agg(F.collect_list("b").alias("nbrs"))

    def closing_sets(self) -> DataFrame:
        """``(a, b, common)`` for every oriented edge whose head has out-neighbours.

        ``common`` holds the third vertices of the triangles found at ``a -> b``.
        Oriented edges into a vertex without out-neighbours close nothing and are
        left out by the inner join.
        """
        # Both sides read the adjacency through the same filter. The optimizer would
        # push a null test on the join key into one side only, and the two sides
        # would then plan the orientation and grouping twice instead of reusing one
        # exchange. Ids are never null here, so the filter keeps every row.
        adj = self.adjacency().where(F.col("a").isNotNull())
        tails = adj.select(*self.by, "a", "nbrs", F.explode("nbrs").alias("b"))
        heads = adj.select(*self.by, F.col("a").alias("b"), F.col("nbrs").alias("nbrs_b"))
        joined = salted_join(tails, heads, [*self.by, "b"], self.hot, ["a"])
        return joined.select(*self.by, "a", "b", F.array_intersect("nbrs", "nbrs_b").alias("common"))

    def count(self) -> DataFrame:
        """``n_triangles`` per group (one row without groups; 0 when there is no triangle).

        With groups, a group without any closing edge has no row; callers join the
        result onto their list of groups.
        """
        sizes = self.closing_sets().select(*self.by, F.size("common").cast("long").alias("n"))
        return sizes.groupBy(*self.by).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_triangles"))

    def listing(self) -> DataFrame:
        """``(a, b, c)`` with ``a < b < c``: every triangle exactly once."""
        triples = self.closing_sets().select(*self.by, "a", "b", F.explode("common").alias("c")).select(
            *self.by, F.array_sort(F.array("a", "b", "c")).alias("t")
        )
        return triples.select(
            *self.by, F.col("t")[0].alias("a"), F.col("t")[1].alias("b"), F.col("t")[2].alias("c")
        )


def triangle_listing(edges: DataFrame) -> DataFrame:
    """Every triangle of a distinct edge table once, as ``(a, b, c)``, ``a < b < c``."""
    return TrianglePlan(edges).listing()


def loop_surplus(edges: DataFrame, loops: DataFrame, degrees: DataFrame | None = None) -> DataFrame:
    """One row ``n``: distinct edges ``(u, v)`` whose lower end ``u`` has a self-loop.

    This is what the three-job formulation adds to the count when loops are
    kept: a loop makes a vertex its own forward neighbour, and each edge to a
    higher id then closes a wedge of its own.
    """
    degrees = degrees if degrees is not None else vertex_degrees(edges)
    hot = hot_keys(degrees, "vertex", "degree")
    looped = loops.select(F.col("vertex").alias("u"))
    hit = salted_join(edges.select("u", "v"), looped, "u", hot, ["v"], how="left_semi")
    return hit.agg(F.count(F.lit(1)).cast("long").alias("n"))


def triangle_count(edges: DataFrame, src: str = "src", dst: str = "dst", self_loops: str = SELF_LOOPS_DROP) -> DataFrame:
    """Exact triangle count of a raw pair table, as one row ``n_triangles``.

    With ``self_loops='drop'`` (the default) this is the true count of vertex
    triples pairwise joined by edges. ``'keep'`` adds the loop surplus
    (``loop_surplus``), giving the number the classic three-job formulation
    reports for graphs with self-loops.
    """
    simple = distinct_edges(canonical_edges(edges, src, dst, SELF_LOOPS_DROP))
    plan = TrianglePlan(simple)
    total = plan.count()
    if self_loops == SELF_LOOPS_DROP:
        return total
    if self_loops != SELF_LOOPS_KEEP:
        raise ValueError(f"self_loops must be 'drop' or 'keep', not {self_loops!r}")
    surplus = loop_surplus(simple, loop_vertices(edges, src, dst), plan.degrees)
    both = combine_scalars({"t": total, "l": surplus})
    return both.select((F.col("t") + F.col("l")).alias("n_triangles"))


def edge_support(edges: DataFrame, triangles: DataFrame | None = None) -> DataFrame:
    """``(u, v, support)``: triangles containing each distinct edge, 0 included."""
    tri = triangles if triangles is not None else triangle_listing(edges)
    sides = tri.select(
        F.explode(
            F.array(
                F.struct(F.col("a").alias("u"), F.col("b").alias("v")),
                F.struct(F.col("a").alias("u"), F.col("c").alias("v")),
                F.struct(F.col("b").alias("u"), F.col("c").alias("v")),
            )
        ).alias("e")
    ).select("e.u", "e.v")
    per_edge = sides.groupBy("u", "v").agg(F.count(F.lit(1)).alias("n"))
    return edges.select("u", "v").join(per_edge, ["u", "v"], "left").select(
        "u", "v", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("support")
    )


def edge_triangle_counts(edges: DataFrame, triangles: DataFrame | None = None) -> DataFrame:
    """``(u, v, n_triangles)``: triangles credited to each distinct edge, 0 included.

    A triangle ``a < b < c`` is credited to ``(b, c)``, the edge opposite its lowest
    vertex, as the wedge formulation does. The values sum to the triangle count.
    """
    tri = triangles if triangles is not None else triangle_listing(edges)
    credited = tri.groupBy(F.col("b").alias("u"), F.col("c").alias("v")).agg(F.count(F.lit(1)).alias("n"))
    return edges.select("u", "v").join(credited, ["u", "v"], "left").select(
        "u", "v", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_triangles")
    )


def vertex_triangle_counts(edges: DataFrame, triangles: DataFrame | None = None, degrees: DataFrame | None = None) -> DataFrame:
    """``(vertex, n_triangles)`` for every vertex that ends an edge, 0 included."""
    tri = triangles if triangles is not None else triangle_listing(edges)
    degrees = degrees if degrees is not None else vertex_degrees(edges)
    corners = tri.select(F.explode(F.array("a", "b", "c")).alias("vertex"))
    per_vertex = corners.groupBy("vertex").agg(F.count(F.lit(1)).alias("n"))
    return degrees.select("vertex").join(per_vertex, "vertex", "left").select(
        "vertex", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_triangles")
    )


def wedges(edges: DataFrame) -> DataFrame:
    """``(apex, u, v)``: every pair ``u < v`` of higher-id neighbours of each vertex.

    A vertex with ``k`` forward neighbours gives ``k(k-1)/2`` rows, so the output is
    quadratic in the forward degree of a low-id hub. A hub's neighbours are paired block by
    block (``trigon.operators.skew.paired``), so its pairs are produced by many tasks from few copies.
    """
    forward = edges.select(F.col("u").alias("apex"), "v")
    load = forward_degrees(edges).select(F.col("vertex").alias("apex"), (F.col("n_forward") * F.col("n_forward")).alias("load"))
    pairs = paired(forward, "apex", "v", hot_keys(load, "apex", "load"))
    return pairs.select("apex", F.col("first").alias("u"), F.col("second").alias("v"))


def pair_records(edges: DataFrame, wedge_rows: DataFrame | None = None, together: bool = False) -> DataFrame:
    """``(u, v, apex)``: each distinct edge with a null apex, plus every wedge by its end pair.

    With ``together``, all records of a pair come from one task, and columns ``low`` and ``high`` in front
    say so: grouping by these and the pair needs no shuffle of the records.
    """
    if together:
        return _records_together(cut_lineage(edges))
    w = wedge_rows if wedge_rows is not None else wedges(edges)
    marked = edges.select("u", "v", F.lit(None).cast("long").alias("apex"))
    return w.select("u", "v", "apex").unionByName(marked)


def _records_together(edges: DataFrame) -> DataFrame:
    """``(low, high, u, v, apex)``: the pair records, made where the blocks of their two ends meet.

    Vertices are dealt into blocks, and every two blocks meet in one task. An apex sends its neighbours there,
    so only these are shuffled, with a copy for each block that has another neighbour, and never their pairs.
    """
    n = F.col("n_forward")
    degrees = forward_degrees(edges)
    total = degrees.agg(F.sum(n * (n - 1) / 2)).first()[0] or 0
    blocks = max(FEWEST_BLOCKS, math.ceil(math.sqrt(2 * total / PAIRS_AT_ONCE)))
    block = lambda end: F.pmod(F.xxhash64(end), F.lit(blocks)).cast("int")
    forward = edges.select(F.col("u").alias("apex"), "v", block("v").alias("own"))
    met = forward.groupBy("apex").agg(F.collect_set("own").alias("met"))
    hot = hot_keys(degrees.withColumnRenamed("vertex", "apex"), "apex", "n_forward")
    sent = salted_join(forward, met, "apex", hot, ["v"]).withColumn("other", F.explode("met"))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    none = F.lit(None).cast("long")
    neighbours = sent.select(
        low.alias("low"), high.alias("high"), "apex", none.alias("end"),
        F.when(F.col("own") == low, F.col("v")).alias("p"), F.when(F.col("own") == high, F.col("v")).alias("q"),
    )
    # an edge is a pair too: its lower end has a group of its own, without an apex
    marked = edges.select(
        F.least(block("u"), block("v")).alias("low"), F.greatest(block("u"), block("v")).alias("high"), none.alias("apex"),
        F.col("u").alias("end"), F.lit(None).cast("long").alias("p"), F.col("v").alias("q"),
    )
    placed = neighbours.union(marked).repartition(blocks * (blocks + 1) // 2, "low", "high")
    groups = placed.groupBy("low", "high", "apex", "end").agg(F.collect_list("p").alias("ps"), F.collect_list("q").alias("qs"))
    firsts = F.when(F.col("apex").isNull(), F.array("end")).otherwise(F.col("ps"))
    pairs = groups.select("low", "high", "apex", "qs", F.explode(firsts).alias("p")).select("low", "high", "apex", "p", F.explode("qs").alias("q"))
    return pairs.where((F.col("low") < F.col("high")) | (F.col("p") < F.col("q"))).select(
        "low", "high", F.least("p", "q").alias("u"), F.greatest("p", "q").alias("v"), "apex"
    )


def pair_stats(records: DataFrame) -> DataFrame:
    """``(u, v, n_wedges, is_edge)`` for every pair of the pair records.

    ``n_wedges`` counts the wedges whose end pair it is; ``is_edge`` says whether a
    null-apex record marks it as an edge. Records made ``together`` are counted where they are.
    """
    placed = [c for c in records.columns if c != "apex"]
    return records.groupBy(*placed).agg(
        F.count("apex").cast("long").alias("n_wedges"),
        F.bool_or(F.col("apex").isNull()).alias("is_edge"),
    ).select("u", "v", "n_wedges", "is_edge")
