"""From raw directed pairs to the undirected simple graph.

An edge table is any DataFrame with two id columns. Direction is ignored: one
follow in either direction makes an edge. Ids compare as signed 64-bit numbers,
and -1 is an ordinary id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SELF_LOOPS_DROP = "drop"
SELF_LOOPS_KEEP = "keep"


def canonical_edges(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    self_loops: str = SELF_LOOPS_DROP,
    carry: Sequence[str] = (),
) -> DataFrame:
    """One row ``(u, v)`` per input row with both ids set, lower id first.

    Rows with a null id are dropped first (``least`` would otherwise turn
    ``(NULL, 5)`` into the loop ``(5, 5)``). Self-loops are dropped unless
    ``self_loops='keep'``. Repeated rows and both directions stay. Columns named in
    ``carry`` (a group key, say) are kept in front of ``u`` and ``v``.
    """
    if self_loops not in (SELF_LOOPS_DROP, SELF_LOOPS_KEEP):
        raise ValueError(f"self_loops must be 'drop' or 'keep', not {self_loops!r}")
    s, d = F.col(src), F.col(dst)
    kept = edges.where(s.isNotNull() & d.isNotNull())
    if self_loops == SELF_LOOPS_DROP:
        kept = kept.where(s != d)
    return kept.select(*carry, F.least(s, d).alias("u"), F.greatest(s, d).alias("v"))


def distinct_edges(canonical: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Collapse repeated and reciprocal edges: one row per distinct ``(u, v)`` (per group).

    The map side drops repeats before the shuffle, so a pair replayed many times
    costs one row per task.
    """
    return canonical.select(*by, "u", "v").distinct()


def undirected_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct undirected non-loop edges ``(u, v)``, ``u < v``, of a raw pair table."""
    return distinct_edges(canonical_edges(edges, src, dst, SELF_LOOPS_DROP))


def loop_vertices(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct ids that have a self-loop, as column ``vertex``."""
    return edges.where(F.col(src).isNotNull() & (F.col(src) == F.col(dst))).select(F.col(src).alias("vertex")).distinct()


def vertex_degrees(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(vertex, degree)``: the number of distinct neighbours of every vertex.

    ``edges`` must be distinct. Each edge adds one to both ends; partial
    aggregation sums per task before the shuffle, so hub vertices stay cheap.
    With ``by``, degrees are per group and carry the group columns.
    """
    ends = edges.select(*by, F.explode(F.array(F.col("u"), F.col("v"))).alias("vertex"))
    return ends.groupBy(*by, "vertex").agg(F.count(F.lit(1)).alias("degree"))


def forward_degrees(edges: DataFrame) -> DataFrame:
    """``(vertex, n_forward)``: the number of higher-id neighbours of every vertex with one."""
    return edges.groupBy(F.col("u").alias("vertex")).agg(F.count(F.lit(1)).alias("n_forward"))


def forward_adjacency(edges: DataFrame) -> DataFrame:
    """``(u, nbrs)``: each vertex's distinct higher-id neighbours in ascending order.

    ``edges`` must be distinct. A vertex that is only ever the higher end gets no
    row. The array of a low-id hub is as long as its forward degree; this is the
    shape the output asks for, so triangle counting uses the degree-ordered
    adjacency of ``trigon.operators.triangles`` instead.
    """
    return edges.groupBy("u").agg(F.array_sort(F.collect_list("v")).alias("nbrs"))


def half_edges(edges: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Both directions of every edge, as ``(x, y)``, with the columns named in ``carry``."""
    return edges.select(F.col("u").alias("x"), F.col("v").alias("y"), *carry).unionByName(
        edges.select(F.col("v").alias("x"), F.col("u").alias("y"), *carry)
    )
