"""Triangles told apart by the direction of their edges.

Patterns have their usual names from social network analysis: the number of mutual,
one-way and missing pairs, and a letter where the directions differ (Cycle, Transitive,
Down, Up, Chain).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigon.operators.skew import triangle_edge_join
from trigon.operators.triangles import TrianglePlan

PATTERNS = ["030C", "030T", "120C", "120D", "120U", "210", "300"]


def edge_directions(pairs: DataFrame) -> DataFrame:
    """``(u, v, up, down)`` per undirected edge ``u < v``: 1 if ``u`` points to ``v``, and the other way round."""
    known = pairs.where("src != dst")
    return known.groupBy(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")).agg(
        F.max((F.col("src") < F.col("dst")).cast("int")).alias("up"),
        F.max((F.col("src") > F.col("dst")).cast("int")).alias("down"),
    )


def triangle_census(pairs: DataFrame) -> DataFrame:
    """``(pattern, n_triangles)`` for directed ``(src, dst)`` pairs; nulls, loops and repeats don't count."""
    edges = edge_directions(pairs)

    def side(x: str, y: str) -> DataFrame:
        return edges.select(F.col("u").alias(x), F.col("v").alias(y), F.col("up").alias(x + y), F.col("down").alias(y + x))

    plan = TrianglePlan(edges.select("u", "v"))
    known = plan.listing()
    for (x, y), third in (("ab", "c"), ("ac", "b"), ("bc", "a")):
        known = triangle_edge_join(known, side(x, y), [x, y], plan.hot, third)
    pattern = F.expr("""
        CASE ab * ba + ac * ca + bc * cb
          WHEN 3 THEN '300'
          WHEN 2 THEN '210'
          WHEN 0 THEN if(ab = bc AND bc = ca, '030C', '030T')
          ELSE element_at(array('120U', '120C', '120D'),
                          1 + CASE WHEN ab * ba = 1 THEN ca + cb WHEN ac * ca = 1 THEN ba + bc ELSE ab + ac END)
        END""")
    counts = known.groupBy(pattern.alias("pattern")).agg(F.count("*").alias("n"))
    every = edges.sparkSession.range(1).select(F.explode(F.array(*[F.lit(p) for p in PATTERNS])).alias("pattern"))
    return every.join(counts, "pattern", "left").select("pattern", F.coalesce("n", F.lit(0)).cast("long").alias("n_triangles"))
