"""Where random walks spend their time: influence of all vertices, and closeness to one.

A walk follows a link with probability 0.85 and otherwise starts again. Its long-run shares
are the sum, over all lengths, of what walks of that length bring to each vertex. Each round
adds one more step. Soon, a step brings nearly every vertex the same fraction of what the one before did;
then all further steps are a geometric series and are added at once. In a few places, such as small
circles of links, this takes many more steps, and only these are followed on. A vertex without
links ends a walk, which then starts again, so its share only has to be spread by scaling in the end.

Links are shuffled once, not in every round. A hub's links are split over tasks, and what vertices receive is summed before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trigon.operators.edges import half_edges
from trigon.operators.skew import PlacedTable, fixed_hot_keys
from trigon.storage import RoundTable, cut_lineage

STAY = 0.85
#: The share of vertices that may be followed on their own.
FEW = 0.02
#: Odd steps below this part of the allowed error are left out.
DROPPED = 0.1


def walk_shares(links: DataFrame, start: Column, error: float, least: float = 0.0) -> DataFrame:
    """``(vertex, score)``: the share of steps that end at each vertex of ``links`` (distinct ``x``, ``y``).

    ``start`` is how likely a walk starts at ``vertex``, up to a common factor. Scores are within ``error`` of
    their exact value, as a part of it, if they are ``least`` or more. No links: no rows.
    """
    links = cut_lineage(links.select("x", "y"))
    out = links.groupBy("x").agg(F.count(F.lit(1)).alias("out"))
    vertices = cut_lineage(links.select(F.explode(F.array("x", "y")).alias("vertex")).distinct().join(out.withColumnRenamed("x", "vertex"), "vertex", "left"))
    hot = fixed_hot_keys(out, "x", "out")
    placed = PlacedTable(links, "x", hot, ["y"])
    rounds = RoundTable(links.sparkSession)

    def pass_on(sent: DataFrame) -> DataFrame:
        """``(vertex, got)``: what vertices get from ``sent`` (``vertex``, ``out``, ``step``) over its links."""
        parts = sent.where("out IS NOT NULL AND step <> 0").select(F.col("vertex").alias("x"), (F.col("step") * STAY / F.col("out")).alias("part"))
        return placed.join(parts).groupBy(F.col("y").alias("vertex")).agg(F.sum("part").alias("got"))

    begun = start.cast("double")
    state = rounds.save(vertices.select("vertex", "out", begun.alias("total"), begun.alias("step"), F.lit(0.0).alias("before")))
    limit = error * (1 - STAY) / 2
    # where only high scores matter, all others soon count as settled
    few = 0 if least else state.count() * FEW
    while True:
        brought = F.coalesce("got", F.lit(0.0))
        state = rounds.save(
            state.join(pass_on(state), "vertex", "left").select("vertex", "out", (F.col("total") + brought).alias("total"), brought.alias("step"), F.col("step").alias("before"))
        )
        step, before, total = state.agg(F.sum("step"), F.sum("before"), F.sum("total")).first()
        if not step:
            ratio = 0.0
            break
        ratio = step / before
        odd = F.col("step") - F.lit(ratio) * F.col("before")
        unsettled = F.abs(odd) / F.greatest(F.col("total"), F.lit(least * total))
        followed = state.where("total > 0").agg(F.count_if(unsettled > limit)).first()[0]
        if followed <= few:
            break
    whole = F.col("total") + F.col("step") * F.lit(ratio / (1 - ratio))
    if step and followed:
        # What the last step brought beyond the common fraction is followed on its own, as far as it matters.
        matters = F.abs("step") > F.lit(limit * DROPPED) * F.col("total")
        known = state.select("vertex", "out", "total")
        odd_step, odd_steps = state.select("vertex", "out", odd.alias("step"), "total").where(matters), []
        while not odd_step.isEmpty():
            got = pass_on(odd_step).withColumnRenamed("got", "step").join(known, "vertex")
            odd_step = cut_lineage(got.where(matters))
            odd_steps.append(odd_step.select("vertex", "step"))
        more = reduce(DataFrame.unionByName, odd_steps).groupBy("vertex").agg(F.sum("step").alias("more"))
        state = state.join(more, "vertex", "left")
        whole = whole + F.coalesce("more", F.lit(0.0)) / F.lit(1 - ratio)
    placed.close()
    every = state.agg(F.sum(whole)).first()[0]
    return state.select("vertex", (whole / F.lit(every or 1.0)).alias("score"))


def influence(links: DataFrame, error: float = 0.0005) -> DataFrame:
    """``(vertex, score)``: how often a walk along links arrives at each vertex when it may start anywhere."""
    return walk_shares(links, F.lit(1.0), error)


def closest(edges: DataFrame, source: int, least: float = 0.001, error: float = 0.02) -> DataFrame:
    """``(source, vertex, score)``: vertices at which walks from ``source`` spend a share of ``least`` or more.

    ``edges`` are distinct ``(u, v)`` pairs with ``u < v``; walks may take them in both directions.
    """
    shares = walk_shares(half_edges(edges), (F.col("vertex") == source).cast("double"), error, least)
    return shares.where((F.col("vertex") != source) & (F.col("score") >= least)).select(F.lit(source).cast("long").alias("source"), "vertex", "score")
