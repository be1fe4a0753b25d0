"""Core numbers: how deep in the dense part of the graph every vertex lies.

The ``k``-core is what remains when vertices with fewer than ``k`` neighbours are taken away
until there are none. Peeling one core after another would need a step for every value, so
each vertex instead corrects its own value from its neighbours': starting from the degrees, a round
sets it to the h-index of the neighbours' values, the largest ``h`` such that ``h`` of them are
at least ``h`` (Lu, Zhou, Zhang and Stanley, "The H-index of a network node and its relation to
degree and coreness", Nature Communications 2016). Values only fall, and the fixed point is the core
number. After the first round, only neighbours whose own value lay above a fallen one are
looked at again, so late rounds are small.

The edges are shuffled once, not in every round. A hub's neighbours are counted per value before they meet, and the joins are split for hubs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigon.operators.edges import half_edges
from trigon.operators.skew import PlacedTable, fixed_hot_keys, salted_join
from trigon.operators.truss import h_index
from trigon.storage import RoundTable, cut_lineage


def core_numbers(edges: DataFrame) -> DataFrame:
    """``(vertex, core)``: the largest ``k`` such that each vertex lies in the ``k``-core; at least 1.

    ``edges`` are distinct ``(u, v)`` pairs with ``u < v``. No edges: no rows.
    """
    half = cut_lineage(half_edges(edges))
    degrees = cut_lineage(half.groupBy(F.col("x").alias("vertex")).agg(F.count(F.lit(1)).alias("core")))
    hot = fixed_hot_keys(degrees, "vertex", "core")
    placed = PlacedTable(half, "x", hot, ["y"])
    rounds = RoundTable(edges.sparkSession)
    core = degrees
    heard = placed.join(core.select(F.col("vertex").alias("x"), F.col("core").alias("m"))).select(F.col("y").alias("e"), "m")
    while True:
        h = h_index(heard).select(F.col("e").alias("vertex"), "h")
        now = F.least("core", F.coalesce("h", "core"))
        core = rounds.save(core.join(h, "vertex", "left").select("vertex", now.alias("core"), (now < F.col("core")).alias("fell")))
        fell = core.where("fell").select(F.col("vertex").alias("x"), F.col("core").alias("low"))
        if fell.isEmpty():
            placed.close()
            return core.select("vertex", F.col("core").cast("int").alias("core"))
        beside = placed.join(fell).groupBy(F.col("y").alias("vertex")).agg(F.min("low").alias("low"))
        again = beside.join(core, "vertex").where(F.col("low") < F.col("core")).select(F.col("vertex").alias("x"))
        of_neighbour = core.select(F.col("vertex").alias("y"), F.col("core").alias("m"))
        heard = salted_join(placed.join(again, "left_semi"), of_neighbour, "y", hot, ["x"]).select(F.col("x").alias("e"), "m")
