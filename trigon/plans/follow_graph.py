"""Jobs over the follow graph.

Every job takes a Spark session and the folder that holds the tables
(``follows.parquet``, ``accounts.parquet``, ...) and returns a lazy DataFrame.

The follow graph: each ``follows`` row with both ids set and different gives the
undirected edge ``(u, v)`` = (lower id, higher id). Repeated rows, re-follows and
both directions count once; ids compare as signed numbers and -1 is an ordinary
id. Its vertices are the ids that end at least one edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigon.operators import cores as C
from trigon.operators import directed as D
from trigon.operators import edges as E
from trigon.operators import keyvalue as KV
from trigon.operators import metrics as M
from trigon.operators import quads as Q
from trigon.operators import recommend as R
from trigon.operators import similar as S
from trigon.operators import temporal as TM
from trigon.operators import triangles as T
from trigon.operators import truss as TR
from trigon.operators import walks as W
from trigon.operators.skew import salted_join
from trigon.sources.follows import follow_pairs


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in the folder ``tables``."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def follows(spark: SparkSession, tables: str) -> DataFrame:
    return table(spark, tables, "follows")


def graph_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct undirected non-loop edges of the follow graph."""
    return E.undirected_edges(follow_pairs(follows(spark, tables)))


def canonical_edges(spark: SparkSession, tables: str) -> DataFrame:
    """``(u, v)`` per follows row with both ids set and no self-follow, lower id first."""
    return E.canonical_edges(follow_pairs(follows(spark, tables)))


def distinct_edges(spark: SparkSession, tables: str) -> DataFrame:
    """``(u, v)``: one row per distinct undirected edge of the follow graph."""
    return graph_edges(spark, tables)


def forward_adjacency(spark: SparkSession, tables: str) -> DataFrame:
    """``(u, nbrs)``: each vertex's distinct higher-id neighbours, ascending."""
    return E.forward_adjacency(graph_edges(spark, tables))


def wedges(spark: SparkSession, tables: str) -> DataFrame:
    """``(apex, u, v)``: every pair of higher-id neighbours of each vertex."""
    return T.wedges(graph_edges(spark, tables))


def pair_records(spark: SparkSession, tables: str) -> DataFrame:
    """``(u, v, apex)``: distinct edges (null apex) and wedges keyed by their end pair."""
    return T.pair_records(graph_edges(spark, tables))


def pair_stats(spark: SparkSession, tables: str) -> DataFrame:
    """``(u, v, n_wedges, is_edge)`` for every pair that is an edge or a wedge's end pair."""
    return T.pair_stats(T.pair_records(graph_edges(spark, tables), together=True))


def edge_triangle_counts(spark: SparkSession, tables: str) -> DataFrame:
    """``(u, v, n_triangles)``: triangles credited to each edge, the one opposite their lowest vertex."""
    return T.edge_triangle_counts(graph_edges(spark, tables))


def triangle_count(spark: SparkSession, tables: str) -> DataFrame:
    """``(n_triangles)``: the exact triangle count of the follow graph."""
    return T.triangle_count(follow_pairs(follows(spark, tables)))


def triangle_count_keep_loops(spark: SparkSession, tables: str) -> DataFrame:
    """``(n_triangles)``: the count with self-follows kept, as the three-job formulation reports it."""
    return T.triangle_count(follow_pairs(follows(spark, tables)), self_loops=E.SELF_LOOPS_KEEP)


def sum_by_key(spark: SparkSession, tables: str) -> DataFrame:
    """``(key, value)``: per-edge credited counts keyed 'result' and summed, giving the total."""
    per_edge = edge_triangle_counts(spark, tables)
    records = per_edge.select(F.lit("result").alias("key"), F.col("n_triangles").alias("value"))
    return KV.sum_by_key(records)


def vertex_degrees(spark: SparkSession, tables: str) -> DataFrame:
    """``(vertex, degree)``: distinct neighbours per vertex."""
    return E.vertex_degrees(graph_edges(spark, tables))


def degree_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """``(degree, n_vertices)``: how many vertices have each degree."""
    degrees = E.vertex_degrees(graph_edges(spark, tables))
    return degrees.groupBy(F.col("degree").cast("long").alias("degree")).agg(
        F.count(F.lit(1)).cast("long").alias("n_vertices")
    )


def vertex_triangle_counts(spark: SparkSession, tables: str) -> DataFrame:
    """``(vertex, n_triangles)``: triangles containing each vertex, 0 included."""
    edges = graph_edges(spark, tables)
    plan = T.TrianglePlan(edges)
    return T.vertex_triangle_counts(edges, plan.listing(), plan.degrees)


def edge_support(spark: SparkSession, tables: str) -> DataFrame:
    """``(u, v, support)``: triangles containing each edge, 0 included."""
    return T.edge_support(graph_edges(spark, tables))


def local_clustering_coefficient(spark: SparkSession, tables: str) -> DataFrame:
    """``(vertex, degree, n_triangles, coefficient)`` for every vertex."""
    edges = graph_edges(spark, tables)
    plan = T.TrianglePlan(edges)
    per_vertex = T.vertex_triangle_counts(edges, plan.listing(), plan.degrees)
    return M.local_clustering(plan.degrees, per_vertex)


def average_clustering_coefficient(spark: SparkSession, tables: str) -> DataFrame:
    """``(n_vertices, average)``: mean local coefficient over vertices of degree 2 or more."""
    return M.average_clustering(local_clustering_coefficient(spark, tables))


def graph_summary(spark: SparkSession, tables: str) -> DataFrame:
    """One-row profile: vertices, edges, looped ids, wedges, triangles, triangle vertices, transitivity."""
    pairs = follow_pairs(follows(spark, tables))
    edges = E.undirected_edges(pairs)
    plan = T.TrianglePlan(edges)
    degrees = plan.degrees
    listing = plan.listing()
    scalars = M.combine_scalars(
        {
            "n_vertices": degrees.agg(F.count(F.lit(1))),
            "n_edges": edges.agg(F.count(F.lit(1))),
            "n_loop_vertices": E.loop_vertices(pairs).agg(F.count(F.lit(1))),
            "n_wedges": degrees.agg(F.coalesce(F.sum(M.wedge_counts(degrees)), F.lit(0))),
            "n_triangles": listing.agg(F.count(F.lit(1))),
            "n_triangle_vertices": listing.select(F.explode(F.array("a", "b", "c")).alias("x")).agg(
                F.count_distinct("x")
            ),
        }
    )
    return scalars.withColumn(
        "transitivity",
        F.when(F.col("n_wedges") > 0, F.lit(3.0) * F.col("n_triangles") / F.col("n_wedges").cast("double")),
    )


def triangle_listing(spark: SparkSession, tables: str) -> DataFrame:
    """``(a, b, c)``: every triangle once, ids ascending."""
    return T.triangle_listing(graph_edges(spark, tables))


def top_k_triangle_vertices(spark: SparkSession, tables: str, k: int = 100) -> DataFrame:
    """``(rank, vertex, n_triangles)``: the ``k`` vertices in most triangles, ties by lower id."""
    counts = vertex_triangle_counts(spark, tables)
    ranked = M.top_k(counts, k, [F.desc("n_triangles"), F.asc("vertex")])
    return ranked.select(F.col("rank").cast("int"), "vertex", "n_triangles")


def wedge_load_top_vertices(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """``(rank, vertex, n_forward, n_wedges)``: the ``k`` vertices with most id-ordered wedges.

    These are the keys that dominate the wedge stage of the three-job
    formulation; the list sizes that stage before it runs.
    """
    fwd = E.forward_degrees(graph_edges(spark, tables))
    n = F.col("n_forward").cast("long")
    loads = fwd.select("vertex", n.alias("n_forward"), F.shiftright(n * (n - F.lit(1)), 1).alias("n_wedges"))
    ranked = M.top_k(loads, k, [F.desc("n_wedges"), F.asc("vertex")])
    return ranked.select(F.col("rank").cast("int"), "vertex", "n_forward", "n_wedges")


def edge_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """``(u, v, n_common, overlap)``: neighbourhood overlap of every edge."""
    edges = graph_edges(spark, tables)
    plan = T.TrianglePlan(edges)
    support = T.edge_support(edges, plan.listing())
    return M.edge_overlap(edges, support, plan.degrees)


def account_triangle_counts(spark: SparkSession, tables: str) -> DataFrame:
    """``(user_id, degree, n_triangles)`` for every account, 0 for accounts outside the graph."""
    accounts = table(spark, tables, "accounts").select("user_id")
    edges = graph_edges(spark, tables)
    plan = T.TrianglePlan(edges)
    per_vertex = T.vertex_triangle_counts(edges, plan.listing(), plan.degrees)
    stats = plan.degrees.join(per_vertex, "vertex").withColumnRenamed("vertex", "user_id")
    return accounts.join(stats, "user_id", "left").select(
        "user_id",
        F.coalesce(F.col("degree"), F.lit(0)).cast("long").alias("degree"),
        F.coalesce(F.col("n_triangles"), F.lit(0)).cast("long").alias("n_triangles"),
    )


def friend_edges(spark: SparkSession, tables: str) -> DataFrame:
    """``(u, v)``: pairs of users who each follow the other."""
    pairs = follow_pairs(follows(spark, tables))
    kept = pairs.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
    directed = kept.select(
        F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v"), (F.col("src") < F.col("dst")).alias("up")
    )
    both = directed.groupBy("u", "v").agg(F.bool_or("up").alias("up"), F.bool_or(~F.col("up")).alias("down"))
    return both.where(F.col("up") & F.col("down")).select("u", "v")


def mutual_triangle_count(spark: SparkSession, tables: str) -> DataFrame:
    """``(n_friend_edges, n_triangles)`` of the mutual-follow graph."""
    friends = friend_edges(spark, tables)
    return M.combine_scalars(
        {"n_friend_edges": friends.agg(F.count(F.lit(1))), "n_triangles": T.TrianglePlan(friends).count()}
    )


def friend_recommendations(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """``(vertex, rank, candidate, n_common)``: up to ``k`` unjoined users sharing the most contacts."""
    edges = graph_edges(spark, tables)
    return R.friend_recommendations(edges, E.vertex_degrees(edges), k)


def friend_recommendations_min_common(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """``friend_recommendations`` with ``has_min_common``: whether two or more shared contacts support a row."""
    return friend_recommendations(spark, tables, k).withColumn("has_min_common", F.col("n_common") >= 2)


def directed_triangle_census(spark: SparkSession, tables: str) -> DataFrame:
    """``(pattern, n_triangles)``: triangles by who follows whom; all seven patterns, also with none."""
    return D.triangle_census(follow_pairs(follows(spark, tables)))


def edge_follow_times(spark: SparkSession, tables: str) -> DataFrame:
    """``(u, v, t)``: each edge with its first non-null ``followed_at`` in either direction."""
    f = follows(spark, tables).select(
        F.col("follower_id").alias("src"), F.col("followee_id").alias("dst"), "followed_at"
    )
    return TM.edge_first_times(f, "followed_at")


def triangles_closed_per_day(spark: SparkSession, tables: str) -> DataFrame:
    """``(day, n_triangles)``: triangles closed per UTC day, by first follow time of each edge."""
    return TM.triangles_closed_per_day(edge_follow_times(spark, tables))


def weekly_window_triangles(spark: SparkSession, tables: str) -> DataFrame:
    """``(window_start, n_edges, n_triangles)`` of the follows made within each Monday-aligned week."""
    f = follows(spark, tables).select(
        F.col("follower_id").alias("src"), F.col("followee_id").alias("dst"), "followed_at"
    )
    return TM.weekly_window_triangles(f, "followed_at")


def k_truss(spark: SparkSession, tables: str) -> DataFrame:
    """``(u, v, truss)``: the densest k-truss each edge belongs to."""
    return TR.truss_numbers(graph_edges(spark, tables))


def triangle_communities(spark: SparkSession, tables: str) -> DataFrame:
    """``(u, v, community_u, community_v)``: triangle-percolation community of each edge in a triangle."""
    return TR.triangle_communities(graph_edges(spark, tables))


def core_numbers(spark: SparkSession, tables: str) -> DataFrame:
    """``(vertex, core)``: the densest k-core each vertex belongs to."""
    return C.core_numbers(graph_edges(spark, tables))


def four_clique_counts(spark: SparkSession, tables: str) -> DataFrame:
    """``(vertex, n_four_cliques)``: groups of four mutually joined users that contain each vertex."""
    return Q.four_clique_counts(graph_edges(spark, tables))


def four_cycle_counts(spark: SparkSession, tables: str) -> DataFrame:
    """``(vertex, n_four_cycles)``: rings of four users that contain each vertex."""
    return Q.four_cycle_counts(graph_edges(spark, tables))


def similar_contact_accounts(spark: SparkSession, tables: str) -> DataFrame:
    """``(u, v, n_common, similarity)``: pairs of users with largely the same contacts, likely duplicates."""
    return S.similar_neighbourhoods(graph_edges(spark, tables))


def follow_pagerank(spark: SparkSession, tables: str) -> DataFrame:
    """``(vertex, score)``: each user's influence, as the share of a random walk along follows."""
    pairs = follow_pairs(follows(spark, tables)).where("src != dst")
    return W.influence(pairs.select(F.col("src").alias("x"), F.col("dst").alias("y")).distinct())


def closest_accounts(spark: SparkSession, tables: str, source: int | None = None) -> DataFrame:
    """``(source, vertex, score)``: the accounts closest to ``source``, which is the newest one by default."""
    edges = graph_edges(spark, tables)
    source = source if source is not None else edges.agg(F.max("v")).first()[0]
    return W.closest(edges, source if source is not None else 0)

def triangle_count_by_country(spark: SparkSession, tables: str) -> DataFrame:
    """``(country, n_triangles, n_inside, transitivity)`` per account country, letter case aside.

    ``n_triangles`` are those with an account of the country, ``n_inside`` those with no other.
    Accounts without a country are a group of their own; ids without an account belong to none.
    """
    home = table(spark, tables, "accounts").select(F.col("user_id").alias("vertex"), F.struct(F.upper("country").alias("country")).alias("home"))
    edges = graph_edges(spark, tables)
    plan = T.TrianglePlan(edges)
    listing = plan.listing()
    placed = listing
    for corner, other in (("a", "b"), ("b", "c"), ("c", "a")):
        placed = salted_join(placed, home.select(F.col("vertex").alias(corner), F.col("home").alias(f"home_{corner}")), corner, plan.hot, [other], "left")
    homes = F.array("home_a", "home_b", "home_c")
    groups = F.array_compact(F.array_distinct(homes))
    inside = (F.size(groups) == 1) & F.forall(homes, lambda h: h.isNotNull())
    counts = placed.select(F.explode(groups).alias("home"), inside.cast("long").alias("inside")).groupBy("home").agg(F.count(F.lit(1)).alias("n_triangles"), F.sum("inside").alias("n_inside"))
    degree = F.col("degree").cast("long")
    corners = plan.degrees.join(T.vertex_triangle_counts(edges, listing, plan.degrees), "vertex")
    members = home.join(corners, "vertex", "left").groupBy("home").agg(F.sum("n_triangles").alias("closed"), F.sum(F.shiftright(degree * (degree - 1), 1)).alias("pairs"))
    # structs keep the group without a country joinable
    joined = members.join(counts, "home", "left")
    return joined.select(
        "home.country",
        F.coalesce("n_triangles", F.lit(0)).cast("long").alias("n_triangles"),
        F.coalesce("n_inside", F.lit(0)).cast("long").alias("n_inside"),
        F.when(F.col("pairs") > 0, F.col("closed") / F.col("pairs")).alias("transitivity"),
    )
