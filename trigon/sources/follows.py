"""The follow log as a graph source.

A follow event says that ``follower_id`` follows ``followee_id``. The log is
dirty: replayed deliveries repeat an ``event_id`` with identical values, ids can
be null, and users can follow themselves. This module turns it into clean events
and into the raw ``(src, dst)`` pairs that the graph operators take.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigon.operators.edges import canonical_edges

FOLLOW_COLUMNS = ["event_id", "follower_id", "followee_id", "followed_at", "ingested_at", "client", "context"]
REASON_NULL_ID = "null_id"
REASON_SELF_FOLLOW = "self_follow"


def read_follows(spark: SparkSession, path: str) -> DataFrame:
    """The follow log stored as Parquet at ``path``."""
    return spark.read.parquet(path)


def follow_pairs(follows: DataFrame) -> DataFrame:
    """``(src, dst)`` = ``(follower_id, followee_id)`` for every row, nulls and loops included."""
    return follows.select(F.col("follower_id").alias("src"), F.col("followee_id").alias("dst"))


def rejection_reason() -> F.Column:
    """Why a follow row cannot form an edge: 'null_id', 'self_follow' or null."""
    a = F.col("follower_id")
    b = F.col("followee_id")
    return (
        F.when(a.isNull() | b.isNull(), F.lit(REASON_NULL_ID))
        .when(a == b, F.lit(REASON_SELF_FOLLOW))
    )


def dedupe_events(follows: DataFrame) -> DataFrame:
    """One row per ``event_id``; replays are exact copies, so any one of them is the event."""
    return follows.dropDuplicates(["event_id"])


def clean_follow_events(follows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, rejected)`` events, each ``event_id`` once.

    ``clean`` keeps every follows column unchanged for rows that form an edge.
    ``rejected`` holds the other rows with a ``reason``: 'null_id' when an id is
    missing (even if it is also a self-follow), else 'self_follow'. Ids missing
    from the account table, -1, null event times and late rows stay clean.
    """
    events = dedupe_events(follows).withColumn("reason", rejection_reason())
    clean = events.where(F.col("reason").isNull()).select(*FOLLOW_COLUMNS)
    rejected = events.where(F.col("reason").isNotNull()).select(*FOLLOW_COLUMNS, "reason")
    return clean, rejected


def follow_edge_table(follows: DataFrame) -> DataFrame:
    """``(u, v, first_followed_at, n_events)`` for every distinct non-loop edge.

    ``n_events`` counts distinct event ids giving the edge in either direction, so
    a replayed delivery counts once; ``first_followed_at`` is the earliest non-null
    event time.
    """
    pairs = follows.select(
        F.col("follower_id").alias("src"), F.col("followee_id").alias("dst"), "event_id", "followed_at"
    )
    canon = canonical_edges(pairs, carry=["event_id", "followed_at"])
    return canon.groupBy("u", "v").agg(
        F.min("followed_at").alias("first_followed_at"),
        F.count_distinct("event_id").cast("long").alias("n_events"),
    )
