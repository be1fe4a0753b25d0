"""Bot scores for accounts, learned from moderator verdicts on follow-graph features.

Features are per account and built with Spark aggregates over the raw follow
log (repeats, nulls and self-follows included, since bots produce them) and the
account table:

* activity as a follower: follow events, distinct followees, share of replayed
  or repeated follows, share of follows through the API client and share from
  suggestions, and the most follows in one hour relative to the total;
* reach as a followee: distinct followers, and the share of followees that
  follow back;
* structure: undirected degree, triangles and local clustering coefficient;
* profile: creation date (standing in for account age), verified badge,
  status, and whether bio and display name are set.

Counts enter as ``log1p``. A standardised logistic regression from
``pyspark.ml`` is fitted on the labelled accounts; every account is scored with
the probability of the bot class. Training sees only the labels it is given.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigon.functions.time import MICROS_PER_DAY
from trigon.operators.edges import undirected_edges
from trigon.operators.triangles import TrianglePlan, vertex_triangle_counts

LOG_FEATURES = [
    "n_follow_events",
    "n_followees",
    "n_followers",
    "degree",
    "n_triangles",
    "max_hour_follows",
]
RATIO_FEATURES = [
    "created_day",
    "repeat_share",
    "api_share",
    "suggested_share",
    "burst_share",
    "follow_back_share",
    "clustering",
    "verified_flag",
    "inactive_flag",
    "no_bio_flag",
    "no_name_flag",
]
FEATURES = [f"log_{c}" for c in LOG_FEATURES] + RATIO_FEATURES


def latest_verdicts(reviews: DataFrame) -> DataFrame:
    """``(user_id, label)``: 1.0 for 'bot' in each user's latest review, ties broken by higher review id."""
    latest = reviews.groupBy("user_id").agg(F.max_by("verdict", F.struct("reviewed_at", "review_id")).alias("verdict"))
    return latest.select("user_id", (F.col("verdict") == "bot").cast("double").alias("label"))


def account_features(follows: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per account with the feature columns in ``FEATURES``."""
    as_follower = (
        follows.where(F.col("follower_id").isNotNull())
        .groupBy(F.col("follower_id").alias("user_id"))
        .agg(
            F.count(F.lit(1)).alias("n_follow_events"),
            F.count_distinct("followee_id").alias("n_followees"),
            F.avg((F.lower(F.trim(F.col("client"))) == "api").cast("double")).alias("api_share"),
            F.avg(F.lower(F.trim(F.col("context"))).startswith("suggested").cast("double")).alias("suggested_share"),
        )
        .withColumn("repeat_share", F.lit(1.0) - F.col("n_followees") / F.col("n_follow_events"))
    )
    hourly = (
        follows.where(F.col("follower_id").isNotNull() & F.col("followed_at").isNotNull())
        .groupBy(F.col("follower_id").alias("user_id"), F.floor(F.unix_micros("followed_at") / F.lit(3_600_000_000)))
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("user_id")
        .agg(F.max("n").alias("max_hour_follows"))
    )
    as_followee = (
        follows.where(F.col("followee_id").isNotNull())
        .groupBy(F.col("followee_id").alias("user_id"))
        .agg(F.count_distinct("follower_id").alias("n_followers"))
    )
    directed = follows.where(
        F.col("follower_id").isNotNull() & F.col("followee_id").isNotNull() & (F.col("follower_id") != F.col("followee_id"))
    ).select("follower_id", "followee_id").distinct()
    back = directed.alias("d").join(
        directed.alias("r"),
        (F.col("d.follower_id") == F.col("r.followee_id")) & (F.col("d.followee_id") == F.col("r.follower_id")),
        "left",
    )
    follow_back = back.groupBy(F.col("d.follower_id").alias("user_id")).agg(
        F.avg(F.col("r.follower_id").isNotNull().cast("double")).alias("follow_back_share")
    )
    edges = undirected_edges(follows.select(F.col("follower_id").alias("src"), F.col("followee_id").alias("dst")))
    plan = TrianglePlan(edges)
    per_vertex = vertex_triangle_counts(edges, plan.listing(), plan.degrees)
    structure = plan.degrees.join(per_vertex, "vertex").select(
        F.col("vertex").alias("user_id"),
        "degree",
        "n_triangles",
        F.when(F.col("degree") >= 2, F.col("n_triangles") / (F.col("degree") * (F.col("degree") - 1) / 2)).alias("clustering"),
    )
    profile = accounts.select(
        "user_id",
        (F.unix_micros("created_at") / F.lit(MICROS_PER_DAY)).alias("created_day"),
        F.col("verified").cast("double").alias("verified_flag"),
        (F.col("status") != "active").cast("double").alias("inactive_flag"),
        F.col("bio").isNull().cast("double").alias("no_bio_flag"),
        F.col("display_name").isNull().cast("double").alias("no_name_flag"),
    )
    joined = (
        profile.join(as_follower, "user_id", "left")
        .join(hourly, "user_id", "left")
        .join(as_followee, "user_id", "left")
        .join(follow_back, "user_id", "left")
        .join(structure, "user_id", "left")
    )
    filled = joined.fillna(0, subset=[c for c in LOG_FEATURES + RATIO_FEATURES if c != "burst_share"])
    filled = filled.withColumn(
        "burst_share",
        F.when(F.col("n_follow_events") > 0, F.col("max_hour_follows") / F.col("n_follow_events")).otherwise(F.lit(0.0)),
    )
    return filled.select(
        "user_id",
        *[F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))).alias(f"log_{c}") for c in LOG_FEATURES],
        *[F.col(c).cast("double").alias(c) for c in RATIO_FEATURES],
    )


def fit_and_score(features: DataFrame, labels: DataFrame) -> DataFrame:
    """``(user_id, bot_score)`` for every row of ``features``, from a model fitted on ``labels``."""
    train = features.join(labels, "user_id")
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.05, elasticNetParam=0.0),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(features)
    return scored.select("user_id", vector_to_array("probability")[1].alias("bot_score"))
