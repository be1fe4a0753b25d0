"""Held-out quality of the bot scores."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from trigon.ml import bots
from trigon.plans.follow_graph import follows, table
from trigon.storage import cut_lineage


def test_held_out_auc(spark):
    tables = tables_dir("sf0.01")
    features = cut_lineage(bots.account_features(follows(spark, tables), table(spark, tables, "accounts")))
    labels = cut_lineage(bots.latest_verdicts(table(spark, tables, "account_reviews")))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="bot_score", labelCol="label", metricName="areaUnderROC")
    aucs = []
    for seed in range(5):
        train, test = labels.randomSplit([0.8, 0.2], seed=seed)
        scores = bots.fit_and_score(features, train)
        held_out = scores.join(test, "user_id")
        aucs.append(evaluator.evaluate(held_out))
    assert sum(aucs) / len(aucs) >= 0.85, aucs


def test_latest_verdict_wins(spark):
    # Invented reviews for the test: user 1 appealed and was cleared, user 2 was confirmed a bot.
    reviews = spark.createDataFrame(
        [
            (10, 1, "2026-02-01 00:00:00", "bot"),
            (11, 1, "2026-03-01 00:00:00", "human"),
            (12, 2, "2026-03-01 00:00:00", "human"),
            (13, 2, "2026-03-01 00:00:00", "bot"),
        ],
        "review_id long, user_id long, reviewed_at string, verdict string",
    ).withColumn("reviewed_at", F.to_timestamp("reviewed_at"))
    got = {r.user_id: r.label for r in bots.latest_verdicts(reviews).collect()}
    assert got == {1: 0.0, 2: 1.0}
