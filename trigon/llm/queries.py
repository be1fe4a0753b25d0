"""The operators applied to whole tables: functions of (spark, folder of Parquet tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigon.llm import clustering, collocations, mixing, nearest, packing, quality, repeats, rules, sharding, similar, toxicity

SHARDS = tuple(f"shard-{i:03d}" for i in range(256))


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def _labels(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/labels.parquet")


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The shard of every document, out of 256, by its id; those without one are spread by their other columns."""
    return sharding.assign_shards(_documents(spark, tables), "doc_id", SHARDS).select("doc_id", "slot", "shard")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten best matches, among all vectors, of every hundredth one."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet").select(
        F.col("vec_id").alias("id"), nearest.whole_numbers(F.col("embedding")).alias("vector")
    )
    found = nearest.top_k(vectors, vectors.where("id % 100 = 0"))
    return found.withColumnRenamed("id", "vec_id")


def mix_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document a training mix of all sources takes, and when."""
    return mixing.mix_report(_documents(spark, tables))


def score_quality(spark: SparkSession, tables: str) -> DataFrame:
    """A quality score for every document, learned from labels."""
    return quality.score_documents(_documents(spark, tables), _labels(spark, tables))


def score_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """A toxicity score for every document, learned from labels."""
    return toxicity.score_documents(_documents(spark, tables), _labels(spark, tables))


def pack_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where every document lies in training sequences of 1024 tokens."""
    return packing.pack_documents(_documents(spark, tables))


def shared_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Passages of at least 50 words that stand in more than one document."""
    return repeats.repeated_passages(_documents(spark, tables))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return similar.similar_groups(_documents(spark, tables))


def phrase_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2000 best phrases of two or three words of each language."""
    return collocations.collocations(_documents(spark, tables))


def cluster_vectors(spark: SparkSession, tables: str, width: int = 64) -> DataFrame:
    """The cluster of every vector of ``width`` finite components, out of 40."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet").where(F.size("embedding") == width)
    whole = vectors.select(F.col("vec_id").alias("id"), nearest.whole_numbers(F.col("embedding"), 256).alias("vector"))
    return clustering.cluster(whole).withColumnRenamed("id", "vec_id")


def judge_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of every document, and whether it passes fixed and learned quality rules."""
    return rules.judge(_documents(spark, tables), _labels(spark, tables))[0]
