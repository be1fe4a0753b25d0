"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables), where ``docs`` is what the stage before it kept and
``tables`` the folder of Parquet tables. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trigon.llm import mixing, packing, quality, repeats, similar
from trigon.storage import cut_lineage


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that the quality model rejects."""
    return quality.keep_good(docs, spark.read.parquet(f"{tables}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return similar.keep_one_each(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leaves passages that documents share only in the first one."""
    return repeats.remove_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeats and leaves out documents so that sources reach their weights, in training order."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cuts documents into pieces and places these in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Applies all stages to the table ``documents``; each result is written and read again."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, tables))
    return docs
