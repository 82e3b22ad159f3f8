"""Turn raw documents into shuffled training shards, stage by stage.

Toxic documents go first, then near-duplicates and documents that contain
benchmark items. What is left is mixed to the target weights of its sources and
dealt into shards. Every stage reads what the one before it wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from prepkit.llm import decontamination, jobs, sharding, simhash
from prepkit.sources.catalog import scratch_dir
from prepkit.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return jobs.without_toxic(spark, docs, base)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return simhash.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return decontamination.remove_contaminated(docs, read_table(spark, base, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return jobs.mixed_documents(spark, docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return sharding.shard_rows(docs, jobs.SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; returns the rows with shard and slot."""
    folder = f"{scratch_dir(spark).rstrip('/')}/pipeline/{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
