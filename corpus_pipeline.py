"""Prepare a training corpus: filter, deduplicate, decontaminate, mix and shard the documents.

Each stage reads what the one before it wrote, so a failed run loses one stage
at most. Run it with ``run(spark, folder)``, where the folder holds
``documents.parquet`` and ``benchmark.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsieve.llm import decontaminate, mixing, quality, sharding, simhash
from logsieve.plans.workspace import run_folder

SHARDS = 16


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that fail the quality policy."""
    return quality.accepted(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints link at two bits or fewer."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_distance=2)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return mixing.mixed_documents(docs, weights=(1, 2, 3), most=3.0)


def shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give each document its shard."""
    return sharding.with_shard(docs, SHARDS)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source mix", source_mix),
    ("shards", shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents; each one's result is a Parquet table in a fresh shared folder."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
