"""From raw documents to sharded training data.

Each stage works on what the one before it wrote: quality rules, removal of
near duplicates, removal of documents with benchmark items, mixing of the
sources, and sharding.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from regmart.llm import decontamination, mixing, quality_rules, sharding, simhash
from regmart.llm.common import read_table
from regmart.session import work_dir


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good_documents(docs, read_table(spark, sf_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.without_near_duplicates(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return decontamination.without_contamination(docs, read_table(spark, sf_dir, "benchmark"))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources meet their target weights."""
    return mixing.mixed_documents(docs)


def sharded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shard and place of every document of the mix."""
    return sharding.shard_documents(docs, work_dir(spark, f"slot-map-{uuid.uuid4().hex}"))


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicate removal", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("source mixing", mixed_documents),
    ("sharding", sharded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, writing and rereading each stage's result."""
    folder = work_dir(spark, f"pipeline-{uuid.uuid4().hex}")
    docs = read_table(spark, sf_dir, "documents")
    for position, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage={position}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
