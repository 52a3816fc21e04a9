"""Prepare a training corpus from the documents table.

Toxic documents, near copies and documents with benchmark items go; the rest is mixed to
target weights per source and dealt into shards. Each stage is written as Parquet to the shared
folder and read again by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.llm.contamination import clean_documents
from ledgerkit.llm.jaccard_join import distinct_documents
from ledgerkit.llm.mixing import mixed_documents
from ledgerkit.llm.queries import trained_toxicity
from ledgerkit.llm.sharding import sharded_documents
from ledgerkit.llm.toxicity import tolerable_documents
from ledgerkit.session import work_path
from ledgerkit.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that a model trained on the labels doesn't find toxic."""
    return tolerable_documents(docs, trained_toxicity(docs, read_table(spark, sf_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return distinct_documents(docs, width=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    return clean_documents(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take the sources in proportion to their weights, small ones up to three times."""
    return mixed_documents(docs, weights=(1, 2, 3), share=1.0, max_epochs=3)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the documents into eight shards with equal mixtures; adds ``shard`` and ``slot``."""
    return sharded_documents(docs, shards=8)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mixture", mix),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the sharded corpus."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, "corpus", name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
