"""From raw documents to the shards of a training mix.

Each stage takes the documents that the stage before it kept and writes its
result to the shared work folder: poor texts go, then near-duplicates, then
documents that give away benchmark items; what is left is mixed to the target
weights of its sources and dealt into shards of bounded size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import decontamination, mixing, quality_neighbors, sharding, simhash
from ledgerline.llm.corpus import read, stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose nearest labelled neighbours do not vote them down."""
    return quality_neighbors.good_documents(docs, quality_neighbors.train(docs, read(spark, tables_dir, "labels")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    return decontamination.without_leaks(docs, read(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix of sources: documents taken twice appear twice, documents not taken are gone."""
    return mixing.training_mix(docs, F.array("source"))


def deal_into_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with the shard each belongs to."""
    return sharding.with_shards(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, each stage's result stored before the next reads it."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
