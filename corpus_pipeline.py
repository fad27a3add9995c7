"""From raw documents to sharded training data, stage by stage.

Each stage reads what the one before it kept, written as Parquet in between:
toxic documents go, one document of each near-duplicate group stays, documents
that leak benchmark items go, sources are repeated to their target weights, and
the mix is dealt to shards of equal row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagefold.llm.decontamination import without_leaks
from pagefold.llm.mixing import mixed
from pagefold.llm.near_duplicates import without_near_duplicates
from pagefold.llm.resharding import reshard
from pagefold.llm.storage import saved
from pagefold.llm.toxicity import fit_chain, without_toxic

SHARDS = 40


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier chain, fitted on the labelled ones, doesn't find toxic."""
    return without_toxic(docs, fit_chain(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, and all others."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without items of the benchmark."""
    return without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources get their target weights."""
    return mixed(docs)


def deal_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their shard and their place in it."""
    return reshard(docs, SHARDS, F.pmod(F.xxhash64("doc_id"), F.lit(SHARDS))).drop("moved")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("shards", deal_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
