"""Corpus preparation in stages, from raw documents to token ids.

Each stage works on all documents that the one before it kept, and its output is
written as Parquet under the session's checkpoint folder and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.llm import exact_copies, mixing, near_copies, subwords, toxicity
from postlens.llm.queries import toxicity_index
from postlens.session import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose nearest labelled examples are mostly toxic go."""
    return toxicity.drop_toxic(docs, toxicity_index(spark, docs, data_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of equal texts, the document with the smallest id stays."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents that differ in at most a fifth of their words, the one with the smallest id stays."""
    return near_copies.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sources repeated or thinned to their target weights."""
    return mixing.mix(docs)


def encode_subwords(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, once for each time that the mix takes it."""
    return subwords.encode(docs).withColumnRenamed("id", "doc_id")


STAGES = [("toxicity", drop_toxic), ("exact copies", drop_exact_copies), ("near copies", drop_near_copies),
          ("source mix", mix_sources), ("subword ids", encode_subwords)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, data_dir)
