"""Cleans and packs a corpus: toxic texts go, then copies, then near copies; the rest is batched.

Each stage reads what the one before it wrote. A stage is a function of (spark, docs,
folder), where the folder holds the tables that come with the documents. All stages but
the last give back rows of documents with their columns as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quorum.llm import exact_dedup, length_buckets, near_dedup, toxicity
from quorum.llm.common import prepare_workers, read_table
from quorum.llm.queries import TOXIC_FROM, held_out, tokenizer
from quorum.operators.common import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are likely toxic; the labels in the folder teach what is."""
    prepare_workers(spark)
    model = toxicity.fit(docs, read_table(spark, folder, "labels").filter(~held_out()))
    return docs.filter(model.score("text") < TOXIC_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the fullest of the documents that are equal without white space."""
    prepare_workers(spark)
    return exact_dedup.keep_rows(docs, exact_dedup.exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    prepare_workers(spark)
    return exact_dedup.keep_rows(docs, near_dedup.near_duplicates(docs))


def batch_by_length(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give each document a batch with others of similar length."""
    prepare_workers(spark)
    return length_buckets.bucket_batches(docs, tokenizer("byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("packing", batch_by_length),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
