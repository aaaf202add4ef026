"""Declared schemas and readers of the three input tables.

Inputs are always read with an explicit schema: a crawler that adds a column or
changes a type must not silently change the jobs' results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FETCHED_PAGES_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("html", T.StringType()),
])

VOTE_MANIFEST_SCHEMA = T.StructType([
    T.StructField("chamber", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("congress", T.IntegerType()),
    T.StructField("session", T.IntegerType()),
    T.StructField("vote_number", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
])

PUBLISH_TARGETS_SCHEMA = T.StructType([
    T.StructField("target_name", T.StringType()),
    T.StructField("chamber", T.StringType()),
    T.StructField("base_uri", T.StringType()),
    T.StructField("formats", T.ArrayType(T.StringType())),
    T.StructField("enabled", T.BooleanType()),
])


def read_fetched_pages(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FETCHED_PAGES_SCHEMA).parquet(path)


def read_vote_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(VOTE_MANIFEST_SCHEMA).parquet(path)


def read_publish_targets(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PUBLISH_TARGETS_SCHEMA).parquet(path)


@dataclass(frozen=True)
class Tables:
    """The input tables of one deployment, read lazily from a folder of Parquet files."""

    pages: DataFrame
    manifest: DataFrame
    targets: DataFrame


def load_tables(spark: SparkSession, folder: str) -> Tables:
    """Read ``fetched_pages``, ``vote_manifest`` and ``publish_targets`` from ``folder``."""
    folder = folder.rstrip("/")
    return Tables(
        pages=read_fetched_pages(spark, f"{folder}/fetched_pages.parquet"),
        manifest=read_vote_manifest(spark, f"{folder}/vote_manifest.parquet"),
        targets=read_publish_targets(spark, f"{folder}/publish_targets.parquet"),
    )
