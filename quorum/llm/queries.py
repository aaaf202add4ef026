"""The text operators over a folder of tables: functions of (spark, folder)."""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quorum.llm import alignment, byte_bpe, exact_dedup, length_buckets, minhash, near_dedup, packed_ids, secrets, token_counts, toxicity, warc, whitening
from quorum.llm.common import prepare_workers, read_table, text_or_empty
from quorum.operators.common import stored
from quorum.session import new_work_dir

TOKEN_LIMIT = 512
TOXIC_FROM = 0.7


def held_out() -> Column:
    """Whether a document's label is kept for testing."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids again, and give digests of both."""
    prepare_workers(spark)
    ranks = tokenizer("byte_bpe_multi_50k.tiktoken")
    ids = read_table(spark, folder, "documents").select("doc_id", byte_bpe.encode("text", ranks).alias("ids"))
    return ids.select("doc_id", byte_bpe.token_count("ids").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2(byte_bpe.decode("ids", ranks), 256).alias("decoded_sha256"))


def token_count(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds the limit of tokens."""
    prepare_workers(spark)
    docs = read_table(spark, folder, "documents")
    counts = docs.select("doc_id", F.octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
                         token_counts.count_tokens("text", tokenizer("byte_bpe_50k.json")).alias("n_tokens"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are copies of which, white space apart."""
    prepare_workers(spark)
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learnt from the labels that aren't held out."""
    prepare_workers(spark)
    docs = read_table(spark, folder, "documents")
    model = toxicity.fit(docs, read_table(spark, folder, "labels").filter(~held_out()))
    scores = docs.select("doc_id", held_out().alias("held_out"), model.score("text").alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives and read the records back."""
    prepare_workers(spark)
    records = warc.plan_records(read_table(spark, folder, "pages"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    archives = stored(warc.write_archives(records, new_work_dir(spark, "archives"), date), "archive-list")
    return warc.read_archives(archives)


def packed_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids in packed rows, and say where each part lies."""
    prepare_workers(spark)
    return packed_ids.pack_documents(read_table(spark, folder, "documents"), tokenizer("byte_bpe_50k.tiktoken"),
                                     new_work_dir(spark, "packed-ids"))


def length_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Batch every document with others of similar length."""
    prepare_workers(spark)
    return length_buckets.bucket_batches(read_table(spark, folder, "documents"), tokenizer("byte_bpe_50k.tiktoken"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document, and compare it with an edited copy and with the next document."""
    prepare_workers(spark)
    return minhash.compare_with_next(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of which."""
    prepare_workers(spark)
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest 32 components of every embedding, uncorrelated and with variance one."""
    prepare_workers(spark)
    return whitening.whiten(read_table(spark, folder, "embeddings"))


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    prepare_workers(spark)
    return alignment.align_tokenizers(read_table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"))


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds passwords, keys and random strings."""
    found = secrets.find_secrets(read_table(spark, folder, "documents"))
    kinds = [kind for kind, *_ in secrets.PATTERNS]
    return found.select("doc_id", *(F.size(secrets.of_kind("spans", kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
                        F.sha2(secrets.written(secrets.of_kind("spans", *kinds)), 256).alias("base_sha256"),
                        secrets.written(F.col("spans")).alias("spans"))
