"""MinHash fingerprints of documents.

Universal hash functions permute the shingle hashes of a text, all at once in arrays; the
least value under each gives the signature, of which 16 bits are kept. The share of equal
places estimates the Jaccard similarity of two texts. ``similar_documents`` compares the
documents that share a band of signatures and verifies links on full shingle sets.

For signatures, a text has four blanks before its first word, so even short texts have
a shingle for every word. Null counts as empty. Texts without words have the same
fingerprint, alike with each other only.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from xxhash import xxh3_64_intdigest

from quorum.llm.common import text_or_empty
from quorum.llm.near_dedup import near_duplicates
from quorum.llm.shingles import FACTORS, WORDS, mixed

PERMUTATIONS = 128
_random = np.random.default_rng(128)
MULTIPLY = _random.integers(1, 1 << 63, (PERMUTATIONS, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
ADD = _random.integers(0, 1 << 63, (PERMUTATIONS, 1), dtype=np.uint64)
BLOCK = 256  # shingles permuted at once, so that the products stay in the processor's cache
RANGE_ROWS, MOST_RANGES = 2_000, 10_000


def signature(text: str) -> np.ndarray:
    words = text.encode().lower().split()
    hashes = np.zeros(len(words) + WORDS - 1, dtype=np.uint64)
    hashes[WORDS - 1:] = np.fromiter(map(xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    shingles = mixed(sum(hashes[i:len(words) + i] * FACTORS[i] for i in range(WORDS)))
    return (least_values(shingles) >> np.uint64(16)).astype(">u2")


def least_values(shingles: np.ndarray) -> np.ndarray:
    """The least value of the shingle hashes under each permutation."""
    least = np.full(PERMUTATIONS, (1 << 64) - 1, dtype=np.uint64)
    for i in range(0, len(shingles), BLOCK):
        np.minimum(least, (shingles[i:i + BLOCK] * MULTIPLY + ADD).min(axis=1), out=least)
    return least


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    return float((one == other).mean())


def fingerprints(text: str | Column) -> Column:
    """The signature of the column's texts, in hexadecimal."""
    @arrow_udf("string")
    def signatures(texts: pa.Array) -> pa.Array:
        return pa.array([signature(x.as_py()).tobytes().hex() for x in texts], pa.string())

    return signatures.asNondeterministic()(text_or_empty(text))  # so that it runs once, however often it is used


def signature_registers(hashes: np.ndarray) -> np.ndarray:
    """The signature of a set of shingle hashes, 32 bits of each place."""
    return np.maximum(least_values(hashes) >> np.uint64(32), np.uint64(1)).astype("<u4")


def similar_documents(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest doc_id it is linked to over any path), kept.

    Documents that share a band of signatures are compared, and links hold if the full
    shingle sets are similar. Bands of any size are compared whole, in tiles.
    """
    return near_duplicates(docs, signature_registers)


def with_next(docs: DataFrame) -> DataFrame:
    """The documents in ranges of ids: range, guest, doc_id, text.

    A range ends with a guest: the first document after it, or after the last range the
    first of all. So every document finds the next one in its own range.
    """
    docs = docs.select(F.col("doc_id").cast("long"), text_or_empty("text").alias("text"))
    ranges = min(MOST_RANGES, docs.count() // RANGE_ROWS)
    bounds = sorted({int(x) for x in docs.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.1 / ranges)}) if ranges > 1 else []

    @arrow_udf("int")
    def range_of(ids: pa.Array) -> pa.Array:
        return pa.array([0 if x is None else bisect_left(bounds, x) for x in ids.to_pylist()], pa.int32())

    ranged = docs.withColumn("range", range_of("doc_id"))
    firsts = sorted((r.range, r.first) for r in docs.select("doc_id", range_of("doc_id").alias("range")).groupBy("range")
                    .agg(F.min("doc_id").alias("first")).filter("first IS NOT NULL").collect())  # one for each range
    turns = [(before, first) for (before, _), (_, first) in zip(firsts[-1:] + firsts, firsts, strict=False)]
    guests = docs.join(F.broadcast(docs.sparkSession.createDataFrame(turns, "range int, first long")), F.col("doc_id") == F.col("first"))
    return (ranged.withColumn("guest", F.lit(False)).select("range", "guest", "doc_id", "text")
            .union(guests.select("range", F.lit(True), "doc_id", "text"))
            .repartition("range").sortWithinPartitions("range", "guest", "doc_id", "text"))


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint each document and its edited text, whose last quarter comes from the next document's start.

    Columns: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next. Rows that share an id follow each other in the order of their texts.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            found = []
            for where, guest, doc_id, text in zip(*batch.columns, strict=True):
                now = where.as_py(), guest.as_py(), doc_id.as_py(), text.as_py(), signature(text.as_py())
                if last and last[0] == now[0] and not last[1]:
                    found.append(row(last, now))
                last = now
            yield pa.RecordBatch.from_pylist(found, schema=schema)

    def row(own: tuple, following: tuple) -> dict:
        _, _, doc_id, text, print_ = own
        replaced = len(text) // 4
        edited = text[:len(text) - replaced] + following[3][:replaced]
        edited_print = signature(edited)
        return {"doc_id": doc_id, "n_chars": len(text), "edited_sha256": hashlib.sha256(edited.encode()).hexdigest(),
                "fingerprint": print_.tobytes().hex(), "edited_fingerprint": edited_print.tobytes().hex(),
                "near_edited": likeness(print_, edited_print), "near_next": likeness(print_, following[4])}

    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                        ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])
    return with_next(docs).mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
