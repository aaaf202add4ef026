"""Sets of word shingles as 64-bit hashes, their exact comparison, and connected groups.

Words are the runs of ``[^\\x20\\x09-\\x0D]`` in the text with A-Z in lower case. A shingle is
five words in a row; a text with fewer words is one shingle, one without words has none.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from xxhash import xxh3_64_intdigest

from quorum.llm.common import text_or_empty
from quorum.operators.common import bounded_broadcast, stored

WORDS = 5
SIMILAR_PERCENT = 75
FACTORS = np.random.default_rng(5).integers(1, 1 << 63, WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BROADCAST_IDS = 1_000_000  # 8 MB of ids


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each number over all bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(text: str) -> np.ndarray:
    """A hash for each shingle, in the text's order."""
    words = text.encode().lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    width = min(WORDS, len(words))
    total = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        total += hashes[i:len(words) - width + 1 + i] * FACTORS[i]
    return mixed(total)


def shingle_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The full shingle sets, in order, of the documents that ``ids`` (id) names: id, shingles."""
    @arrow_udf("array<long>")
    def sets(texts: pa.Array) -> pa.Array:
        return pa.array([np.unique(shingle_hashes(x.as_py())).view(np.int64) for x in texts], pa.list_(pa.int64()))

    docs = docs.select("doc_id", "text")
    return stored(docs.join(bounded_broadcast(ids, BROADCAST_IDS), docs["doc_id"] == F.col("id"), "left_semi")
                  .select(F.col("doc_id").alias("id"), sets(text_or_empty("text")).alias("shingles")), "shingle-sets")


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: id, component.

    Alternates large-star and small-star steps until every id is linked to the smallest
    of its component alone. Every step is a join and an aggregation over all links.
    """
    def checksum(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct(), "links")
    before, now = None, checksum(edges)
    while now != before and now[0]:
        either = edges.union(edges.select("b", "a"))
        least = either.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = either.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(lowest)
        edges = stored(small.distinct(), "links")
        before, now = now, checksum(edges)
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
