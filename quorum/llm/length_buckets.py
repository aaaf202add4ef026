"""Batches documents of similar length, with as little padding as possible.

One histogram of all lengths goes to the driver. It grows far slower than the input: n
different lengths take at least n * n / 2 tokens. Dynamic programming over it finds the
bucket lengths with the least padding. Inside each bucket, documents are numbered across partitions and cut into batches that fill the
token budget.

Documents without tokens (null or empty text) get no bucket and no batch. A document
longer than the budget is a batch of its own. Repeated rows count one by one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quorum.llm.tokens import token_lengths
from quorum.operators.common import stored

SLOT_ROWS = 20_000  # about so many documents are numbered together


def last_starts(before: np.ndarray, number: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each length j, the start i <= j of its bucket with the least before[i] - number[i] * lengths[j].

    The start never falls as j rises, so those of every second length bound the search for
    the ones between them.
    """
    n = len(lengths)
    starts = np.zeros(n, dtype=np.int64)
    step = 1 << (n.bit_length() - 1)
    while step:
        j = np.arange(step - 1, n, 2 * step)
        low = np.where(j >= step, starts[j - step], 0)
        high = np.minimum(j, np.where(j + step < n, starts[np.minimum(j + step, n - 1)], n))
        size = high - low + 1
        first = np.cumsum(size) - size
        i = np.arange(size.sum()) + np.repeat(low - first, size)
        padding = before[i] - number[i] * np.repeat(lengths[j], size)
        least = np.flatnonzero(padding == np.repeat(np.minimum.reduceat(padding, first), size))
        starts[j] = i[least[np.searchsorted(least, first)]]
        step //= 2
    return starts


def best_buckets(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The bucket lengths, of ``lengths`` in rising order, that pad ``counts`` documents least."""
    n = len(lengths)
    if not n:
        return []
    number = np.concatenate(([0], np.cumsum(counts)))
    tokens = np.concatenate(([0], np.cumsum(counts * lengths)))
    whole = lengths * number[1:] - tokens[1:]  # padding of all lengths up to j in one bucket
    best, cuts = whole, []
    for _ in range(min(buckets, n) - 1):
        before = np.concatenate(([0], best)) + tokens
        cuts.append(last_starts(before, number, lengths))
        best = whole + before[cuts[-1]] - number[cuts[-1]] * lengths
    chosen, end = [int(lengths[-1])], n - 1
    for cut in reversed(cuts):
        end = cut[end] - 1
        chosen.append(int(lengths[end]))
    return chosen[::-1]


def bucket_batches(docs: DataFrame, ranks_path: str, buckets: int = 16, token_budget: int = 65_536) -> DataFrame:
    """One row per document: doc_id, n_tokens, bucket_tokens (length it is padded to), batch, place.

    ``batch`` counts the batches of a bucket, ``place`` the documents of a batch.
    """
    sized = stored(docs.select("doc_id", token_lengths("text", ranks_path).alias("n_tokens")), "lengths")
    histogram = sized.filter("n_tokens > 0").groupBy(F.col("n_tokens").cast("long").alias("n_tokens")).count().toArrow().sort_by("n_tokens")
    lengths, counts = (histogram[c].to_numpy() for c in ("n_tokens", "count"))
    bounds = best_buckets(lengths, counts, buckets)
    bucket = F.array_min(F.filter(F.array(*map(F.lit, bounds)).cast("array<long>"), lambda b: b >= F.col("n_tokens")))
    slots = 1 + int(counts.sum()) // SLOT_ROWS
    placed = sized.withColumn("bucket_tokens", F.when(F.col("n_tokens") > 0, bucket)).withColumn(
        "slot", F.pmod(F.xxhash64("doc_id"), F.lit(slots)))
    order = Window.partitionBy("bucket_tokens", "slot").orderBy("doc_id")
    before = Window.partitionBy("bucket_tokens").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("bucket_tokens", "slot").count()
               .select(F.col("bucket_tokens").alias("b"), F.col("slot").alias("s"),
                       F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")))
    number = F.col("offset") + F.col("own") - 1
    rows = F.greatest(F.lit(1).cast("long"), F.floor(F.lit(token_budget) / F.col("bucket_tokens")))
    return (placed.withColumn("own", F.row_number().over(order))
            .join(offsets, F.col("bucket_tokens").eqNullSafe(F.col("b")) & (F.col("slot") == F.col("s")))
            .select("doc_id", "n_tokens", "bucket_tokens", F.when(F.col("bucket_tokens").isNotNull(), F.floor(number / rows)).alias("batch"),
                    F.when(F.col("bucket_tokens").isNotNull(), number % rows).alias("place")))
