"""Exact duplicates, found with counting quotient filters.

Every text gets a fingerprint. Each partition builds a counting quotient filter of its
fingerprints, cut into blocks by their leading bits. The blocks of all partitions merge
without loss, since each holds its remainders in order. Fingerprints counted more than
once go on to verification by a SHA-256 over all bytes of the normalised text; the other
texts are unique already. Each partition sends a group of copies as one counter, so
large groups cost no more than small ones. The few texts that make up a good share of all
rows are then looked up where their rows lie, so their copies never meet in one task.

Texts are equal when identical without the white space of ``[\\x20\\x09-\\x0D]``. Null
counts as empty; empty texts are copies of each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from quorum.llm.common import text_or_empty
from quorum.operators.common import bounded_broadcast, stored

WHITE_SPACE = b" \t\n\x0b\x0c\r"
BLOCK_FINGERPRINTS = 1 << 16  # about so many fingerprints share a block of the merged filter
FREQUENT = 1000  # a text is frequent from this part of all rows on, so there are fewer such texts than this
BUFFERED = 1 << 22  # fingerprints a task holds before it writes their filter


class QuotientFilter:
    """Fingerprints with counts. The quotient (leading bits) tells the slot's run; the slots keep remainders.

    ``occupied`` marks quotients that have a run, ``run_end`` the last slot of each run.
    A count above one is kept with its slot's number.
    """

    def __init__(self, fingerprints: np.ndarray, counts: np.ndarray | None = None):
        order = np.argsort(fingerprints, kind="stable")
        ordered = fingerprints[order]
        first = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))) if len(ordered) else order
        self.fingerprints = ordered[first]
        self.counts = (np.diff(np.append(first, len(ordered))) if counts is None
                       else np.add.reduceat(counts[order], first) if len(first) else counts)

    def to_bytes(self) -> bytes:
        bits = max(0, len(self.fingerprints) - 1).bit_length()
        shift = np.uint64(64 - bits)
        quotient = self.fingerprints >> shift if bits else np.zeros(len(self.fingerprints), np.uint64)
        occupied = np.zeros(1 << bits, dtype=bool)
        occupied[quotient.astype(np.int64)] = True
        run_end = np.append(quotient[1:] != quotient[:-1], len(quotient) > 0)[:len(quotient)]
        remainder = self.fingerprints << np.uint64(bits)
        width = 8 - bits // 8  # bytes that hold all bits of a remainder
        slots = remainder.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :width]
        many = np.flatnonzero(self.counts > 1)
        head = np.array([bits, len(quotient), len(many)], dtype="<i8")
        return b"".join(x.tobytes() for x in (head, np.packbits(occupied), np.packbits(run_end), slots,
                                              many.astype("<i8"), self.counts[many].astype("<i8")))

    @staticmethod
    def from_bytes(data: bytes) -> QuotientFilter:
        bits, size, many = np.frombuffer(data, "<i8", 3).tolist()
        at = 24

        def take(n: int) -> np.ndarray:
            nonlocal at
            at += n
            return np.frombuffer(data, np.uint8, n, at - n)

        occupied = np.unpackbits(take(-(-(1 << bits) // 8)), count=1 << bits).astype(bool)
        run_end = np.unpackbits(take(-(-size // 8)), count=size).astype(np.int64)
        width = 8 - bits // 8
        slots = np.zeros((size, 8), dtype=np.uint8)
        slots[:, :width] = take(size * width).reshape(size, width)
        remainder = slots.reshape(-1).view(">u8").astype(np.uint64) >> np.uint64(bits)
        quotient = np.flatnonzero(occupied)[np.cumsum(run_end) - run_end].astype(np.uint64)
        out = QuotientFilter.__new__(QuotientFilter)
        out.fingerprints = remainder | (quotient << np.uint64(64 - bits)) if bits else remainder
        out.counts = np.ones(size, dtype=np.int64)
        which = take(8 * many).view("<i8")
        out.counts[which] = take(8 * many).view("<i8")
        return out

    @staticmethod
    def merge(filters: list[QuotientFilter]) -> QuotientFilter:
        return QuotientFilter(np.concatenate([f.fingerprints for f in filters]),
                              np.concatenate([f.counts for f in filters]))


def partition_filters(fingerprints: DataFrame, block_bits: int) -> DataFrame:
    """A filter for each partition and block of the one column ``fingerprint``: block, filter."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def blocks() -> pa.RecordBatch:
            every = QuotientFilter(np.concatenate(held).view(np.uint64))
            block = (every.fingerprints >> np.uint64(64 - block_bits) if block_bits
                     else np.zeros(len(every.fingerprints), np.uint64)).astype(np.int64)
            names, starts = np.unique(block, return_index=True)
            parts = [QuotientFilter(f, c).to_bytes() for f, c in zip(
                np.split(every.fingerprints, starts[1:]), np.split(every.counts, starts[1:]), strict=True)]
            return pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(parts, pa.binary())], ["block", "filter"])

        for batch in batches:
            if batch.num_rows:
                held.append(batch.column(0).to_numpy())
                size += batch.num_rows
            if size >= BUFFERED:
                yield blocks()
                held, size = [], 0
        if held:
            yield blocks()

    return fingerprints.mapInArrow(build, "block long, filter binary")


def repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Fingerprints that occur more than once: fingerprint, copies."""
    block_bits = (fingerprints.count() // BLOCK_FINGERPRINTS).bit_length()

    def merge(table: pa.Table) -> pa.Table:
        merged = QuotientFilter.merge([QuotientFilter.from_bytes(x.as_py()) for x in table["filter"]])
        many = merged.counts > 1
        return pa.table({"fingerprint": merged.fingerprints[many].view(np.int64), "copies": merged.counts[many]})

    return partition_filters(fingerprints, block_bits).groupBy("block").applyInArrow(merge, "fingerprint long, copies long")


def normalised_sha256(text: str) -> DataFrame:
    """SHA-256, in lowercase hex, of the text's UTF-8 bytes without white space."""
    @arrow_udf("string")
    def digest(texts: pa.Array) -> pa.Array:
        return pa.array([hashlib.sha256(x.as_py().encode().translate(None, WHITE_SPACE)).hexdigest() for x in texts], pa.string())

    return digest.asNondeterministic()(text_or_empty(text))


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, keep_id, group_size, kept, text_sha256.

    Of equal texts, the one with the most code points stays, then the smallest id. Ids
    should be unique; rows that share an id are counted one by one.
    """
    digests = stored(docs.select(
        F.col(id_column).alias("doc_id"), F.length(text_or_empty(text_column)).alias("n_chars"),
        normalised_sha256(text_column).alias("text_sha256")), "digests")
    digests = digests.withColumn("fingerprint", F.xxhash64("text_sha256"))
    repeated = stored(repeated_fingerprints(digests.select("fingerprint")), "repeated-fingerprints")
    frequent = F.broadcast(repeated.filter(F.col("copies") * FREQUENT > digests.count()).select("fingerprint"))

    def groups(rows: DataFrame) -> DataFrame:
        return rows.groupBy("text_sha256").agg(
            F.min(F.struct(-F.col("n_chars"), "doc_id"))["doc_id"].alias("keep_id"), F.count("*").alias("group_size"))

    many, few = digests.join(frequent, "fingerprint", "left_semi"), digests.join(frequent, "fingerprint", "left_anti")
    found = many.join(bounded_broadcast(groups(many), 10 * FREQUENT), "text_sha256").unionByName(
        few.join(groups(few.join(repeated, "fingerprint", "left_semi")), "text_sha256", "left"))
    return found.select(
        F.col("doc_id").alias(id_column), F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.coalesce(F.col("keep_id") == F.col("doc_id"), F.lit(True)).alias("kept"), "text_sha256")


def keep_rows(docs: DataFrame, decisions: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The documents, all columns as they were, without those that ``decisions`` doesn't keep."""
    dropped = decisions.filter(~F.col("kept")).select(F.col(id_column).alias("__dropped_id"))
    return docs.join(dropped, docs[id_column].eqNullSafe(F.col("__dropped_id")), "left_anti")
