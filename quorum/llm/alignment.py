"""Aligns the tokens of two tokenizers on the same texts.

Tokenizer A is a byte-level BPE vocabulary of the ``tokenizers`` library, B a model of
``sentencepiece``. Both see each text behind one space, which B adds itself. Where a token
of A and one of B end at the same byte, the two are linked, and the tokens since the link
before form a group. How often each pair of ids is linked in all texts tells which of A's
ids usually stands for an id of B.

A task works on whole Arrow arrays: token lists are flattened with the index of their text,
segmented running sums of byte lengths give where tokens end, and a hash join on text and end
finds the links. Each task counts its pairs; Spark adds the counts up. Of two linked tokens
one ends with the other's bytes, so there are at most as many pairs as ids times the longest
token, whatever the number of texts: under a million, which every task may hold.

Null and empty texts have no tokens, nor have texts that one tokenizer can't give back byte
by byte (such as those with the character B writes for a space): their numbers are 0 and
their digest is ''. Long texts are cut before spaces, where both tokenizers always start a
token, so they take no more memory than others. Repeated rows count one by one.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quorum.llm.common import chunks, parts_at_spaces, text_or_empty
from quorum.llm.token_counts import printable_bytes
from quorum.operators.common import stored

PART_CHARS = 500_000  # longer texts are cut into parts of about this length
PAIR_BASE = 1 << 32  # a pair of ids is kept as a * PAIR_BASE + b
ALIGNED = "n_a long, n_b long, groups_sha256 string, links array<long>"


class TokenizerPair:
    """Both tokenizers, with the bytes of each id's token."""

    def __init__(self, a_path: str, b_path: str):
        self.a, self.b = Tokenizer.from_file(a_path), SentencePieceProcessor(model_file=b_path)
        self.a.encode_special_tokens = True
        byte, names = printable_bytes(), self.a.get_vocab()
        a_bytes = [b""] * (max(names.values()) + 1)
        for name, i in names.items():
            a_bytes[i] = bytes(byte[x] for x in name) if all(x in byte for x in name) else name.encode()
        b_names = [(i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        b_bytes = [bytes([int(x[3:-1], 16)]) if self.b.is_byte(i) else x.replace("▁", " ").encode() for i, x in b_names]
        self.bytes = pa.array(a_bytes, pa.binary()), pa.array(b_bytes, pa.binary())
        # How ids are written in a list of groups: of A and of B inside a group, then at its end.
        self.names = pa.array([f"{i}{mark}" for mark, size in ((",", len(a_bytes)), (",", len(b_bytes)), ("|", len(a_bytes)), (";", len(b_bytes)))
                               for i in range(size)])

    def encode(self, texts: list[str]) -> tuple[pa.ListArray, pa.ListArray]:
        a = self.a.encode_batch_fast([" " + x for x in texts], add_special_tokens=False)
        return (pa.array([x.ids for x in a], pa.list_(pa.int64())),
                pa.array(self.b.encode(texts, num_threads=1), pa.list_(pa.int64())))

    def align(self, texts: list[str]) -> list[tuple[int, int, str, np.ndarray] | None]:
        """For each text: how many tokens of A and B, the groups, the linked pairs; None if its bytes don't come back."""
        both = self.encode(texts)
        plain = pa.array([" " + x for x in texts]).cast(pa.binary())
        tokens = [pc.take(known, pc.list_flatten(ids)) for ids, known in zip(both, self.bytes, strict=True)]
        same = [pc.equal(pc.binary_join(pa.ListArray.from_arrays(ids.offsets, own), b""), plain) for ids, own in zip(both, tokens, strict=True)]
        whole = pc.and_(*same)
        if not pc.all(whole).as_py():
            found = iter(self.align([x for x, good in zip(texts, whole.to_pylist(), strict=True) if good]) if pc.any(whole).as_py() else [])
            return [next(found) if good else None for good in whole.to_pylist()]
        a, b = (token_table(ids, own, side) for ids, own, side in zip(both, tokens, "ab", strict=True))
        links = a.join(b, ["text", "end"], join_type="inner", use_threads=False).sort_by("place_a")
        a_offsets, b_offsets = (ids.offsets.to_numpy() for ids in both)
        a_links, b_links = links["place_a"].to_numpy(), links["place_b"].to_numpy()
        listed = pc.take(self.names, pa.array(self._interleaved(a["a"].to_numpy(), b["b"].to_numpy(), a_links, b_links)))
        groups = pc.binary_join(pa.ListArray.from_arrays(pa.array(a_offsets + b_offsets, pa.int32()), listed), "").to_pylist()
        pairs = np.split(links["a"].to_numpy() * PAIR_BASE + links["b"].to_numpy(), np.searchsorted(a_links, a_offsets[1:-1]))
        return [*zip(np.diff(a_offsets).tolist(), np.diff(b_offsets).tolist(), groups, pairs, strict=True)]

    def _interleaved(self, a: np.ndarray, b: np.ndarray, a_links: np.ndarray, b_links: np.ndarray) -> np.ndarray:
        """Places in ``names`` of all tokens, group after group, A's before B's."""
        a_size, b_size = map(len, self.bytes)
        last_a, last_b = np.zeros(len(a), dtype=np.int64), np.zeros(len(b), dtype=np.int64)
        last_a[a_links] = last_b[b_links] = 1
        out = np.empty(len(a) + len(b), dtype=np.int64)
        b_before = np.concatenate(([0], b_links + 1))[np.cumsum(last_a) - last_a]
        a_before = (a_links + 1)[np.cumsum(last_b) - last_b]
        out[np.arange(len(a)) + b_before] = a + last_a * (a_size + b_size)
        out[np.arange(len(b)) + a_before] = b + a_size + last_b * (a_size + b_size)
        return out


def token_table(ids: pa.ListArray, tokens: pa.Array, side: str) -> pa.Table:
    """A row for each token: its id, its place among all, its text, and the byte where it ends there."""
    text = pc.list_parent_indices(ids)
    total = pc.cumulative_sum(pc.binary_length(tokens).cast(pa.int64()))
    before = pc.take(pa.concat_arrays([pa.array([0], pa.int64()), total]), ids.offsets.slice(0, len(ids)))
    return pa.table({"text": text, "end": pc.subtract(total, pc.take(before, text)),
                     f"place_{side}": pa.array(np.arange(len(tokens))), side: pc.list_flatten(ids)})


@lru_cache(1)
def tokenizer_pair(a_path: str, b_path: str) -> TokenizerPair:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return TokenizerPair(a_path, b_path)


def align_texts(pair: TokenizerPair, texts: list[str]) -> pa.RecordBatch:
    """The ``ALIGNED`` columns of the texts."""
    # B adds a space before each part, so those after the first go without their own.
    parts = [[part[i > 0:] for i, part in enumerate(parts_at_spaces(x, PART_CHARS))] if x else [] for x in texts]
    flat = iter([x for own in parts for x in own])
    short = all(len(own) < 2 for own in parts)
    found = iter(pair.align([*flat])) if short else (pair.align([x])[0] for x in flat)
    rows = []
    for own in parts:
        a = b = 0
        digest, links, whole = hashlib.sha256(), [], bool(own)
        for place in range(len(own)):
            part = next(found)
            if part is None:
                whole = False
                continue
            a, b = a + part[0], b + part[1]
            digest.update((part[2] if place < len(own) - 1 else part[2][:-1]).encode())
            links.append(part[3])
        rows.append((a, b, digest.hexdigest(), np.concatenate(links)) if whole else (0, 0, "", np.zeros(0, dtype=np.int64)))
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64()))
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                                      ["n_a", "n_b", "groups_sha256", "links"])


def aligned_documents(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Each document's tokens and links: doc_id, n_a, n_b, groups_sha256, links (pairs of ids as one number each)."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in chunks(batch.column(1), 250_000):
                found = align_texts(tokenizer_pair(a_path, b_path), texts)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(texts)), *found.columns], ["doc_id", *found.schema.names])
                done += len(texts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_or_empty("text").alias("text")).mapInArrow(align, f"doc_id {kind}, {ALIGNED}")


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair is linked in all documents: pair, links."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in small_batches(batches):
            own = pa.table({"pair": pc.list_flatten(batch.column(0))}).group_by("pair", use_threads=False).aggregate([([], "count_all")])
            own = own.rename_columns(["pair", "links"])
            total = own if total is None else pa.concat_tables([total, own]).group_by("pair", use_threads=False).aggregate(
                [("links", "sum")]).rename_columns(["pair", "links"])
        if total is not None:
            yield from total.to_batches()

    return aligned.select("links").mapInArrow(count, "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links"))


def align_tokenizers(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """One row per document: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    ``n_best`` counts the links whose pair is linked most often of all pairs with its id of
    B, ``count_sum`` adds up how often each link's pair is linked in all documents.
    ``groups_sha256`` is the digest of the groups' ids, written ``a1,a2|b1;a3|b2,b3``.
    """
    aligned = stored(aligned_documents(docs, a_path, b_path), "aligned")
    counts = pair_counts(aligned).toArrow().sort_by("pair")  # bounded by the vocabularies, see above
    pairs, links = counts["pair"].to_numpy(), counts["links"].to_numpy()
    most = np.zeros(int((pairs % PAIR_BASE).max(initial=0)) + 1, dtype=np.int64)
    np.maximum.at(most, pairs % PAIR_BASE, links)
    known = docs.sparkSession.sparkContext.broadcast((pairs, links, links == most[pairs % PAIR_BASE]))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, links, best = known.value
        for batch in small_batches(batches):
            own = batch.column("links")
            sizes = pc.list_value_length(own).to_numpy()
            at = np.searchsorted(pairs, pc.list_flatten(own).to_numpy())
            ends = np.cumsum(sizes)
            sums = [np.concatenate(([0], np.cumsum(x[at], dtype=np.int64))) for x in (best, links)]
            n_best, count_sum = (pa.array(x[ends] - x[ends - sizes], pa.int64()) for x in sums)
            n_links = pa.array(sizes, pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], n_links, n_links, n_best, count_sum, batch.column("groups_sha256")],
                                             ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return aligned.mapInArrow(look_up, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
