"""Byte-level BPE: texts to token ids and back.

Ids are kept as binary: unsigned 32-bit integers, little-endian. A text is cut into
pieces (``pretokens``), and each distinct piece is merged once per worker and cached.
The vocabulary is one byte string with an offset for each id, so decoding is a single
gather, and ``token_offsets`` gives where each token lies in the text's UTF-8 bytes.

Null texts count as empty and give no ids. Decoding the ids gives the text's bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from quorum.llm.common import chunks, parts_at_spaces, text_or_empty
from quorum.llm.pair_merging import CACHE_ENTRIES, merge_pairs
from quorum.llm.pretokens import split_pieces


PART_CHARS = 1_000_000  # longer texts are split in parts, to keep little in memory
SHORT = 100  # bytes up to which looking through all pairs is faster than a heap


def token_starts(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Where tokens start after merging the pair of lowest rank, then leftmost, again and again; then the end."""
    if len(piece) > SHORT:
        _, after = merge_pairs(len(piece), lambda a, b, c: ranks.get(piece[a:c]))
        return [0, *(end for end in after if end > 0)]
    none = len(ranks) + 1_000_000_000
    starts = [*range(len(piece) + 1)]
    pairs = [ranks.get(piece[a:a + 2], none) for a in range(len(piece) - 1)]  # the rank of each symbol with the next
    while pairs and (lowest := min(pairs)) < none:
        i = pairs.index(lowest)
        del starts[i + 1], pairs[i]
        if i < len(pairs):
            pairs[i] = ranks.get(piece[starts[i]:starts[i + 2]], none)
        if i:
            pairs[i - 1] = ranks.get(piece[starts[i - 1]:starts[i + 1]], none)
    return starts


class Encoder(dict):
    """Ids of each piece seen so far, as binary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def __missing__(self, piece: bytes) -> bytes:
        ranks = self.ranks
        ids = [ranks[piece]] if piece in ranks else [ranks[piece[a:b]] for a, b in pairwise(token_starts(piece, ranks))]
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        found = self[piece] = b"".join([i.to_bytes(4, "little") for i in ids])
        return found

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        if len(texts) == 1 and len(texts[0]) > PART_CHARS:  # pieces never reach across the cuts
            yield b"".join(self[piece] for part in parts_at_spaces(texts[0], PART_CHARS) for piece in next(split_pieces([part])))
            return
        for pieces in split_pieces(texts):
            yield b"".join(map(self.__getitem__, pieces))


class Decoder:
    """All tokens in one array of bytes, with where each id's token starts and ends."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, i in ranks.items():
            tokens[i] = token
        self.bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.lengths = np.array([*map(len, tokens)], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def offsets(self, ids: bytes) -> np.ndarray:
        """Where each token ends in the decoded bytes."""
        return np.cumsum(self.lengths[np.frombuffer(ids, dtype="<u4")])

    def decode(self, ids: bytes) -> bytes:
        which, ends = np.frombuffer(ids, dtype="<u4"), self.offsets(ids)
        if not len(which):
            return b""
        lengths = self.lengths[which]
        return self.bytes[np.repeat(self.starts[which] - ends + lengths, lengths) + np.arange(ends[-1])].tobytes()


@lru_cache(2)
def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ids from a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token}


@lru_cache(2)
def encoder(path: str) -> Encoder:
    return Encoder(read_ranks(path))


@lru_cache(2)
def decoder(path: str) -> Decoder:
    return Decoder(read_ranks(path))


def encode(text: str | Column, ranks_path: str) -> Column:
    """Token ids of the column's texts."""
    @arrow_udf("binary")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for some in chunks(texts):  # a result for each chunk keeps little in memory
                yield pa.array([*encoder(ranks_path).encode(some)], pa.binary())

    return token_ids.asNondeterministic()(text_or_empty(text))  # so that it runs once, however often it is used


def slices(batch: pa.Array, rows: int = 200) -> Iterator[list]:
    for i in range(0, len(batch), rows):
        yield batch.slice(i, rows).to_pylist()


def decode(ids: str | Column, ranks_path: str) -> Column:
    """The UTF-8 bytes of the column's token ids; null for null."""
    @arrow_udf("binary")
    def text_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for some in slices(batch):
                yield pa.array([None if x is None else decoder(ranks_path).decode(x) for x in some], pa.binary())

    return text_bytes(ids)


def token_offsets(ids: str | Column, ranks_path: str) -> Column:
    """Where each token ends in the text's UTF-8 bytes; null for null."""
    @arrow_udf("array<long>")
    def ends(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for some in slices(batch):
                yield pa.array([None if x is None else decoder(ranks_path).offsets(x) for x in some], pa.list_(pa.int64()))

    return ends(ids)


def token_count(ids: str | Column) -> Column:
    return (F.octet_length(ids) / 4).cast("long")
