"""Counts tokens without making any.

Byte-pair merging joins two symbols into one at each merge, so a piece has as many
tokens as it has bytes, less the merges. Pieces repeat, so each worker caches their
counts. The vocabulary is a ``tokenizers`` file with a byte-level BPE model; its added
tokens count as one token wherever their text occurs.

Null texts count as empty and have no tokens.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from quorum.llm.common import chunks, text_or_empty
from quorum.llm.pair_merging import CACHE_ENTRIES, count_merges
from quorum.llm.pretokens import split_pieces


def printable_bytes() -> dict[str, int]:
    """The characters that byte-level vocabularies write for bytes.

    Printable Latin-1 characters stand for themselves, the other bytes for the code
    points from 256 on, in order.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class Counter(dict):
    """Number of tokens of each piece seen so far."""

    def __init__(self, merges: list[tuple[bytes, bytes]], added: list[str]):
        number = {bytes([b]): b for b in range(256)}  # of each symbol
        for a, b in merges:
            number.setdefault(a + b, len(number))
        self.base, self.made = len(number), [number[a + b] for a, b in merges]
        self.ranks = {number[a] * self.base + number[b]: rank for rank, (a, b) in enumerate(merges)}
        self.added = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True)))) if added else None

    def __missing__(self, piece: bytes) -> int:
        merged = count_merges([*piece], self.ranks, self.made, self.base)
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        count = self[piece] = len(piece) - merged
        return count

    def count(self, texts: list[str]) -> list[int]:
        parts = [self.added.split(text) if self.added else [text] for text in texts]
        counts = [sum(map(self.__getitem__, pieces)) for pieces in split_pieces([x for own in parts for x in own])]
        if len(counts) == len(texts):
            return counts
        first = np.cumsum([0, *map(len, parts)])
        return [sum(counts[a:b]) + b - a - 1 for a, b in zip(first[:-1], first[1:], strict=True)]


@lru_cache(2)
def counter(path: str) -> Counter:
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)
    byte = printable_bytes()
    pairs = (m.split(" ") if isinstance(m, str) else m for m in vocabulary["model"]["merges"])
    merges = [(bytes(map(byte.__getitem__, a)), bytes(map(byte.__getitem__, b))) for a, b in pairs]
    return Counter(merges, [x["content"] for x in vocabulary["added_tokens"]])


def count_tokens(text: str | Column, vocabulary_path: str) -> Column:
    """Number of tokens of the column's texts."""
    @arrow_udf("long")
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([n for some in chunks(texts) for n in counter(vocabulary_path).count(some)], pa.int64())

    return counts.asNondeterministic()(text_or_empty(text))  # so that it runs once, however often it is used
