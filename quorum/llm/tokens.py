"""Token ids and their numbers for packing.

The tiktoken library makes them part by part. It fails on a million white-space characters
in a row, so parts that stay long are encoded by this package.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from quorum.llm.byte_bpe import encoder, read_ranks
from quorum.llm.common import parts_at_spaces, text_or_empty

PART_CHARS = 200_000
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(2)
def encoding(ranks_path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=read_ranks(ranks_path), special_tokens={})


def token_ids(text: str, ranks_path: str) -> np.ndarray:
    """The ids of the text's tokens."""
    parts = []
    for part in parts_at_spaces(text, PART_CHARS):
        if len(part) > 2 * PART_CHARS:
            parts.append(np.frombuffer(next(encoder(ranks_path).encode([part])), dtype="<u4"))
        else:
            parts.append(np.array(encoding(ranks_path).encode_ordinary(part), dtype=np.uint32))
    return np.concatenate(parts)


def token_lengths(text: str | Column, ranks_path: str) -> Column:
    """Number of tokens of the column's texts; null counts as empty."""
    @arrow_udf("long")
    def lengths(texts: pa.Array) -> pa.Array:
        return pa.array([len(token_ids(x.as_py(), ranks_path)) for x in texts], pa.int64())

    return lengths.asNondeterministic()(text_or_empty(text))  # so that it runs once, however often it is used
