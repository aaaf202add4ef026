"""Packs token ids into rows of one length and writes them as matrices.

Documents longer than a row are split, and every part is kept. Parts are placed by best
fit, longest first: a segment tree over the free room of open rows finds the row with
the least room that is enough. A task packs shards of bounded size, each written as three
NumPy files: the id matrix, the cumulative lengths of its segments, and a bit matrix with
ones where positions start anew.

Null and empty texts have no tokens: one output row with no tokens and no place. Repeated
rows are packed as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorum.llm.common import text_or_empty
from quorum.llm.storage import new_file, open_storage
from quorum.llm.tokens import encoding, token_ids

SHARD_TOKENS = 1 << 23  # tokens a task holds before it packs and writes them
OUTPUT = "doc_id long, part int, n_tokens int, shard string, row int, start int"


class RoomTree:
    """A segment tree over amounts of free room: is there an open row with that much?"""

    def __init__(self, most: int):
        self.size = 1 << most.bit_length()
        self.any = [False] * (2 * self.size)
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        i = room + self.size
        while i and not self.any[i]:
            self.any[i] = True
            i //= 2

    def take(self, needed: int) -> tuple[int, int] | None:
        """Remove and return (room, row) with the least room of at least ``needed``."""
        i = needed + self.size
        while not self.any[i]:
            while i & 1:  # a right child: nothing more to the right below its parent
                i //= 2
            if not i:
                return None
            i += 1
        while i < self.size:
            i = 2 * i if self.any[2 * i] else 2 * i + 1
        room = i - self.size
        row = self.rows[room].pop()
        if not self.rows[room]:
            self.any[i] = False
            while i > 1:
                i //= 2
                self.any[i] = self.any[2 * i] or self.any[2 * i + 1]
        return room, row


def best_fit(lengths: list[int], context: int) -> tuple[list[tuple[int, int]], int]:
    """Row and start of each segment, longest placed first, and the number of rows."""
    places: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    tree, rows = RoomTree(context), 0
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        found = tree.take(lengths[i]) if lengths[i] < context else None
        if found is None:
            found, rows = (context, rows), rows + 1
        room, row = found
        places[i] = row, context - room
        if room > lengths[i]:
            tree.add(room - lengths[i], row)
    return places, rows


def write_shard(segments: list[np.ndarray], context: int, padding: int, folder: str) -> tuple[str, list[tuple[int, int]]]:
    """Write one shard; gives the URI that its files' names begin with, and the segments' places."""
    places, rows = best_fit([*map(len, segments)], context)
    ids = np.full((rows, context), padding, dtype=segments[0].dtype)
    resets = np.zeros((rows, context), dtype=bool)
    bounds = [rows * context]  # of segments and of the padding behind them, in the flat matrix
    for (row, start), segment in zip(places, segments, strict=True):
        ids[row, start:start + len(segment)] = segment
        resets[row, start] = True
        bounds += [row * context + start, row * context + start + len(segment)]
    name = new_file(folder, "")
    for suffix, values in (("ids", ids), ("cu_seqlens", np.unique(np.array(bounds, dtype=np.int64))), ("resets", np.packbits(resets, axis=1))):
        system, path = open_storage(f"{name}.{suffix}.npy")
        with system.open_output_stream(path) as out:
            np.save(out, values)
    return name, places


def pack_documents(docs: DataFrame, ranks_path: str, folder: str, context: int = 2048, padding: int = 50_256) -> DataFrame:
    """Pack and write all documents: one row per part, with its shard, row and start.

    Files are written whenever the result is computed, so store it before using it
    twice. Each attempt names its files anew; those that the result names are whole.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = np.uint16 if max(encoding(ranks_path).max_token_value, padding) < 1 << 16 else np.uint32
        known, segments, held = [], [], 0

        def shard() -> pa.RecordBatch:
            name, places = write_shard(segments, context, padding, folder)
            found = [(*k, len(s), name, *p) for k, s, p in zip(known, segments, places, strict=True)]
            known.clear()
            segments.clear()
            return as_batch(found)

        for batch in batches:
            empty = []
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = token_ids(text.as_py(), ranks_path).astype(kind)
                if not len(ids):
                    empty.append((doc_id.as_py(), 0, 0, None, None, None))
                for part, start in enumerate(range(0, len(ids), context)):
                    known.append((doc_id.as_py(), part))
                    segments.append(ids[start:start + context])
                held += len(ids)
                if held >= SHARD_TOKENS:
                    yield shard()
                    held = 0
            yield as_batch(empty)
        if segments:
            yield shard()

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.int32(), pa.int32())
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)],
                                          ["doc_id", "part", "n_tokens", "shard", "row", "start"])

    return docs.select(F.col("doc_id").cast("long"), text_or_empty("text").alias("text")).mapInArrow(pack, OUTPUT)
