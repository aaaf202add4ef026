"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def prepare_workers(spark: SparkSession) -> None:
    """Let the Python workers of a single-machine session import this package.

    On a cluster, install the package on the workers or pass it with ``--py-files``.
    """
    if spark.sparkContext.master.startswith("local"):
        root = str(Path(__file__).resolve().parents[2])
        known = spark.sparkContext.environment.get("PYTHONPATH", "")
        if root not in known.split(":"):
            spark.sparkContext.environment["PYTHONPATH"] = f"{root}:{known}" if known else root


def text_or_empty(column: str | Column) -> Column:
    """The column as text; null counts as empty."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column.cast("string"), F.lit(""))


def chunks(texts: pa.Array, max_bytes: int = 2_000_000) -> Iterator[list[str]]:
    """The texts in order, in lists of about ``max_bytes``; a longer text comes alone."""
    if not len(texts):
        return
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start, done = 0, 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
        yield texts.slice(start, stop - start).to_pylist()
        start, done = stop, int(ends[stop - 1])


def parts_at_spaces(text: str, about: int) -> Iterator[str]:
    """The text in parts of ``about`` so many characters, each but the first with a space at its start.

    Cuts are at spaces that follow other characters than white space and aren't the text's
    last character. Where there are none for long, a part is longer.
    """
    start = 0
    while len(text) - start > about:
        at = text.find(" ", start + about)
        while at > 0 and text[at - 1].isspace():
            at = text.find(" ", at + 1)
        if at < 0 or at == len(text) - 1:
            break
        yield text[start:at]
        start = at
    yield text[start:]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")
