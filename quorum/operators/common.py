"""Small helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint ``df`` for broadcast only when it provably has at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap. Past the
    bound the DataFrame is returned unhinted and the join falls back to a shuffle
    (which AQE may still turn into a broadcast at run time from real sizes).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def stored(df: DataFrame, purpose: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's shared checkpoint folder and read it back.

    Cuts the lineage of iterative or reused results, like ``checkpoint()``, but as a
    plain written table: the read-back plan is a file scan with no inherited
    constraints, and the files survive the loss of any executor.
    """
    from quorum.session import new_work_dir

    path = new_work_dir(df.sparkSession, purpose)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
