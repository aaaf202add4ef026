"""Time-ordered lookups without a global window: as-of joins and previous rows.

Both operators split time into buckets of ``width_seconds``. Inside a bucket, a
window partitioned by (key, bucket) orders rows and carries the latest match
forward; for rows whose match lies in an earlier bucket, a per-key list of
non-empty buckets (at most span / width rows per key, however many rows there
are) supplies the last match of the nearest earlier bucket. No step orders a
whole key's rows in one task, and no step pairs rows with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket(ts: Column, width_seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(width_seconds * 1_000_000)).cast("long")


def asof_latest(probes: DataFrame, snapshots: DataFrame, by: list[str], ts: str, tiebreak: str,
                payload: list[str], width_seconds: int = 3600) -> DataFrame:
    """For each probe row, the snapshot of the same ``by`` key with the greatest
    (ts, tiebreak) whose ts is not after the probe's.

    ``payload`` columns of the snapshot are added to the probe as ``snap_<name>``
    (all null when there is none). Probe and snapshot frames must both have
    ``by`` and ``ts``; snapshots also ``tiebreak`` and ``payload``.
    """
    snap_struct = F.struct(*[F.col(c).alias(c) for c in payload])
    s = snapshots.select(*by, F.col(ts).alias("_ts"), F.col(tiebreak).alias("_tb"),
                         snap_struct.alias("_snap"), F.lit(0).alias("_kind"))
    p = probes.select("*", F.col(ts).alias("_ts"), F.lit(None).cast("long").alias("_tb"),
                      F.lit(None).cast(s.schema["_snap"].dataType).alias("_snap"), F.lit(1).alias("_kind"))
    probe_cols = probes.columns
    s_full = s
    for c in probe_cols:
        if c not in s_full.columns:
            s_full = s_full.withColumn(c, F.lit(None).cast(probes.schema[c].dataType))
    rows = p.unionByName(s_full.select(*p.columns)).withColumn("_bucket", _bucket(F.col("_ts"), width_seconds))

    in_bucket = (Window.partitionBy(*by, "_bucket").orderBy("_ts", "_kind", "_tb")
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("_within", F.last("_snap", ignorenulls=True).over(in_bucket))

    best = (s.withColumn("_bucket", _bucket(F.col("_ts"), width_seconds))
            .groupBy(*by, "_bucket").agg(F.max_by("_snap", F.struct("_ts", "_tb")).alias("_best")))
    keys = rows.filter(F.col("_kind") == 1).select(*by, "_bucket").distinct()
    buckets = keys.join(best, [*by, "_bucket"], "full")
    earlier = (Window.partitionBy(*by).orderBy("_bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = buckets.withColumn("_prev", F.last("_best", ignorenulls=True).over(earlier)).select(
        *by, "_bucket", "_prev")

    out = (rows.filter(F.col("_kind") == 1).join(carried, [*by, "_bucket"], "left")
           .withColumn("_match", F.coalesce("_within", "_prev")))
    return out.select(*probe_cols, *[F.col(f"_match.{c}").alias(f"snap_{c}") for c in payload])


def previous_row(rows: DataFrame, by: list[str], ts: str, tiebreak: str, payload: list[str],
                 width_seconds: int = 3600) -> DataFrame:
    """Each row with the ``payload`` of the row just before it in (ts, tiebreak) order
    within its ``by`` key, as ``prev_<name>`` (null for the first row)."""
    snap = F.struct(*[F.col(c).alias(c) for c in payload])
    r = rows.withColumn("_bucket", _bucket(F.col(ts), width_seconds)).withColumn("_snap", snap)
    in_bucket = Window.partitionBy(*by, "_bucket").orderBy(ts, tiebreak)
    r = r.withColumn("_lag", F.lag("_snap").over(in_bucket))
    last_in_bucket = r.groupBy(*by, "_bucket").agg(
        F.max_by("_snap", F.struct(F.col(ts), F.col(tiebreak))).alias("_last"))
    earlier = Window.partitionBy(*by).orderBy("_bucket")
    carried = last_in_bucket.withColumn("_prev", F.lag("_last").over(earlier)).select(*by, "_bucket", "_prev")
    out = r.join(carried, [*by, "_bucket"], "left").withColumn("_match", F.coalesce("_lag", "_prev"))
    return out.select(*rows.columns, *[F.col(f"_match.{c}").alias(f"prev_{c}") for c in payload])


def numbered(rows: DataFrame, by: list[str], ts: str, tiebreak: str, name: str, width_seconds: int = 3600) -> DataFrame:
    """``rows`` with their 1-based place in (ts, tiebreak) order within the ``by`` key as column ``name``."""
    r = rows.withColumn("_bucket", _bucket(F.col(ts), width_seconds))
    earlier = (Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    before = (r.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
              .select(*by, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    place = F.row_number().over(Window.partitionBy(*by, "_bucket").orderBy(ts, tiebreak))
    return (r.withColumn("_place", place).join(before, [*by, "_bucket"])
            .select(*rows.columns, (F.col("_place") + F.col("_before")).alias(name)))
