"""Plain partitioned Parquet whose partitions are replaced whole, and a list of the current ones.

A change writes the partitions it touches to a new folder, ``data/copy=<n>``, and then the
list ``current/copy=<n>``, which names the copy to read for each partition. A list counts
once Spark has marked it complete, so a run that dies leaves the earlier copies in force.
No number is used twice, and nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quorum.sources import fs

PARTS = ["kind", "period"]
LIST_SCHEMA = "kind string, period string, copy long"


class CurrentCopies:
    """Rows of ``schema``, partitioned by ``kind`` and ``period``; ``key`` is the column that spreads them over files."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = key

    def _folders(self, name: str) -> list[str]:
        return fs.list_dirs(self.spark, f"{self.root}/{name}")

    def latest_version(self) -> int | None:
        complete = [f for f in self._folders("current") if fs.exists(self.spark, f"{self.root}/current/{f}/_SUCCESS")]
        return max((int(f.partition("=")[2]) for f in complete), default=None)

    def named(self, version: int | None) -> dict[tuple[str, str], int]:
        """The copy that holds each partition. There are few: page kinds times years or Congresses."""
        if version is None:
            return {}
        rows = self.spark.read.schema(LIST_SCHEMA).json(f"{self.root}/current/copy={version:08d}").collect()
        return {(r["kind"], r["period"]): r["copy"] for r in rows}

    def read(self, version: int | None = None, parts: set[tuple[str, str]] | None = None) -> DataFrame:
        """The rows of a version (default: the latest), with ``kind`` and ``period``, of all or some partitions."""
        named = self.named(self.latest_version() if version is None else version)
        base = f"{self.root}/data"
        paths = [f"{base}/copy={n:08d}/kind={k}/period={p}" for (k, p), n in named.items() if parts is None or (k, p) in parts]
        schema = T.StructType([*self.schema.fields, *[T.StructField(c, T.StringType()) for c in ("copy", *PARTS)]])
        rows = self.spark.read.schema(schema).option("basePath", base).parquet(*paths) if paths else self.spark.createDataFrame([], schema)
        return rows.drop("copy")

    def replace(self, rows: DataFrame, parts: set[tuple[str, str]] | None, version: int | None = None) -> int:
        """Put ``rows`` in place of the partitions ``parts`` (None: of all), as a new version."""
        before = self.named(self.latest_version())
        if version is None:
            version = 1 + max((int(f.partition("=")[2]) for f in self._folders("current") + self._folders("data")), default=0)
        copy = f"data/copy={version:08d}"
        # Each task gets a slice of one or two partitions, so there is about one file a task.
        (rows.select(*self.schema.names, *PARTS).repartitionByRange(*PARTS, self.key)
         .write.partitionBy(*PARTS).parquet(f"{self.root}/{copy}"))
        named = {part: n for part, n in before.items() if parts is not None and part not in parts}
        for kind in self._folders(copy):
            for period in self._folders(f"{copy}/{kind}"):
                named[kind.partition("=")[2], period.partition("=")[2]] = version
        listed = self.spark.createDataFrame([(*part, n) for part, n in named.items()], LIST_SCHEMA)
        listed.coalesce(1).write.json(f"{self.root}/current/copy={version:08d}")
        return version
