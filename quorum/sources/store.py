"""A keyed page table: one current page per URL, maintained by idempotent upserts.

``pages`` holds the current pages with their fetch counts, partitioned by page kind and
period (the year of a House vote, the Congress of a Senate vote, one for each roster); see
``quorum.sources.copies``. ``ids`` is a Parquet table of the fetch ids seen, which is only
added to. It keeps counts exact when fetches are delivered again.

A batch of new fetches touches the few partitions of recent votes and the rosters, and only
those are read and written. The merge keeps the maximum (fetched_at, fetch_id) among usable
fetches per URL and a set of fetch ids, so applying the same fetches twice, late, out of
order or split into any batches gives the same table, also after a run that died.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quorum.sources import fs
from quorum.sources import pages as pg
from quorum.sources.copies import PARTS, CurrentCopies

STORE_COLUMNS = ["url", "fetch_id", "fetched_at", "http_status", "html", "fetches"]
PAGES_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("fetch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("html", T.StringType()),
    T.StructField("fetches", T.LongType()),
])
IDS_SCHEMA = "url string, fetch_id long, kind string, period string"


def page_period(url: Column, scheme: pg.UrlScheme = pg.DEFAULT_SCHEME) -> Column:
    """Period of a page: the year of a House vote, the Congress of a Senate vote, else 'all'."""
    year = F.regexp_extract(url, scheme.house_vote_pattern, 1)
    congress = F.regexp_extract(url, scheme.senate_vote_pattern, 2)
    return (F.when(url.rlike(scheme.house_vote_pattern), year)
            .when(url.rlike(scheme.senate_vote_pattern), congress)
            .otherwise(F.lit("all")))


class PageStore:
    """The page table under a shared folder (any Hadoop URI)."""

    def __init__(self, spark: SparkSession, root: str, salt: int = 16,
                 scheme: pg.UrlScheme = pg.DEFAULT_SCHEME):
        self.spark = spark
        self.root = root.rstrip("/")
        self.salt = salt
        self.scheme = scheme
        self.copies = CurrentCopies(spark, f"{self.root}/pages", PAGES_SCHEMA, "url")

    def latest_version(self) -> int | None:
        return self.copies.latest_version()

    def read(self, version: int | None = None) -> DataFrame:
        """The current table (url, fetch_id, fetched_at, http_status, html, fetches)."""
        return self.pages(version).select(*STORE_COLUMNS)

    def pages(self, version: int | None = None, parts: set[tuple[str, str]] | None = None) -> DataFrame:
        """The current pages with ``kind`` and ``period`` partition columns.

        Used as a page log, a job that reads one kind of page
        (``quorum.sources.pages.only_kind``) filters on ``kind`` and reads only that
        kind's files. ``parts`` limits the read to those (kind, period) partitions.
        """
        return self.copies.read(version, parts)

    def changed_parts(self, base: int | None, after: int) -> set[tuple[str, str]]:
        """Partitions whose files differ between two versions (new ones included)."""
        before = self.copies.named(base)
        return {part for part, copy in self.copies.named(after).items() if before.get(part) != copy}

    def changed_urls(self, base: int | None, after: int) -> DataFrame:
        """URLs whose current page differs between two versions, reading only changed partitions."""
        parts = self.changed_parts(base, after)
        new = self.pages(after, parts).select("url", "fetch_id")
        if base is None:
            return new.select("url")
        old = self.pages(base, parts).select("url", F.col("fetch_id").alias("_old"))
        return (new.join(old, "url", "left")
                .filter(F.col("_old").isNull() | (F.col("_old") != F.col("fetch_id"))).select("url"))

    def _ids(self, parts: set[tuple[str, str]]) -> DataFrame:
        """url and fetch_id of the fetches seen, of these partitions at least."""
        folder = f"{self.root}/ids"
        if not fs.exists(self.spark, folder):
            return self.spark.createDataFrame([], IDS_SCHEMA).select("url", "fetch_id")
        kinds, periods = ({part[i] for part in parts} for i in (0, 1))
        return (self.spark.read.schema(IDS_SCHEMA).parquet(folder)
                .filter(F.col("kind").isin(kinds) & F.col("period").isin(periods)).select("url", "fetch_id"))

    def upsert(self, fetches: DataFrame) -> int:
        """Merge a batch of fetches (the ``fetched_pages`` schema); gives the new version's number."""
        def with_parts(df: DataFrame) -> DataFrame:
            return df.select("*", pg.page_kind(F.col("url"), self.scheme).alias("kind"),
                             page_period(F.col("url"), self.scheme).alias("period"))

        batch = fetches.select(*pg.PAGE_COLUMNS).filter(F.col("url").isNotNull())
        # The partitions a batch touches are few (kinds x periods), so this list is small.
        touched = {(r["kind"], r["period"]) for r in with_parts(batch.select("url")).select(*PARTS).distinct().collect()}
        fresh = (batch.select("url", "fetch_id").filter(F.col("fetch_id").isNotNull()).distinct()
                 .join(self._ids(touched), ["url", "fetch_id"], "left_anti"))
        # The fetch id is part of the range, so the ids of a URL fetched on every run spread.
        (with_parts(fresh).repartitionByRange(*PARTS, "url", "fetch_id").write.mode("append").partitionBy(*PARTS)
         .parquet(f"{self.root}/ids"))
        counts = self._ids(touched).groupBy("url").agg(F.count(F.lit(1)).alias("fetches"))
        candidates = self.pages(parts=touched).select(*pg.PAGE_COLUMNS).unionByName(batch)
        current = pg.latest_usable(candidates, ["url"], pg.PAGE_COLUMNS, salt=self.salt)
        return self.copies.replace(with_parts(current.join(counts, "url")), touched)
