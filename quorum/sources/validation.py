"""Classification of every stored fetch by page kind and problem.

A bad page is never an error: it is labelled and routed to a quarantine table,
and the rest of the batch proceeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorum.sources import house as hs
from quorum.sources import pages as pg
from quorum.sources import senate as ss


def page_validation(pages: DataFrame, scheme: pg.UrlScheme = pg.DEFAULT_SCHEME) -> DataFrame:
    """One row per distinct fetch: fetch_id, url, kind, issue, short_rows, is_current.

    issue is the first of 'failed', 'unavailable', 'no_ballot_table', 'no_ballots'
    that applies, else null. Copies of a fetch share its fetch_id and are reduced
    to one row after labelling, so only the narrow labels are shuffled (on fetch_id,
    which no URL can skew).
    """
    kind = pg.page_kind(F.col("url"), scheme)
    html = F.col("html")
    failed = html.isNull() | (F.col("http_status").isNotNull() & (F.col("http_status") != 200))
    is_house = F.col("kind") == pg.HOUSE_VOTE
    is_senate = F.col("kind") == pg.SENATE_VOTE
    issue = (F.when(failed, F.lit("failed"))
             .when(is_senate & pg.is_unavailable(html), F.lit("unavailable"))
             .when(is_house & (F.size("_tables") < 2), F.lit("no_ballot_table"))
             .when(is_senate & ~html.rlike(ss.BALLOT_DIV_RE), F.lit("no_ballots")))
    short = F.when(is_house & html.isNotNull(), hs.short_rows_of_tables(F.col("_tables"))).otherwise(F.lit(0))
    # Tables are extracted once per House page and shared by both checks.
    labelled = (pages.withColumn("kind", kind)
                .withColumn("_tables", F.when(F.col("kind") == pg.HOUSE_VOTE, hs.tables(html)))
                .select("fetch_id", "url", "kind", issue.alias("issue"), short.cast("int").alias("short_rows"))
                .dropDuplicates(["fetch_id"]))
    current = pg.latest_usable(pages, ["url"], ["fetch_id"], salt=16).select(
        "fetch_id", F.lit(True).alias("_cur"))
    return (labelled.join(current, "fetch_id", "left")
            .select("fetch_id", "url", "kind", "issue", "short_rows",
                    F.coalesce(F.col("_cur"), F.lit(False)).alias("is_current")))


def quarantine_pages(validation: DataFrame, path: str) -> None:
    """Write the fetches that have an issue to a new quarantine table (Parquet) at ``path``."""
    validation.filter(F.col("issue").isNotNull()).write.parquet(path)
