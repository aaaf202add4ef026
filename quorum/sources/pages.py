"""The crawler's page log: URL forms, vote keys and the current page of each URL.

``fetched_pages`` holds every HTTP fetch, including repeats, re-fetches, late
arrivals and failures. Most jobs need only the *current* page of a URL: its
latest usable fetch (non-null body, status 200 or unrecorded), ties broken by the
larger fetch id.

Scale notes. Picking the current page is a ``max_by`` aggregation, so Spark
combines rows map-side before shuffling: a URL fetched thousands of times (the
rosters are re-fetched on every crawl run and hold a large share of all rows)
leaves one row per map task, not one per fetch. Those per-task winners are then
spread over ``salt`` reducers by the task's partition id and reduced again, so
no single reducer receives every task's copy of a hot URL.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class UrlScheme:
    """Where the vote pages and rosters live. The defaults match the stored crawl."""

    house_host: str = "clerk.house.example"
    senate_host: str = "www.senate.example"

    @property
    def house_roster_url(self) -> str:
        return f"https://{self.house_host}/Members/ViewMemberList"

    @property
    def senate_roster_url(self) -> str:
        return f"https://{self.senate_host}/general/contact_information/senators_cfm.xml"

    @property
    def house_vote_prefix(self) -> str:
        return f"https://{self.house_host}/Votes/"

    @property
    def senate_vote_prefix(self) -> str:
        return f"https://{self.senate_host}/legislative/LIS/roll_call_votes/vote"

    @property
    def house_vote_pattern(self) -> str:
        host = self.house_host.replace(".", r"\.")
        return rf"^https://{host}/Votes/(\d{{4}})(\d{{3,}})\?Page=2$"

    @property
    def senate_vote_pattern(self) -> str:
        host = self.senate_host.replace(".", r"\.")
        return (rf"^https://{host}/legislative/LIS/roll_call_votes/vote(\d+)/"
                rf"vote_(\d+)_(\d+)_(\d{{5,}})\.htm$")

    def house_vote_url(self, year: Column, number: Column) -> Column:
        return F.format_string(f"{self.house_vote_prefix}%d%03d?Page=2", year, number)

    def senate_vote_url(self, congress: Column, session: Column, number: Column) -> Column:
        return F.format_string(
            f"{self.senate_vote_prefix}%d%d/vote_%d_%d_%05d.htm",
            congress, session, congress, session, number)


DEFAULT_SCHEME = UrlScheme()

HOUSE_VOTE = "house_vote"
SENATE_VOTE = "senate_vote"
HOUSE_ROSTER = "house_roster"
SENATE_ROSTER = "senate_roster"
OTHER = "other"


def house_vote_key(year: Column, number: Column) -> Column:
    return F.format_string("house_vote_%d_vote_%03d", year, number)


def senate_vote_key(congress: Column, session: Column, number: Column) -> Column:
    return F.format_string("senate_vote_%d_%d_vote_%05d", congress, session, number)


def page_kind(url: Column, scheme: UrlScheme = DEFAULT_SCHEME) -> Column:
    """Classify a URL as one of the four page kinds, else 'other'."""
    return (F.when(url == scheme.house_roster_url, F.lit(HOUSE_ROSTER))
            .when(url == scheme.senate_roster_url, F.lit(SENATE_ROSTER))
            .when(url.rlike(scheme.house_vote_pattern), F.lit(HOUSE_VOTE))
            .when(url.rlike(scheme.senate_vote_pattern), F.lit(SENATE_VOTE))
            .otherwise(F.lit(OTHER)))


def vote_key_from_url(url: Column, scheme: UrlScheme = DEFAULT_SCHEME) -> Column:
    """``house_vote_{year}_vote_{n:03}`` or ``senate_vote_{c}_{s}_vote_{n:05}``; null otherwise,
    and for numbers too large to name a vote."""
    h, s = scheme.house_vote_pattern, scheme.senate_vote_pattern

    def numbers(pattern: str, *groups: int) -> list[Column]:
        return [F.regexp_extract(url, pattern, g).try_cast("int") for g in groups]

    def known(parts: list[Column]) -> Column:
        return reduce(and_, [p.isNotNull() for p in parts])

    house, senate = numbers(h, 1, 2), numbers(s, 2, 3, 4)
    return (F.when(url.rlike(h) & known(house), house_vote_key(*house))
            .when(url.rlike(s) & known(senate), senate_vote_key(*senate)))


def is_usable(pages: DataFrame | None = None) -> Column:
    """A fetch that can serve as a page: a body, and status 200 or unrecorded."""
    return F.col("html").isNotNull() & (F.col("http_status").isNull() | (F.col("http_status") == 200))


def only_kind(pages: DataFrame, kind: str, scheme: UrlScheme = DEFAULT_SCHEME) -> DataFrame:
    """Restrict the page log to one kind of URL; the prefix test reaches the Parquet scan.

    A page store partitioned by ``kind`` is pruned to that kind's files first.
    """
    if "kind" in pages.columns:
        pages = pages.filter(F.col("kind") == kind)
    if kind == HOUSE_ROSTER:
        return pages.filter(F.col("url") == scheme.house_roster_url)
    if kind == SENATE_ROSTER:
        return pages.filter(F.col("url") == scheme.senate_roster_url)
    if kind == HOUSE_VOTE:
        return pages.filter(F.col("url").startswith(scheme.house_vote_prefix)
                            & F.col("url").rlike(scheme.house_vote_pattern))
    if kind == SENATE_VOTE:
        return pages.filter(F.col("url").startswith(scheme.senate_vote_prefix)
                            & F.col("url").rlike(scheme.senate_vote_pattern))
    raise ValueError(f"unknown page kind {kind!r}")


PAGE_COLUMNS = ["url", "fetch_id", "fetched_at", "http_status", "html"]


def latest_usable(pages: DataFrame, group: list[str], columns: list[str], salt: int = 16) -> DataFrame:
    """Per ``group``, the usable row with the greatest (fetched_at, fetch_id).

    Two-level ``max_by``: Spark pre-aggregates inside each map task, the first
    reduce spreads a hot group over ``salt`` reducers (by input partition), the
    second reduce sees at most ``salt`` rows per group.
    """
    order = F.struct("fetched_at", "fetch_id")
    value = F.struct(*[F.col(c) for c in columns])
    needed = list(dict.fromkeys([*group, "fetched_at", "fetch_id", *columns]))
    usable = pages.filter(is_usable()).select(*needed)
    if salt > 1:
        first = (usable.withColumn("_salt", F.spark_partition_id() % salt)
                 .groupBy(*group, "_salt")
                 .agg(F.max_by(value, order).alias("_best"), F.max(order).alias("_order")))
        second = first.groupBy(*group).agg(F.max_by(F.col("_best"), F.col("_order")).alias("_best"))
    else:
        second = usable.groupBy(*group).agg(F.max_by(value, order).alias("_best"))
    return second.select(*group, *[F.col(f"_best.{c}").alias(c) for c in columns if c not in group])


def current_pages(pages: DataFrame, kind: str | None = None,
                  scheme: UrlScheme = DEFAULT_SCHEME, salt: int = 16) -> DataFrame:
    """The current page of every URL (of one ``kind`` if given).

    Columns: url, fetch_id, fetched_at, http_status, html, plus vote_key for vote kinds.
    A vote page is fetched a few times only, so its bodies are shuffled once, by URL.
    Rosters are fetched on every run and go through salted reducers first.
    """
    src = only_kind(pages, kind, scheme) if kind else pages
    if kind not in (HOUSE_VOTE, SENATE_VOTE):
        return latest_usable(src, ["url"], PAGE_COLUMNS, salt=salt)
    key = vote_key_from_url(F.col("url"), scheme)
    return latest_usable(src.filter(key.isNotNull()), ["url"], PAGE_COLUMNS, salt=1).withColumn("vote_key", key)


def html_title(html: Column) -> Column:
    """Text of the first <title>, or null when there is none."""
    from quorum.functions.text import element_text
    raw = F.regexp_extract(html, r"(?is)<title\b[^>]*>(.*?)</title>", 1)
    return F.when(html.rlike(r"(?is)<title\b[^>]*>.*?</title>"), element_text(raw))


def is_unavailable(html: Column) -> Column:
    """Whether the page's title marks it unavailable (case-sensitive)."""
    return F.coalesce(html_title(html).contains("Unavailable"), F.lit(False))
