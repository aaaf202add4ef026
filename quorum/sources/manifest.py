"""Vote requests: validation, the distinct-vote manifest and the re-fetch backlog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quorum.operators.common import bounded_broadcast
from quorum.sources import pages as pg


def clean_chamber(chamber: Column) -> Column:
    return F.lower(F.trim(chamber))


def invalid_reason(df: DataFrame) -> Column:
    """First reason a request cannot name a vote, or null for a valid one."""
    c = clean_chamber(F.col("chamber"))
    return (F.when(~F.coalesce(c.isin("house", "senate"), F.lit(False)), F.lit("unknown_chamber"))
            .when(F.col("vote_number").isNull(), F.lit("missing_vote_number"))
            .when((c == "house") & F.col("year").isNull(), F.lit("missing_year"))
            .when((c == "senate") & (F.col("congress").isNull() | F.col("session").isNull()),
                  F.lit("missing_session")))


MANIFEST_COLUMNS = ["chamber", "year", "congress", "session", "vote_number", "requested_at", "source"]


def manifest_validation(manifest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split requests into (valid, quarantined); quarantined rows carry ``reason``."""
    tagged = manifest.withColumn("reason", invalid_reason(manifest))
    valid = tagged.filter(F.col("reason").isNull()).drop("reason")
    bad = tagged.filter(F.col("reason").isNotNull()).select(*MANIFEST_COLUMNS, "reason")
    return valid, bad


def rollcall_manifest(manifest: DataFrame, scheme: pg.UrlScheme = pg.DEFAULT_SCHEME) -> DataFrame:
    """One row per distinct requested vote with its key, page URL and first request time.

    House votes are identified by (year, vote_number), Senate votes by (congress,
    session, vote_number); other columns never split a vote.
    """
    valid, _ = manifest_validation(manifest)
    c = clean_chamber(F.col("chamber"))
    is_house = c == "house"
    keyed = valid.select(
        c.alias("chamber"),
        F.when(is_house, F.col("year")).alias("year"),
        F.when(~is_house, F.col("congress")).alias("congress"),
        F.when(~is_house, F.col("session")).alias("session"),
        "vote_number", "requested_at")
    votes = keyed.groupBy("chamber", "year", "congress", "session", "vote_number").agg(
        F.min("requested_at").alias("first_requested_at"),
        F.count(F.lit(1)).alias("requests"))
    house = votes.chamber == "house"
    n = F.col("vote_number")
    return votes.select(
        F.when(house, pg.house_vote_key(F.col("year"), n))
        .otherwise(pg.senate_vote_key(F.col("congress"), F.col("session"), n)).alias("vote_key"),
        "chamber", "year", "congress", "session", "vote_number",
        F.when(house, scheme.house_vote_url(F.col("year"), n))
        .otherwise(scheme.senate_vote_url(F.col("congress"), F.col("session"), n)).alias("url"),
        "first_requested_at", "requests")


def missing_pages_backlog(votes: DataFrame, pages: DataFrame,
                          scheme: pg.UrlScheme = pg.DEFAULT_SCHEME) -> DataFrame:
    """Requested votes without a usable current page, or whose Senate page is unavailable.

    reason: 'never_fetched', 'only_failed' or 'unavailable'; attempts and
    last_attempt_at describe all fetches of the URL.
    """
    wanted = votes.select("vote_key", "url")
    vote_pages = pages.filter(
        F.col("url").startswith(scheme.house_vote_prefix) | F.col("url").startswith(scheme.senate_vote_prefix))
    attempts = vote_pages.groupBy("url").agg(
        F.countDistinct("fetch_id").alias("attempts"),
        F.max("fetched_at").alias("last_attempt_at"))
    flagged = vote_pages.select("url", "fetch_id", "fetched_at", "http_status", "html",
                                pg.is_unavailable(F.col("html")).alias("unavailable"))
    current = pg.latest_usable(flagged, ["url"], ["unavailable"]).withColumn(
        "has_current", F.lit(True))
    joined = (wanted.join(attempts, "url", "left").join(current, "url", "left"))
    reason = (F.when(F.col("attempts").isNull(), F.lit("never_fetched"))
              .when(F.col("has_current").isNull(), F.lit("only_failed"))
              .when(F.col("unavailable") & F.col("vote_key").startswith("senate_"), F.lit("unavailable")))
    return (joined.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("vote_key", "url", "reason",
                    F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
                    "last_attempt_at"))


def publish_layout(votes: DataFrame, targets: DataFrame) -> DataFrame:
    """The four output files of every vote under each matching enabled target.

    A target whose chamber is 'any' serves both chambers; it is expanded into one
    row per chamber so the vote-target pairing stays an equi-join. The target
    table is a handful of configuration rows; it is broadcast after a size check.
    """
    t = targets.filter(F.col("enabled") & F.col("base_uri").isNotNull()).select(
        "target_name", "base_uri", F.array_distinct("formats").alias("formats"),
        F.explode(F.when(clean_chamber(F.col("chamber")) == "any", F.array(F.lit("house"), F.lit("senate")))
                  .otherwise(F.array(clean_chamber(F.col("chamber"))))).alias("chamber"))
    t = t.select("target_name", "base_uri", "chamber", F.explode("formats").alias("format"))
    t = t.filter(F.col("format").isin("csv", "json"))
    kinds = F.explode(F.array(F.lit("roll_call"), F.lit("summary"))).alias("kind")
    joined = votes.select("vote_key", "chamber").join(bounded_broadcast(t, 10_000), "chamber").select(
        "vote_key", "target_name", "base_uri", "format", kinds)
    stem = F.when(F.col("kind") == "roll_call", F.col("vote_key")).otherwise(
        F.regexp_replace(F.col("vote_key"), "^(.*?)vote", "$1partisan_summary"))
    base = F.when(F.col("base_uri").endswith("/"), F.col("base_uri")).otherwise(
        F.concat(F.col("base_uri"), F.lit("/")))
    return joined.select("vote_key", "target_name", "kind", "format",
                         F.concat(base, stem, F.lit("."), F.col("format")).alias("path"))
