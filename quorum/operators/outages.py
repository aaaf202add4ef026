"""Periods in which the crawler got nothing from a site.

A site may hold most of the fetches, so its rows are never ordered in one task. They are
ordered within each hour, and a small table with the successes of each hour says how many
came before it. Failed fetches with the same number of successes before them are one outage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SITE = r"(?s)^.*?://([^/?#]*)"


def crawl_outages(pages: DataFrame) -> DataFrame:
    """One row per unbroken run of failed fetches of a site, with the URLs still to fetch again.

    ``pages`` is the page log; copies of a fetch count once. ``recovered_at`` is the time of
    the site's next fetch, null if there is none. ``pending`` lists URLs of the run that no
    later fetch got.
    """
    failed = F.col("html").isNull() | (F.coalesce("http_status", F.lit(200)) != 200)
    fetches = pages.select(
        "fetch_id", "url", F.lower(F.regexp_extract("url", SITE, 1)).alias("site"), F.struct("fetched_at", "fetch_id").alias("at"),
        failed.alias("failed")).dropDuplicates(["fetch_id"]).withColumn("hour", F.date_trunc("hour", "at.fetched_at"))
    in_hour = Window.partitionBy("site", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("site").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = fetches.groupBy("site", "hour").agg(F.count_if(~F.col("failed")).alias("successes")).select(
        "site", "hour", F.coalesce(F.sum("successes").over(earlier), F.lit(0)).alias("before"))
    numbered = fetches.withColumn("within", F.count_if(~F.col("failed")).over(in_hour)).join(hours, ["site", "hour"]).withColumn(
        "run", F.col("before") + F.col("within"))
    runs = numbered.groupBy("site", "run").agg(
        F.min(F.when(F.col("failed"), F.col("at"))).alias("first"), F.max(F.when(F.col("failed"), F.col("at"))).alias("last"),
        F.max(F.when(~F.col("failed"), F.col("at.fetched_at"))).alias("recovered_at"), F.count_if("failed").alias("fetches")).filter("fetches > 0")
    got = fetches.filter(~F.col("failed")).groupBy("url").agg(F.max("at").alias("got"))
    missed = numbered.filter("failed").groupBy("site", "run", "url").agg(F.max("at").alias("missed"))
    pending = missed.join(got, "url", "left").filter("got IS NULL OR got < missed").groupBy("site", "run").agg(
        F.sort_array(F.collect_list("url")).alias("pending"))
    return runs.join(pending, ["site", "run"], "left").select(
        "site", F.col("first.fetch_id").alias("first_fetch_id"), F.col("first.fetched_at").alias("started_at"),
        F.col("last.fetched_at").alias("last_failed_at"), "recovered_at", "fetches",
        F.coalesce("pending", F.array().cast("array<string>")).alias("pending"))
