"""Checks captured URLs against the filter lists of their day.

List entries are dated: an ``add`` puts a domain or page on a list, a ``remove`` takes it
off. They become validity intervals, and each capture is joined to those that hold when it
was fetched. An entry for a domain also covers its subdomains. Case,
slashes at the end and dots after the host make no difference, in entries as in URLs.

What holds is looked up once for each key and day, and captures meet the result by both. So the
captures of a large host are spread over its days, and no entry is repeated for its months or tasks.
Keys with fewer labels than any entry, such as top-level domains, aren't looked up.

Null or malformed URLs match nothing and are allowed, as is a capture without a fetch
time. Repeated entries change nothing; an entry added and removed on one day is off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOST = r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)"
PAGE = r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^?#]+)"
HOST_DOTS = r"^([^/:]*[^/:.])\.+(?![^/:])"
LONGEST_HOST = 253  # characters, as the domain name system allows


def plain(name: Column) -> Column:
    """A domain or page in the one form that entries and URLs are compared in."""
    return F.regexp_replace(F.rtrim(F.lower(F.trim(name)), F.lit("/")), HOST_DOTS, "$1")


def validity_intervals(entries: DataFrame) -> DataFrame:
    """When each entry holds: list, entry, since, until (null: still). ``entries``: list, entry, action, dated (date)."""
    days = (entries.filter("entry IS NOT NULL AND dated IS NOT NULL AND action IN ('add', 'remove')")
            .groupBy("list", plain(F.col("entry")).alias("entry"), "dated").agg(F.max("action").alias("action")))
    history = Window.partitionBy("list", "entry").orderBy("dated")
    return days.withColumn("until", F.lead("dated").over(history)).filter("action = 'add'").select(
        "list", "entry", F.col("dated").alias("since"), "until")


def url_keys(url: Column) -> Column:
    """What an entry can say to cover the URL: its host, the domains above it, its page."""
    url = F.lower(F.trim(url))
    host = F.rtrim(F.regexp_extract(url, HOST, 1), F.lit("."))
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    page = plain(F.regexp_extract(url, PAGE, 1))
    known = (host != "") & (F.length(host) <= LONGEST_HOST)
    return F.when(known, F.array_distinct(F.concat(domains, F.array(page))))


def filter_urls(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` (page_id, url, fetched_at) with allowed, entries (how many hold) and entry (the longest of them)."""
    captures = captures.select("page_id", "url", "fetched_at")
    labels = lambda name: F.size(F.split(name, r"\."))
    fewest = entries.agg(F.min(labels(plain(F.col("entry")))).alias("fewest")).first()["fewest"]
    asked = (captures.filter("fetched_at IS NOT NULL").distinct().withColumn("key", F.explode(url_keys(F.col("url"))))
             .filter(labels(F.col("key")) >= F.lit(fewest)).withColumn("day", F.to_date("fetched_at")))
    holding = (asked.select("key", "day").distinct().join(validity_intervals(entries).withColumnRenamed("entry", "key"), "key")
               .filter("since <= day AND (until IS NULL OR day < until)").groupBy("key", "day").agg(F.count("*").alias("held")))
    matches = (asked.join(holding, ["key", "day"]).groupBy("page_id", "url", "fetched_at")
               .agg(F.sum("held").alias("entries"), F.max(F.struct(F.length("key").alias("n"), "key"))["key"].alias("entry")))
    own = {c: F.col(f"m.{c}") for c in ("page_id", "url", "fetched_at")}
    same = [F.col(f"c.{c}").eqNullSafe(x) for c, x in own.items()]
    return captures.alias("c").join(matches.alias("m"), same, "left").select(
        "c.page_id", "c.url", "c.fetched_at", F.isnull("m.entries").alias("allowed"),
        F.coalesce("m.entries", F.lit(0).cast("long")).alias("entries"), "m.entry")
