"""Extraction of Senate ballots and the Senate roster from stored pages.

The roster is an XML document with one ``<member>`` element per senator; vote
pages carry one ``Surname (P-ST), Vote`` line per ballot. Both are parsed with
native regular-expression and array functions, one page row in, many rows out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quorum.functions import text as tx
from quorum.sources import pages as pg

MEMBER_RE = r"(?s)<member(?:\s[^>]*)?>(.*?)</member>"
BALLOT_BLOCK_RE = (
    r"(?is)<div\b[^>]*\bclass\s*=\s*[\"'](?:[^\"']*\s)?newspaperDisplay_3column(?:\s[^\"']*)?[\"'][^>]*>"
    r"(?:<div\b(?:(?!</?div\b).)*+</div>|(?!</div>).)*?"  # a closed inner <div> may come first
    r"<span\b[^>]*\bclass\s*=\s*[\"'](?:[^\"']*\s)?contenttext(?:\s[^\"']*)?[\"'][^>]*>(.*?)</span>")
BALLOT_DIV_RE = r"(?is)<div\b[^>]*\bclass\s*=\s*[\"'](?:[^\"']*\s)?newspaperDisplay_3column(?:\s[^\"']*)?[\"']"

SENATE_SIZE = 100

# Roster output column -> XML element of a <member>.
ROSTER_FIELDS = [
    ("id", "bioguide_id"),
    ("full_name", "member_full"),
    ("last_name", "last_name"),
    ("first_name", "first_name"),
    ("party", "party"),
    ("state", "state"),
]


def xml_field(member_xml: Column, element: str) -> Column:
    """Text of a child element, entities decoded, not trimmed; null if missing or empty."""
    pattern = rf"(?s)<{element}(?:\s[^>]*)?>(.*?)</{element}>"
    value = tx.decode_entities(F.regexp_extract(member_xml, pattern, 1))
    return F.when(value != "", value)


def senate_roster(current_roster_page: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per <member> of the roster XML, in document order.

    Output: roster_pos, id, full_name, last_name, first_name, party, state (after
    any ``carry`` columns).
    """
    members = current_roster_page.select(
        *carry, F.posexplode(F.regexp_extract_all(tx.remove_comments(F.col("html")),
                                          F.lit(MEMBER_RE), F.lit(1))).alias("roster_pos", "m"))
    return members.select(
        *carry, F.col("roster_pos").cast("int").alias("roster_pos"),
        *[xml_field(F.col("m"), element).alias(name) for name, element in ROSTER_FIELDS])


def available_vote_pages(current_vote_pages: DataFrame) -> DataFrame:
    """Current Senate vote pages whose <title> does not contain 'Unavailable'."""
    return current_vote_pages.filter(~pg.is_unavailable(F.col("html")))


def ballot_lines(html: Column) -> Column:
    """Non-blank text lines of the ballot block, or null when the page has no block."""
    return F.when(html.rlike(BALLOT_BLOCK_RE), _lines(tx.element_text(F.regexp_extract(html, BALLOT_BLOCK_RE, 1))))


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n", -1), lambda ln: tx.strip(ln) != "")


def senate_ballots(available_pages: DataFrame) -> DataFrame:
    """Ballot lines of available Senate vote pages split into name and vote.

    Output: vote_key, ballot_pos, name, vote. The vote is the second ', ' field
    (later fields dropped), null for a line without one.
    """
    # In a select of its own, so that the page is searched once: decoding reads its input twice.
    texts = available_pages.select("vote_key", tx.remove_tags(F.regexp_extract("html", BALLOT_BLOCK_RE, 1)).alias("text"))
    lines = texts.select("vote_key", F.posexplode(_lines(tx.decode_entities(F.col("text")))).alias("ballot_pos", "line"))
    parts = F.split(F.col("line"), ", ", -1)
    return lines.select(
        "vote_key",
        F.col("ballot_pos").cast("int").alias("ballot_pos"),
        tx.strip(F.get(parts, 0)).alias("name"),
        tx.strip(F.get(parts, 1)).alias("vote"),
    )
