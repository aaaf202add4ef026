"""Extraction of House ballots, party totals and the member roster from stored pages.

Pages are parsed with Spark's regular-expression and higher-order array
functions: tables, rows and cells become nested arrays inside one row per page,
rows are filtered with ``filter`` before ``posexplode``, and ordinals come from
``posexplode`` itself, so parsing never shuffles and never leaves the JVM.
A page that lacks the expected structure yields no rows rather than failing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quorum.functions import text as tx
from quorum.functions.states import state_abbreviation
from quorum.sources import pages as pg



def _element(tag: str, start: str = "", end: str = "") -> str:
    """Matches an element up to its first end tag, as ``<tag\\b.*?</tag>`` does with any case and line breaks.

    ``start`` and ``end`` surround its content. Most of a job's time goes into these patterns. This form
    looks for the end at each '<' only, and Java runs ``[^<]*`` and ``[tT]`` faster than ``[^<]*+`` and ``(?i)t``.
    """
    name = "".join(f"[{c}{c.upper()}]" for c in tag) if tag.isalpha() else tag
    return rf"<{name}\b{start}[^<]*(?:<(?!/{name}>)[^<]*)*+{end}</{name}>"


TABLE_RE = _element("table")
ROW_RE = _element("tr")
TD_RE = _element("td", "[^>]*>(", ")")
CELL_RE = _element("[tT][hdHD]", "[^>]*>(", ")")
HREF_RE = r"(?is)<a\b[^>]*?\bhref\s*=\s*([\"'])(.*?)\1"
LIBRARY_TABLE_RE = (r"(?is)<table\b[^>]*\bclass\s*=\s*[\"'](?:[^\"']*\s)?library-table(?:\s[^\"']*)?[\"'][^>]*>"
                    r".*?</table>")
DATA_NAME_SPAN_RE = r"(?is)<span\b[^>]*\bdata-name\b[^>]*>(.*?)</span>"
CLASS_NAME_SPAN_RE = r"(?is)<span\b[^>]*\bclass\s*=\s*[\"'](?:[^\"']*\s)?name(?:\s[^\"']*)?[\"'][^>]*>(.*?)</span>"

BALLOT_LINK_PREFIX = "/Members/"
ROSTER_LINK_PREFIX = "/members/"
HOUSE_SIZE = 435


def tables(html: Column) -> Column:
    """All <table> elements of a page, comments removed first."""
    return F.regexp_extract_all(tx.remove_comments(html), F.lit(TABLE_RE), F.lit(0))


def rows_after_first(table: Column) -> Column:
    """The <tr> elements of a table, header row skipped."""
    rows = F.regexp_extract_all(table, F.lit(ROW_RE), F.lit(0))
    return F.filter(rows, lambda r, i: i > 0)


def first_href(fragment: Column) -> Column:
    """href of the first link in an HTML fragment, entities decoded; null without a link."""
    return tx.decode_entities(_raw_href(fragment))


def _raw_href(fragment: Column) -> Column:
    return F.get(F.regexp_extract_all(fragment, F.lit(HREF_RE), F.lit(2)), 0)


def split_tables(vote_pages: DataFrame) -> DataFrame:
    """Vote pages with ``totals_table`` and ``ballot_table``, their first two tables, in place of ``html``.

    For jobs that read both: looking for tables in whole pages takes long.
    """
    found = vote_pages.withColumn("_tables", tables(F.col("html")))
    return found.select(*[c for c in vote_pages.columns if c != "html"],
                        F.get("_tables", F.lit(0)).alias("totals_table"), F.get("_tables", F.lit(1)).alias("ballot_table"))


def _table(vote_pages: DataFrame, name: str, position: int) -> Column:
    return F.col(name) if name in vote_pages.columns else F.get(tables(F.col("html")), position)


def ballot_cells(vote_pages: DataFrame) -> Column:
    """Cell lists of the ballot rows: second table, header skipped, rows of 6+ cells."""
    cells = F.transform(rows_after_first(_table(vote_pages, "ballot_table", 1)),
                        lambda r: F.regexp_extract_all(r, F.lit(TD_RE), F.lit(1)))
    return F.filter(cells, lambda c: F.size(c) >= 6)


def house_ballots(current_vote_pages: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per ballot row of every House vote page.

    Input: House vote pages (url, vote_key, html, ...), whole or from ``split_tables``. Output
    columns: vote_key, ballot_pos, name, id, party, state, vote, plus any ``carry`` columns.
    """
    exploded = current_vote_pages.select(
        "vote_key", *carry, F.posexplode(ballot_cells(current_vote_pages)).alias("ballot_pos", "cells"))
    def tagless(cell: Column) -> Column:
        return F.when(cell.contains("<"), tx.remove_tags(cell)).otherwise(cell)

    # In a select of its own, so that each expression runs once: decoding reads its input twice.
    raw = exploded.select(
        "vote_key", "ballot_pos", *carry, _raw_href(F.get("cells", F.lit(0))).alias("id"),
        *[tagless(F.get("cells", F.lit(i))).alias(c) for c, i in (("name", 0), ("party", 2), ("state", 3), ("vote", 5))])

    def text(c: str) -> Column:
        return tx.strip(tx.decode_entities(F.col(c))).alias(c)

    return raw.select(
        "vote_key",
        F.col("ballot_pos").cast("int").alias("ballot_pos"),
        *carry,
        text("name"),
        tx.member_id_from_link(tx.decode_entities(F.col("id")), BALLOT_LINK_PREFIX).alias("id"),
        text("party"),
        text("state"),
        text("vote"),
    )


def ballot_links(current_vote_pages: DataFrame) -> DataFrame:
    """vote_key, ballot_pos and the raw link of each ballot's name cell."""
    exploded = current_vote_pages.select(
        "vote_key", F.posexplode(ballot_cells(current_vote_pages)).alias("ballot_pos", "cells"))
    return exploded.select("vote_key", F.col("ballot_pos").cast("int").alias("ballot_pos"),
                           first_href(F.get(F.col("cells"), 0)).alias("href"))


def house_party_totals(current_vote_pages: DataFrame, keep_bare: bool = False) -> DataFrame:
    """The party totals table (first table) of every House vote page.

    Output: vote_key, row_pos, party, cells map<header, bigint>; a cell that is not
    an integer maps to null, and a repeated header keeps its first column. With
    ``keep_bare``, a table without data rows gives one row that has only its vote_key.
    """
    first = _table(current_vote_pages, "totals_table", 0)
    all_rows = F.regexp_extract_all(first, F.lit(ROW_RE), F.lit(0))
    parsed = current_vote_pages.select(
        "vote_key",
        F.transform(F.regexp_extract_all(F.get(all_rows, 0), F.lit(CELL_RE), F.lit(1)),
                    lambda c: tx.strip(tx.element_text(c))).alias("headers"),
        F.filter(all_rows, lambda r, i: i > 0).alias("data_rows"),
    ).filter(F.col("data_rows").isNotNull() if keep_bare else F.size("data_rows") > 0)
    rows = parsed.select(
        "vote_key", "headers",
        (F.posexplode_outer if keep_bare else F.posexplode)("data_rows").alias("row_pos", "row"))
    cells = rows.select(
        "vote_key", "row_pos", "headers",
        F.transform(F.regexp_extract_all(F.col("row"), F.lit(CELL_RE), F.lit(1)),
                    lambda c: tx.strip(tx.element_text(c))).alias("values"))
    entries = F.filter(
        F.arrays_zip(F.col("headers").alias("k"), F.col("values").alias("v")),
        lambda e, i: (i > 0) & e["k"].isNotNull()
        & (F.array_position(F.col("headers"), e["k"]) == i + 1))
    return cells.select(
        "vote_key",
        F.col("row_pos").cast("int").alias("row_pos"),
        F.get(F.col("values"), 0).alias("party"),
        F.map_from_entries(F.transform(
            entries, lambda e: F.struct(e["k"].alias("key"),
                                        e["v"].try_cast("bigint").alias("value")))).alias("cells"),
    )


def house_roster_rows(current_roster_page: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Raw roster rows: roster_pos, the row HTML and its <td> cells."""
    table = F.regexp_extract(tx.remove_comments(F.col("html")), LIBRARY_TABLE_RE, 0)
    return current_roster_page.select(
        *carry, F.posexplode(rows_after_first(table)).alias("roster_pos", "row")
    ).select(
        *carry, F.col("roster_pos").cast("int").alias("roster_pos"), "row",
        F.regexp_extract_all(F.col("row"), F.lit(TD_RE), F.lit(1)).alias("cells"))


def _span_text(row: Column, pattern: str) -> Column:
    return F.when(row.rlike(pattern),
                  tx.strip(tx.element_text(F.regexp_extract(row, pattern, 1))))


def house_roster(current_roster_page: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Members of the House roster page.

    Output: roster_pos, representative, party, state, district, profile_link, id,
    last_name, first_name, abbreviation (after any ``carry`` columns).
    """
    raw = house_roster_rows(current_roster_page, carry)
    def piece_text(i: int) -> Column:
        return tx.element_text_pieces_stripped(F.get(F.col("cells"), i))

    base = raw.select(
        *carry, "roster_pos",
        F.coalesce(_span_text(F.col("row"), DATA_NAME_SPAN_RE),
                   _span_text(F.col("row"), CLASS_NAME_SPAN_RE)).alias("representative"),
        piece_text(1).alias("party"),
        tx.state_from_label(piece_text(2)).alias("state"),
        piece_text(3).alias("district"),
        first_href(F.col("row")).alias("profile_link"),
    )
    last, first = tx.split_member_name(F.col("representative"))
    return base.select(
        *carry, "roster_pos", "representative", "party", "state", "district", "profile_link",
        tx.member_id_from_link(F.col("profile_link"), ROSTER_LINK_PREFIX).alias("id"),
        last.alias("last_name"), first.alias("first_name"),
        state_abbreviation(F.col("state")).alias("abbreviation"),
    )


def roster_state_labels(current_roster_page: DataFrame) -> DataFrame:
    """roster_pos, the trimmed state label of cell 2, and the state name taken from it."""
    raw = house_roster_rows(current_roster_page)
    label = tx.strip(tx.element_text(F.get(F.col("cells"), 2)))
    return raw.select("roster_pos", label.alias("label"), tx.state_from_label(label).alias("state"))


def roster_links(current_roster_page: DataFrame) -> DataFrame:
    """roster_pos and the first link of each roster row."""
    raw = house_roster_rows(current_roster_page)
    return raw.select("roster_pos", first_href(F.col("row")).alias("href"))


def short_rows_of_tables(page_tables: Column) -> Column:
    """Rows after the first of the second table having fewer than 6 cells."""
    second = F.get(page_tables, 1)
    counts = F.transform(rows_after_first(second),
                         lambda r: F.size(F.regexp_extract_all(r, F.lit(TD_RE), F.lit(1))))
    return F.coalesce(F.size(F.filter(counts, lambda n: n < 6)), F.lit(0)).cast("int")
