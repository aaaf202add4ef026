"""Reports over a small made-up crawl, against rows worked out by hand."""

import datetime as dt
import tempfile

import pytest
from pages_fixture import (HOUSE_ROSTER_URL, SENATE_ROSTER_URL, ballot, fetches, house_roster_page, house_url,
                           house_vote_page, senate_roster_page, senate_url, senate_vote_page)

from quorum import catalog
from quorum.sources.tables import PUBLISH_TARGETS_SCHEMA, VOTE_MANIFEST_SCHEMA

HOUSE, SENATE = "house_vote_2024_vote_015", "senate_vote_119_1_vote_00015"


def house_page(baker):
    totals = [("Democratic", 1, 0, 0, 0), ("Republican", 0, 1, 0, 0), ("Independent", 0, 0, 1, 0), ("Totals", 1, 1, 1, 0)]
    return house_vote_page(totals, [ballot("A1", "Abel", "Democratic", "Texas", "Yea"),
                                    ballot("B1", "Baker", "Republican", "Ohio", baker),
                                    ballot("", "Cole", "Independent", "Maine", "Present", link=False)])


def roster(*members):
    return house_roster_page([(i, f"<span data-name>{n}</span>", "Democratic", "Texas (TX)", "1st") for i, n in members])


@pytest.fixture(scope="module")
def folder(spark):
    out = tempfile.mkdtemp(prefix="quorum-test-run-")
    fetches(spark, [
        (1, house_url(2024, 15), 0, 200, house_page("Nay")),
        (2, house_url(2024, 15), 2, 200, house_page("Yea")),
        (3, house_url(2024, 16), 0, 404, None),
        (10, HOUSE_ROSTER_URL, 0, 200, roster(("A1", "Abel, Ann"), ("B1", "Baker, Bo"))),
        (11, HOUSE_ROSTER_URL, 3, None, roster(("A1", "Abel, Ann"), ("D1", "Dale, Di"))),
        (20, senate_url(119, 1, 15), 0, 200, senate_vote_page(["Adams (D-TX), Yea", "Brown (R-OH), Nay", "Gone (R-XX), Nay"])),
        (21, senate_url(119, 1, 16), 0, 200, senate_vote_page([], title="Roll Call Vote Unavailable")),
        (30, SENATE_ROSTER_URL, 0, 200, senate_roster_page([("S1", "Adams (D-TX)", "Adams", "Amy", "D", "TX"),
                                                            ("S2", "Brown (R-OH)", "Brown", "Bob", "R", "OH")])),
    ]).write.parquet(f"{out}/fetched_pages.parquet")
    day = dt.datetime(2025, 1, 1)
    spark.createDataFrame([
        ("house", 2024, None, None, 15, day, "cli"), (" House ", 2024, None, None, 15, day, "batch"),
        ("house", 2024, None, None, 16, day, "cli"), ("house", 2024, None, None, 17, day, "cli"),
        ("senate", None, 119, 1, 15, day, "cli"), ("SENATE", None, 119, 1, 16, day, "cli"),
        ("joint", 2024, None, None, 15, day, "cli"), ("house", None, None, None, 15, day, "cli"),
    ], VOTE_MANIFEST_SCHEMA).write.parquet(f"{out}/vote_manifest.parquet")
    spark.createDataFrame([("all", "any", "file:///srv/a", ["csv", "csv"], True), ("off", "house", "file:///srv/b", ["csv"], False)],
                          PUBLISH_TARGETS_SCHEMA).write.parquet(f"{out}/publish_targets.parquet")
    return out


EXPECTED = {
    "rollcall_manifest": (["vote_key", "requests"], {
        (HOUSE, 2), ("house_vote_2024_vote_016", 1), ("house_vote_2024_vote_017", 1), (SENATE, 1), ("senate_vote_119_1_vote_00016", 1)}),
    "manifest_validation": (["chamber", "reason"], {("joint", "unknown_chamber"), ("house", "missing_year")}),
    "missing_pages_backlog": (["vote_key", "reason", "attempts"], {
        ("house_vote_2024_vote_016", "only_failed", 1), ("house_vote_2024_vote_017", "never_fetched", 0),
        ("senate_vote_119_1_vote_00016", "unavailable", 1)}),
    "page_validation": (["fetch_id", "kind", "issue", "is_current"], {
        (1, "house_vote", None, False), (2, "house_vote", None, True), (3, "house_vote", "failed", False),
        (10, "house_roster", None, False), (11, "house_roster", None, True), (20, "senate_vote", None, True),
        (21, "senate_vote", "unavailable", True), (30, "senate_roster", None, True)}),
    "house_major_party_rows": (["vote_key", "row_pos", "party"], {(HOUSE, 0, "Democratic"), (HOUSE, 1, "Republican")}),
    "house_enrich": (["ballot_pos", "id", "representative", "district", "matched"], {
        (0, "A1", "Abel, Ann", "1st", True), (1, "B1", "Baker", "", False), (2, None, "Cole", "", False)}),
    "house_roll_call_output": (["Name", "Representative", "State", "District", "Party", "Vote"], {
        ("Abel", "Abel, Ann", "Texas", "1st", "D", "Yes"), ("Baker", "Baker", "Ohio", "", "R", "Yes"),
        ("Cole", "Cole", "Maine", "", "I", "Present")}),
    "house_headline": (["members", "democrats", "republicans", "independents", "yes", "no", "not_voting"], {(3, 1, 1, 1, 2, 0, 0)}),
    "house_partisan_summary": (["row_order", "Vote", "Democratic", "Republican", "total"], {
        (1, "No ✓", 0.0, 1.0, 1.0), (2, "Yes", 1.0, 0.0, 1.0), (3, "Not voting/present", 0.0, 0.0, 0.0)}),
    "refetch_ballot_changes": (["vote_key", "id", "earlier_fetch_id", "later_fetch_id", "old_vote", "new_vote"], {
        (HOUSE, "B1", 1, 2, "Nay", "Yea")}),
    "roster_changes": (["chamber", "fetch_id", "id", "change"], {("house", 11, "B1", "removed"), ("house", 11, "D1", "added")}),
    "senate_roll_call_output": (["ballot_pos", "id", "last_name", "first_name", "party", "state", "vote"], {
        (0, "S1", "Adams", "Amy", "D", "TX", "Yea"), (1, "S2", "Brown", "Bob", "R", "OH", "Nay"),
        (2, None, None, None, None, None, "Nay")}),
    "unmatched_ballots": (["vote_key", "ballot_pos", "name"], {(SENATE, 2, "Gone (R-XX)")}),
    "member_id_frequencies": (["vote_key", "id", "rows"], {(SENATE, "S1", 1), (SENATE, "S2", 1)}),
    "party_vote_counts": (["party", "vote", "count"], {("D", "Yea", 1), ("R", "Nay", 1)}),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, folder, name):
    columns, expected = EXPECTED[name]
    rows = [tuple(r) for r in getattr(catalog, name)(spark, folder).select(*columns).collect()]
    assert set(rows) == expected and len(rows) == len(expected)


def test_layout_names_both_files_of_each_vote_once(spark, folder):
    rows = catalog.publish_layout(spark, folder).collect()
    assert len(rows) == 5 * 2
    assert {r["path"] for r in rows if r["vote_key"] == HOUSE} == {
        "file:///srv/a/house_vote_2024_vote_015.csv", "file:///srv/a/house_partisan_summary_2024_vote_015.csv"}


def test_single_quotes_and_inner_divs(spark):
    from quorum.sources import house, pages, senate

    own = house_page("Yea").replace('href="/Members/A1"', "href='/Members/A1'")
    ballots = house.house_ballots(pages.current_pages(fetches(spark, [(1, house_url(2024, 15), 0, 200, own)]), pages.HOUSE_VOTE))
    assert {r["id"] for r in ballots.collect()} == {"A1", "B1", None}
    own = senate_vote_page(["Adams (D-TX), Yea"]).replace('3column">', '3column"><div class="head">By <b>name</b></div>')
    ballots = senate.senate_ballots(pages.current_pages(fetches(spark, [(1, senate_url(119, 1, 15), 0, 200, own)]), pages.SENATE_VOTE))
    assert [r["name"] for r in ballots.collect()] == ["Adams (D-TX)"]
