"""Extraction from rendered pages, including malformed ones."""

from pyspark.sql import functions as F

from pages_fixture import (HOUSE_ROSTER_URL, SENATE_ROSTER_URL, ballot, fetches, house_roster_page,
                           house_url, house_vote_page, senate_roster_page, senate_url, senate_vote_page)
from quorum.plans.rollcall import Rollcall
from quorum.sources import pages as pg
from quorum.sources import senate as ss
from quorum.sources.tables import VOTE_MANIFEST_SCHEMA, Tables


def plan(spark, rows):
    empty = spark.createDataFrame([], "chamber string")
    return Rollcall(Tables(fetches(spark, rows), empty, empty))


def test_current_page_prefers_latest_usable_fetch(spark):
    url = house_url(2024, 5)
    page_a = house_vote_page([("Democratic", 1, 0, 0, 0)], [ballot("A1", "Old", "D", "Ohio", "Yea")])
    page_b = house_vote_page([("Democratic", 1, 0, 0, 0)], [ballot("A1", "New", "D", "Ohio", "Yea")])
    rows = [(1, url, 0, 200, page_a), (2, url, 5, 200, page_b), (2, url, 5, 200, page_b),
            (3, url, 9, 503, "<html>error</html>"), (4, url, 10, None, None), (0, url, 5, None, page_a)]
    cur = pg.current_pages(fetches(spark, rows), pg.HOUSE_VOTE).collect()
    assert len(cur) == 1 and cur[0]["fetch_id"] == 2 and cur[0]["vote_key"] == "house_vote_2024_vote_005"


def test_house_ballots_skip_short_rows_and_read_links(spark):
    url = house_url(2025, 1234)
    rows_html = [ballot("A1", "  Smith (TX) ", "Democratic", "Texas", "Yea"),
                 ["<a href='/x'>Short</a>", "s", "R", "Ohio", "1st"],
                 ballot("B2", "Jones", "R", "Ohio", "Nay", link=False),
                 ['<a href="https://bio.example/b?id=Q9">Ext</a>', "e", "I", "Maine", "At Large", "Present"],
                 ["Four", "a", "b", "c"]]
    page = house_vote_page([("Democratic", 1, 0, 0, 0)], rows_html)
    got = plan(spark, [(1, url, 0, 200, page)]).house_ballots.orderBy("ballot_pos").collect()
    assert [r["ballot_pos"] for r in got] == [0, 1, 2]
    assert got[0]["vote_key"] == "house_vote_2025_vote_1234"
    assert (got[0]["name"], got[0]["id"], got[0]["party"], got[0]["vote"]) == ("Smith (TX)", "A1", "Democratic", "Yea")
    assert got[1]["id"] is None and got[1]["name"] == "Jones"
    assert got[2]["id"] == "https://bio.example/b?id=Q9"


def test_house_page_with_one_table_has_totals_but_no_ballots(spark):
    url = house_url(2020, 7)
    page = house_vote_page([("Democratic", 10, 2, 1, 0), ("Republican", 3, 9, 0, 1)], [],
                           yes_word="Ayes", no_word="Noes", second_table=False)
    p = plan(spark, [(1, url, 0, 200, page)])
    assert p.house_ballots.count() == 0
    totals = p.house_harmonized.orderBy("row_pos").collect()
    assert [(r["party"], r["yes"], r["no"], r["present"], r["not_voting"]) for r in totals] == \
        [("Democratic", 10, 2, 1, 0), ("Republican", 3, 9, 0, 1)]
    summary = {r["Vote"]: (r["Democratic"], r["Republican"], r["total"], r["row_order"])
               for r in p.house_summary.collect()}
    assert summary == {"Yes ✓": (10.0, 3.0, 13.0, 1), "No": (2.0, 9.0, 11.0, 2),
                       "Not voting/present": (1.0, 1.0, 2.0, 3)}
    check = p.headcount.collect()
    assert [(r["counted"], r["ok"]) for r in check] == [(0, False)]


def test_jobs_look_for_tables_once_in_many_tasks(spark):
    from quorum.sinks.files import writing_tasks

    page = house_vote_page([("Democratic", 1, 0, 0, 0), ("Republican", 0, 1, 0, 0)],
                           [ballot("A1", "Abel &amp; Co", "Democratic", "Texas", "Yea"), ballot("B2", "3 &lt; 4", "Republican", "Ohio", "Nay")])
    shouted = page.replace("<td>", "<TD class='x'>").replace("</td>", "</TD>").replace("</table>", "</TABLE>").replace("<tr>", "<TR >")
    vote = {"chamber": "house", "congress": None, "session": None, "requested_at": None, "source": "cli"}
    requests = spark.createDataFrame([{**vote, "year": 2024, "vote_number": n} for n in (1, 2)], VOTE_MANIFEST_SCHEMA)
    pages = fetches(spark, [(1, house_url(2024, 1), 0, 200, page), (2, house_url(2024, 2), 0, 200, shouted)])
    whole, job = [Rollcall(Tables(pages, requests, None), requested_only=True) for _ in range(2)]
    job.store_pages("house")
    assert "html" not in job.house_pages.columns
    assert job.house_ballots_by_vote.rdd.getNumPartitions() == writing_tasks(spark)
    for name in ("house_ballots_by_vote", "house_summary"):
        expected, got = [sorted(map(str, getattr(p, name).collect())) for p in (whole, job)]
        assert got == expected and got
    names = {(r["vote_key"][-1], r["name"]) for r in job.house_ballots.collect()}
    assert names == {(n, name) for n in "12" for name in ("Abel & Co", "3 < 4")}


def test_house_roster_fields(spark):
    rows = [("A1", '<span data-name="Doe, Jane">Doe,  Jane</span>', "Democratic", "New York (NY)", "1st"),
            ("B2", '<span class="name">Roe, Rick, Jr.</span>', " Republican ", "Guam (GU)", "At Large"),
            ("C3", "No Span, Here", "Independent", "Texas", "2nd"),
            ("D4", '<span data-name="x">\r\nLast, First  </span>', "D", "Idaho (ID)", "3rd")]
    p = plan(spark, [(1, HOUSE_ROSTER_URL, 0, 200, house_roster_page(rows))])
    got = p.house_roster.orderBy("roster_pos").collect()
    assert [(r["representative"], r["last_name"], r["first_name"]) for r in got] == \
        [("Doe,  Jane", "Doe", " Jane"), ("Roe, Rick, Jr.", "Roe", "Rick, Jr."), (None, None, None),
         ("Last, First", "Last", "First")]
    assert [r["state"] for r in got] == ["New York", "Guam", "Texas", "Idaho"]
    assert [r["abbreviation"] for r in got] == ["NY", "", "TX", "ID"]
    assert [r["party"] for r in got] == ["Democratic", "Republican", "Independent", "D"]
    assert [r["id"] for r in got] == ["A1", "B2", "C3", "D4"]


def test_senate_ballot_lines(spark):
    lines = ["Alpha (D-MD), Nay", "", "   ", "Vice President Yea", "Kust (D-OH), Nay, Paired",
             "Beta (R-TX), Guilty"]
    rows = [(1, senate_url(119, 1, 15), 0, 200, senate_vote_page(lines)),
            (2, senate_url(119, 1, 16), 0, 200, senate_vote_page(["X (D-CA), Yea"], title="Vote Unavailable")),
            (3, senate_url(119, 1, 17), 0, 200, "<html><title>ok</title><body>no block</body></html>")]
    p = plan(spark, rows)
    got = [(r["vote_key"], r["ballot_pos"], r["name"], r["vote"])
           for r in p.senate_ballots.orderBy("vote_key", "ballot_pos").collect()]
    assert got == [("senate_vote_119_1_vote_00015", 0, "Alpha (D-MD)", "Nay"),
                   ("senate_vote_119_1_vote_00015", 1, "Vice President Yea", None),
                   ("senate_vote_119_1_vote_00015", 2, "Kust (D-OH)", "Nay"),
                   ("senate_vote_119_1_vote_00015", 3, "Beta (R-TX)", "Guilty")]
    available = {r["vote_key"] for r in p.senate_available.collect()}
    assert available == {"senate_vote_119_1_vote_00015", "senate_vote_119_1_vote_00017"}


def test_senate_ballots_search_each_page_once(spark):
    pages = spark.createDataFrame([("v", senate_vote_page(["X (D-CA), Yea"]))], "vote_key string, html string")
    optimized = ss.senate_ballots(pages)._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("newspaperDisplay_3column") == 1


def test_senate_roster_xml(spark):
    members = [("B1", "Bimore (R-WI)", "Bimore", "Puk", "R", "WI"),
               ("T2", None, "Tenfield", "Shion", "R", "AR"),
               ("L3", "Luján (D-NM)", "Luján", "Ben &amp; Co", "D", "NM")]
    p = plan(spark, [(1, SENATE_ROSTER_URL, 0, 200, senate_roster_page(members))])
    got = [tuple(r) for r in p.senate_roster.orderBy("roster_pos").collect()]
    assert got == [(0, "B1", "Bimore (R-WI)", "Bimore", "Puk", "R", "WI"),
                   (1, "T2", None, "Tenfield", "Shion", "R", "AR"),
                   (2, "L3", "Luján (D-NM)", "Luján", "Ben & Co", "D", "NM")]


def test_bad_pages_do_not_fail(spark):
    rows = [(1, house_url(2024, 1), 0, 200, "<html><table><tr><td>broken"),
            (2, senate_url(118, 2, 3), 0, 200, "<<<>>>"),
            (3, HOUSE_ROSTER_URL, 0, 200, "not html at all"),
            (4, SENATE_ROSTER_URL, 0, 200, "<contact_information><member><bioguide_id>")]
    p = plan(spark, rows)
    assert p.house_ballots.count() == 0
    assert p.senate_ballots.count() == 0
    assert p.house_roster.count() == 0
    assert p.senate_roster.count() == 0
    assert p.headcount.filter(F.col("counted") == 0).count() == 2


def test_urls_with_numbers_too_large_name_no_vote(spark):
    urls = ["https://clerk.house.example/Votes/202512345678901?Page=2", "https://clerk.house.example/Votes/2025015?Page=2"]
    got = spark.createDataFrame([(u,) for u in urls], "url string").select(pg.vote_key_from_url(F.col("url"))).collect()
    assert [r[0] for r in got] == [None, "house_vote_2025_vote_015"]
