"""Made-up crawl pages for tests: small House/Senate vote pages and rosters.

All names, ids and hosts are invented for the tests.
"""

from __future__ import annotations

import datetime as dt

from quorum.sources.tables import FETCHED_PAGES_SCHEMA

HOUSE = "https://clerk.house.example"
SENATE = "https://www.senate.example"
HOUSE_ROSTER_URL = f"{HOUSE}/Members/ViewMemberList"
SENATE_ROSTER_URL = f"{SENATE}/general/contact_information/senators_cfm.xml"


def house_url(year, n):
    return f"{HOUSE}/Votes/{year}{n:03d}?Page=2"


def senate_url(congress, session, n):
    return f"{SENATE}/legislative/LIS/roll_call_votes/vote{congress}{session}/vote_{congress}_{session}_{n:05d}.htm"


def house_vote_page(totals, ballots, yes_word="Yeas", no_word="Nays", second_table=True):
    """totals: rows (party, yes, no, present, not_voting); ballots: lists of cell HTML."""
    head = f"<tr><th>Party</th><th>{yes_word}</th><th>{no_word}</th><th>Present</th><th>Not Voting</th></tr>"
    trows = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>" for r in totals)
    html = f"<html><head><title>Roll Call</title></head><body><!-- <table>not this</table> -->" \
           f"<table class='table-totals'>{head}{trows}</table>"
    if second_table:
        brows = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>" for r in ballots)
        html += ("<table class='roll-call-table'><tr><th>Representative</th><th>Sort</th><th>Party</th>"
                 f"<th>State</th><th>District</th><th>Vote</th></tr>{brows}</table>")
    return html + "</body></html>"


def ballot(member_id, name, party, state, vote, link=True):
    cell = f'<a href="/Members/{member_id}">{name}</a>' if link else name
    return [cell, name, party, state, "1st", vote]


def house_roster_page(rows):
    """rows: (id, name_html, party, state_label, district)."""
    body = "".join(
        f'<tr>\n<td><a href="/members/{i}" class="library-link">{n}</a></td>\n<td>{p}</td>\n'
        f"<td>{s}</td>\n<td>{d}</td>\n</tr>" for i, n, p, s, d in rows)
    return ("<html><body><table class=\"library-table\"><tr><th>Name</th><th>Party</th><th>State</th>"
            f"<th>District</th></tr>{body}</table></body></html>")


def senate_vote_page(lines, title="U.S. Senate: Roll Call Vote"):
    body = "<br>\n".join(lines)
    return (f"<html><head><title>{title}</title></head><body><div class=\"contenttext\">x</div>"
            f"<div class=\"newspaperDisplay_3column\"><span class=\"contenttext\">{body}<br>\n</span></div>"
            "</body></html>")


def senate_roster_page(members):
    """members: (bioguide_id, member_full, last_name, first_name, party, state)."""
    out = ['<?xml version="1.0" encoding="UTF-8"?>\n<contact_information>']
    for bid, full, last, first, party, state in members:
        fields = [("member_full", full), ("last_name", last), ("first_name", first),
                  ("party", party), ("state", state), ("bioguide_id", bid)]
        inner = "".join(f"<{k}/>" if v is None else f"<{k}>{v}</{k}>" for k, v in fields)
        out.append(f"<member>{inner}</member>")
    out.append("</contact_information>")
    return "\n".join(out)


def fetches(spark, rows):
    """rows: (fetch_id, url, day, status, html) -> DataFrame with the page-log schema."""
    base = dt.datetime(2025, 1, 1)
    data = [(fid, url, base + dt.timedelta(days=day), status, "text/html", html)
            for fid, url, day, status, html in rows]
    return spark.createDataFrame(data, FETCHED_PAGES_SCHEMA)
