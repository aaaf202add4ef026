"""Reports on members, states and words against plain Python over made-up ballots."""

import datetime as dt
import json
import math
import random
from collections import Counter, defaultdict
from glob import glob
from itertools import product

import numpy as np
import pytest

from pyspark.sql import functions as F

from quorum.functions import text as tx
from quorum.operators.bridges import party_bridges
from quorum.operators.careers import loyalty_shifts, party_breaks, tenure_curve
from quorum.operators.missing_ids import missing_id_candidates
from quorum.operators.outages import crawl_outages
from quorum.operators.tallies import tallies_at_every_level
from quorum.plans import delegations, search
from quorum.sources.tables import FETCHED_PAGES_SCHEMA

ARCHIVE = "vote_key string, chamber string, congress int, name string, id string, party string, state string, position string"


def edit_distance(a, b):
    row = [*range(len(b) + 1)]
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_letters_with_a_stroke_or_ligature_and_an_accent(spark):
    names = spark.createDataFrame([("Ǿstǿ Ǽr ǽn ǣ Ǣ (D-TX)",)], "name string")
    assert names.select(tx.ballot_name_key(F.col("name")), tx.roster_surname_key(F.col("name"))).first()[:] == (
        "osto aer aen ae ae", "osto aer aen ae ae (d-tx)")


def test_missing_id_candidates(spark):
    rng, rows = random.Random(5), []
    bases = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 18))) for _ in range(40)]
    for i in range(500):
        name = rng.choice(bases)
        for _ in range(rng.randint(0, 4)):
            at = rng.randrange(len(name) + 1)
            name = name[:at] + rng.choice(("", "x", "y")) + name[at + rng.randint(0, 1):]
        rows.append(("v", rng.choice(("house", "senate")), 1, name, rng.choice((None, f"M{i % 90}")), "D", rng.choice(("", "TX", "OH")), "Yes"))
    rows += [("v", "house", 1, None, None, "", "", "Yes"), ("v", "house", 1, " (TX)", None, "", "TX", "No"), rows[0]]
    unknown = Counter((r[1], r[3], r[6]) for r in rows if r[4] is None and r[3] and r[3] != " (TX)")
    known = {(r[4], r[3], r[6]) for r in rows if r[4]}
    want = set()
    for (chamber, name, state), ballots in unknown.items():
        near = {}
        for i, other, own in known:
            d = edit_distance(name, other)
            if state in ("", own) and 4 * d <= max(len(name), len(other)):
                near[i] = min(d, near.get(i, d))
        want |= {(chamber, name, state, i, d, rank, ballots) for rank, (d, i) in enumerate(sorted((d, i) for i, d in near.items()), 1)}
    assert len(want) > 100
    assert {tuple(r) for r in missing_id_candidates(spark.createDataFrame(rows, ARCHIVE)).collect()} == want


def member_votes(seed):
    """Votes of members whose loyalty changes now and then; ids L0 to L5 set each party's side."""
    rng, rows = random.Random(seed), []
    for vote in range(1, 121):
        for i in range(6):
            rows.append(("house", f"house_vote_2024_vote_{vote:03d}", f"L{i}", "Yes", "D", 118))
        for i in range(8):
            loyal = rng.random() < (0.97 if vote < 15 * i else 0.5 + 0.06 * i)
            if rng.random() < 0.9:
                rows.append(("house", f"house_vote_2024_vote_{vote:03d}", f"M{i}", rng.choice(("Present", "Yes")) if loyal else "No", "D", 118))
    rows = [r for r in rows if r[3] != "Present"]
    rng.shuffle(rows)
    return rows


POSITIONS = "chamber string, vote_key string, id string, position string, party string, congress int"


def test_loyalty_shifts(spark):
    rows = member_votes(1)
    votes = defaultdict(list)
    for _, vote, member, position, *_ in sorted(rows):
        votes[member].append((vote, position == "Yes"))

    def fit(loyal):
        n, w = len(loyal), sum(loyal)
        return sum(k * math.log(k / n) for k in (w, n - w) if k)

    want = {}
    for member, own in votes.items():
        loyal = [x for _, x in own]
        gains = {cut: fit(loyal[:cut]) + fit(loyal[cut:]) - fit(loyal) for cut in range(10, len(own) - 9)}
        cut = min(c for c, g in gains.items() if g >= max(gains.values()) - 1e-9)
        if gains[cut] >= 5:
            want[member] = (own[cut][0], cut, len(own) - cut, round(sum(loyal[:cut]) / cut, 9), round(sum(loyal[cut:]) / (len(own) - cut), 9), round(gains[cut], 6))
    found = {r.id: (r.shift_vote, r.votes_before, r.votes_after, round(r.loyalty_before, 9), round(r.loyalty_after, 9), round(r.gain, 6))
             for r in loyalty_shifts(spark.createDataFrame(rows, POSITIONS)).collect()}
    assert found == want and want


def test_party_breaks(spark):
    rows = member_votes(2)
    want, run = set(), Counter()
    for _, vote, member, position, *_ in sorted(rows):
        if position == "No":
            if run[member] >= 5:
                want.add(("house", member, vote, "No", run[member]))
            run[member] = 0
        else:
            run[member] += 1
    assert {tuple(r) for r in party_breaks(spark.createDataFrame(rows, POSITIONS), 5).collect()} == want and want


def archive_rows(seed=3):
    rng, rows = random.Random(seed), []
    for vote in range(40):
        chamber, congress = ("house", "senate")[vote % 2], 110 + vote // 5
        for i in range(rng.randint(1, 30)):
            rows.append((f"{chamber}_vote_{vote}", chamber, congress, rng.choice((f"Name{i} (TX)", f"Name{i}", None)), rng.choice((f"M{i}", f"M{i}", None)),
                         rng.choice(("D", "R", "")), rng.choice(("TX", "OH", "")), rng.choice(("Yes", "No", "Present", "Not Voting", "Guilty", None))))
    return rows + rows[:3]


def test_tallies_at_every_level(spark):
    tallies, votes = defaultdict(Counter), defaultdict(set)
    for vote, chamber, congress, _, _, party, state, position in archive_rows():
        for keep in product((True, False), repeat=3):
            level = (chamber, *(x if k else None for x, k in zip((congress, party, state), keep)))
            tallies[level].update(["ballots", position])
            votes[level].add(vote)
    want = {(*level, len(votes[level]), *(t[x] for x in ("ballots", "Yes", "No", "Present", "Not Voting"))) for level, t in tallies.items()}
    found = [tuple(r) for r in tallies_at_every_level(spark.createDataFrame(archive_rows(), ARCHIVE)).select(
        "chamber", "congress", "party", "state", "votes", "ballots", "yes", "no", "present", "not_voting").collect()]
    assert set(found) == want and len(found) == len(want)


def test_tenure_curve(spark):
    terms, span = defaultdict(set), defaultdict(set)
    for _, chamber, congress, name, member, _, state, _ in archive_rows():
        span[chamber].add(congress)
        key = member if chamber == "house" else (name and name.replace(" (TX)", "").lower(), state) if state else None
        if key is not None:
            terms[chamber, key].add(congress)
    want = set()
    for chamber, all_ in span.items():
        ends = [(max(t) - min(t) + 1, max(t) < max(all_)) for (c, _), t in terms.items() if c == chamber and min(t) > min(all_)]
        survival = 1.0
        for tenure in range(1, max(t for t, _ in ends) + 1):
            at_risk, departed = sum(t >= tenure for t, _ in ends), ends.count((tenure, True))
            survival *= 1 - departed / at_risk
            want.add((chamber, tenure, at_risk, departed, ends.count((tenure, False)), round(survival, 9)))
    found = tenure_curve(spark.createDataFrame(archive_rows(), ARCHIVE)).collect()
    assert {(*tuple(r)[:5], round(r.survival, 9)) for r in found} == want


def test_party_bridges(spark):
    rng = random.Random(4)
    members = [("house", f"M{i:02d}", rng.choice("DRI")) for i in range(30)] + [("senate", "S1", "D"), ("senate", "S2", "D")]
    pairs = [("house", a[1], b[1], rng.choice((10, 20)), rng.choice((0.2, 0.5, 0.9))) for a in members[:30] for b in members[:30] if a[1] < b[1] and rng.random() < 0.7]
    party = {i: p for _, i, p in members}
    near = defaultdict(list)
    for _, a, b, common, agreement in pairs:
        if {party[a], party[b]} == {"D", "R"}:
            near[a].append((-agreement, -common, b))
            near[b].append((-agreement, -common, a))
    nodes = sorted(i for i, p in party.items() if p in "DR" and i[0] == "M")
    step = np.full((len(nodes), len(nodes)), 1 / len(nodes))
    for i in filter(near.get, nodes):
        links = [nodes.index(x[2]) for x in sorted(near[i])[:5]]
        step[nodes.index(i)] = 0.15 / len(nodes)
        step[nodes.index(i), links] += 0.85 / len(links)
    share = np.linalg.matrix_power(step, 400)[0]
    backers = Counter(x[2] for i in nodes for x in sorted(near[i])[:5])
    found = party_bridges(spark.createDataFrame(members, "chamber string, id string, party string"),
                          spark.createDataFrame(pairs, "chamber string, id_a string, id_b string, common long, agreement double")).collect()
    assert {(r.id, r.backers) for r in found} == {(i, backers[i]) for i in nodes} | {("S1", 0), ("S2", 0)}
    assert all(r.score == pytest.approx(0.5 if r.chamber == "senate" else share[nodes.index(r.id)], abs=1e-9) for r in found)


def test_crawl_outages(spark):
    rng, start, rows = random.Random(6), dt.datetime(2025, 1, 1), []
    for i in range(600):
        host = rng.choice(("a.example", "A.example", "b.example"))
        failed = rng.random() < (0.8 if (i // 40) % 2 else 0.1)
        url = rng.choice((f"https://{host}/{rng.randrange(9)}", f"https://{host}?x", "no address"))
        rows.append((i, url, start + dt.timedelta(minutes=rng.randrange(3000)), rng.choice((404, 503)) if failed else rng.choice((200, None)), "t",
                     rng.choice((None, "x")) if failed else "x"))
    rows.append((999, "https://a.example/1", start, 200, "t", None))
    by_site = defaultdict(list)
    for i, url, at, status, _, html in rows:
        site = url.split("://")[1].split("/")[0].split("?")[0].lower() if "://" in url else ""
        by_site[site].append((at, i, url, html is None or status not in (200, None)))
    want = set()
    for site, own in by_site.items():
        own.sort()
        for k, (at, i, _, failed) in enumerate(own):
            if failed and (k == 0 or not own[k - 1][3]):
                end = next((e for e in range(k, len(own)) if not own[e][3]), len(own))
                got = {x[2] for x in own[end:] if not x[3]}
                want.add((site, i, at, own[end - 1][0], own[end][0] if end < len(own) else None, end - k,
                          tuple(sorted({x[2] for x in own[k:end]} - got))))
    copies = spark.createDataFrame([*rows, *rows[:50]], FETCHED_PAGES_SCHEMA).repartition(5)
    assert {(*tuple(r)[:6], tuple(r.pending)) for r in crawl_outages(copies).collect()} == want and len(want) > 20


CATALOGUE = "vote_key string, vote_date date, bill string, question string, result string"
VOTES = [("v1", dt.date(2025, 1, 8), "H.R. 12", "On Passage: Tax Relief", "yes"), ("v2", dt.date(2025, 1, 9), None, "On the Motion (Tax, tax)", "no"),
         ("v3", None, "S. 1", "ON PÁSSAGE", None), ("v4", None, None, None, None), ("v5", dt.date(2025, 1, 9), "", "On Passage", "yes")]


def test_search_index(spark, work_dir):
    for _ in range(2):  # a rerun replaces the index
        search.write_index(search.search_index(spark.createDataFrame(VOTES, CATALOGUE)), work_dir)
    found = {(r.word, r["rank"]): (r.vote_key, r["count"], round(r.weight, 9)) for r in search.read_index(spark, work_dir).collect()}
    assert {k: v for k, v in found.items() if k[0] in ("passage", "tax", "on", "12")} == {
        ("passage", 1): ("v5", 1, round(math.log(5 / 3), 9)), ("passage", 2): ("v1", 1, round(math.log(5 / 3), 9)), ("passage", 3): ("v3", 1, round(math.log(5 / 3), 9)),
        ("tax", 1): ("v2", 2, round(2 * math.log(5 / 2), 9)), ("tax", 2): ("v1", 1, round(math.log(5 / 2), 9)), ("12", 1): ("v1", 1, round(math.log(5), 9)),
        ("on", 1): ("v2", 1, round(math.log(5 / 4), 9)), ("on", 2): ("v5", 1, round(math.log(5 / 4), 9)), ("on", 3): ("v1", 1, round(math.log(5 / 4), 9)),
        ("on", 4): ("v3", 1, round(math.log(5 / 4), 9))}
    assert len(found) == 17
    assert [r.vote_key for r in search.find_votes(spark, work_dir, "Tax passage").collect()] == ["v2", "v1", "v3", "v5"]
    assert search.find_votes(spark, work_dir, "unheard of ...").count() == 0


def test_delegation_reports(spark, work_dir):
    rows = [("v1", "house", 119, "Abel (TX)", "A", "D", "TX", "Yes"), ("v1", "house", 119, "Cole", "C", "D", "TX", "No"), ("v1", "house", 119, "Dale", "D", "D", "OH", "Yes"),
            ("v1", "house", 119, None, "E", "", "TX", None), ("v1", "house", 119, "Fox", "F", "R", "TX", "No"), ("v1", "house", 119, "Fox", "G", "R", "OH", "Yes"),
            ("v3", "house", 119, "Abel (TX)", "A", "D", "TX", "Guilty"), ("v2", "house", 119, "Abel (TX)", "A", "D", "TX", "Yes"), ("v1", "house", 119, "Gone", "H", "D", "", "Yes")]
    votes = delegations.delegation_votes(spark.createDataFrame(rows, ARCHIVE), spark.createDataFrame(VOTES, CATALOGUE))
    found = {(r.state, r.vote_key): (r.result, r.yes, r.no, r.other, r.against_party) for r in votes.collect()}
    assert found == {("TX", "v1"): ("yes", ["Abel"], ["Cole", "Fox"], [""], ["Cole"]), ("OH", "v1"): ("yes", ["Dale", "Fox"], [], [], []),
                     ("TX", "v2"): ("no", ["Abel"], [], [], []), ("TX", "v3"): (None, [], [], ["Abel"], [])}
    for _ in range(2):  # a rerun replaces the reports
        delegations.write_delegation_reports(votes, f"{work_dir}/reports")
    reports = {p.split("/reports/")[1].rsplit("/", 1)[0]: [json.loads(x)["vote_key"] for x in open(p)] for p in glob(f"{work_dir}/reports/*/*/*.json")}
    assert reports == {"state=TX/week=2025-01-06": ["v2", "v1"], "state=OH/week=2025-01-06": ["v1"], "state=TX/week=undated": ["v3"]}
