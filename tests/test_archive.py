"""Archive, catalogue, profile, roster-history and update jobs over small made-up pages."""

import datetime as dt

import numpy as np
import pytest
from pages_fixture import (SENATE_ROSTER_URL, ballot, fetches, house_roster_page, house_url,
                           house_vote_page, senate_roster_page, senate_url, senate_vote_page)

from quorum.operators import members as mb
from quorum.plans import archive, jobs
from quorum.plans.rollcall import Rollcall
from quorum.sources.tables import PUBLISH_TARGETS_SCHEMA, VOTE_MANIFEST_SCHEMA, Tables

TOTALS = [("Democratic", 2, 0, 0, 0), ("Republican", 0, 1, 0, 0), ("Independent", 0, 0, 0, 0), ("Totals", 2, 1, 0, 0)]


def house_page(*votes):
    return house_vote_page(TOTALS, [ballot(f"M{i}", f"Name{i}", "Democratic" if i < 3 else "Republican", "Texas", v)
                                    for i, v in enumerate(votes)])


def roster(*rows):
    return house_roster_page([(i, f"<span data-name>{n}</span>", p, "Texas (TX)", "1st") for i, n, p in rows])


def tables(spark, rows, manifest=(), targets=()):
    return Tables(fetches(spark, rows), spark.createDataFrame(list(manifest), VOTE_MANIFEST_SCHEMA),
                  spark.createDataFrame(list(targets), PUBLISH_TARGETS_SCHEMA))


def test_ballot_archive(spark, work_dir):
    external = ballot("", "Old (TX)", "", "Guam", "Aye").copy()
    external[0] = '<a href="https://bio.example/display?index=X9">Old (TX)</a>'
    old = [("S1", "Adams (D-TX)", "Adams", "Amy", "D", "TX"), ("S9", "Twin (R-OH)", "Twin", "Tom", "R", "OH")]
    new = [("S2", "Luján (D-NM)", "Luján", "Lu", "D", "NM"), ("S8", "Twin (R-OH)", "Twin", "Tim", "R", "OH")]
    t = tables(spark, [
        (1, house_url(2024, 1), 0, 200, house_vote_page(TOTALS, [ballot("A1", "Abel", "Democratic", "Texas", "Nay"), external])),
        (2, senate_url(119, 1, 2), 0, 200, senate_vote_page([
            "Adams (D-TX), Yea", "Lujan (d-nm), Nay", "Twin (R-OH), Not Voting", "Adams (D-OH), Yea", "Nobody, Present"])),
        (3, SENATE_ROSTER_URL, 0, 200, senate_roster_page(old)), (4, SENATE_ROSTER_URL, 1, 200, senate_roster_page(new)),
        (5, SENATE_ROSTER_URL, 2, 500, senate_roster_page(old))])
    for _ in range(2):  # a rerun replaces the rows
        kept, missing = archive.write_ballot_archive(archive.ballot_archive(Rollcall(t)), f"{work_dir}/ballots")
    h, s = "house_vote_2024_vote_001", "senate_vote_119_1_vote_00002"
    assert sorted(tuple(r) for r in kept.drop("name").collect() if r["id"]) == [
        (h, "house", 118, 2024, 0, "A1", "D", "TX", "No"), (h, "house", 118, 2024, 1, "X9", "", "", "Yes"),
        (s, "senate", 119, 2025, 0, "S1", "D", "TX", "Yes"), (s, "senate", 119, 2025, 1, "S2", "D", "NM", "No")]
    assert {tuple(r) for r in kept.filter("id IS NULL").select("ballot_pos", "party", "state", "position").collect()} == {
        (2, "R", "OH", "Not Voting"), (3, "D", "OH", "Yes"), (4, "", "", "Present")}
    assert {tuple(r) for r in missing.collect()} == {("house", 118, 2, 0), ("senate", 119, 5, 3)}


def test_vote_catalogue_keeps_votes_without_totals(spark, work_dir):
    t = tables(spark, [(1, house_url(2024, 1), 0, 200, house_page("Yea", "Yea", "Nay")), (2, house_url(2024, 2), 0, 200, "<p>Empty</p>")])
    rows = archive.vote_catalogue(Rollcall(t))
    assert {(r["vote_key"], r["yes_votes"], r["no_votes"], r["result"]) for r in rows.collect()} == {
        ("house_vote_2024_vote_001", 2.0, 1.0, "yes"), ("house_vote_2024_vote_002", None, None, None)}
    archive.write_vote_catalogue(rows, work_dir + "/out")
    assert spark.read.json(f"{work_dir}/out/json").count() == spark.read.option("header", True).csv(f"{work_dir}/out/csv").count() == 2


def test_member_profiles(spark):
    votes = [["Yea", "Yea", "Nay", "Nay"]] * 9 + [["Yea", "Yea", "Yea", "Not Voting"], ["Nay", "Nay", "Nay", "Yea"]]
    t = tables(spark, [(n, house_url(2024, n), 0, 200, house_page(*v)) for n, v in enumerate(votes, start=998)])
    rows = {r["id"]: r for r in archive.member_profiles(Rollcall(t)).collect()}
    assert (rows["M2"]["first_vote"], rows["M2"]["last_vote"]) == ("house_vote_2024_vote_998", "house_vote_2024_vote_1008")
    assert rows["M2"]["breaks"] == [f"house_vote_2024_vote_{n}" for n in range(1006, 997, -1)]
    assert rows["M2"]["loyalty"] == pytest.approx(2 / 11) and rows["M3"]["attendance"] == pytest.approx(10 / 11)
    assert {i: (r["name"], r["party"], r["closest_id"]) for i, r in rows.items()} == {
        "M0": ("Name0", "D", "M1"), "M1": ("Name1", "D", "M0"), "M2": ("Name2", "D", "M3"), "M3": ("Name3", "R", "M2")}
    assert rows["M0"]["breaks"] == []


def test_two_dimensional_points_match_a_full_decomposition(spark):
    rng = np.random.default_rng(5)
    m = rng.choice([-1, 0, 1], size=(12, 40), p=[0.4, 0.1, 0.5])
    word = {1: "Yes", -1: "No", 0: "Present"}
    rows = [("house", 118, f"v{v}", f"m{i:02d}", word[int(m[i, v])], "R" if i < 5 else "D") for i in range(12) for v in range(40)]
    rows += [("senate", 118, f"v{v}", i, "Yes" if i == "x" else "No", "I") for v in range(3) for i in ("x", "y")]
    rows += [("senate", 119, "v0", "alone", "Yes", "R")]
    pos = spark.createDataFrame(rows, "chamber string, congress int, vote_key string, id string, position string, party string")
    got = {(r["chamber"], r["congress"], r["id"]): (r["dim1"], r["dim2"]) for r in mb.member_ideal_points_2d(pos, target_rows=100).collect()}
    u = np.linalg.svd(m - m.mean(axis=0))[0][:, :2]
    u[:, 0] *= np.sign(u[:5, 0].mean())
    u[:, 1] *= np.sign(u[np.abs(u[:, 1]).argmax(), 1])
    assert np.allclose(u, [got["house", 118, f"m{i:02d}"] for i in range(12)])
    half = 0.5 ** 0.5
    assert got["senate", 118, "x"] == pytest.approx((half, 0)) and got["senate", 118, "y"] == pytest.approx((-half, 0))
    assert got["senate", 119, "alone"] == (0, 0)
