"""Senate matching, dedup, tallies and winner rules on small made-up votes."""

from quorum.operators import outcome as oc
from quorum.operators import senate as so

BALLOTS = "vote_key string, ballot_pos int, name string, vote string"
ROSTER = "roster_pos int, id string, full_name string, last_name string, first_name string, party string, state string"

# Made-up senators: two share a surname, one matches by full name, one has an accent.
ROSTER_ROWS = [
    (0, "S1", "Scott (R-FL)", "Scott", "Rick", "R", "FL"),
    (1, "S2", "Scott (R-SC)", "Scott", "Tim", "R", "SC"),
    (2, "L1", "Luján (D-NM)", "Luján", "Ben", "D", "NM"),
    (3, "K1", "king", "King", "Angus", "I", "ME"),
    (4, "P1", None, "Paul", "Rand", "R", "KY"),
]


def enrich(spark, ballots, state_aware=False):
    b = spark.createDataFrame(ballots, BALLOTS)
    r = spark.createDataFrame(ROSTER_ROWS, ROSTER)
    return so.senate_enrich(b, r, state_aware=state_aware)


def test_tiers_fan_out_and_misses(spark):
    ballots = [("v", 0, "Scott (R-FL)", "Yea"), ("v", 1, "Scott (R-SC)", "Nay"), ("v", 2, "Lujan (D-NM)", "Nay"),
               ("v", 3, "King (I-ME)", "Yea"), ("v", 4, "Gone (D-XX)", "Yea"), ("v", 5, "Vice President Yea", None)]
    rows = sorted((r["ballot_pos"], r["roster_pos"], r["match_tier"], r["id"]) for r in enrich(spark, ballots).collect())
    assert rows == [(0, 0, 2, "S1"), (0, 1, 2, "S2"), (1, 0, 2, "S1"), (1, 1, 2, "S2"), (2, 2, 2, "L1"),
                    (3, 3, 1, "K1"), (4, None, 2, None), (5, None, 2, None)]


def test_dedupe_credits_both_scotts_with_the_first_ballot(spark):
    ballots = [("v", 0, "Scott (R-FL)", "Yea"), ("v", 1, "Scott (R-SC)", "Nay"),
               ("v", 2, "Gone (D-XX)", "Yea"), ("v", 3, "Other (D-XX)", "Nay")]
    kept = {r["id"]: (r["ballot_pos"], r["vote"]) for r in so.dedupe_first(enrich(spark, ballots)).collect()}
    assert kept == {"S1": (0, "Yea"), "S2": (0, "Yea"), None: (2, "Yea")}
    aware = {r["id"]: (r["ballot_pos"], r["vote"]) for r in
             so.senate_state_aware_match(spark.createDataFrame(ballots, BALLOTS),
                                         spark.createDataFrame(ROSTER_ROWS, ROSTER)).collect()}
    assert aware == {"S1": (0, "Yea"), "S2": (1, "Nay"), None: (2, "Yea")}


def test_winner_ties_go_to_no_and_missing_rows(spark):
    counts = spark.createDataFrame(
        [("tie", "D", "Yea", 2), ("tie", "R", "Nay", 2), ("yes", "R", "Yea", 3), ("yes", "X", "Nay", 1),
         ("absent", "D", "Not Voting", 4), ("onlyno", "D", "Nay", 1)],
        "vote_key string, party string, vote string, count long")
    marks = {r["vote_key"]: r["marked"] for r in oc.mark_winner(so.senate_winner_inputs(counts)).collect()}
    assert marks == {"tie": "Nay ✓", "yes": "Yea ✓", "absent": None, "onlyno": "Nay ✓"}
    pivot = {(r["vote_key"], r["vote"]): (r["Democratic"], r["Independent"], r["Republican"])
             for r in so.senate_party_pivot(counts).collect()}
    assert pivot[("yes", "Nay")] == (0.0, 0.0, 0.0)
    order = {(r["vote_key"], r["vote"]): r["row_order"] for r in so.senate_summary_order(so.senate_party_pivot(counts)).collect()}
    assert order[("tie", "Yea")] == 1 and order[("tie", "Nay")] == 2


def test_headline_needs_exactly_one_hundred(spark):
    rows = [("v100", i, None, 2, f"n{i}", "Yea" if i % 2 else "Present", "c", f"id{i}", None, None, None,
             "D" if i < 50 else "ID", "XX") for i in range(100)]
    rows += [("v99", i, None, 2, f"n{i}", "Yea", "c", f"id{i}", None, None, None, "R", "XX") for i in range(99)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(
        so.ENRICH_COLUMNS, ["string", "int", "int", "int"] + ["string"] * 9)))
    got = [tuple(r) for r in so.senate_headline(df).collect()]
    assert got == [("v100", 100, 50, 0, 50, 0, 0)]
