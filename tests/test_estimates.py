"""Sampling and approximate reports checked against exact computations."""

import math

from pyspark.sql import functions as F

from quorum import catalog


def test_audit_sample_is_a_seeded_bernoulli_subset(spark, sf001):
    ballots = catalog.house_ballots(spark, sf001)
    n = ballots.count()
    first = catalog.audit_ballot_sample(spark, sf001)
    again = catalog.audit_ballot_sample(spark, sf001)
    rows = sorted(tuple(r) for r in first.collect())
    assert rows == sorted(tuple(r) for r in again.collect())
    assert len(rows) == len(set((r[0], r[1]) for r in rows))
    assert abs(len(rows) - 0.01 * n) <= 4 * math.sqrt(0.01 * n)
    whole = {tuple(r) for r in ballots.collect()}
    assert set(rows) <= whole
    other = catalog.audit_ballot_sample(spark, sf001, seed=11)
    assert sorted(tuple(r) for r in other.collect()) != rows


def test_members_estimate_within_five_percent(spark, sf001):
    from quorum.plans.rollcall import Rollcall
    from quorum.sources.tables import load_tables

    pos = Rollcall(load_tables(spark, sf001)).positions
    exact = {(r["chamber"], r["congress"]): r["n"] for r in
             pos.groupBy("chamber", "congress").agg(F.countDistinct("id").alias("n")).collect()}
    est = {(r["chamber"], r["congress"]): r["members_est"]
           for r in catalog.approx_members_per_congress(spark, sf001).collect()}
    assert set(est) == set(exact)
    for key, n in exact.items():
        assert abs(est[key] - n) <= 0.05 * n


def test_margin_quantiles_are_within_rank_tolerance(spark, sf001):
    marks = catalog.mark_winner(spark, sf001).collect()
    got = catalog.approx_margin_quantiles(spark, sf001).collect()
    assert len(got) == 3 * len({m["chamber"] for m in marks})
    for r in got:
        margins = sorted(abs(m["yes_votes"] - m["no_votes"]) for m in marks if m["chamber"] == r["chamber"])
        n = len(margins)
        ranks = [i + 1 for i, v in enumerate(margins) if v == r["margin"]]
        assert ranks and any(abs(k / n - r["q"]) <= 0.01 for k in ranks) or \
            margins[max(0, math.ceil(r["q"] * n) - 1)] == r["margin"]
