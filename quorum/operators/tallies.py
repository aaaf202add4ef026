"""Tallies of positions by Congress, party and state, at every level of detail."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POSITIONS = {"yes": "Yes", "no": "No", "present": "Present", "not_voting": "Not Voting"}


def tallies_at_every_level(archive: DataFrame) -> DataFrame:
    """One row per chamber and combination of Congress, party and state; null stands for all values.

    ``archive``: chamber, congress, party, state, vote_key, position, a row per ballot. Each
    vote is first tallied on its own at the levels below Congress. A vote is then one row
    at each of them, so votes are counted without looking for distinct ones.
    """
    votes = ["chamber", "congress", "vote_key"]
    by_vote = archive.groupingSets([[*votes, "party", "state"], [*votes, "party"], [*votes, "state"], votes], *votes, "party", "state").agg(
        F.count("*").alias("ballots"), *(F.count_if(F.col("position") == p).alias(name) for name, p in POSITIONS.items()))
    whole = ["chamber", "party", "state"]
    return by_vote.groupingSets([["congress", *whole], whole], "chamber", "congress", "party", "state").agg(
        F.count("*").alias("votes"), *(F.sum(c).alias(c) for c in ("ballots", *POSITIONS)))
