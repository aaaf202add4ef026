"""Senate operators: two-tier name matching, first-row dedup, tallies and summary.

Ballots carry only a surname label such as ``Lujan (D-NM)``, so they are matched
to the roster in two tiers: first on the normalized full name, then, for ballots
that missed, on the normalized surname. Both roster joins are broadcast hash joins
behind a row-count check: the roster comes from one XML page. Deduplication and
tallies are per vote (``vote_key``), whose groups hold one chamber's ballots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quorum.functions import text as tx
from quorum.operators.common import bounded_broadcast

SENATE_SIZE = 100
YEA, NAY = "Yea", "Nay"
PARTY_COLUMNS = [("D", "Democratic"), ("I", "Independent"), ("R", "Republican")]
ROSTER_COLUMNS = ["id", "full_name", "last_name", "first_name", "party", "state"]


def with_ballot_key(ballots: DataFrame) -> DataFrame:
    return ballots.withColumn("cleaned_name", tx.ballot_name_key(F.col("name")))


def roster_name_keys(roster: DataFrame) -> DataFrame:
    """Roster rows plus full_key (parentheses kept) and surname_key."""
    return roster.select(
        "*",
        tx.roster_full_key(F.col("full_name")).alias("full_key"),
        tx.roster_surname_key(F.col("last_name")).alias("surname_key"))


def _roster_side(roster: DataFrame, key: str, max_rows: int, extra: list[str] | None = None) -> DataFrame:
    side = roster_name_keys(roster).filter(F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), "roster_pos", *ROSTER_COLUMNS, *(extra or []))
    return bounded_broadcast(side, max_rows)


def match_full_name(ballots: DataFrame, roster: DataFrame, max_roster_rows: int = 100_000) -> DataFrame:
    """Left join of keyed ballots to the roster on full key = cleaned_name."""
    keyed = with_ballot_key(ballots)
    side = _roster_side(roster, "full_key", max_roster_rows)
    return keyed.join(side, keyed["cleaned_name"] == side["_key"], "left").drop("_key")


def match_surname_fallback(ballots: DataFrame, roster: DataFrame,
                           max_roster_rows: int = 100_000, state_aware: bool = False) -> DataFrame:
    """Ballots without a full-key match, left-joined to the roster on surname key.

    Shared surnames fan out (one row per roster match). With ``state_aware`` the
    roster state must also equal the state in the ballot label, when it has one.
    """
    tier1 = match_full_name(ballots, roster, max_roster_rows)
    missed = (tier1.filter(F.col("roster_pos").isNull())
              .select("vote_key", "ballot_pos", "name", "vote", "cleaned_name"))
    side = _roster_side(roster, "surname_key", max_roster_rows)
    cond = missed["cleaned_name"] == side["_key"]
    if state_aware:
        missed = missed.withColumn("_st", tx.ballot_state(F.col("name")))
        cond = (missed["cleaned_name"] == side["_key"]) & (
            missed["_st"].isNull() | (missed["_st"] == side["state"]))
    out = missed.join(side, cond, "left").drop("_key")
    return out.drop("_st") if state_aware else out


ENRICH_COLUMNS = ["vote_key", "ballot_pos", "roster_pos", "match_tier", "name", "vote",
                  "cleaned_name", *ROSTER_COLUMNS]


def senate_enrich(ballots: DataFrame, roster: DataFrame, max_roster_rows: int = 100_000,
                  state_aware: bool = False) -> DataFrame:
    """UNION ALL of tier-1 matches (match_tier 1) and every tier-2 row (match_tier 2)."""
    tier1 = (match_full_name(ballots, roster, max_roster_rows)
             .filter(F.col("roster_pos").isNotNull()).withColumn("match_tier", F.lit(1)))
    tier2 = (match_surname_fallback(ballots, roster, max_roster_rows, state_aware)
             .withColumn("match_tier", F.lit(2)))
    return tier1.select(*ENRICH_COLUMNS).unionByName(tier2.select(*ENRICH_COLUMNS))


def unmatched_ballots(enriched: DataFrame) -> DataFrame:
    return enriched.filter(F.col("id").isNull()).select("vote_key", "ballot_pos", "name", "cleaned_name")


def dedupe_first(enriched: DataFrame) -> DataFrame:
    """First row per vote and member id by (match_tier, ballot_pos, roster_pos).

    All of a vote's unmatched rows share the null id and collapse to one row.
    """
    w = Window.partitionBy("vote_key", "id").orderBy(
        "match_tier", "ballot_pos", F.col("roster_pos").asc_nulls_first())
    return enriched.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def member_id_frequencies(enriched: DataFrame) -> DataFrame:
    return (enriched.filter(F.col("id").isNotNull())
            .groupBy("vote_key", "id").agg(F.count(F.lit(1)).alias("rows")))


def party_vote_counts(deduped: DataFrame) -> DataFrame:
    return (deduped.filter(F.col("party").isNotNull() & F.col("vote").isNotNull())
            .groupBy("vote_key", "party", "vote").agg(F.count(F.lit(1)).alias("count")))


def senate_party_pivot(counts: DataFrame) -> DataFrame:
    """One row per vote and position with D, I, R counts as doubles (0 when absent).

    Conditional sums instead of ``pivot``: the column set is fixed, so no discovery
    job runs, and unlisted party codes still create their position's row.
    """
    return counts.groupBy("vote_key", "vote").agg(
        *[F.sum(F.when(F.col("party") == code, F.col("count")).otherwise(0)).cast("double").alias(name)
          for code, name in PARTY_COLUMNS])


def senate_winner_inputs(counts: DataFrame) -> DataFrame:
    """yes_votes / no_votes: Yea and Nay counts summed over all parties."""
    return counts.groupBy("vote_key").agg(
        F.sum(F.when(F.col("vote") == YEA, F.col("count")).otherwise(0)).cast("double").alias("yes_votes"),
        F.sum(F.when(F.col("vote") == NAY, F.col("count")).otherwise(0)).cast("double").alias("no_votes"),
        F.max(F.col("vote") == NAY).alias("has_no"),
    ).select("vote_key", F.lit("senate").alias("chamber"), "yes_votes", "no_votes",
             F.lit(YEA).alias("yes_label"), F.lit(NAY).alias("no_label"), "has_no")


def senate_summary_order(pivot: DataFrame) -> DataFrame:
    """row_order: 1-based rank by the unmarked label, descending in code-point order."""
    w = Window.partitionBy("vote_key").orderBy(F.col("vote").desc())
    return pivot.withColumn("row_order", F.row_number().over(w))


def senate_partisan_summary(pivot: DataFrame, marks: DataFrame) -> DataFrame:
    from quorum.operators.outcome import CHECK
    ordered = senate_summary_order(pivot).join(marks.select("vote_key", "marked"), "vote_key", "left")
    label = F.when(F.concat(F.col("vote"), F.lit(CHECK)) == F.col("marked"),
                   F.concat(F.col("vote"), F.lit(CHECK))).otherwise(F.col("vote"))
    return ordered.select("vote_key", "row_order", label.alias("vote"),
                          "Democratic", "Independent", "Republican")


def senate_headline(deduped: DataFrame, expected: int = SENATE_SIZE) -> DataFrame:
    """Counts per vote whose deduplicated row count is exactly ``expected``."""
    def n(cond):
        return F.count_if(cond).cast("bigint")

    return deduped.groupBy("vote_key").agg(
        F.count(F.lit(1)).alias("members"),
        n(F.col("party").isin("D", "I")).alias("democrats_independents"),
        n(F.col("party") == "R").alias("republicans"),
        n(F.col("vote") == YEA).alias("yea"),
        n(F.col("vote") == NAY).alias("nay"),
        n(F.col("vote") == "Not Voting").alias("not_voting"),
    ).filter(F.col("members") == expected)


def senate_roll_call_output(enriched: DataFrame) -> DataFrame:
    return enriched.select("vote_key", "ballot_pos", "roster_pos", "id", "last_name", "first_name",
                           "party", "state", "vote", "cleaned_name")


def senate_match_tier_stats(enriched: DataFrame) -> DataFrame:
    """Per vote: ballots, tier-1 and tier-2 matches, unmatched, fanned-out ballots, rows."""
    per_ballot = enriched.groupBy("vote_key", "ballot_pos").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.col("match_tier") == 1).alias("t1"),
        F.max((F.col("match_tier") == 2) & F.col("id").isNotNull()).alias("t2"),
        F.count("id").alias("with_id"),
    )
    return per_ballot.groupBy("vote_key").agg(
        F.count(F.lit(1)).alias("ballots"),
        F.count_if("t1").alias("tier1"),
        F.count_if("t2").alias("tier2"),
        F.count_if((F.col("n") == 1) & (F.col("with_id") == 0)).alias("unmatched"),
        F.count_if(F.col("n") >= 2).alias("fanned_out"),
        F.sum("n").cast("bigint").alias("rows"),
    )


def shared_surname_exposure(deduped: DataFrame) -> DataFrame:
    """Ballots credited to two or more senators after dedup."""
    return (deduped.filter(F.col("id").isNotNull())
            .groupBy("vote_key", "ballot_pos")
            .agg(F.count(F.lit(1)).alias("members"), F.array_sort(F.collect_list("id")).alias("ids"))
            .filter(F.col("members") >= 2))


def senate_state_delegation_split(deduped: DataFrame) -> DataFrame:
    """Votes where a state's senators took opposite sides."""
    return (deduped.filter(F.col("id").isNotNull() & F.col("state").isNotNull())
            .groupBy("vote_key", "state")
            .agg(F.count_if(F.col("vote") == YEA).alias("yea"),
                 F.count_if(F.col("vote") == NAY).alias("nay"))
            .filter((F.col("yea") >= 1) & (F.col("nay") >= 1)))


def senate_state_aware_match(ballots: DataFrame, roster: DataFrame,
                             max_roster_rows: int = 100_000) -> DataFrame:
    """Dedup of a match whose surname tier also requires the ballot's state."""
    enriched = senate_enrich(ballots, roster, max_roster_rows, state_aware=True)
    return dedupe_first(enriched).select("vote_key", "id", "ballot_pos", "vote", "party")
