"""House operators: roster enrichment, published roll call, headline and summary.

The roster is one page, so its size is bounded by one document regardless of how
many votes a job covers; it is still broadcast only after a row-count check
(``bounded_broadcast``) and joined by shuffle beyond that. Per-vote work keys on
``vote_key``, and a vote holds at most a chamber's worth of ballots, so those
groups stay small however large the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quorum.functions import text as tx
from quorum.operators.common import bounded_broadcast

HOUSE_SIZE = 435
YES, NO, ABSENT = "Yes", "No", "Not voting/present"
SUMMARY_LABELS = [YES, NO, ABSENT]
ROLL_CALL_COLUMNS = ["Name", "Representative", "State", "District", "Party", "Vote"]


def house_enrich(ballots: DataFrame, roster: DataFrame, max_roster_rows: int = 100_000) -> DataFrame:
    """Join ballots to the roster by member id; a miss falls back to ballot data.

    Every roster row with an equal id joins (fan-out kept); null ids never match.
    Output: ballot columns plus representative, district and matched.
    """
    members = (roster.filter(F.col("id").isNotNull())
               .select(F.col("id").alias("_rid"), F.col("representative").alias("_rep"),
                       F.col("district").alias("_district")))
    members = bounded_broadcast(members, max_roster_rows)
    joined = ballots.join(members, ballots["id"] == members["_rid"], "left")
    return joined.select(
        "vote_key", "ballot_pos", "name", "id", "party", "state", "vote",
        F.coalesce(F.col("_rep"), F.col("name")).alias("representative"),
        F.coalesce(F.col("_district"), F.lit("")).alias("district"),
        F.col("_rid").isNotNull().alias("matched"),
    )


def house_roll_call_output(enriched: DataFrame) -> DataFrame:
    """The published six-column roll call; every null becomes ''."""
    def filled(c):
        return F.coalesce(c, F.lit(""))

    return enriched.select(
        "vote_key", "ballot_pos",
        filled(F.col("name")).alias("Name"),
        filled(F.col("representative")).alias("Representative"),
        filled(F.col("state")).alias("State"),
        filled(F.col("district")).alias("District"),
        filled(tx.party_letter(F.col("party"))).alias("Party"),
        filled(tx.normalize_vote(F.col("vote"))).alias("Vote"),
    )


def first_per_name(roll_call: DataFrame) -> DataFrame:
    """Keep the first roll-call row (lowest ballot_pos) per vote and Name."""
    w = Window.partitionBy("vote_key", "Name").orderBy("ballot_pos", "Representative", "District")
    return roll_call.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def house_headline(roll_call: DataFrame) -> DataFrame:
    """Members, parties and positions per vote after removing repeated names."""
    kept = first_per_name(roll_call)

    def n(cond):
        return F.count_if(cond).cast("bigint")

    return kept.groupBy("vote_key").agg(
        F.count(F.lit(1)).alias("members"),
        n(F.col("Party") == "D").alias("democrats"),
        n(F.col("Party") == "R").alias("republicans"),
        n(F.col("Party") == "I").alias("independents"),
        n(F.col("Vote") == "Yes").alias("yes"),
        n(F.col("Vote") == "No").alias("no"),
        n(F.col("Vote") == "Not Voting").alias("not_voting"),
    )


# --- the partisan summary, built from the page's own totals table -------------

def house_totals_harmonize(totals: DataFrame) -> DataFrame:
    """Uniform yes/no/present/not_voting columns whatever the page's wording."""
    def cell(name):
        return F.try_element_at(F.col("cells"), F.lit(name))

    return totals.select(
        "vote_key", "row_pos", "party",
        F.coalesce(cell("Yeas"), cell("Ayes")).alias("yes"),
        F.coalesce(cell("Nays"), cell("Noes")).alias("no"),
        cell("Present").alias("present"),
        cell("Not Voting").alias("not_voting"),
    )


def house_absent_fold(harmonized: DataFrame) -> DataFrame:
    """Add not_voting_present = present + not_voting (null if either is null)."""
    return harmonized.withColumn("not_voting_present", F.col("present") + F.col("not_voting"))


MINOR_ROWS = (2, 3)  # row_pos of the rows after the two major parties


def house_major_party_rows(rows: DataFrame) -> DataFrame:
    """Drop the third and fourth rows (row_pos 2 and 3) of each totals table."""
    return rows.filter(~F.col("row_pos").isin(*MINOR_ROWS))


def house_party_transpose(folded: DataFrame) -> DataFrame:
    """Three rows per vote (Yes, No, Not voting/present) with a column per major party.

    ``folded``: rows of ``house_absent_fold``. A vote whose table has no rows to use,
    marked by a row without ``row_pos``, still gets its three rows, with nulls. Cells are
    the mean over kept rows of that party.
    """
    kept = ~F.col("row_pos").isin(*MINOR_ROWS)

    def mean(measure, party):
        return F.avg(F.when(kept & (F.col("party") == party), F.col(measure))).cast("double")

    per_vote = folded.groupBy("vote_key").agg(
        *[mean(m, p).alias(f"{m}_{p}")
          for m in ("yes", "no", "not_voting_present") for p in ("Democratic", "Republican")])
    stacked = F.explode(F.array(
        *[F.struct(F.lit(label).alias("Vote"),
                   F.col(f"{m}_Democratic").alias("Democratic"),
                   F.col(f"{m}_Republican").alias("Republican"))
          for label, m in zip(SUMMARY_LABELS, ("yes", "no", "not_voting_present"))]))
    return per_vote.select("vote_key", stacked.alias("r")).select("vote_key", "r.*")


def major_party_total(transposed: DataFrame) -> DataFrame:
    """total = Democratic + Republican, null if either is null."""
    return transposed.withColumn("total", F.col("Democratic") + F.col("Republican"))


def major_party_votes() -> Column:
    return F.coalesce(F.col("Democratic"), F.lit(0.0)) + F.coalesce(F.col("Republican"), F.lit(0.0))


def house_winner_inputs(transposed: DataFrame) -> DataFrame:
    """yes_votes and no_votes per vote: D + R of the Yes and No rows, nulls as 0."""
    both = major_party_votes()
    return transposed.groupBy("vote_key").agg(
        F.sum(F.when(F.col("Vote") == YES, both).otherwise(0.0)).alias("yes_votes"),
        F.sum(F.when(F.col("Vote") == NO, both).otherwise(0.0)).alias("no_votes"),
        F.max(F.col("Vote") == NO).alias("has_no"),
    ).select("vote_key", F.lit("house").alias("chamber"), "yes_votes", "no_votes",
             F.lit(YES).alias("yes_label"), F.lit(NO).alias("no_label"), "has_no")


def house_summary_order(summary: DataFrame) -> DataFrame:
    """row_order: rank within the vote by total descending (nulls last), then Vote."""
    w = Window.partitionBy("vote_key").orderBy(F.col("total").desc_nulls_last(), F.col("Vote").asc())
    return summary.withColumn("row_order", F.row_number().over(w))


def house_partisan_summary(with_total: DataFrame) -> DataFrame:
    """Published summary: winner's label gets ' ✓', rows ordered by total.

    The three rows of a vote lie together already, so the winner is found among them.
    """
    from quorum.operators.outcome import CHECK, winning_label

    def votes(label):
        return F.sum(F.when(F.col("Vote") == label, major_party_votes()).otherwise(0.0)).over(Window.partitionBy("vote_key"))

    wins = F.col("Vote") == winning_label(votes(YES), votes(NO), F.lit(YES), F.lit(NO), F.lit(True))
    marked = with_total.withColumn("_wins", wins).withColumn(
        "Vote", F.when(F.col("_wins"), F.concat(F.col("Vote"), F.lit(CHECK))).otherwise(F.col("Vote")))
    return house_summary_order(marked).select("vote_key", "row_order", "Vote", "Democratic", "Republican", "total")


def house_totals_vs_ballots(harmonized: DataFrame, ballots: DataFrame) -> DataFrame:
    """Check each totals row against the ballots listed on the same page.

    Ballots count for a row when their party's first character equals the row
    party's, or for every ballot when the row party is 'Totals'.
    """
    clean = ballots.select("vote_key", tx.party_letter(F.col("party")).alias("letter"),
                           tx.normalize_vote(F.col("vote")).alias("v"))

    def counts(df, keys):
        return df.groupBy(*keys).agg(
            F.count_if(F.col("v") == "Yes").alias("counted_yes"),
            F.count_if(F.col("v") == "No").alias("counted_no"),
            F.count_if(F.col("v") == "Present").alias("counted_present"),
            F.count_if(F.col("v") == "Not Voting").alias("counted_not_voting"))

    by_letter = counts(clean, ["vote_key", "letter"])
    by_vote = counts(clean, ["vote_key"]).withColumn("letter", F.lit(None).cast("string"))
    rows = harmonized.withColumn(
        "_is_total", F.col("party") == "Totals").withColumn(
        "letter", F.when(~F.col("_is_total"), tx.party_letter(F.col("party"))))
    party_rows = rows.filter(~F.coalesce(F.col("_is_total"), F.lit(False)))
    total_rows = rows.filter(F.col("_is_total"))
    measured = ["counted_yes", "counted_no", "counted_present", "counted_not_voting"]
    joined = (party_rows.join(by_letter, ["vote_key", "letter"], "left")
              .unionByName(total_rows.join(by_vote.drop("letter"), ["vote_key"], "left")))
    filled = joined.select(
        "vote_key", "party", "yes", "no", "present", "not_voting",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in measured])
    ok = F.coalesce((F.col("yes") == F.col("counted_yes")) & (F.col("no") == F.col("counted_no"))
                    & (F.col("present") == F.col("counted_present"))
                    & (F.col("not_voting") == F.col("counted_not_voting")), F.lit(False))
    return filled.withColumn("ok", ok)
