"""Members over time: changes of loyalty, breaks with the party after long runs, time in office."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quorum.functions import text as tx
from quorum.operators.members import vote_order, with_party_side


def _party_votes(pos: DataFrame) -> DataFrame:
    """Each member's votes on which their party had a side: vote_key, order, position, loyal (0 or 1)."""
    return with_party_side(pos).select("chamber", "id", "vote_key", vote_order(F.col("vote_key")).alias("order"), "position",
                                       (F.col("position") == F.col("side")).cast("int").alias("loyal"))


def _likelihood(votes: Column, loyal: Column) -> Column:
    """Log-likelihood of so many loyal votes at their own rate."""
    def part(n: Column) -> Column:
        return F.when(n > 0, n * F.log(n / votes)).otherwise(0.0)

    return part(loyal) + part(votes - loyal)


def loyalty_shifts(pos: DataFrame, least_votes: int = 10, least_gain: float = 5.0) -> DataFrame:
    """The vote from which on each member was clearly more, or less, loyal to their party.

    Of all cuts of a member's votes in two parts with at least ``least_votes``, the one that
    gains most likelihood over a single rate of loyalty is taken, the earliest of equal ones.
    """
    member = Window.partitionBy("chamber", "id")
    before = member.orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    every = member.orderBy("order").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cuts = _party_votes(pos).select(
        "chamber", "id", "vote_key", F.count("*").over(before).alias("votes_before"), F.coalesce(F.sum("loyal").over(before), F.lit(0)).alias("loyal_before"),
        F.count("*").over(every).alias("votes"), F.sum("loyal").over(every).alias("loyal"))
    after, loyal_after = F.col("votes") - F.col("votes_before"), F.col("loyal") - F.col("loyal_before")
    gain = (_likelihood(F.col("votes_before"), F.col("loyal_before")) + _likelihood(after, loyal_after)
            - _likelihood(F.col("votes"), F.col("loyal")))
    rated = cuts.filter((F.col("votes_before") >= least_votes) & (after >= least_votes)).select(
        "chamber", "id", F.col("vote_key").alias("shift_vote"), "votes_before", after.alias("votes_after"),
        (F.col("loyal_before") / F.col("votes_before")).alias("loyalty_before"), (loyal_after / after).alias("loyalty_after"), gain.alias("gain"))
    columns = ["shift_vote", "votes_before", "votes_after", "loyalty_before", "loyalty_after", "gain"]
    ties = rated.withColumn("best", F.max("gain").over(member)).filter("gain >= best - 1e-9")
    return (ties.groupBy("chamber", "id").agg(F.min_by(F.struct(*columns), "votes_before").alias("cut"))
            .select("chamber", "id", "cut.*").filter(F.col("gain") >= least_gain))


def party_breaks(pos: DataFrame, least_run: int = 20) -> DataFrame:
    """Votes against the own party after at least ``least_run`` votes with it: chamber, id, vote_key, position, run."""
    member = Window.partitionBy("chamber", "id").orderBy("order")
    breaks = F.coalesce(F.sum(1 - F.col("loyal")).over(member.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    run = F.row_number().over(Window.partitionBy("chamber", "id", "breaks").orderBy("order")) - 1
    return (_party_votes(pos).withColumn("breaks", breaks).withColumn("run", run.cast("long"))
            .filter((F.col("loyal") == 0) & (F.col("run") >= least_run)).select("chamber", "id", "vote_key", "position", "run"))


def tenure_curve(archive: DataFrame) -> DataFrame:
    """How long members stay in office, by the Kaplan-Meier estimate, in Congresses.

    ``archive``: chamber, name, id, state, congress, a row per ballot. Senators are told apart
    by surname and state. Members who may have started before the archive does are left out;
    those with ballots in its latest Congress count as still serving.
    """
    senator = F.when(F.col("state") != "", F.to_json(F.struct(tx.ballot_name_key(F.col("name")).alias("name"), "state")))
    member = F.when(F.col("chamber") == "senate", senator).otherwise(F.col("id"))
    terms = archive.groupBy("chamber", member.alias("member")).agg(F.min("congress").alias("first"), F.max("congress").alias("last"))
    span = archive.groupBy("chamber").agg(F.min("congress").alias("earliest"), F.max("congress").alias("latest"))
    ends = (terms.filter("member IS NOT NULL").join(F.broadcast(span), "chamber").filter("first > earliest")  # a row for each chamber
            .groupBy("chamber", (F.col("last") - F.col("first") + 1).alias("tenure"))
            .agg(F.count_if(F.col("last") < F.col("latest")).alias("departed"), F.count_if(F.col("last") == F.col("latest")).alias("serving")))
    lengths = ends.groupBy("chamber").agg(F.explode(F.sequence(F.lit(1), F.max("tenure"))).alias("tenure"))
    longer = Window.partitionBy("chamber").orderBy(F.desc("tenure"))
    shorter = Window.partitionBy("chamber").orderBy("tenure")
    filled = lengths.join(ends, ["chamber", "tenure"], "left").na.fill(0, ["departed", "serving"]).withColumn(
        "at_risk", F.sum(F.col("departed") + F.col("serving")).over(longer))
    stayed = F.collect_list(1 - F.col("departed") / F.col("at_risk")).over(shorter)
    return filled.select("chamber", "tenure", "at_risk", "departed", "serving",
                         F.aggregate(stayed, F.lit(1.0), lambda product, x: product * x).alias("survival"))
