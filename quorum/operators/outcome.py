"""Vote outcomes: the marked winner and the reports built on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHECK = " ✓"  # a space and U+2713 CHECK MARK, appended to the winning label


def winning_label(yes_votes: Column, no_votes: Column, yes_label: Column, no_label: Column, has_no: Column) -> Column:
    """The yes label wins only with strictly more votes; otherwise the no label wins when a
    no row exists; with neither, there is no winner. Ties go to no."""
    return F.when(yes_votes > no_votes, yes_label).when(F.coalesce(has_no, F.lit(False)), no_label)


def mark_winner(winner_inputs: DataFrame) -> DataFrame:
    """The label that receives the check mark, per vote.

    Input rows: vote_key, chamber, yes_votes, no_votes, yes_label, no_label, has_no.
    """
    marked = F.concat(winning_label(*map(F.col, ("yes_votes", "no_votes", "yes_label", "no_label", "has_no"))), F.lit(CHECK))
    return winner_inputs.select("vote_key", "chamber", "yes_votes", "no_votes", marked.alias("marked"))


def close_votes(marks: DataFrame, max_margin: float = 5) -> DataFrame:
    margin = F.abs(F.col("yes_votes") - F.col("no_votes"))
    return (marks.filter((F.col("yes_votes") + F.col("no_votes") > 0) & (margin <= max_margin))
            .select("vote_key", "chamber", "yes_votes", "no_votes", margin.alias("margin")))


def vote_year(vote_key, chamber) -> F.Column:
    """Calendar year of a vote: House from its key; Senate 1787 + 2*congress + session - 1."""
    house_year = F.regexp_extract(vote_key, r"^house_vote_(\d+)_", 1).cast("int")
    congress = F.regexp_extract(vote_key, r"^senate_vote_(\d+)_(\d+)_", 1).cast("int")
    session = F.regexp_extract(vote_key, r"^senate_vote_(\d+)_(\d+)_", 2).cast("int")
    return F.when(chamber == "house", house_year).otherwise(1787 + 2 * congress + session - 1)


def vote_congress(vote_key, chamber) -> F.Column:
    """Congress of a vote: Senate from its key; House (year - 1789) / 2 + 1, rounded down."""
    house_year = F.regexp_extract(vote_key, r"^house_vote_(\d+)_", 1).cast("int")
    congress = F.regexp_extract(vote_key, r"^senate_vote_(\d+)_", 1).cast("int")
    return F.when(chamber == "house", F.floor((house_year - 1789) / 2).cast("int") + 1).otherwise(congress)


def vote_outcome_history(marks: DataFrame) -> DataFrame:
    m = F.col("marked")
    return (marks.withColumn("year", vote_year(F.col("vote_key"), F.col("chamber")))
            .groupBy("chamber", "year").agg(
                F.count(F.lit(1)).alias("votes"),
                F.count_if(m.isin("Yes" + CHECK, "Yea" + CHECK)).alias("yes_won"),
                F.count_if(m.isin("No" + CHECK, "Nay" + CHECK)).alias("no_won"),
                F.count_if(m.isNull()).alias("unmarked")))


def approx_margin_quantiles(marks: DataFrame, quantiles=(0.1, 0.5, 0.9),
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate margin percentiles per chamber (rank error about n / accuracy)."""
    margin = F.abs(F.col("yes_votes") - F.col("no_votes"))
    qs = list(quantiles)
    per = marks.groupBy("chamber").agg(
        F.percentile_approx(margin, qs, accuracy).alias("m"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("m").alias("margin"))
    return per.select("chamber", F.explode(pairs).alias("p")).select(
        "chamber", F.col("p.q").alias("q"), F.col("p.margin").cast("double").alias("margin"))


def party_unity_votes(house_transposed: DataFrame, senate_pivot: DataFrame) -> DataFrame:
    """Votes where most Democrats and most Republicans took opposite sides."""
    def side(yes, no):
        return F.when(yes > no, F.lit("yes")).when(yes < no, F.lit("no"))

    house = house_transposed.groupBy("vote_key").agg(
        F.first(F.when(F.col("Vote") == "Yes", F.col("Democratic")), ignorenulls=True).alias("dy"),
        F.first(F.when(F.col("Vote") == "No", F.col("Democratic")), ignorenulls=True).alias("dn"),
        F.first(F.when(F.col("Vote") == "Yes", F.col("Republican")), ignorenulls=True).alias("ry"),
        F.first(F.when(F.col("Vote") == "No", F.col("Republican")), ignorenulls=True).alias("rn"),
    ).withColumn("chamber", F.lit("house"))
    senate = senate_pivot.groupBy("vote_key").agg(
        F.sum(F.when(F.col("vote") == "Yea", F.col("Democratic")).otherwise(0.0)).alias("dy"),
        F.sum(F.when(F.col("vote") == "Nay", F.col("Democratic")).otherwise(0.0)).alias("dn"),
        F.sum(F.when(F.col("vote") == "Yea", F.col("Republican")).otherwise(0.0)).alias("ry"),
        F.sum(F.when(F.col("vote") == "Nay", F.col("Republican")).otherwise(0.0)).alias("rn"),
    ).withColumn("chamber", F.lit("senate"))
    both = house.unionByName(senate)
    dem = side(F.col("dy"), F.col("dn"))
    rep = side(F.col("ry"), F.col("rn"))
    return both.select(
        "vote_key", "chamber", dem.alias("dem_side"), rep.alias("rep_side"),
        F.coalesce(dem.isNotNull() & rep.isNotNull() & (dem != rep), F.lit(False)).alias("party_unity"))


def _headcount(pages: DataFrame, counts: DataFrame, chamber: str, size: int) -> DataFrame:
    return pages.select("vote_key").join(counts, "vote_key", "left").select(
        "vote_key", F.lit(chamber).alias("chamber"),
        F.coalesce(F.col("counted"), F.lit(0)).cast("bigint").alias("counted"),
        F.lit(size).cast("bigint").alias("expected"),
        (F.coalesce(F.col("counted"), F.lit(0)) == size).alias("ok"))


def house_headcount(pages: DataFrame, roll_call: DataFrame, size: int = 435) -> DataFrame:
    """Names on each House vote page against the chamber size; a page without ballots counts 0."""
    counts = (roll_call.select("vote_key", "Name").distinct()
              .groupBy("vote_key").agg(F.count(F.lit(1)).alias("counted")))
    return _headcount(pages, counts, "house", size)


def senate_headcount(pages: DataFrame, deduped: DataFrame, size: int = 100) -> DataFrame:
    """Deduplicated ballots of each Senate vote page against the chamber size."""
    return _headcount(pages, deduped.groupBy("vote_key").agg(F.count(F.lit(1)).alias("counted")), "senate", size)
