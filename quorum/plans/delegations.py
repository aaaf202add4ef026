"""Reports for each state: how its delegation voted, and who broke with their party."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quorum.functions import text as tx
from quorum.operators.members import vote_order
from quorum.sinks import files

UNDATED = "undated"


def delegation_votes(archive: DataFrame, catalogue: DataFrame) -> DataFrame:
    """One row per state and vote: the names that voted yes, no or otherwise, and those against their party's side."""
    yes, no = (F.count_if(F.col("position") == p) for p in ("Yes", "No"))
    sides = archive.filter("party <> ''").groupBy("vote_key", "party").agg(
        F.when(yes > no, "Yes").when(no > yes, "No").alias("side"))
    rows = archive.filter("state <> ''").join(sides, ["vote_key", "party"], "left")
    name = tx.strip(F.substring_index(F.coalesce("name", F.lit("")), " (", 1))
    position, side = F.coalesce("position", F.lit("")), F.col("side")

    def names(condition: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, name)))

    return rows.groupBy("state", "vote_key").agg(
        names(position == "Yes").alias("yes"), names(position == "No").alias("no"), names(~position.isin("Yes", "No")).alias("other"),
        names(position.isin("Yes", "No") & (position != side)).alias("against_party")).join(
            catalogue.select("vote_key", "vote_date", "question", "result"), "vote_key", "left").select(
                "state", "vote_key", "vote_date", "question", "result", "yes", "no", "other", "against_party")


def write_delegation_reports(votes: DataFrame, folder: str) -> None:
    """A JSON file per state and week (by its Monday), latest vote first; a rerun replaces the reports it makes anew.

    Votes without a date are in a report of their own, ``week=undated``.
    """
    week = F.coalesce(F.date_trunc("week", "vote_date").cast("date").cast("string"), F.lit(UNDATED))
    kept = [c for c in votes.columns if c != "state"]
    lines = (votes.withColumn("week", week).repartition(files.writing_tasks(votes.sparkSession), "state", "week")
             .sortWithinPartitions("state", "week", F.desc_nulls_last("vote_date"), vote_order(F.col("vote_key")).desc())
             .select("state", "week", F.to_json(F.struct(*kept), {"ignoreNullFields": "false"}).alias(files.LINE)))
    files.write_lines(lines, ["state", "week"], [folder], "json")
