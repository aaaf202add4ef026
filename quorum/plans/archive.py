"""Jobs that publish whole tables: the ballot archive, the vote catalogue and member profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quorum.functions import text as tx
from quorum.functions.states import state_abbreviation
from quorum.operators import members as mb
from quorum.operators import outcome as oc
from quorum.operators import senate as so
from quorum.operators.common import bounded_broadcast, stored
from quorum.plans.rollcall import Rollcall
from quorum.sinks.files import CSV_WRITE_OPTIONS
from quorum.sources import headers as hd
from quorum.sources import pages as pg
from quorum.sources import senate as ss

# --- ballot archive ---------------------------------------------------------------

ARCHIVE_COLUMNS = ["vote_key", "chamber", "congress", "year", "ballot_pos", "name", "id", "party", "state", "position"]


def senators_by_surname_and_state(pages: DataFrame) -> DataFrame:
    """surname_key, state and id of the only senator who fits them in any usable roster fetch."""
    rosters = pg.only_kind(pages, pg.SENATE_ROSTER).filter(pg.is_usable())
    known = so.roster_name_keys(ss.senate_roster(rosters)).filter("surname_key IS NOT NULL AND state IS NOT NULL")
    return (known.groupBy("surname_key", "state").agg(F.min("id").alias("id"), F.max("id").alias("other"))
            .filter("id = other").drop("other"))


def ballot_archive(plan: Rollcall, max_roster_rows: int = 100_000) -> DataFrame:
    """Every ballot of both chambers in one shape, with the member's id where it is certain."""
    def link_id(i: Column) -> Column:
        return F.regexp_replace(i, r"(?s)^.*?index=", "")

    house = plan.house_ballots.select(
        "vote_key", F.lit("house").alias("chamber"), "ballot_pos", "name", link_id(F.col("id")).alias("id"),
        tx.party_letter(F.col("party")).alias("party"), state_abbreviation(F.col("state")).alias("state"), "vote")

    label = F.regexp_extract("name", r"\(([^()]*-[^()]*)\)", 1)
    senate = plan.senate_ballots.select(
        "vote_key", F.lit("senate").alias("chamber"), "ballot_pos", "name",
        F.upper(tx.strip(F.regexp_extract(label, r"(?s)^(.*)-", 1))).alias("party"),
        F.upper(tx.strip(F.substring_index(label, "-", -1))).alias("state"), "vote",
        tx.ballot_name_key(F.col("name")).alias("surname_key"))
    members = bounded_broadcast(senators_by_surname_and_state(plan.tables.pages), max_roster_rows)
    senate = senate.join(members, ["surname_key", "state"], "left").drop("surname_key")

    key, chamber = F.col("vote_key"), F.col("chamber")
    return house.unionByName(senate).select(
        "vote_key", "chamber", oc.vote_congress(key, chamber).alias("congress"), oc.vote_year(key, chamber).alias("year"),
        "ballot_pos", "name", "id", F.coalesce("party", F.lit("")).alias("party"),
        F.coalesce("state", F.lit("")).alias("state"), tx.normalize_vote(F.col("vote")).alias("position"))


def write_ballot_archive(archive: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Store the archive by chamber and Congress; a rerun replaces the Congresses it holds.

    Returns the stored archive, and per chamber and Congress its ballots and those without a member id.
    """
    (archive.hint("rebalance", "chamber", "congress")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("chamber", "congress").parquet(folder))
    kept = archive.sparkSession.read.schema(archive.schema).parquet(folder).select(*ARCHIVE_COLUMNS)
    missing = kept.groupBy("chamber", "congress").agg(
        F.count(F.lit(1)).alias("ballots"), F.count_if(F.col("id").isNull()).alias("without_id"))
    return kept, missing


# --- vote catalogue ---------------------------------------------------------------

def vote_catalogue(plan: Rollcall) -> DataFrame:
    """Date, bill, question and result of every stored vote."""
    plan.store_pages("house", "senate", whole=True)
    heads = (hd.house_vote_headers(plan.house_pages).withColumn("chamber", F.lit("house"))
             .unionByName(hd.senate_vote_headers(plan.senate_available).withColumn("chamber", F.lit("senate"))))
    result = F.when(F.col("marked").startswith("Y"), "yes").when(F.col("marked").startswith("N"), "no")
    marks = plan.marks.select("vote_key", "yes_votes", "no_votes", result.alias("result"))
    return heads.join(marks, "vote_key", "left").select(
        "vote_key", "chamber", "vote_date", "bill", "question", "yes_votes", "no_votes", "result")


def write_vote_catalogue(catalogue: DataFrame, folder: str) -> None:
    """CSV and JSON lines under ``folder``, latest vote first; part files are in order too."""
    ordered = catalogue.orderBy(F.col("vote_date").desc_nulls_last(), "chamber", mb.vote_order(F.col("vote_key")).desc())
    ordered.write.options(**CSV_WRITE_OPTIONS).csv(f"{folder}/csv")
    ordered.write.option("ignoreNullFields", "false").json(f"{folder}/json")


# --- member profiles --------------------------------------------------------------

def member_profiles(plan: Rollcall) -> DataFrame:
    """Attendance, loyalty, votes against the own party and closest colleague of every member."""
    pos = stored(mb.positions(plan.house_ballots_by_vote, plan.senate_deduped, named=True), "named-positions")
    order = mb.vote_order(F.col("vote_key"))
    record = pos.groupBy("chamber", "id").agg(
        F.max_by(F.struct("name", "party", "vote_key"), order).alias("last"), F.min_by("vote_key", order).alias("first_vote"),
        F.count(F.lit(1)).alias("votes"), F.count_if(F.col("position") == "Not Voting").alias("missed"))
    against = F.when(F.col("position") != F.col("side"), F.struct(order.alias("o"), "vote_key"))
    party = mb.with_party_side(pos).groupBy("chamber", "id").agg(
        F.avg((F.col("position") == F.col("side")).cast("int")).alias("loyalty"),
        F.sort_array(F.collect_list(against), asc=False).alias("against"))
    return (record.join(party, ["chamber", "id"], "left")
            .join(mb.closest_members(mb.member_pair_agreement(pos)), ["chamber", "id"], "left")
            .select("chamber", "id", "last.name", "last.party", "first_vote", F.col("last.vote_key").alias("last_vote"),
                    "votes", (1 - F.col("missed") / F.col("votes")).alias("attendance"), "loyalty",
                    F.coalesce("against.vote_key", F.array().cast("array<string>")).alias("breaks"), "closest_id"))
