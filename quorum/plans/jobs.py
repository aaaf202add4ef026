"""Batch jobs: House, Senate and two-chamber roll-call jobs, and publishing.

Each job takes the input tables and output locations, runs every vote of the
batch in one Spark job graph, writes its files, and returns its tables so the
caller can report them. Failures of single pages never fail a job: such pages
simply yield no ballots and show up in the headcount and validation reports.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quorum.functions import text as tx
from quorum.operators import house as ho
from quorum.operators import outcome as oc
from quorum.operators import senate as so
from quorum.operators.common import bounded_broadcast, stored
from quorum.plans.rollcall import Rollcall
from quorum.sinks import files
from quorum.sources import manifest as mf
from quorum.sources import pages as pg
from quorum.sources.tables import Tables

HOUSE_ROLL_CALL_COLUMNS = ["Name", "Representative", "State", "District", "Party", "Vote"]
HOUSE_SUMMARY_COLUMNS = ["Vote", "Democratic", "Republican", "total"]
SENATE_ROLL_CALL_COLUMNS = ["id", "last_name", "first_name", "party", "state", "vote", "cleaned_name"]
SENATE_SUMMARY_COLUMNS = ["vote", "Democratic", "Independent", "Republican"]


def summary_stem(vote_key):
    """Stem of a vote's summary files: the first 'vote' becomes 'partisan_summary'."""
    return F.regexp_replace(vote_key, "^(.*?)vote", "$1partisan_summary")


@dataclass
class ChamberOutputs:
    """What a chamber job produced: its roll call and the reports around it."""

    roll_call: DataFrame
    summary: DataFrame
    headline: DataFrame
    headcount: DataFrame
    unmatched: DataFrame | None = None


def senate_roll_call(plan: Rollcall, *more: str) -> DataFrame:
    return plan.senate_enriched.select("vote_key", "ballot_pos", "roster_pos", "match_tier", *SENATE_ROLL_CALL_COLUMNS, *more)


def stored_votes(rows: DataFrame, purpose: str, batches: int | None) -> DataFrame:
    """Store rows of votes; given ``batches``, in a folder for each ``batch`` of votes, to read one without the others."""
    if batches is None:
        return stored(rows, purpose)
    batch = F.pmod(F.xxhash64("vote_key"), F.lit(batches)).cast("int")
    return stored(rows.withColumn("batch", batch).repartitionByRange("batch", "vote_key"), purpose, "batch")


def house_outputs(plan: Rollcall, batches: int | None = None) -> ChamberOutputs:
    """Roll call and summary are written once; the reports read the written roll call."""
    plan.store_pages("house")
    roll_call = stored_votes(plan.house_roll_call, "house-roll-call", batches)
    summary = stored_votes(plan.house_summary, "house-summary", batches)
    by_vote = roll_call.repartition("vote_key")
    return ChamberOutputs(roll_call, summary, ho.house_headline(by_vote), oc.house_headcount(plan.house_pages, by_vote))


def senate_outputs(plan: Rollcall, batches: int | None = None) -> ChamberOutputs:
    """As ``house_outputs``; the summary is tallied from the written ballots too."""
    plan.store_pages("senate")
    plan.senate_enriched = stored_votes(plan.senate_enriched, "senate-ballots", batches)
    summary = stored_votes(plan.senate_summary, "senate-summary", batches)
    return ChamberOutputs(senate_roll_call(plan, *(["batch"] if batches else [])), summary, so.senate_headline(plan.senate_deduped),
                          oc.senate_headcount(plan.senate_available, plan.senate_deduped),
                          so.unmatched_ballots(plan.senate_enriched))


@dataclass(frozen=True)
class Target:
    name: str
    chamber: str
    base_uri: str
    formats: tuple[str, ...]


def enabled_targets(targets: DataFrame, chamber: str) -> list[Target]:
    """The enabled export targets serving ``chamber``; a small configuration table."""
    rows = (targets.filter(F.col("enabled") & F.col("base_uri").isNotNull())
            .select("target_name", mf.clean_chamber(F.col("chamber")).alias("c"), "base_uri", "formats")
            .filter(F.col("c").isin(chamber, "any")).collect())
    out = []
    for r in rows:
        formats = tuple(dict.fromkeys(f for f in (r["formats"] or []) if f in ("csv", "json")))
        out.append(Target(r["target_name"], r["c"], r["base_uri"], formats))
    return out


def physical_folder(base_uri: str, kind: str, fmt: str,
                    rebase: Callable[[str], str] | None = None) -> str:
    """Folder under a target holding one ``stem=<stem>`` directory per file of a kind."""
    base = rebase(base_uri) if rebase else base_uri
    return f"{base.rstrip('/')}/{kind}_{fmt}"


def write_chamber_files(out: ChamberOutputs, chamber: str, targets: list[Target],
                        rebase: Callable[[str], str] | None = None) -> None:
    """Write roll call and summary, as CSV and JSON, for every vote to every target.

    A vote without summary rows gets a summary file without records.
    """
    if chamber == "house":
        rc_cols, rc_order = HOUSE_ROLL_CALL_COLUMNS, ["ballot_pos", "Representative", "District"]
        sm_cols = HOUSE_SUMMARY_COLUMNS
    else:
        rc_cols, rc_order = SENATE_ROLL_CALL_COLUMNS, ["ballot_pos", "roster_pos"]
        sm_cols = SENATE_SUMMARY_COLUMNS
    roll_call = out.roll_call.withColumn("_stem", F.col("vote_key"))
    summary = out.summary.withColumn("_stem", summary_stem(F.col("vote_key")))
    bare = (out.roll_call.select("vote_key").distinct().join(out.summary, "vote_key", "left_anti")
            .select(summary_stem(F.col("vote_key")).alias("_stem")))
    has_bare = not bare.isEmpty()
    takers = {fmt: [t.base_uri for t in targets if fmt in t.formats] for fmt in ("csv", "json")}

    def folders(kind: str) -> dict[str, list[str]]:
        return {fmt: [physical_folder(uri, kind, fmt, rebase) for uri in uris] for fmt, uris in takers.items() if uris}

    files.write_per_stem(roll_call, "_stem", rc_order, rc_cols, folders("roll_call"))
    files.write_per_stem(summary, "_stem", ["row_order"], sm_cols, folders("summary"))
    if has_bare:
        for fmt, places in folders("summary").items():
            files.write_empty_per_stem(bare, "_stem", sm_cols, fmt, *places)


def run_chamber_job(spark: SparkSession, tables: Tables, chamber: str,
                    rebase: Callable[[str], str] | None = None, write: bool = True,
                    choose: Callable[[DataFrame], DataFrame] = lambda votes: votes,
                    batches: int | None = None) -> ChamberOutputs:
    """Run the House or Senate job over every requested vote with a current page.

    Its tables are written to the shared checkpoint folder once; files and reports read them.
    ``choose`` may filter the requested votes (vote_key, url); pages of others aren't parsed.
    With ``batches``, roll call and summary have a ``batch`` column and a folder for each batch.
    """
    plan = Rollcall(tables, requested_only=True)
    plan.votes = choose(plan.votes)
    out = (house_outputs if chamber == "house" else senate_outputs)(plan, batches)
    plan.release()
    if write:
        write_chamber_files(out, chamber, enabled_targets(tables.targets, chamber), rebase)
    return out


# --- the two-chamber job --------------------------------------------------------

CONGRESS_COLUMNS = ["vote_key", "chamber", "ballot_pos", "roster_pos", "name", "vote",
                    "cleaned_name", "member_id"]


def congress_rollcall(plan: Rollcall, max_roster_rows: int = 100_000) -> DataFrame:
    """Both chambers' requested votes, ballots left-joined to the roster on a normalized name.

    The normalized name removes parenthesized parts, collapses whitespace, trims,
    lower-cases and strips diacritics, on the ballot and on the roster full name
    (House: the representative; Senate: member_full). Matches fan out.
    """
    key = tx.ballot_name_key

    def side(roster, name_col, id_col):
        r = roster.select("roster_pos", key(F.col(name_col)).alias("_key"), F.col(id_col).alias("member_id"))
        return bounded_broadcast(r.filter(F.col("_key").isNotNull()), max_roster_rows)

    def chamber_rows(ballots, roster, chamber):
        b = ballots.select("vote_key", "ballot_pos", "name", "vote", key(F.col("name")).alias("cleaned_name"))
        return (b.join(roster, b["cleaned_name"] == roster["_key"], "left")
                .select("vote_key", F.lit(chamber).alias("chamber"), "ballot_pos", "roster_pos",
                        "name", "vote", "cleaned_name", "member_id"))

    house = chamber_rows(plan.house_ballots, side(plan.house_roster, "representative", "id"), "house")
    senate = chamber_rows(plan.senate_ballots, side(plan.senate_roster, "full_name", "id"), "senate")
    return house.unionByName(senate)


def congress_size_check(votes: DataFrame, rows: DataFrame, house_size: int = 435, senate_size: int = 100) -> DataFrame:
    """Row count of each of ``votes`` (vote_key, chamber) against the chamber size; 0 for a vote without ballots."""
    counts = rows.groupBy("vote_key").agg(F.count(F.lit(1)).alias("n"))
    return (votes.join(counts, "vote_key", "left")
            .select("vote_key", "chamber", F.coalesce("n", F.lit(0).cast("bigint")).alias("rows"),
                    F.when(F.col("chamber") == "house", F.lit(house_size)).otherwise(F.lit(senate_size))
                    .cast("bigint").alias("expected"))
            .withColumn("ok", F.col("rows") == F.col("expected")))


def congress_file_stem(vote_key):
    """votes/house_{year}_{n3} or votes/senate_{congress}_{session}_vote_{n5}, without the folder."""
    return (F.when(vote_key.startswith("house_vote_"),
                   F.regexp_replace(vote_key, r"^house_vote_(\d+)_vote_(\d+)$", "house_$1_$2"))
            .otherwise(F.regexp_replace(vote_key, r"^senate_vote_", "senate_")))


def write_congress_files(rows: DataFrame, *folders: str) -> None:
    """One CSV per vote under each of ``folders`` (the ``votes`` folders), named by its stem."""
    staged = rows.withColumn("_stem", congress_file_stem(F.col("vote_key")))
    files.write_csv_per_stem(staged, "_stem", ["ballot_pos", "roster_pos"],
                             ["name", "vote", "cleaned_name", "member_id"], *folders)


def run_congress_job(tables: Tables, rebase: Callable[[str], str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Both chambers' ballots with their members, and the size check of every vote.

    Each vote's CSV goes to the ``votes`` folder of every enabled target that takes its
    chamber's CSV files.
    """
    plan = Rollcall(tables, requested_only=True)
    plan.store_pages("house", "senate")
    both = congress_rollcall(plan)
    # A table for each chamber, so that all tasks share the ballots when its files are written.
    stored_rows = {c: stored(both.filter(F.col("chamber") == c), f"congress-{c}-rows") for c in ("house", "senate")}
    plan.release()
    for chamber, ballots in stored_rows.items():
        bases = [rebase(t.base_uri) if rebase else t.base_uri for t in enabled_targets(tables.targets, chamber) if "csv" in t.formats]
        if bases:
            write_congress_files(ballots, *[f"{base.rstrip('/')}/votes" for base in bases])
    rows = stored_rows["house"].unionByName(stored_rows["senate"])
    votes = (plan.house_pages.select("vote_key", F.lit("house").alias("chamber"))
             .unionByName(plan.senate_available.select("vote_key", F.lit("senate").alias("chamber"))))
    return rows, congress_size_check(votes, rows)


def write_job_reports(out: ChamberOutputs, folder: str) -> None:
    """Write a chamber job's headline, headcount check and (Senate) unmatched ballots
    as Parquet tables under ``folder``."""
    out.headline.write.parquet(f"{folder}/headline")
    out.headcount.write.parquet(f"{folder}/headcount")
    if out.unmatched is not None:
        out.unmatched.write.parquet(f"{folder}/unmatched")
