"""Named reports over a folder of input tables.

Each function takes a session and the folder holding ``fetched_pages``,
``vote_manifest`` and ``publish_targets`` (Parquet) and returns one DataFrame
with the report's published columns. Only small lists, such as export targets and
page-store partitions, are collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quorum.functions import text as tx
from quorum.functions.states import state_abbreviation as _abbrev
from quorum.operators import house as ho
from quorum.operators import outcome as oc
from quorum.operators import senate as so
from quorum.operators.common import stored
from quorum.plans.rollcall import Rollcall
from quorum.sources import house as hs
from quorum.sources import manifest as mf
from quorum.sources import pages as pg
from quorum.sources.tables import load_tables


def _plan(spark: SparkSession, folder: str, requested_only: bool = False) -> Rollcall:
    return Rollcall(load_tables(spark, folder), requested_only=requested_only)


# --- requests ----------------------------------------------------------------

def rollcall_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return mf.rollcall_manifest(load_tables(spark, folder).manifest)


def manifest_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Requests that cannot name a vote, written to a quarantine table."""
    _, bad = mf.manifest_validation(load_tables(spark, folder).manifest)
    return stored(bad, "request-quarantine")


def missing_pages_backlog(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return mf.missing_pages_backlog(mf.rollcall_manifest(t.manifest), t.pages)


def publish_layout(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return mf.publish_layout(mf.rollcall_manifest(t.manifest), t.targets)


# --- pages ---------------------------------------------------------------------

def senate_available_pages(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).senate_available.select("vote_key", "url", "fetch_id", "fetched_at")


# --- House extraction and recodes ------------------------------------------

def house_ballots(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).house_ballots


def house_roster(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).house_roster


def house_party_totals(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).house_totals


def member_id_from_link(spark: SparkSession, folder: str) -> DataFrame:
    p = _plan(spark, folder)
    ballots = hs.ballot_links(p.house_pages).select(
        F.lit("ballot").alias("source"), "vote_key", F.col("ballot_pos").alias("pos"), "href",
        tx.member_id_from_link(F.col("href"), hs.BALLOT_LINK_PREFIX).alias("member_id"))
    roster = hs.roster_links(p.house_roster_page).select(
        F.lit("roster").alias("source"), F.lit(None).cast("string").alias("vote_key"),
        F.col("roster_pos").alias("pos"), "href",
        tx.member_id_from_link(F.col("href"), hs.ROSTER_LINK_PREFIX).alias("member_id"))
    return ballots.unionByName(roster)


def state_from_label(spark: SparkSession, folder: str) -> DataFrame:
    return hs.roster_state_labels(_plan(spark, folder).house_roster_page)


def split_member_name(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).house_roster.select("roster_pos", "representative", "last_name", "first_name")


def state_abbreviation(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).house_roster.select(
        "roster_pos", "state", _abbrev(F.col("state")).alias("abbreviation"))


def normalize_vote(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).house_ballots.select(
        "vote_key", "ballot_pos", "vote", tx.normalize_vote(F.col("vote")).alias("vote_clean"))


def party_letter(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).house_ballots.select(
        "vote_key", "ballot_pos", "party", tx.party_letter(F.col("party")).alias("party_letter"))


def strip_name_suffix(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).house_ballots.select(
        "vote_key", "ballot_pos", "name", tx.strip_name_suffix(F.col("name")).alias("name_clean"))


# --- House operators ---------------------------------------------------------------

def house_enrich(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).house_enriched


def house_roll_call_output(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).house_roll_call


def house_headline(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).house_headline


def house_totals_harmonize(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).house_harmonized


def house_absent_fold(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).house_folded


def house_major_party_rows(spark: SparkSession, folder: str) -> DataFrame:
    return ho.house_major_party_rows(_plan(spark, folder).house_totals)


def house_party_transpose(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).house_transposed


def major_party_total(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).house_with_total


def house_summary_order(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).house_summary.select("vote_key", "Vote", "total", "row_order")


def house_partisan_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).house_summary


def house_totals_vs_ballots(spark: SparkSession, folder: str) -> DataFrame:
    p = _plan(spark, folder)
    return ho.house_totals_vs_ballots(p.house_harmonized, p.house_ballots_by_vote)


def roster_miss_rate(spark: SparkSession, folder: str) -> DataFrame:
    e = _plan(spark, folder).house_enriched
    per_ballot = e.groupBy("vote_key", "ballot_pos").agg(
        F.max("matched").alias("matched"), F.max(F.col("id").contains("://")).alias("external"))
    return per_ballot.groupBy("vote_key").agg(
        F.count(F.lit(1)).alias("ballots"),
        F.count_if(~F.col("matched")).alias("missed"),
        F.count_if(F.coalesce(F.col("external"), F.lit(False))).alias("external"),
    ).withColumn("miss_share", F.col("missed") / F.col("ballots"))


def party_switchers(spark: SparkSession, folder: str) -> DataFrame:
    b = _plan(spark, folder).house_ballots.filter(F.col("id").isNotNull() & F.col("party").isNotNull())
    per_party = b.select("id", "vote_key", tx.party_letter(F.col("party")).alias("letter"))
    return (per_party.groupBy("id")
            .agg(F.array_sort(F.collect_set("letter")).alias("parties"), F.count_distinct("vote_key").alias("votes"))
            .filter(F.size("parties") >= 2))


def audit_ballot_sample(spark: SparkSession, folder: str, fraction: float = 0.01,
                        seed: int = 2027) -> DataFrame:
    """Independent per-row Bernoulli sample, decided by a seeded hash of the row key."""
    b = _plan(spark, folder).house_ballots
    scale = 1 << 40
    draw = F.pmod(F.xxhash64(F.lit(seed), "vote_key", "ballot_pos"), F.lit(scale))
    return b.filter(draw < F.lit(int(fraction * scale)))


# --- Senate ---------------------------------------------------------------------------

def senate_roster(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).senate_roster


def senate_ballots(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).senate_ballots


def ballot_name_key(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).senate_ballots.select(
        "vote_key", "ballot_pos", "name", tx.ballot_name_key(F.col("name")).alias("cleaned_name"))


def roster_name_keys(spark: SparkSession, folder: str) -> DataFrame:
    return so.roster_name_keys(_plan(spark, folder).senate_roster).select(
        "roster_pos", "full_name", "last_name", "full_key", "surname_key")


def match_full_name(spark: SparkSession, folder: str) -> DataFrame:
    p = _plan(spark, folder)
    return so.match_full_name(p.senate_ballots, p.senate_roster).select(
        "vote_key", "ballot_pos", "roster_pos", "cleaned_name", "id")


def match_surname_fallback(spark: SparkSession, folder: str) -> DataFrame:
    p = _plan(spark, folder)
    return so.match_surname_fallback(p.senate_ballots, p.senate_roster).select(
        "vote_key", "ballot_pos", "roster_pos", "cleaned_name", "id")


def senate_enrich(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).senate_enriched


def unmatched_ballots(spark: SparkSession, folder: str) -> DataFrame:
    return so.unmatched_ballots(_plan(spark, folder).senate_enriched)


def dedupe_first(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).senate_deduped


def member_id_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return so.member_id_frequencies(_plan(spark, folder).senate_enriched)


def party_vote_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).senate_counts


def senate_party_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).senate_pivot


def senate_summary_order(spark: SparkSession, folder: str) -> DataFrame:
    return so.senate_summary_order(_plan(spark, folder).senate_pivot).select("vote_key", "vote", "row_order")


def senate_partisan_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).senate_summary


def senate_headline(spark: SparkSession, folder: str) -> DataFrame:
    return so.senate_headline(_plan(spark, folder).senate_deduped)


def senate_roll_call_output(spark: SparkSession, folder: str) -> DataFrame:
    return so.senate_roll_call_output(_plan(spark, folder).senate_enriched)


def senate_match_tier_stats(spark: SparkSession, folder: str) -> DataFrame:
    return so.senate_match_tier_stats(_plan(spark, folder).senate_enriched)


def shared_surname_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return so.shared_surname_exposure(_plan(spark, folder).senate_deduped)


def senate_state_delegation_split(spark: SparkSession, folder: str) -> DataFrame:
    return so.senate_state_delegation_split(_plan(spark, folder).senate_deduped)


def senate_state_aware_match(spark: SparkSession, folder: str) -> DataFrame:
    p = _plan(spark, folder)
    return so.senate_state_aware_match(p.senate_ballots_by_vote, p.senate_roster)


# --- outcomes -----------------------------------------------------------------------------

def mark_winner(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).marks


def close_votes(spark: SparkSession, folder: str) -> DataFrame:
    return oc.close_votes(_plan(spark, folder).marks)


def vote_outcome_history(spark: SparkSession, folder: str) -> DataFrame:
    return oc.vote_outcome_history(_plan(spark, folder).marks)


def approx_margin_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return oc.approx_margin_quantiles(_plan(spark, folder).marks)


def party_unity_votes(spark: SparkSession, folder: str) -> DataFrame:
    p = _plan(spark, folder)
    return oc.party_unity_votes(p.house_transposed, p.senate_pivot)


def headcount_check(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).headcount


# --- page store and validation ------------------------------------------------------

def page_store_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the whole fetch log into a fresh keyed page store and read it back."""
    from quorum.session import new_work_dir
    from quorum.sources.store import PageStore

    fetches = load_tables(spark, folder).pages
    store = PageStore(spark, new_work_dir(spark, "page-store"))
    store.upsert(fetches)
    return store.read()


def page_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every fetch; fetches with an issue also go to a quarantine table."""
    from quorum.session import new_work_dir
    from quorum.sources.validation import page_validation as validate, quarantine_pages

    result = stored(validate(load_tables(spark, folder).pages), "page-validation")
    quarantine_pages(result, new_work_dir(spark, "quarantine"))
    return result


# --- jobs and exports -------------------------------------------------------------------

def _rebase_under(root: str):
    from quorum.plans.publish import rebase_under
    return rebase_under(root)


def house_rollcall_job(spark: SparkSession, folder: str) -> DataFrame:
    """The House job: its files go under a fresh work folder standing in for the targets."""
    from quorum.plans import jobs
    from quorum.session import new_work_dir

    work = new_work_dir(spark, "house-job")
    out = jobs.run_chamber_job(spark, load_tables(spark, folder), "house", rebase=_rebase_under(work))
    jobs.write_job_reports(out, f"{work}/reports")
    return out.roll_call


def senate_rollcall_job(spark: SparkSession, folder: str) -> DataFrame:
    from quorum.plans import jobs
    from quorum.session import new_work_dir

    work = new_work_dir(spark, "senate-job")
    out = jobs.run_chamber_job(spark, load_tables(spark, folder), "senate", rebase=_rebase_under(work))
    jobs.write_job_reports(out, f"{work}/reports")
    return out.roll_call.select("vote_key", "ballot_pos", "roster_pos", "match_tier",
                                *jobs.SENATE_ROLL_CALL_COLUMNS)


def congress_rollcall_job(spark: SparkSession, folder: str) -> DataFrame:
    from quorum.plans import jobs
    from quorum.session import new_work_dir

    work = new_work_dir(spark, "congress-job")
    rows, sizes = jobs.run_congress_job(load_tables(spark, folder), rebase=_rebase_under(work))
    sizes.write.parquet(f"{work}/size_check")
    return rows.select(*jobs.CONGRESS_COLUMNS)


def export_csv(spark: SparkSession, folder: str) -> DataFrame:
    """House roll calls written as one CSV per vote, then read back."""
    from quorum.plans import jobs
    from quorum.session import new_work_dir
    from quorum.sinks import files

    roll_call = _plan(spark, folder, requested_only=True).house_roll_call
    target = f"{new_work_dir(spark, 'export-csv')}/house"
    files.write_csv_per_stem(roll_call, "vote_key", ["ballot_pos", "Representative", "District"],
                             jobs.HOUSE_ROLL_CALL_COLUMNS, target)
    return files.read_csv_per_stem(spark, target, jobs.HOUSE_ROLL_CALL_COLUMNS)


def export_json(spark: SparkSession, folder: str) -> DataFrame:
    """Senate roll calls written as one JSON array per vote, then read back."""
    from pyspark.sql import types as T

    from quorum.plans import jobs
    from quorum.session import new_work_dir
    from quorum.sinks import files

    roll_call = jobs.senate_roll_call(_plan(spark, folder, requested_only=True))
    target = f"{new_work_dir(spark, 'export-json')}/senate"
    files.write_json_per_stem(roll_call, "vote_key", ["ballot_pos", "roster_pos"],
                              jobs.SENATE_ROLL_CALL_COLUMNS, target)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in jobs.SENATE_ROLL_CALL_COLUMNS])
    return files.read_json_per_stem(spark, target, schema)


def rollcall_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish both chambers to every enabled target (rebased under a fresh work folder)."""
    from quorum.plans import publish
    from quorum.session import new_work_dir

    return publish.rollcall_publish(spark, load_tables(spark, folder),
                                    rebase=_rebase_under(new_work_dir(spark, "publish")))


def publish_changes_job(spark: SparkSession, folder: str,
                        cutoff: dt.datetime = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Rewrite the files of votes that changed since ``cutoff``; list those of withdrawn votes for removal."""
    from quorum.plans.updates import publish_changes
    from quorum.session import new_work_dir

    work = new_work_dir(spark, "publish-changes")
    changes, withdrawn = publish_changes(spark, load_tables(spark, folder), cutoff, rebase=_rebase_under(work))
    withdrawn.write.parquet(f"{work}/withdrawn_files")
    return changes


def ballot_archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every ballot of both chambers in one table, stored by chamber and Congress."""
    from quorum.plans import archive
    from quorum.session import new_work_dir

    work = new_work_dir(spark, "ballot-archive")
    kept, missing = archive.write_ballot_archive(archive.ballot_archive(_plan(spark, folder)), f"{work}/ballots")
    missing.write.parquet(f"{work}/ballots_without_id")
    return kept


def vote_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Date, bill, question and result of every stored vote, written as CSV and JSON."""
    from quorum.plans import archive
    from quorum.session import new_work_dir

    catalogue = stored(archive.vote_catalogue(_plan(spark, folder)), "vote-catalogue")
    archive.write_vote_catalogue(catalogue, new_work_dir(spark, "vote-catalogue-files"))
    return catalogue


def _archive(plan: Rollcall) -> DataFrame:
    """Every ballot of both chambers, parsed once for reports that read them several times."""
    from quorum.plans import archive
    return stored(archive.ballot_archive(plan), "archive")


def tallies_at_every_level(spark: SparkSession, folder: str) -> DataFrame:
    """Positions by Congress, party and state, and by every combination of them."""
    from quorum.operators.tallies import tallies_at_every_level as tallies
    from quorum.plans import archive
    return tallies(archive.ballot_archive(_plan(spark, folder)))


def missing_id_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """The likely members for ballot names without a member id."""
    from quorum.operators.missing_ids import missing_id_candidates as candidates
    return candidates(_archive(_plan(spark, folder)))


def vote_search_index_job(spark: SparkSession, folder: str) -> DataFrame:
    """A search index over the words of every vote's bill and question."""
    from quorum.plans import archive, search
    from quorum.session import new_work_dir

    target = new_work_dir(spark, "vote-search-index")
    search.write_index(search.search_index(stored(archive.vote_catalogue(_plan(spark, folder)), "vote-catalogue")), target)
    return search.read_index(spark, target).drop("shelf")


def delegation_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """How every state's delegation voted, written as one report per state and week."""
    from quorum.plans import archive, delegations
    from quorum.session import new_work_dir

    plan = _plan(spark, folder)
    catalogue = archive.vote_catalogue(plan)
    votes = stored(delegations.delegation_votes(_archive(plan), catalogue), "delegation-votes")
    delegations.write_delegation_reports(votes, new_work_dir(spark, "delegation-reports"))
    return votes


# --- members ----------------------------------------------------------------------------

def _stored_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Members' positions, parsed once for reports that read them several times."""
    return stored(_plan(spark, folder).positions, "positions")


def member_vote_record(spark: SparkSession, folder: str) -> DataFrame:
    from quorum.operators import members as mb
    return mb.member_vote_record(_plan(spark, folder).positions)


def attendance_by_congress(spark: SparkSession, folder: str) -> DataFrame:
    from quorum.operators import members as mb
    return mb.attendance_by_congress(_plan(spark, folder).positions)


def approx_members_per_congress(spark: SparkSession, folder: str) -> DataFrame:
    from quorum.operators import members as mb
    return mb.approx_members_per_congress(_plan(spark, folder).positions)


def member_party_loyalty(spark: SparkSession, folder: str) -> DataFrame:
    from quorum.operators import members as mb
    return mb.member_party_loyalty(_plan(spark, folder).positions)


def member_pair_agreement(spark: SparkSession, folder: str) -> DataFrame:
    from quorum.operators import members as mb
    return mb.member_pair_agreement(_stored_positions(spark, folder))


def member_similarity_components(spark: SparkSession, folder: str, threshold: float = 0.95) -> DataFrame:
    from quorum.operators import members as mb
    pos = _stored_positions(spark, folder)
    pairs = mb.member_pair_agreement(pos).filter(F.col("agreement") >= threshold)
    nodes = mb.member_vote_record(pos).select("chamber", "id")
    return mb.similarity_components(nodes, pairs)


def member_ideal_points(spark: SparkSession, folder: str) -> DataFrame:
    from quorum.operators import members as mb
    return mb.member_ideal_points(_stored_positions(spark, folder))


def member_ideal_points_2d(spark: SparkSession, folder: str) -> DataFrame:
    from quorum.operators import members as mb
    return mb.member_ideal_points_2d(_stored_positions(spark, folder))


def loyalty_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """When each member's loyalty to their party changed, and by how much."""
    from quorum.operators import careers
    return careers.loyalty_shifts(_plan(spark, folder).positions)


def member_tenure_curve(spark: SparkSession, folder: str) -> DataFrame:
    """How long members stay in office, counting those who still serve."""
    from quorum.operators import careers
    return careers.tenure_curve(_archive(_plan(spark, folder)))


def party_bridges(spark: SparkSession, folder: str) -> DataFrame:
    """The members whom the other party's members side with most."""
    from quorum.operators import members as mb
    from quorum.operators.bridges import party_bridges as bridges

    pos = _stored_positions(spark, folder)
    last = pos.groupBy("chamber", "id").agg(F.max_by("party", mb.vote_order(F.col("vote_key"))).alias("party"))
    return bridges(last, stored(mb.member_pair_agreement(pos), "agreement"))


def member_profiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """A voting profile of every member, written as one JSON object each."""
    from quorum.plans import archive
    from quorum.session import new_work_dir

    profiles = stored(archive.member_profiles(_plan(spark, folder)), "member-profiles")
    profiles.write.option("ignoreNullFields", "false").json(new_work_dir(spark, "member-profiles-files"))
    return profiles


# --- crawl history -----------------------------------------------------------------------

def crawl_run_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """For each vote page fetch, the latest roster snapshot of its chamber not after it."""
    from quorum.operators.temporal import asof_latest

    # Page bodies are read once, to tell usable fetches; the lookup reads a table without them.
    kind = pg.page_kind(F.col("url"))
    usable = (load_tables(spark, folder).pages.filter(pg.is_usable()).select("fetch_id", "url", "fetched_at", kind.alias("kind"))
              .filter(F.col("kind") != pg.OTHER).dropDuplicates(["fetch_id"]))
    usable = stored(usable.withColumn("chamber", F.substring_index("kind", "_", 1)), "usable-fetches")
    probes = usable.filter(F.col("kind").isin(pg.HOUSE_VOTE, pg.SENATE_VOTE)).drop("kind")
    snaps = usable.filter(F.col("kind").isin(pg.HOUSE_ROSTER, pg.SENATE_ROSTER)).drop("kind")
    matched = asof_latest(probes, snaps, ["chamber"], "fetched_at", "fetch_id", ["fetch_id", "fetched_at"])
    lag = F.floor((F.unix_micros("fetched_at") - F.unix_micros("snap_fetched_at")) / 1_000_000)
    return matched.select("fetch_id", "url", F.col("snap_fetch_id").alias("roster_fetch_id"),
                          lag.cast("bigint").alias("lag_seconds"))


def crawl_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which the crawler got nothing from a site, and the pages still to be fetched again."""
    from quorum.operators.outages import crawl_outages as outages
    return outages(load_tables(spark, folder).pages)


def roster_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Members added to or removed from each chamber roster between consecutive snapshots."""
    from quorum.operators.temporal import previous_row
    from quorum.sources import senate as ss

    pages = load_tables(spark, folder).pages
    snapshots = []
    for chamber, kind in (("house", pg.HOUSE_ROSTER), ("senate", pg.SENATE_ROSTER)):
        # Pages are parsed where they lie; only a snapshot's ids, a chamber's worth, are shuffled.
        usable = pg.only_kind(pages, kind).filter(pg.is_usable())
        parsed = (hs.house_roster(usable, carry=("fetch_id",)) if chamber == "house"
                  else ss.senate_roster(usable, carry=("fetch_id",)))
        ids = parsed.filter(F.col("id").isNotNull()).groupBy("fetch_id").agg(F.collect_set("id").alias("ids"))
        fetched = usable.select("fetch_id", "fetched_at", F.lit(chamber).alias("chamber")).dropDuplicates(["fetch_id"])
        snapshots.append(fetched.join(ids, "fetch_id", "left").withColumn("ids", F.coalesce("ids", F.array().cast("array<string>"))))
    snapshots = stored(snapshots[0].unionByName(snapshots[1]), "roster-snapshots")
    changes = previous_row(snapshots, ["chamber"], "fetched_at", "fetch_id", ["ids"]).filter("prev_ids IS NOT NULL")

    def listed(now: str, before: str, change: str) -> DataFrame:
        return changes.select("chamber", "fetch_id", "fetched_at", F.explode(F.array_except(now, before)).alias("id"),
                              F.lit(change).alias("change"))

    return listed("ids", "prev_ids", "added").unionByName(listed("prev_ids", "ids", "removed"))


def roster_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every member's roster entries with the time each was valid."""
    from quorum.operators import rosters
    return rosters.roster_history(load_tables(spark, folder).pages)


def refetch_ballot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """House ballots whose vote changed between consecutive fetches of the same page."""
    from quorum.operators.temporal import previous_row

    pages = load_tables(spark, folder).pages
    # Copies of a fetch parse to the same ballots and collapse in the per-fetch grouping
    # below, so page bodies are parsed where they lie and never shuffled.
    usable = (pg.only_kind(pages, pg.HOUSE_VOTE).filter(pg.is_usable())
              .withColumn("vote_key", pg.vote_key_from_url(F.col("url"))))
    ballots = (hs.house_ballots(usable, carry=("fetch_id",)).filter(F.col("id").isNotNull())
               .groupBy("fetch_id", "vote_key", "id")
               .agg(F.min_by("vote", F.col("ballot_pos")).alias("vote")))
    order = usable.select("url", "fetch_id", "fetched_at").dropDuplicates(["fetch_id"])
    pairs = previous_row(order, ["url"], "fetched_at", "fetch_id", ["fetch_id"]).filter(
        F.col("prev_fetch_id").isNotNull()).select("fetch_id", "prev_fetch_id")
    later = ballots.join(pairs, "fetch_id")
    earlier = ballots.select(F.col("fetch_id").alias("prev_fetch_id"), "id", F.col("vote").alias("old_vote"))
    both = later.join(earlier, ["prev_fetch_id", "id"])
    return both.filter(F.col("vote") != F.col("old_vote")).select(
        "vote_key", "id", F.col("prev_fetch_id").alias("earlier_fetch_id"),
        F.col("fetch_id").alias("later_fetch_id"), "old_vote", F.col("vote").alias("new_vote"))


# --- streaming ---------------------------------------------------------------------------

def page_stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The page log read as a stream into a fresh page store; returns the final store."""
    from quorum.session import new_work_dir
    from quorum.streaming.pages import run_page_stream

    work = new_work_dir(spark, "page-stream")
    store = run_page_stream(spark, folder, f"{work}/store", f"{work}/checkpoint")
    return store.read()


def partisan_summary_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Both chambers' partisan summaries kept current from the page log read as a stream."""
    from quorum.session import new_work_dir
    from quorum.streaming.pages import SummaryStream

    work = new_work_dir(spark, "summary-stream")
    stream = SummaryStream(spark, f"{work}/state")
    return stream.run(folder, f"{work}/checkpoint")


def party_break_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Members who broke with their party after a long run, kept current from the page log read as a stream."""
    from quorum.session import new_work_dir
    from quorum.streaming.pages import PartyBreakStream

    work = new_work_dir(spark, "party-break-stream")
    return PartyBreakStream(spark, f"{work}/state").run(folder, f"{work}/checkpoint")


def voting_bloc_clusters(spark: SparkSession, folder: str, blocs: int = 2) -> DataFrame:
    from quorum.operators import members as mb
    return mb.voting_bloc_clusters(mb.member_ideal_points(_stored_positions(spark, folder)), blocs)
