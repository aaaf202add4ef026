"""The roll-call plan: every derived table of a batch, built lazily from the inputs.

``Rollcall`` wires sources and operators together once, so each report, check
and export reuses the same logical plan pieces (and Spark reuses exchanges).
Attributes are plain DataFrames; nothing executes until a caller runs an action,
except the small row-count checks that guard roster broadcasts.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorum.operators import house as ho
from quorum.operators import members as mb
from quorum.operators import outcome as oc
from quorum.operators import senate as so
from quorum.operators.common import stored
from quorum.sinks.files import writing_tasks
from quorum.sources import house as hs
from quorum.sources import manifest as mf
from quorum.sources import pages as pg
from quorum.sources import senate as ss
from quorum.sources.tables import Tables


class Rollcall:
    """Derived tables over all current pages of a crawl (optionally only requested votes)."""

    def __init__(self, tables: Tables, scheme: pg.UrlScheme = pg.DEFAULT_SCHEME,
                 max_roster_rows: int = 100_000, requested_only: bool = False):
        self.tables = tables
        self.scheme = scheme
        self.max_roster_rows = max_roster_rows
        self.requested_only = requested_only

    # --- requests ------------------------------------------------------------
    @cached_property
    def votes(self) -> DataFrame:
        return mf.rollcall_manifest(self.tables.manifest, self.scheme)

    def _scope(self, vote_pages: DataFrame, chamber: str) -> DataFrame:
        if not self.requested_only:
            return vote_pages
        wanted = self.votes.filter(F.col("chamber") == chamber).select("url")
        return vote_pages.join(wanted, "url", "left_semi")

    # --- House ---------------------------------------------------------------
    @cached_property
    def house_pages(self) -> DataFrame:
        return self._scope(pg.current_pages(self.tables.pages, pg.HOUSE_VOTE, self.scheme), "house")

    @cached_property
    def house_roster_page(self) -> DataFrame:
        return pg.current_pages(self.tables.pages, pg.HOUSE_ROSTER, self.scheme)

    @cached_property
    def house_ballots(self) -> DataFrame:
        """Ballots as parsed, in page order; row-wise reports use them without a shuffle."""
        return hs.house_ballots(self.house_pages)

    @cached_property
    def house_ballots_by_vote(self) -> DataFrame:
        """Ballots hashed by vote once; every later per-vote step reuses this partitioning."""
        return self.house_ballots.repartition("vote_key")

    @cached_property
    def house_roster(self) -> DataFrame:
        """Members of the current House roster; one page, so small, and kept in memory
        because every House vote joins it."""
        return hs.house_roster(self.house_roster_page).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def house_enriched(self) -> DataFrame:
        return ho.house_enrich(self.house_ballots_by_vote, self.house_roster, self.max_roster_rows)

    @cached_property
    def house_roll_call(self) -> DataFrame:
        return ho.house_roll_call_output(self.house_enriched)

    @cached_property
    def house_headline(self) -> DataFrame:
        return ho.house_headline(self.house_roll_call)

    @cached_property
    def house_totals(self) -> DataFrame:
        return hs.house_party_totals(self.house_pages)

    @cached_property
    def house_harmonized(self) -> DataFrame:
        return ho.house_totals_harmonize(self.house_totals)

    @cached_property
    def house_folded(self) -> DataFrame:
        return ho.house_absent_fold(self.house_harmonized)

    @cached_property
    def house_transposed(self) -> DataFrame:
        totals = hs.house_party_totals(self.house_pages, keep_bare=True)
        return ho.house_party_transpose(ho.house_absent_fold(ho.house_totals_harmonize(totals)))

    @cached_property
    def house_with_total(self) -> DataFrame:
        return ho.major_party_total(self.house_transposed)

    @cached_property
    def house_marks(self) -> DataFrame:
        return oc.mark_winner(ho.house_winner_inputs(self.house_transposed))

    @cached_property
    def house_summary(self) -> DataFrame:
        return ho.house_partisan_summary(self.house_with_total)

    # --- Senate --------------------------------------------------------------
    @cached_property
    def senate_pages(self) -> DataFrame:
        """Current Senate vote pages, available or not."""
        return self._scope(pg.current_pages(self.tables.pages, pg.SENATE_VOTE, self.scheme), "senate")

    @cached_property
    def senate_available(self) -> DataFrame:
        return ss.available_vote_pages(self.senate_pages)

    @cached_property
    def senate_roster_page(self) -> DataFrame:
        return pg.current_pages(self.tables.pages, pg.SENATE_ROSTER, self.scheme)

    @cached_property
    def senate_ballots(self) -> DataFrame:
        """Ballot lines as parsed, in page order."""
        return ss.senate_ballots(self.senate_available)

    @cached_property
    def senate_ballots_by_vote(self) -> DataFrame:
        """Ballots hashed by vote once; dedup, tallies, pivot, order and the winner join
        all reuse this partitioning instead of shuffling again."""
        return self.senate_ballots.repartition("vote_key")

    @cached_property
    def senate_roster(self) -> DataFrame:
        """Members of the current Senate roster; one page, kept in memory (both match
        tiers join it)."""
        return ss.senate_roster(self.senate_roster_page).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def senate_enriched(self) -> DataFrame:
        return so.senate_enrich(self.senate_ballots_by_vote, self.senate_roster, self.max_roster_rows)

    @cached_property
    def senate_deduped(self) -> DataFrame:
        return so.dedupe_first(self.senate_enriched)

    @cached_property
    def senate_counts(self) -> DataFrame:
        return so.party_vote_counts(self.senate_deduped)

    @cached_property
    def senate_pivot(self) -> DataFrame:
        return so.senate_party_pivot(self.senate_counts)

    @cached_property
    def senate_marks(self) -> DataFrame:
        return oc.mark_winner(so.senate_winner_inputs(self.senate_counts))

    @cached_property
    def senate_summary(self) -> DataFrame:
        return so.senate_partisan_summary(self.senate_pivot, self.senate_marks)

    # --- both chambers -------------------------------------------------------
    @cached_property
    def marks(self) -> DataFrame:
        return self.house_marks.unionByName(self.senate_marks)

    @cached_property
    def positions(self) -> DataFrame:
        """One row per chamber, vote and member: the member's position and party."""
        return mb.positions(self.house_ballots_by_vote, self.senate_deduped)

    def release(self) -> None:
        """Drop the cached roster tables (call when a long-lived process is done with a plan)."""
        for name in ("house_roster", "senate_roster"):
            if name in self.__dict__:
                self.__dict__[name].unpersist()

    @cached_property
    def headcount(self) -> DataFrame:
        return oc.house_headcount(self.house_pages, self.house_roll_call).unionByName(
            oc.senate_headcount(self.senate_available, self.senate_deduped))

    # --- jobs ----------------------------------------------------------------
    def store_pages(self, *chambers: str, whole: bool = False) -> None:
        """Write the chambers' current vote pages to the shared checkpoint folder, for jobs that
        read several tables from them.

        Of House pages only the two tables are kept, unless ``whole``. Parsing them takes long for
        their size, so the number of tasks is named: Spark would join partitions by size.
        """
        if "house" in chambers and whole:
            self.house_pages = stored(self.house_pages, "house-pages")
        elif "house" in chambers:
            tasks = writing_tasks(self.tables.pages.sparkSession)
            split = hs.split_tables(self.house_pages.repartition(tasks, "vote_key"))
            self.house_pages = stored(split, "house-pages").repartition(tasks, "vote_key")
            self.house_ballots_by_vote = self.house_ballots
        if "senate" in chambers:
            self.senate_available = stored(self.senate_available, "senate-pages")
