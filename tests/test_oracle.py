"""Each report with reference SQL returns the same rows in Spark and in DuckDB."""

import pytest

from oracle import compare
from quorum import catalog
from quorum.operators import sql as operator_sql
from quorum.plans import sql as plan_sql
from quorum.sources import sql as source_sql


def reference_statements():
    out = {}
    for module in (source_sql, operator_sql, plan_sql):
        for name, value in vars(module).items():
            if name.endswith("_SQL"):
                out[name[:-4].lower()] = value
    return out


STATEMENTS = reference_statements()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_reference_sql(spark, sf001, name):
    df = getattr(catalog, name)(spark, sf001)
    assert compare(df, sf001, STATEMENTS[name]) is None


@pytest.mark.parametrize("name", ["house_ballots", "senate_enrich", "house_partisan_summary",
                                  "senate_partisan_summary", "headcount_check", "rollcall_manifest",
                                  "house_roster", "senate_roster", "missing_pages_backlog", "page_validation",
                                  "member_vote_record", "member_party_loyalty", "crawl_run_freshness",
                                  "roster_changes", "refetch_ballot_changes", "congress_rollcall_job"])
def test_matches_reference_sql_on_odd_tables(spark, data_dir, name):
    folder = f"{data_dir}/odd"
    df = getattr(catalog, name)(spark, folder)
    assert compare(df, folder, STATEMENTS[name]) is None
