"""Reference SQL (DuckDB dialect) for the rows the batch jobs and exports produce.

Run by the tests over views named after the input tables; the jobs do not use it.
"""

from __future__ import annotations

from quorum.operators.sql import (HOUSE_ROLL_CALL_CTE, HOUSE_SUMMARY_CTE, SENATE_MATCH_CTE)
from quorum.sources.sql import (CURRENT_PAGES_CTE, HOUSE_BALLOTS_CTE, HOUSE_PAGES_CTE, HOUSE_ROSTER_CTE,
                                SENATE_BALLOTS_CTE, SENATE_ROSTER_CTE, SENATE_VOTE_PAGES_CTE,
                                VALID_REQUESTS_CTE, with_ctes)

JOBS_ALL = with_ctes(VALID_REQUESTS_CTE, CURRENT_PAGES_CTE, SENATE_VOTE_PAGES_CTE, SENATE_BALLOTS_CTE,
                     SENATE_ROSTER_CTE, SENATE_MATCH_CTE, HOUSE_PAGES_CTE, HOUSE_BALLOTS_CTE, HOUSE_ROSTER_CTE,
                     HOUSE_ROLL_CALL_CTE, HOUSE_SUMMARY_CTE)

REQUESTED = """
, requested AS (
  SELECT p.vote_key, v.chamber FROM votes v JOIN current_pages c USING (url)
  JOIN (SELECT url, vote_key FROM house_pages UNION ALL SELECT url, vote_key FROM senate_pages) p USING (url))"""

HOUSE_ROLLCALL_JOB_SQL = JOBS_ALL + REQUESTED + """
SELECT * FROM house_roll_call WHERE vote_key IN (SELECT vote_key FROM requested WHERE chamber = 'house')"""

SENATE_ROLLCALL_JOB_SQL = JOBS_ALL + REQUESTED + """
SELECT vote_key, ballot_pos, roster_pos, match_tier, id, last_name, first_name, party, state, vote, cleaned_name
FROM senate_enrich WHERE vote_key IN (SELECT vote_key FROM requested WHERE chamber = 'senate')"""

EXPORT_CSV_SQL = JOBS_ALL + REQUESTED + """
SELECT vote_key,
       CAST(row_number() OVER (PARTITION BY vote_key ORDER BY ballot_pos, Representative, District) AS INTEGER) AS line,
       Name, Representative, State, District, Party, Vote
FROM house_roll_call WHERE vote_key IN (SELECT vote_key FROM requested WHERE chamber = 'house')"""

EXPORT_JSON_SQL = JOBS_ALL + REQUESTED + """
SELECT vote_key,
       CAST(row_number() OVER (PARTITION BY vote_key ORDER BY ballot_pos, roster_pos NULLS FIRST) - 1 AS INTEGER)
         AS position,
       id, last_name, first_name, party, state, vote, cleaned_name
FROM senate_enrich WHERE vote_key IN (SELECT vote_key FROM requested WHERE chamber = 'senate')"""

CONGRESS_ROLLCALL_JOB_SQL = JOBS_ALL + REQUESTED + r"""
, keyed_ballots AS (
  SELECT vote_key, 'house' AS chamber, ballot_pos, name, vote FROM house_ballots
  UNION ALL SELECT vote_key, 'senate', ballot_pos, name, vote FROM senate_ballots),
normalized AS (
  SELECT *, strip_accents(lower(regexp_replace(regexp_replace(
             regexp_replace(name, '\(.*?\)', '', 'g'), '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g'))) AS cleaned_name
  FROM keyed_ballots WHERE vote_key IN (SELECT vote_key FROM requested)),
rosters AS (
  SELECT 'house' AS chamber, roster_pos, id, representative AS full_name FROM house_roster
  UNION ALL SELECT 'senate', roster_pos, id, full_name FROM senate_roster),
roster_keys AS (
  SELECT chamber, roster_pos, id,
         strip_accents(lower(regexp_replace(regexp_replace(
             regexp_replace(full_name, '\(.*?\)', '', 'g'), '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g'))) AS k
  FROM rosters)
SELECT b.vote_key, b.chamber, b.ballot_pos, r.roster_pos, b.name, b.vote, b.cleaned_name, r.id AS member_id
FROM normalized b LEFT JOIN roster_keys r ON r.chamber = b.chamber AND r.k = b.cleaned_name"""
