"""Reference SQL (DuckDB dialect) stating what the matching, tally and summary reports return.

Built on the extraction statements of ``quorum.sources.sql`` and run by the tests
over views named after the input tables. DuckDB's ``strip_accents`` plays the
role of the accent folding; the Spark jobs do not use these statements.
"""

from __future__ import annotations

from quorum.sources.sql import (CURRENT_PAGES_CTE, HOUSE_BALLOTS_CTE, HOUSE_PAGES_CTE, HOUSE_ROSTER_CTE,
                                SENATE_BALLOTS_CTE, SENATE_ROSTER_CTE, SENATE_VOTE_PAGES_CTE, with_ctes)

SENATE_MATCH_CTE = r"""
senate_keyed AS (
  SELECT *, strip_accents(lower(regexp_replace(regexp_replace(
             regexp_replace(name, '\(.*?\)', '', 'g'), '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g'))) AS cleaned_name
  FROM senate_ballots),
senate_roster_keys AS (
  SELECT *, strip_accents(lower(regexp_replace(regexp_replace(full_name, '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g')))
              AS full_key,
         strip_accents(lower(last_name)) AS surname_key
  FROM senate_roster),
senate_tier1 AS (
  SELECT b.vote_key, b.ballot_pos, r.roster_pos, 1 AS match_tier, b.name, b.vote, b.cleaned_name,
         r.id, r.full_name, r.last_name, r.first_name, r.party, r.state
  FROM senate_keyed b JOIN senate_roster_keys r ON b.cleaned_name = r.full_key),
senate_tier2 AS (
  SELECT b.vote_key, b.ballot_pos, r.roster_pos, 2 AS match_tier, b.name, b.vote, b.cleaned_name,
         r.id, r.full_name, r.last_name, r.first_name, r.party, r.state
  FROM senate_keyed b LEFT JOIN senate_roster_keys r ON b.cleaned_name = r.surname_key
  WHERE NOT EXISTS (SELECT 1 FROM senate_tier1 t WHERE t.vote_key = b.vote_key AND t.ballot_pos = b.ballot_pos)),
senate_enrich AS (SELECT * FROM senate_tier1 UNION ALL SELECT * FROM senate_tier2),
senate_dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY vote_key, id
                                 ORDER BY match_tier, ballot_pos, roster_pos NULLS FIRST) AS rn
    FROM senate_enrich) t WHERE rn = 1),
senate_counts AS (
  SELECT vote_key, party, vote, count(*) AS count FROM senate_dedup
  WHERE party IS NOT NULL AND vote IS NOT NULL GROUP BY ALL),
senate_pivot AS (
  SELECT vote_key, vote,
         CAST(sum(CASE WHEN party = 'D' THEN count ELSE 0 END) AS DOUBLE) AS Democratic,
         CAST(sum(CASE WHEN party = 'I' THEN count ELSE 0 END) AS DOUBLE) AS Independent,
         CAST(sum(CASE WHEN party = 'R' THEN count ELSE 0 END) AS DOUBLE) AS Republican
  FROM senate_counts GROUP BY ALL),
senate_marks AS (
  SELECT vote_key, 'senate' AS chamber, yes_votes, no_votes,
         CASE WHEN yes_votes > no_votes THEN 'Yea ✓' WHEN has_no THEN 'Nay ✓' END AS marked
  FROM (SELECT vote_key,
               CAST(sum(CASE WHEN vote = 'Yea' THEN count ELSE 0 END) AS DOUBLE) AS yes_votes,
               CAST(sum(CASE WHEN vote = 'Nay' THEN count ELSE 0 END) AS DOUBLE) AS no_votes,
               bool_or(vote = 'Nay') AS has_no
        FROM senate_counts GROUP BY vote_key) t)"""

HOUSE_SUMMARY_CTE = r"""
house_totals AS (
  SELECT vote_key, headers, pos AS row_pos, cells[1] AS party, cells
  FROM (
    SELECT vote_key, headers, unnest(rws) AS cells, unnest(generate_series(0, len(rws) - 1)) AS pos
    FROM (
      SELECT vote_key,
             list_transform(regexp_extract_all(rows_[1], '(?is)<t[hd]\b[^>]*>(.*?)</t[hd]>', 1),
                            lambda c: regexp_replace(regexp_replace(c, '<[^>]*>', '', 'g'), '^\s+|\s+$', '', 'g'))
               AS headers,
             list_transform(list_filter(rows_, lambda r, i: i > 1),
                            lambda r: list_transform(regexp_extract_all(r, '(?is)<t[hd]\b[^>]*>(.*?)</t[hd]>', 1),
                                lambda c: regexp_replace(regexp_replace(c, '<[^>]*>', '', 'g'), '^\s+|\s+$', '', 'g')))
               AS rws
      FROM (SELECT vote_key, regexp_extract_all(tabs[1], '(?is)<tr\b.*?</tr>') AS rows_
            FROM house_pages WHERE len(tabs) >= 1) a) b) c),
house_harmonized AS (
  SELECT vote_key, row_pos, party,
         coalesce(TRY_CAST(CASE WHEN list_position(headers, 'Yeas') > 1 THEN cells[list_position(headers, 'Yeas')] END AS BIGINT),
                  TRY_CAST(CASE WHEN list_position(headers, 'Ayes') > 1 THEN cells[list_position(headers, 'Ayes')] END AS BIGINT)) AS yes,
         coalesce(TRY_CAST(CASE WHEN list_position(headers, 'Nays') > 1 THEN cells[list_position(headers, 'Nays')] END AS BIGINT),
                  TRY_CAST(CASE WHEN list_position(headers, 'Noes') > 1 THEN cells[list_position(headers, 'Noes')] END AS BIGINT)) AS no,
         TRY_CAST(CASE WHEN list_position(headers, 'Present') > 1 THEN cells[list_position(headers, 'Present')] END AS BIGINT) AS present,
         TRY_CAST(CASE WHEN list_position(headers, 'Not Voting') > 1 THEN cells[list_position(headers, 'Not Voting')] END AS BIGINT) AS not_voting
  FROM house_totals),
house_transposed AS (
  SELECT v.vote_key, l.Vote,
         CAST(avg(CASE WHEN h.party = 'Democratic' THEN
               CASE l.Vote WHEN 'Yes' THEN h.yes WHEN 'No' THEN h.no ELSE h.present + h.not_voting END END) AS DOUBLE)
           AS Democratic,
         CAST(avg(CASE WHEN h.party = 'Republican' THEN
               CASE l.Vote WHEN 'Yes' THEN h.yes WHEN 'No' THEN h.no ELSE h.present + h.not_voting END END) AS DOUBLE)
           AS Republican
  FROM (SELECT vote_key FROM house_pages WHERE len(tabs) >= 1) v
  CROSS JOIN (VALUES ('Yes'), ('No'), ('Not voting/present')) l(Vote)
  LEFT JOIN house_harmonized h ON h.vote_key = v.vote_key AND h.row_pos NOT IN (2, 3)
  GROUP BY v.vote_key, l.Vote),
house_marks AS (
  SELECT vote_key, 'house' AS chamber, yes_votes, no_votes,
         CASE WHEN yes_votes > no_votes THEN 'Yes ✓' ELSE 'No ✓' END AS marked
  FROM (SELECT vote_key,
               sum(CASE WHEN Vote = 'Yes' THEN coalesce(Democratic, 0) + coalesce(Republican, 0) ELSE 0 END) AS yes_votes,
               sum(CASE WHEN Vote = 'No' THEN coalesce(Democratic, 0) + coalesce(Republican, 0) ELSE 0 END) AS no_votes
        FROM house_transposed GROUP BY vote_key) t)"""

HOUSE_ROLL_CALL_CTE = r"""
house_enrich AS (
  SELECT b.vote_key, b.ballot_pos, b.name, b.id, b.party, b.state, b.vote,
         coalesce(r.representative, b.name) AS representative,
         coalesce(r.district, '') AS district,
         r.id IS NOT NULL AS matched
  FROM house_ballots b LEFT JOIN house_roster r ON b.id = r.id),
house_roll_call AS (
  SELECT vote_key, ballot_pos,
         coalesce(name, '') AS Name, coalesce(representative, '') AS Representative,
         coalesce(state, '') AS State, coalesce(district, '') AS District,
         coalesce(substr(party, 1, 1), '') AS Party,
         coalesce(CASE WHEN vote IN ('Yea', 'Aye') THEN 'Yes' WHEN vote = 'Nay' THEN 'No' ELSE vote END, '') AS Vote
  FROM house_enrich)"""

SENATE_ALL = with_ctes(CURRENT_PAGES_CTE, SENATE_VOTE_PAGES_CTE, SENATE_BALLOTS_CTE, SENATE_ROSTER_CTE,
                       SENATE_MATCH_CTE)
HOUSE_ALL = with_ctes(CURRENT_PAGES_CTE, HOUSE_PAGES_CTE, HOUSE_BALLOTS_CTE, HOUSE_ROSTER_CTE,
                      HOUSE_ROLL_CALL_CTE, HOUSE_SUMMARY_CTE)
BOTH_ALL = with_ctes(CURRENT_PAGES_CTE, SENATE_VOTE_PAGES_CTE, SENATE_BALLOTS_CTE, SENATE_ROSTER_CTE,
                     SENATE_MATCH_CTE, HOUSE_PAGES_CTE, HOUSE_BALLOTS_CTE, HOUSE_ROSTER_CTE,
                     HOUSE_ROLL_CALL_CTE, HOUSE_SUMMARY_CTE)

SENATE_ENRICH_SQL = SENATE_ALL + "SELECT * FROM senate_enrich"
DEDUPE_FIRST_SQL = SENATE_ALL + "SELECT * FROM senate_dedup"
UNMATCHED_BALLOTS_SQL = SENATE_ALL + \
    "SELECT vote_key, ballot_pos, name, cleaned_name FROM senate_enrich WHERE id IS NULL"
MEMBER_ID_FREQUENCIES_SQL = SENATE_ALL + \
    "SELECT vote_key, id, count(*) AS rows FROM senate_enrich WHERE id IS NOT NULL GROUP BY ALL"
PARTY_VOTE_COUNTS_SQL = SENATE_ALL + "SELECT * FROM senate_counts"
SENATE_PARTY_PIVOT_SQL = SENATE_ALL + "SELECT * FROM senate_pivot"
SENATE_PARTISAN_SUMMARY_SQL = SENATE_ALL + """
SELECT p.vote_key, CAST(row_number() OVER (PARTITION BY p.vote_key ORDER BY p.vote DESC) AS INTEGER) AS row_order,
       CASE WHEN p.vote || ' ✓' = m.marked THEN p.vote || ' ✓' ELSE p.vote END AS vote,
       p.Democratic, p.Independent, p.Republican
FROM senate_pivot p LEFT JOIN senate_marks m USING (vote_key)"""
SENATE_HEADLINE_SQL = SENATE_ALL + """
SELECT vote_key, count(*) AS members,
       count(*) FILTER (WHERE party IN ('D', 'I')) AS democrats_independents,
       count(*) FILTER (WHERE party = 'R') AS republicans,
       count(*) FILTER (WHERE vote = 'Yea') AS yea,
       count(*) FILTER (WHERE vote = 'Nay') AS nay,
       count(*) FILTER (WHERE vote = 'Not Voting') AS not_voting
FROM senate_dedup GROUP BY vote_key HAVING count(*) = 100"""
SENATE_ROLL_CALL_OUTPUT_SQL = SENATE_ALL + """
SELECT vote_key, ballot_pos, roster_pos, id, last_name, first_name, party, state, vote, cleaned_name
FROM senate_enrich"""

HOUSE_ENRICH_SQL = HOUSE_ALL + "SELECT * FROM house_enrich"
HOUSE_ROLL_CALL_OUTPUT_SQL = HOUSE_ALL + "SELECT * FROM house_roll_call"
HOUSE_HEADLINE_SQL = HOUSE_ALL + """
SELECT vote_key, count(*) AS members,
       count(*) FILTER (WHERE Party = 'D') AS democrats,
       count(*) FILTER (WHERE Party = 'R') AS republicans,
       count(*) FILTER (WHERE Party = 'I') AS independents,
       count(*) FILTER (WHERE Vote = 'Yes') AS yes,
       count(*) FILTER (WHERE Vote = 'No') AS no,
       count(*) FILTER (WHERE Vote = 'Not Voting') AS not_voting
FROM (SELECT *, row_number() OVER (PARTITION BY vote_key, Name ORDER BY ballot_pos) AS rn FROM house_roll_call) t
WHERE rn = 1 GROUP BY vote_key"""
HOUSE_TOTALS_HARMONIZE_SQL = HOUSE_ALL + \
    "SELECT vote_key, CAST(row_pos AS INTEGER) AS row_pos, party, yes, no, present, not_voting FROM house_harmonized"
HOUSE_PARTY_TRANSPOSE_SQL = HOUSE_ALL + "SELECT * FROM house_transposed"
HOUSE_PARTISAN_SUMMARY_SQL = HOUSE_ALL + """
SELECT vote_key,
       CAST(row_number() OVER (PARTITION BY vote_key ORDER BY total DESC NULLS LAST, Vote) AS INTEGER) AS row_order,
       Vote, Democratic, Republican, total
FROM (SELECT t.vote_key, CASE WHEN t.Vote || ' ✓' = m.marked THEN t.Vote || ' ✓' ELSE t.Vote END AS Vote,
             t.Democratic, t.Republican, t.Democratic + t.Republican AS total
      FROM house_transposed t LEFT JOIN house_marks m USING (vote_key)) s"""

MARK_WINNER_SQL = BOTH_ALL + """
SELECT * FROM house_marks UNION ALL SELECT * FROM senate_marks"""

HEADCOUNT_CHECK_SQL = BOTH_ALL + """
SELECT vote_key, chamber, counted, expected, counted = expected AS ok FROM (
  SELECT p.vote_key, 'house' AS chamber, coalesce(c.n, 0) AS counted, 435 AS expected
  FROM house_pages p LEFT JOIN (SELECT vote_key, count(DISTINCT Name) AS n FROM house_roll_call GROUP BY vote_key) c
    USING (vote_key)
  UNION ALL
  SELECT p.vote_key, 'senate', coalesce(c.n, 0), 100
  FROM senate_pages p LEFT JOIN (SELECT vote_key, count(*) AS n FROM senate_dedup GROUP BY vote_key) c
    USING (vote_key)
  WHERE NOT p.unavailable) t"""


# --- recodes and keys ------------------------------------------------------------------

HOUSE_BALLOTS_ALL = with_ctes(CURRENT_PAGES_CTE, HOUSE_PAGES_CTE, HOUSE_BALLOTS_CTE)
HOUSE_ROSTER_ALL = with_ctes(CURRENT_PAGES_CTE, HOUSE_ROSTER_CTE)

NORMALIZE_VOTE_SQL = HOUSE_BALLOTS_ALL + """
SELECT vote_key, ballot_pos, vote,
       CASE WHEN vote IN ('Yea', 'Aye') THEN 'Yes' WHEN vote = 'Nay' THEN 'No' ELSE vote END AS vote_clean
FROM house_ballots"""
PARTY_LETTER_SQL = HOUSE_BALLOTS_ALL + \
    "SELECT vote_key, ballot_pos, party, substr(party, 1, 1) AS party_letter FROM house_ballots"
STRIP_NAME_SUFFIX_SQL = HOUSE_BALLOTS_ALL + """
SELECT vote_key, ballot_pos, name,
       CASE WHEN strpos(name, ' (') > 0 THEN substr(name, 1, strpos(name, ' (') - 1) ELSE name END AS name_clean
FROM house_ballots"""
MEMBER_ID_FROM_LINK_SQL = with_ctes(CURRENT_PAGES_CTE, HOUSE_PAGES_CTE, HOUSE_BALLOTS_CTE, HOUSE_ROSTER_CTE) + r"""
SELECT 'ballot' AS source, vote_key, CAST(pos AS INTEGER) AS pos, href, replace(href, '/Members/', '') AS member_id
FROM (SELECT vote_key, pos,
             CASE WHEN regexp_matches(cells[1], '(?is)<a\b[^>]*?\bhref\s*=\s*"')
                  THEN regexp_extract(cells[1], '(?is)<a\b[^>]*?\bhref\s*=\s*"([^"]*)"', 1) END AS href
      FROM house_ballot_cells) b
UNION ALL
SELECT 'roster', NULL, roster_pos, profile_link, replace(profile_link, '/members/', '') FROM house_roster"""
STATE_FROM_LABEL_SQL = HOUSE_ROSTER_ALL + r"""
SELECT CAST(pos AS INTEGER) AS roster_pos, label,
       CASE WHEN strpos(label, ' (') > 0 THEN substr(label, 1, strpos(label, ' (') - 1) ELSE label END AS state
FROM (SELECT pos, regexp_replace(regexp_replace(cells[3], '<[^>]*>', '', 'g'), '^\s+|\s+$', '', 'g') AS label
      FROM house_roster_cells) t"""
SPLIT_MEMBER_NAME_SQL = HOUSE_ROSTER_ALL + \
    "SELECT roster_pos, representative, last_name, first_name FROM house_roster"
STATE_ABBREVIATION_SQL = HOUSE_ROSTER_ALL + """
SELECT r.roster_pos, r.state, coalesce(s.abbreviation, '') AS abbreviation
FROM house_roster r LEFT JOIN states s ON upper(r.state) = s.state_name"""

BALLOT_NAME_KEY_SQL = SENATE_ALL + "SELECT vote_key, ballot_pos, name, cleaned_name FROM senate_keyed"
ROSTER_NAME_KEYS_SQL = SENATE_ALL + \
    "SELECT roster_pos, full_name, last_name, full_key, surname_key FROM senate_roster_keys"
MATCH_FULL_NAME_SQL = SENATE_ALL + """
SELECT b.vote_key, b.ballot_pos, r.roster_pos, b.cleaned_name, r.id
FROM senate_keyed b LEFT JOIN senate_roster_keys r ON b.cleaned_name = r.full_key"""
MATCH_SURNAME_FALLBACK_SQL = SENATE_ALL + \
    "SELECT vote_key, ballot_pos, roster_pos, cleaned_name, id FROM senate_tier2"
SENATE_SUMMARY_ORDER_SQL = SENATE_ALL + """
SELECT vote_key, vote, CAST(row_number() OVER (PARTITION BY vote_key ORDER BY vote DESC) AS INTEGER) AS row_order
FROM senate_pivot"""

# --- House summary steps ---------------------------------------------------------------

HOUSE_ABSENT_FOLD_SQL = HOUSE_ALL + """
SELECT vote_key, CAST(row_pos AS INTEGER) AS row_pos, party, yes, no, present, not_voting,
       present + not_voting AS not_voting_present
FROM house_harmonized"""
MAJOR_PARTY_TOTAL_SQL = HOUSE_ALL + \
    "SELECT vote_key, Vote, Democratic, Republican, Democratic + Republican AS total FROM house_transposed"
HOUSE_SUMMARY_ORDER_SQL = HOUSE_ALL + """
SELECT vote_key, Vote, total,
       CAST(row_number() OVER (PARTITION BY vote_key ORDER BY total DESC NULLS LAST, Vote) AS INTEGER) AS row_order
FROM (SELECT t.vote_key, CASE WHEN t.Vote || ' ✓' = m.marked THEN t.Vote || ' ✓' ELSE t.Vote END AS Vote,
             t.Democratic + t.Republican AS total
      FROM house_transposed t LEFT JOIN house_marks m USING (vote_key)) s"""
ROSTER_MISS_RATE_SQL = HOUSE_ALL + """
SELECT vote_key, count(*) AS ballots, count(*) FILTER (WHERE NOT matched) AS missed,
       count(*) FILTER (WHERE external) AS external,
       CAST(count(*) FILTER (WHERE NOT matched) AS DOUBLE) / count(*) AS miss_share
FROM (SELECT vote_key, ballot_pos, bool_or(matched) AS matched, coalesce(bool_or(contains(id, '://')), false) AS external
      FROM house_enrich GROUP BY vote_key, ballot_pos) t
GROUP BY vote_key"""
HOUSE_TOTALS_VS_BALLOTS_SQL = HOUSE_ALL + """
, counted AS (
  SELECT h.vote_key, h.party, h.yes, h.no, h.present, h.not_voting,
         count(b.vote) FILTER (WHERE b.v = 'Yes') AS counted_yes,
         count(b.vote) FILTER (WHERE b.v = 'No') AS counted_no,
         count(b.vote) FILTER (WHERE b.v = 'Present') AS counted_present,
         count(b.vote) FILTER (WHERE b.v = 'Not Voting') AS counted_not_voting
  FROM house_harmonized h
  LEFT JOIN (SELECT vote_key, vote, substr(party, 1, 1) AS letter,
                    CASE WHEN vote IN ('Yea', 'Aye') THEN 'Yes' WHEN vote = 'Nay' THEN 'No' ELSE vote END AS v
             FROM house_ballots) b
    ON b.vote_key = h.vote_key AND (h.party = 'Totals' OR b.letter = substr(h.party, 1, 1))
  GROUP BY h.vote_key, h.row_pos, h.party, h.yes, h.no, h.present, h.not_voting)
SELECT vote_key, party, yes, no, present, not_voting, counted_yes, counted_no, counted_present, counted_not_voting,
       coalesce(yes = counted_yes AND no = counted_no AND present = counted_present
                AND not_voting = counted_not_voting, false) AS ok
FROM counted"""

# --- Senate reports ---------------------------------------------------------------------

SENATE_MATCH_TIER_STATS_SQL = SENATE_ALL + """
SELECT vote_key, count(*) AS ballots, count(*) FILTER (WHERE t1) AS tier1, count(*) FILTER (WHERE t2) AS tier2,
       count(*) FILTER (WHERE n = 1 AND with_id = 0) AS unmatched, count(*) FILTER (WHERE n >= 2) AS fanned_out,
       CAST(sum(n) AS BIGINT) AS rows
FROM (SELECT vote_key, ballot_pos, count(*) AS n, bool_or(match_tier = 1) AS t1,
             bool_or(match_tier = 2 AND id IS NOT NULL) AS t2, count(id) AS with_id
      FROM senate_enrich GROUP BY vote_key, ballot_pos) t
GROUP BY vote_key"""
SHARED_SURNAME_EXPOSURE_SQL = SENATE_ALL + """
SELECT vote_key, ballot_pos, count(*) AS members, list_sort(list(id)) AS ids
FROM senate_dedup WHERE id IS NOT NULL GROUP BY vote_key, ballot_pos HAVING count(*) >= 2"""
SENATE_STATE_DELEGATION_SPLIT_SQL = SENATE_ALL + """
SELECT vote_key, state, count(*) FILTER (WHERE vote = 'Yea') AS yea, count(*) FILTER (WHERE vote = 'Nay') AS nay
FROM senate_dedup WHERE id IS NOT NULL AND state IS NOT NULL GROUP BY vote_key, state
HAVING count(*) FILTER (WHERE vote = 'Yea') >= 1 AND count(*) FILTER (WHERE vote = 'Nay') >= 1"""

# --- outcomes --------------------------------------------------------------------------------

MARKS_CTE = """
, marks AS (SELECT * FROM house_marks UNION ALL SELECT * FROM senate_marks)"""

CLOSE_VOTES_SQL = BOTH_ALL + MARKS_CTE + """
SELECT vote_key, chamber, yes_votes, no_votes, abs(yes_votes - no_votes) AS margin
FROM marks WHERE yes_votes + no_votes > 0 AND abs(yes_votes - no_votes) <= 5"""
VOTE_OUTCOME_HISTORY_SQL = BOTH_ALL + MARKS_CTE + r"""
SELECT chamber, year, count(*) AS votes,
       count(*) FILTER (WHERE marked IN ('Yes ✓', 'Yea ✓')) AS yes_won,
       count(*) FILTER (WHERE marked IN ('No ✓', 'Nay ✓')) AS no_won,
       count(*) FILTER (WHERE marked IS NULL) AS unmarked
FROM (SELECT *, CASE WHEN chamber = 'house'
                     THEN CAST(regexp_extract(vote_key, '^house_vote_(\d+)_', 1) AS INTEGER)
                     ELSE 1787 + 2 * CAST(regexp_extract(vote_key, '^senate_vote_(\d+)_(\d+)_', 1) AS INTEGER)
                          + CAST(regexp_extract(vote_key, '^senate_vote_(\d+)_(\d+)_', 2) AS INTEGER) - 1 END AS year
      FROM marks) t
GROUP BY chamber, year"""
PARTY_UNITY_VOTES_SQL = BOTH_ALL + """
, sides AS (
  SELECT vote_key, 'house' AS chamber,
         max(CASE WHEN Vote = 'Yes' THEN Democratic END) AS dy, max(CASE WHEN Vote = 'No' THEN Democratic END) AS dn,
         max(CASE WHEN Vote = 'Yes' THEN Republican END) AS ry, max(CASE WHEN Vote = 'No' THEN Republican END) AS rn
  FROM house_transposed GROUP BY vote_key
  UNION ALL
  SELECT vote_key, 'senate',
         sum(CASE WHEN vote = 'Yea' THEN Democratic ELSE 0 END), sum(CASE WHEN vote = 'Nay' THEN Democratic ELSE 0 END),
         sum(CASE WHEN vote = 'Yea' THEN Republican ELSE 0 END), sum(CASE WHEN vote = 'Nay' THEN Republican ELSE 0 END)
  FROM senate_pivot GROUP BY vote_key)
SELECT vote_key, chamber, dem_side, rep_side,
       coalesce(dem_side IS NOT NULL AND rep_side IS NOT NULL AND dem_side <> rep_side, false) AS party_unity
FROM (SELECT vote_key, chamber,
             CASE WHEN dy > dn THEN 'yes' WHEN dy < dn THEN 'no' END AS dem_side,
             CASE WHEN ry > rn THEN 'yes' WHEN ry < rn THEN 'no' END AS rep_side
      FROM sides) t"""

# --- members ----------------------------------------------------------------------------------

POSITIONS_CTE = r"""
, positions AS (
  SELECT 'house' AS chamber, vote_key, id,
         CASE WHEN vote IN ('Yea', 'Aye') THEN 'Yes' WHEN vote = 'Nay' THEN 'No' ELSE vote END AS position,
         substr(party, 1, 1) AS party,
         CAST(floor((CAST(regexp_extract(vote_key, '^house_vote_(\d+)_', 1) AS INTEGER) - 1789) / 2) AS INTEGER) + 1
           AS congress
  FROM (SELECT *, row_number() OVER (PARTITION BY vote_key, id ORDER BY ballot_pos) AS rn
        FROM house_ballots WHERE id IS NOT NULL) t WHERE rn = 1
  UNION ALL
  SELECT 'senate', vote_key, id,
         CASE WHEN vote = 'Yea' THEN 'Yes' WHEN vote = 'Nay' THEN 'No' ELSE vote END, party,
         CAST(regexp_extract(vote_key, '^senate_vote_(\d+)_', 1) AS INTEGER)
  FROM senate_dedup WHERE id IS NOT NULL)"""

MEMBER_VOTE_RECORD_SQL = BOTH_ALL + POSITIONS_CTE + """
SELECT chamber, id, count(*) AS votes, count(*) FILTER (WHERE position = 'Yes') AS yes,
       count(*) FILTER (WHERE position = 'No') AS no, count(*) FILTER (WHERE position = 'Present') AS present,
       count(*) FILTER (WHERE position = 'Not Voting') AS not_voting
FROM positions GROUP BY chamber, id"""
ATTENDANCE_BY_CONGRESS_SQL = BOTH_ALL + POSITIONS_CTE + """
SELECT chamber, congress, id, count(*) AS votes, count(*) FILTER (WHERE position = 'Not Voting') AS not_voting,
       1 - CAST(count(*) FILTER (WHERE position = 'Not Voting') AS DOUBLE) / count(*) AS attendance
FROM positions GROUP BY chamber, congress, id"""
MEMBER_PARTY_LOYALTY_SQL = BOTH_ALL + POSITIONS_CTE + """
, sides AS (
  SELECT chamber, vote_key, party,
         CASE WHEN count(*) FILTER (WHERE position = 'Yes') > count(*) FILTER (WHERE position = 'No') THEN 'Yes'
              WHEN count(*) FILTER (WHERE position = 'Yes') < count(*) FILTER (WHERE position = 'No') THEN 'No'
         END AS side
  FROM positions WHERE party IS NOT NULL GROUP BY chamber, vote_key, party)
SELECT p.chamber, p.id, count(*) AS counted, count(*) FILTER (WHERE p.position = s.side) AS with_party,
       CAST(count(*) FILTER (WHERE p.position = s.side) AS DOUBLE) / count(*) AS loyalty
FROM positions p JOIN sides s ON s.chamber = p.chamber AND s.vote_key = p.vote_key AND s.party = p.party
WHERE p.position IN ('Yes', 'No') AND s.side IS NOT NULL
GROUP BY p.chamber, p.id"""
PARTY_SWITCHERS_SQL = HOUSE_BALLOTS_ALL + """
SELECT id, list_sort(list(DISTINCT substr(party, 1, 1))) AS parties, count(DISTINCT vote_key) AS votes
FROM house_ballots WHERE id IS NOT NULL AND party IS NOT NULL
GROUP BY id HAVING count(DISTINCT substr(party, 1, 1)) >= 2"""

# --- crawl history and state-aware matching ------------------------------------------

KINDED_FETCHES_CTE = r"""
kinded_fetches AS (
  SELECT DISTINCT fetch_id, url, fetched_at, html,
         CASE WHEN url = 'https://clerk.house.example/Members/ViewMemberList' THEN 'house_roster'
              WHEN url = 'https://www.senate.example/general/contact_information/senators_cfm.xml' THEN 'senate_roster'
              WHEN regexp_matches(url, '^https://clerk\.house\.example/Votes/\d{4}\d{3,}\?Page=2$') THEN 'house_vote'
              WHEN regexp_matches(url, '^https://www\.senate\.example/legislative/LIS/roll_call_votes/vote\d+/vote_\d+_\d+_\d{5,}\.htm$')
                THEN 'senate_vote'
              ELSE 'other' END AS kind
  FROM fetched_pages WHERE html IS NOT NULL AND (http_status IS NULL OR http_status = 200))"""

CRAWL_RUN_FRESHNESS_SQL = with_ctes(KINDED_FETCHES_CTE) + """
, probes AS (
  SELECT fetch_id, url, fetched_at, CASE kind WHEN 'house_vote' THEN 'house' ELSE 'senate' END AS chamber
  FROM kinded_fetches WHERE kind IN ('house_vote', 'senate_vote')),
snaps AS (
  SELECT fetch_id, fetched_at, CASE kind WHEN 'house_roster' THEN 'house' ELSE 'senate' END AS chamber
  FROM kinded_fetches WHERE kind IN ('house_roster', 'senate_roster'))
SELECT fetch_id, url, roster_fetch_id, lag_seconds FROM (
  SELECT p.fetch_id, p.url, s.fetch_id AS roster_fetch_id,
         CAST(floor((epoch_us(p.fetched_at) - epoch_us(s.fetched_at)) / 1000000) AS BIGINT) AS lag_seconds,
         row_number() OVER (PARTITION BY p.fetch_id ORDER BY s.fetched_at DESC NULLS LAST, s.fetch_id DESC NULLS LAST) AS rn
  FROM probes p LEFT JOIN snaps s ON s.chamber = p.chamber AND s.fetched_at <= p.fetched_at) t
WHERE rn = 1"""

REFETCH_BALLOT_CHANGES_SQL = with_ctes(KINDED_FETCHES_CTE) + r"""
, vote_fetches AS (
  SELECT fetch_id, url, fetched_at,
         printf('house_vote_%d_vote_%03d',
                TRY_CAST(regexp_extract(url, '/Votes/(\d{4})(\d{3,})\?Page=2$', 1) AS INTEGER),
                TRY_CAST(regexp_extract(url, '/Votes/(\d{4})(\d{3,})\?Page=2$', 2) AS INTEGER)) AS vote_key,
         regexp_extract_all(regexp_replace(html, '(?s)<!--.*?-->', '', 'g'), '(?is)<table\b.*?</table>') AS tabs,
         lag(fetch_id) OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) AS prev_fetch_id
  FROM kinded_fetches WHERE kind = 'house_vote'),
rws AS (
  SELECT fetch_id, vote_key,
         list_filter(list_transform(
             list_filter(regexp_extract_all(tabs[2], '(?is)<tr\b.*?</tr>'), lambda r, i: i > 1),
             lambda r: regexp_extract_all(r, '(?is)<td\b[^>]*>(.*?)</td>', 1)), lambda c: len(c) >= 6) AS rows_
  FROM vote_fetches WHERE len(tabs) >= 2),
cells AS (SELECT fetch_id, vote_key, unnest(rows_) AS c, unnest(generate_series(0, len(rows_) - 1)) AS pos FROM rws),
ballots AS (
  SELECT fetch_id, vote_key, id, arg_min(vote, pos) AS vote FROM (
    SELECT fetch_id, vote_key, pos,
           CASE WHEN regexp_matches(c[1], '(?is)<a\b[^>]*?\bhref\s*=\s*"')
                THEN replace(regexp_extract(c[1], '(?is)<a\b[^>]*?\bhref\s*=\s*"([^"]*)"', 1), '/Members/', '') END AS id,
           regexp_replace(regexp_replace(c[6], '<[^>]*>', '', 'g'), '^\s+|\s+$', '', 'g') AS vote
    FROM cells) t
  WHERE id IS NOT NULL GROUP BY fetch_id, vote_key, id)
SELECT n.vote_key, n.id, f.prev_fetch_id AS earlier_fetch_id, n.fetch_id AS later_fetch_id,
       o.vote AS old_vote, n.vote AS new_vote
FROM ballots n JOIN vote_fetches f ON f.fetch_id = n.fetch_id
JOIN ballots o ON o.fetch_id = f.prev_fetch_id AND o.id = n.id
WHERE o.vote <> n.vote"""

ROSTER_CHANGES_SQL = with_ctes(KINDED_FETCHES_CTE) + r"""
, snapshots AS (
  SELECT fetch_id, fetched_at, html, kind, CASE kind WHEN 'house_roster' THEN 'house' ELSE 'senate' END AS chamber,
         lag(fetch_id) OVER (PARTITION BY kind ORDER BY fetched_at, fetch_id) AS prev_fetch_id
  FROM kinded_fetches WHERE kind IN ('house_roster', 'senate_roster')),
house_rows AS (
  SELECT fetch_id, list_filter(regexp_extract_all(
           regexp_extract(regexp_replace(html, '(?s)<!--.*?-->', '', 'g'),
                          '(?is)<table\b[^>]*class="[^"]*\blibrary-table\b[^"]*"[^>]*>.*?</table>'),
           '(?is)<tr\b.*?</tr>'), lambda r, i: i > 1) AS rws
  FROM snapshots WHERE kind = 'house_roster'),
members AS (
  SELECT DISTINCT fetch_id, id FROM (
    SELECT fetch_id,
           CASE WHEN regexp_matches(rw, '(?is)<a\b[^>]*?\bhref\s*=\s*"')
                THEN replace(regexp_extract(rw, '(?is)<a\b[^>]*?\bhref\s*=\s*"([^"]*)"', 1), '/members/', '') END AS id
    FROM (SELECT fetch_id, unnest(rws) AS rw FROM house_rows) a
    UNION ALL
    SELECT fetch_id, nullif(regexp_extract(m, '(?s)<bioguide_id(?:\s[^>]*)?>(.*?)</bioguide_id>', 1), '')
    FROM (SELECT fetch_id, unnest(regexp_extract_all(html, '(?s)<member(?:\s[^>]*)?>(.*?)</member>', 1)) AS m
          FROM snapshots WHERE kind = 'senate_roster') b) t
  WHERE id IS NOT NULL)
SELECT s.chamber, s.fetch_id, s.fetched_at, m.id, 'added' AS change
FROM snapshots s JOIN members m ON m.fetch_id = s.fetch_id
WHERE s.prev_fetch_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM members p WHERE p.fetch_id = s.prev_fetch_id AND p.id = m.id)
UNION ALL
SELECT s.chamber, s.fetch_id, s.fetched_at, m.id, 'removed'
FROM snapshots s JOIN members m ON m.fetch_id = s.prev_fetch_id
WHERE NOT EXISTS (SELECT 1 FROM members n WHERE n.fetch_id = s.fetch_id AND n.id = m.id)"""

SENATE_STATE_AWARE_MATCH_SQL = SENATE_ALL + r"""
, labelled AS (
  SELECT *, regexp_extract(name, '\(([^)]*)\)', 1) AS inner_label FROM senate_keyed),
states_of AS (
  SELECT *, CASE WHEN contains(inner_label, '-')
                      AND upper(regexp_replace(regexp_extract(inner_label, '-([^-]*)$', 1), '^\s+|\s+$', '', 'g')) <> ''
                 THEN upper(regexp_replace(regexp_extract(inner_label, '-([^-]*)$', 1), '^\s+|\s+$', '', 'g')) END AS st
  FROM labelled),
aware_tier2 AS (
  SELECT b.vote_key, b.ballot_pos, r.roster_pos, 2 AS match_tier, b.vote, r.id, r.party
  FROM states_of b LEFT JOIN senate_roster_keys r
    ON b.cleaned_name = r.surname_key AND (b.st IS NULL OR r.state = b.st)
  WHERE NOT EXISTS (SELECT 1 FROM senate_tier1 t WHERE t.vote_key = b.vote_key AND t.ballot_pos = b.ballot_pos)),
aware AS (
  SELECT vote_key, ballot_pos, roster_pos, match_tier, vote, id, party FROM senate_tier1
  UNION ALL SELECT * FROM aware_tier2)
SELECT vote_key, id, ballot_pos, vote, party FROM (
  SELECT *, row_number() OVER (PARTITION BY vote_key, id ORDER BY match_tier, ballot_pos, roster_pos NULLS FIRST) AS rn
  FROM aware) t WHERE rn = 1"""

MEMBER_PAIRS_CTE = """
, yes_no AS (SELECT chamber, vote_key, id, position FROM positions WHERE position IN ('Yes', 'No')),
pairs AS (
  SELECT a.chamber, a.id AS id_a, b.id AS id_b, count(*) AS common,
         count(*) FILTER (WHERE a.position = b.position) AS agree
  FROM yes_no a JOIN yes_no b ON a.chamber = b.chamber AND a.vote_key = b.vote_key AND a.id < b.id
  GROUP BY a.chamber, a.id, b.id HAVING count(*) >= 10)"""

MEMBER_PAIR_AGREEMENT_SQL = BOTH_ALL + POSITIONS_CTE + MEMBER_PAIRS_CTE + """
SELECT chamber, id_a, id_b, common, agree, CAST(agree AS DOUBLE) / common AS agreement FROM pairs"""

MEMBER_SIMILARITY_COMPONENTS_SQL = "WITH RECURSIVE " + BOTH_ALL[len("WITH "):] + POSITIONS_CTE + MEMBER_PAIRS_CTE + """
, edges AS (
  SELECT chamber, id_a AS src, id_b AS dst FROM pairs WHERE CAST(agree AS DOUBLE) / common >= 0.95
  UNION ALL SELECT chamber, id_b, id_a FROM pairs WHERE CAST(agree AS DOUBLE) / common >= 0.95),
nodes AS (SELECT DISTINCT chamber, id FROM positions),
reach(chamber, id, other) AS (
  SELECT chamber, id, id FROM nodes
  UNION
  SELECT r.chamber, r.id, e.dst FROM reach r JOIN edges e ON e.chamber = r.chamber AND e.src = r.other),
labels AS (SELECT chamber, id, min(other) AS component FROM reach GROUP BY chamber, id)
SELECT l.chamber, l.id, l.component, s.size
FROM labels l JOIN (SELECT chamber, component, count(*) AS size FROM labels GROUP BY ALL) s USING (chamber, component)"""

HOUSE_PARTY_TOTALS_CTE = """
, totals_as_maps AS (
  SELECT vote_key, CAST(row_pos AS INTEGER) AS row_pos, party,
         map_from_entries(list_transform(
             list_filter(list_transform(headers, lambda h, i: {'k': h, 'i': i}),
                         lambda e: e.i > 1 AND e.k IS NOT NULL AND list_position(headers, e.k) = e.i
                                   AND e.i <= len(cells)),
             lambda e: {'k': e.k, 'v': TRY_CAST(cells[e.i] AS BIGINT)})) AS cells
  FROM house_totals)"""

HOUSE_PARTY_TOTALS_SQL = HOUSE_ALL + HOUSE_PARTY_TOTALS_CTE + "SELECT * FROM totals_as_maps"
HOUSE_MAJOR_PARTY_ROWS_SQL = HOUSE_ALL + HOUSE_PARTY_TOTALS_CTE + \
    "SELECT * FROM totals_as_maps WHERE row_pos NOT IN (2, 3)"
