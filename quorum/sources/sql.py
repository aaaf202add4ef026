"""Reference SQL (DuckDB dialect) stating what the extraction reports return.

These statements run over views named after the input tables (``fetched_pages``,
``vote_manifest``, ``publish_targets``). They are an independent, row-at-a-time
formulation used by the tests to check the Spark jobs; the Spark jobs do not use
them. Entity decoding is left out: DuckDB has no HTML decoder.
"""

from __future__ import annotations


# One current page per URL: latest usable fetch, ties to the larger fetch id.
CURRENT_PAGES_CTE = r"""
current_pages AS (
  SELECT url, fetch_id, fetched_at, http_status, html FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM fetched_pages
    WHERE html IS NOT NULL AND (http_status IS NULL OR http_status = 200)) t
  WHERE rn = 1)"""

HOUSE_PAGES_CTE = r"""
house_pages AS (
  SELECT url, fetch_id, fetched_at, html,
         printf('house_vote_%d_vote_%03d',
                TRY_CAST(regexp_extract(url, '/Votes/(\d{4})(\d{3,})\?Page=2$', 1) AS INTEGER),
                TRY_CAST(regexp_extract(url, '/Votes/(\d{4})(\d{3,})\?Page=2$', 2) AS INTEGER)) AS vote_key,
         regexp_extract_all(regexp_replace(html, '(?s)<!--.*?-->', '', 'g'), '(?is)<table\b.*?</table>') AS tabs
  FROM current_pages
  WHERE regexp_matches(url, '^https://clerk\.house\.example/Votes/\d{4}\d{3,}\?Page=2$'))"""

HOUSE_BALLOTS_CTE = r"""
house_ballot_rows AS (
  SELECT vote_key,
         list_filter(
           list_transform(
             list_filter(regexp_extract_all(tabs[2], '(?is)<tr\b.*?</tr>'), lambda r, i: i > 1),
             lambda r: regexp_extract_all(r, '(?is)<td\b[^>]*>(.*?)</td>', 1)),
           lambda c: len(c) >= 6) AS rws
  FROM house_pages WHERE len(tabs) >= 2),
house_ballot_cells AS (
  SELECT vote_key, unnest(rws) AS cells, unnest(generate_series(0, len(rws) - 1)) AS pos
  FROM house_ballot_rows),
house_ballots AS (
  SELECT vote_key, CAST(pos AS INTEGER) AS ballot_pos,
         regexp_replace(regexp_replace(cells[1], '<[^>]*>', '', 'g'), '^\s+|\s+$', '', 'g') AS name,
         CASE WHEN regexp_matches(cells[1], '(?is)<a\b[^>]*?\bhref\s*=\s*"')
              THEN replace(regexp_extract(cells[1], '(?is)<a\b[^>]*?\bhref\s*=\s*"([^"]*)"', 1), '/Members/', '')
         END AS id,
         regexp_replace(regexp_replace(cells[3], '<[^>]*>', '', 'g'), '^\s+|\s+$', '', 'g') AS party,
         regexp_replace(regexp_replace(cells[4], '<[^>]*>', '', 'g'), '^\s+|\s+$', '', 'g') AS state,
         regexp_replace(regexp_replace(cells[6], '<[^>]*>', '', 'g'), '^\s+|\s+$', '', 'g') AS vote
  FROM house_ballot_cells)"""

HOUSE_ROSTER_CTE = r"""
house_roster_rows AS (
  SELECT list_filter(
           regexp_extract_all(
             regexp_extract(regexp_replace(html, '(?s)<!--.*?-->', '', 'g'),
                            '(?is)<table\b[^>]*class="[^"]*\blibrary-table\b[^"]*"[^>]*>.*?</table>'),
             '(?is)<tr\b.*?</tr>'),
           lambda r, i: i > 1) AS rws
  FROM current_pages WHERE url = 'https://clerk.house.example/Members/ViewMemberList'),
house_roster_raw AS (
  SELECT unnest(rws) AS rw, unnest(generate_series(0, len(rws) - 1)) AS pos FROM house_roster_rows),
house_roster_cells AS (
  SELECT pos, rw,
         regexp_extract_all(rw, '(?is)<td\b[^>]*>(.*?)</td>', 1) AS cells,
         CASE WHEN regexp_matches(rw, '(?is)<span\b[^>]*\bdata-name\b[^>]*>.*?</span>')
              THEN regexp_replace(regexp_replace(
                     regexp_extract(rw, '(?is)<span\b[^>]*\bdata-name\b[^>]*>(.*?)</span>', 1),
                     '<[^>]*>', '', 'g'), '^\s+|\s+$', '', 'g')
              WHEN regexp_matches(rw, '(?is)<span\b[^>]*\bclass\s*=\s*"(?:[^"]*\s)?name(?:\s[^"]*)?"[^>]*>.*?</span>')
              THEN regexp_replace(regexp_replace(
                     regexp_extract(rw, '(?is)<span\b[^>]*\bclass\s*=\s*"(?:[^"]*\s)?name(?:\s[^"]*)?"[^>]*>(.*?)</span>', 1),
                     '<[^>]*>', '', 'g'), '^\s+|\s+$', '', 'g')
         END AS representative,
         CASE WHEN regexp_matches(rw, '(?is)<a\b[^>]*?\bhref\s*=\s*"')
              THEN regexp_extract(rw, '(?is)<a\b[^>]*?\bhref\s*=\s*"([^"]*)"', 1) END AS profile_link
  FROM house_roster_raw),
house_roster_text AS (
  SELECT pos, representative, profile_link,
         list_transform(cells, lambda c: array_to_string(list_transform(
             regexp_split_to_array(c, '<[^>]*>'),
             lambda p: regexp_replace(p, '^\s+|\s+$', '', 'g')), '')) AS txt
  FROM house_roster_cells),
states(state_name, abbreviation) AS (VALUES
  ('ALABAMA','AL'),('ALASKA','AK'),('ARIZONA','AZ'),('ARKANSAS','AR'),('CALIFORNIA','CA'),
  ('COLORADO','CO'),('CONNECTICUT','CT'),('DELAWARE','DE'),('FLORIDA','FL'),('GEORGIA','GA'),
  ('HAWAII','HI'),('IDAHO','ID'),('ILLINOIS','IL'),('INDIANA','IN'),('IOWA','IA'),
  ('KANSAS','KS'),('KENTUCKY','KY'),('LOUISIANA','LA'),('MAINE','ME'),('MARYLAND','MD'),
  ('MASSACHUSETTS','MA'),('MICHIGAN','MI'),('MINNESOTA','MN'),('MISSISSIPPI','MS'),
  ('MISSOURI','MO'),('MONTANA','MT'),('NEBRASKA','NE'),('NEVADA','NV'),('NEW HAMPSHIRE','NH'),
  ('NEW JERSEY','NJ'),('NEW MEXICO','NM'),('NEW YORK','NY'),('NORTH CAROLINA','NC'),
  ('NORTH DAKOTA','ND'),('OHIO','OH'),('OKLAHOMA','OK'),('OREGON','OR'),('PENNSYLVANIA','PA'),
  ('RHODE ISLAND','RI'),('SOUTH CAROLINA','SC'),('SOUTH DAKOTA','SD'),('TENNESSEE','TN'),
  ('TEXAS','TX'),('UTAH','UT'),('VERMONT','VT'),('VIRGINIA','VA'),('WASHINGTON','WA'),
  ('WEST VIRGINIA','WV'),('WISCONSIN','WI'),('WYOMING','WY')),
house_roster AS (
  SELECT CAST(pos AS INTEGER) AS roster_pos, representative,
         txt[2] AS party,
         CASE WHEN strpos(txt[3], ' (') > 0 THEN substr(txt[3], 1, strpos(txt[3], ' (') - 1) ELSE txt[3] END AS state,
         txt[4] AS district, profile_link,
         replace(profile_link, '/members/', '') AS id,
         CASE WHEN strpos(representative, ', ') > 0
              THEN substr(representative, 1, strpos(representative, ', ') - 1) ELSE representative END AS last_name,
         CASE WHEN strpos(representative, ', ') > 0
              THEN substr(representative, strpos(representative, ', ') + 2) END AS first_name
  FROM house_roster_text)"""

SENATE_VOTE_PAGES_CTE = r"""
senate_pages AS (
  SELECT url, fetch_id, fetched_at, html,
         printf('senate_vote_%d_%d_vote_%05d',
                TRY_CAST(regexp_extract(url, 'vote_(\d+)_(\d+)_(\d+)\.htm$', 1) AS INTEGER),
                TRY_CAST(regexp_extract(url, 'vote_(\d+)_(\d+)_(\d+)\.htm$', 2) AS INTEGER),
                TRY_CAST(regexp_extract(url, 'vote_(\d+)_(\d+)_(\d+)\.htm$', 3) AS INTEGER)) AS vote_key,
         coalesce(contains(regexp_extract(html, '(?is)<title\b[^>]*>(.*?)</title>', 1), 'Unavailable'), false)
           AS unavailable
  FROM current_pages
  WHERE regexp_matches(url, '^https://www\.senate\.example/legislative/LIS/roll_call_votes/vote\d+/vote_\d+_\d+_\d{5,}\.htm$'))"""

SENATE_BALLOTS_CTE = r"""
senate_lines AS (
  SELECT vote_key,
         list_filter(string_split(regexp_replace(
             regexp_extract(html, '(?is)<div\b[^>]*class="[^"]*newspaperDisplay_3column[^"]*"[^>]*>.*?<span\b[^>]*class="[^"]*contenttext[^"]*"[^>]*>(.*?)</span>', 1),
             '<[^>]*>', '', 'g'), chr(10)),
           lambda l: regexp_replace(l, '^\s+|\s+$', '', 'g') <> '') AS lines
  FROM senate_pages
  WHERE NOT unavailable
    AND regexp_matches(html, '(?is)<div\b[^>]*class="[^"]*newspaperDisplay_3column[^"]*"[^>]*>.*?<span\b[^>]*class="[^"]*contenttext[^"]*"[^>]*>.*?</span>')),
senate_line_rows AS (
  SELECT vote_key, unnest(lines) AS line, unnest(generate_series(0, len(lines) - 1)) AS pos FROM senate_lines),
senate_ballots AS (
  SELECT vote_key, CAST(pos AS INTEGER) AS ballot_pos,
         regexp_replace(string_split(line, ', ')[1], '^\s+|\s+$', '', 'g') AS name,
         regexp_replace(string_split(line, ', ')[2], '^\s+|\s+$', '', 'g') AS vote
  FROM senate_line_rows)"""

SENATE_ROSTER_CTE = r"""
senate_members AS (
  SELECT regexp_extract_all(html, '(?s)<member(?:\s[^>]*)?>(.*?)</member>', 1) AS ms
  FROM current_pages
  WHERE url = 'https://www.senate.example/general/contact_information/senators_cfm.xml'),
senate_member_rows AS (
  SELECT unnest(ms) AS m, unnest(generate_series(0, len(ms) - 1)) AS pos FROM senate_members),
senate_roster AS (
  SELECT CAST(pos AS INTEGER) AS roster_pos,
         nullif(regexp_extract(m, '(?s)<bioguide_id(?:\s[^>]*)?>(.*?)</bioguide_id>', 1), '') AS id,
         nullif(regexp_extract(m, '(?s)<member_full(?:\s[^>]*)?>(.*?)</member_full>', 1), '') AS full_name,
         nullif(regexp_extract(m, '(?s)<last_name(?:\s[^>]*)?>(.*?)</last_name>', 1), '') AS last_name,
         nullif(regexp_extract(m, '(?s)<first_name(?:\s[^>]*)?>(.*?)</first_name>', 1), '') AS first_name,
         nullif(regexp_extract(m, '(?s)<party(?:\s[^>]*)?>(.*?)</party>', 1), '') AS party,
         nullif(regexp_extract(m, '(?s)<state(?:\s[^>]*)?>(.*?)</state>', 1), '') AS state
  FROM senate_member_rows)"""

VALID_REQUESTS_CTE = r"""
requests AS (
  SELECT *, lower(trim(chamber)) AS c,
         CASE WHEN lower(trim(chamber)) NOT IN ('house', 'senate') OR chamber IS NULL THEN 'unknown_chamber'
              WHEN vote_number IS NULL THEN 'missing_vote_number'
              WHEN lower(trim(chamber)) = 'house' AND year IS NULL THEN 'missing_year'
              WHEN lower(trim(chamber)) = 'senate' AND (congress IS NULL OR session IS NULL) THEN 'missing_session'
         END AS reason
  FROM vote_manifest),
votes AS (
  SELECT CASE WHEN c = 'house' THEN printf('house_vote_%d_vote_%03d', year, vote_number)
              ELSE printf('senate_vote_%d_%d_vote_%05d', congress, session, vote_number) END AS vote_key,
         c AS chamber,
         CASE WHEN c = 'house' THEN year END AS year,
         CASE WHEN c = 'senate' THEN congress END AS congress,
         CASE WHEN c = 'senate' THEN session END AS session,
         vote_number,
         CASE WHEN c = 'house' THEN printf('https://clerk.house.example/Votes/%d%03d?Page=2', year, vote_number)
              ELSE printf('https://www.senate.example/legislative/LIS/roll_call_votes/vote%d%d/vote_%d_%d_%05d.htm',
                          congress, session, congress, session, vote_number) END AS url,
         min(requested_at) AS first_requested_at, count(*) AS requests
  FROM requests WHERE reason IS NULL
  GROUP BY ALL)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


HOUSE_BALLOTS_SQL = with_ctes(CURRENT_PAGES_CTE, HOUSE_PAGES_CTE, HOUSE_BALLOTS_CTE) + \
    "SELECT vote_key, ballot_pos, name, id, party, state, vote FROM house_ballots"

HOUSE_ROSTER_SQL = with_ctes(CURRENT_PAGES_CTE, HOUSE_ROSTER_CTE) + r"""
SELECT r.roster_pos, r.representative, r.party, r.state, r.district, r.profile_link, r.id,
       r.last_name, r.first_name, coalesce(s.abbreviation, '') AS abbreviation
FROM house_roster r LEFT JOIN states s ON upper(r.state) = s.state_name"""

SENATE_ROSTER_SQL = with_ctes(CURRENT_PAGES_CTE, SENATE_ROSTER_CTE) + \
    "SELECT roster_pos, id, full_name, last_name, first_name, party, state FROM senate_roster"

SENATE_BALLOTS_SQL = with_ctes(CURRENT_PAGES_CTE, SENATE_VOTE_PAGES_CTE, SENATE_BALLOTS_CTE) + \
    "SELECT vote_key, ballot_pos, name, vote FROM senate_ballots"

SENATE_AVAILABLE_PAGES_SQL = with_ctes(CURRENT_PAGES_CTE, SENATE_VOTE_PAGES_CTE) + \
    "SELECT vote_key, url, fetch_id, fetched_at FROM senate_pages WHERE NOT unavailable"

MANIFEST_VALIDATION_SQL = with_ctes(VALID_REQUESTS_CTE) + """
SELECT chamber, year, congress, session, vote_number, requested_at, source, reason
FROM requests WHERE reason IS NOT NULL"""

ROLLCALL_MANIFEST_SQL = with_ctes(VALID_REQUESTS_CTE) + "SELECT * FROM votes"

PAGE_STORE_UPSERT_SQL = with_ctes(CURRENT_PAGES_CTE) + """
SELECT c.url, c.fetch_id, c.fetched_at, c.http_status, c.html, f.fetches
FROM current_pages c
JOIN (SELECT url, count(DISTINCT fetch_id) AS fetches FROM fetched_pages GROUP BY url) f USING (url)"""

MISSING_PAGES_BACKLOG_SQL = with_ctes(VALID_REQUESTS_CTE, CURRENT_PAGES_CTE) + r"""
SELECT v.vote_key, v.url,
       CASE WHEN a.attempts IS NULL THEN 'never_fetched'
            WHEN c.url IS NULL THEN 'only_failed'
            ELSE 'unavailable' END AS reason,
       coalesce(a.attempts, 0) AS attempts, a.last_attempt_at
FROM votes v
LEFT JOIN (SELECT url, count(DISTINCT fetch_id) AS attempts, max(fetched_at) AS last_attempt_at
           FROM fetched_pages GROUP BY url) a USING (url)
LEFT JOIN current_pages c USING (url)
WHERE a.attempts IS NULL OR c.url IS NULL
   OR (v.chamber = 'senate'
       AND coalesce(contains(regexp_extract(c.html, '(?is)<title\b[^>]*>(.*?)</title>', 1), 'Unavailable'), false))"""

PUBLISH_LAYOUT_SQL = with_ctes(VALID_REQUESTS_CTE) + r"""
, targets AS (
  SELECT target_name, base_uri, lower(trim(chamber)) AS tc, unnest(list_distinct(formats)) AS format
  FROM publish_targets WHERE enabled AND base_uri IS NOT NULL)
SELECT v.vote_key, t.target_name, k.kind, t.format,
       (CASE WHEN suffix(t.base_uri, '/') THEN t.base_uri ELSE t.base_uri || '/' END)
       || (CASE WHEN k.kind = 'roll_call' THEN v.vote_key
                ELSE regexp_replace(v.vote_key, 'vote', 'partisan_summary') END)
       || '.' || t.format AS path
FROM votes v
JOIN targets t ON t.tc = v.chamber OR t.tc = 'any'
CROSS JOIN (VALUES ('roll_call'), ('summary')) k(kind)
WHERE t.format IN ('csv', 'json')"""

PAGE_VALIDATION_SQL = with_ctes(CURRENT_PAGES_CTE) + r"""
, fetches AS (
  SELECT fetch_id, url, http_status, html FROM (
    SELECT *, row_number() OVER (PARTITION BY fetch_id ORDER BY url) AS rn FROM fetched_pages) t WHERE rn = 1),
kinded AS (
  SELECT *,
         CASE WHEN url = 'https://clerk.house.example/Members/ViewMemberList' THEN 'house_roster'
              WHEN url = 'https://www.senate.example/general/contact_information/senators_cfm.xml' THEN 'senate_roster'
              WHEN regexp_matches(url, '^https://clerk\.house\.example/Votes/\d{4}\d{3,}\?Page=2$') THEN 'house_vote'
              WHEN regexp_matches(url, '^https://www\.senate\.example/legislative/LIS/roll_call_votes/vote\d+/vote_\d+_\d+_\d{5,}\.htm$')
                THEN 'senate_vote'
              ELSE 'other' END AS kind,
         regexp_extract_all(regexp_replace(html, '(?s)<!--.*?-->', '', 'g'), '(?is)<table\b.*?</table>') AS tabs
  FROM fetches)
SELECT k.fetch_id, k.url, k.kind,
       CASE WHEN k.html IS NULL OR (k.http_status IS NOT NULL AND k.http_status <> 200) THEN 'failed'
            WHEN k.kind = 'senate_vote'
                 AND coalesce(contains(regexp_extract(k.html, '(?is)<title\b[^>]*>(.*?)</title>', 1), 'Unavailable'), false)
              THEN 'unavailable'
            WHEN k.kind = 'house_vote' AND len(k.tabs) < 2 THEN 'no_ballot_table'
            WHEN k.kind = 'senate_vote'
                 AND NOT regexp_matches(k.html, '(?is)<div\b[^>]*\bclass\s*=\s*"(?:[^"]*\s)?newspaperDisplay_3column(?:\s[^"]*)?"')
              THEN 'no_ballots'
       END AS issue,
       CAST(CASE WHEN k.kind = 'house_vote' AND k.html IS NOT NULL AND len(k.tabs) >= 2
                 THEN len(list_filter(list_filter(regexp_extract_all(k.tabs[2], '(?is)<tr\b.*?</tr>'), lambda r, i: i > 1),
                                      lambda r: len(regexp_extract_all(r, '(?is)<td\b[^>]*>(.*?)</td>', 1)) < 6))
                 ELSE 0 END AS INTEGER) AS short_rows,
       c.fetch_id IS NOT NULL AS is_current
FROM kinded k LEFT JOIN current_pages c ON c.fetch_id = k.fetch_id"""
