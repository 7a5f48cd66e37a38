"""DuckDB SQL stating what the jobs in ``plans.jobs`` return.

Written independently of the Spark code (exact ``DISTINCT`` instead of row
hashes, ``strptime`` instead of timestamp parts, set operations instead of
windows where possible), over the input tables registered as views under
their own names. Each ``*_SQL`` constant is named for what it computes.
"""

from __future__ import annotations

from stormkeep.functions.datetimes import MONTH_NUMBERS

RELEASE_RE = r"_([a-z]+)-ftp_v1\.0_d([0-9]{4})_c([0-9]{8})\.csv\.gz$"
EVENT_RE = r"[0-9]{2}-[A-Za-z]{3}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
FATALITY_RE = r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?"
DAY_RE = r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"
NUMBER_RE = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *"


def month_sql(text: str) -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in MONTH_NUMBERS.items())
    return f"(CASE lower(substr(trim({text}), 1, 3)) {whens} END)"


def event_ts_sql(c: str) -> str:
    yy = f"substr({c}, 8, 2)"
    text = (f"(CASE WHEN CAST({yy} AS INTEGER) > 30 THEN '19' ELSE '20' END) || {yy} || '-' || "
            f"{month_sql(f'substr({c}, 4, 3)')} || '-' || substr({c}, 1, 2) || ' ' || substr({c}, 11, 8)")
    return (f"(CASE WHEN regexp_full_match({c}, '{EVENT_RE}') "
            f"THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S') END)")


def fatality_ts_sql(c: str) -> str:
    def g(i):
        return f"regexp_extract({c}, '^{FATALITY_RE}$', {i})"
    text = (f"{g(3)} || '-' || lpad({g(1)}, 2, '0') || '-' || lpad({g(2)}, 2, '0') || ' ' || "
            f"lpad({g(4)}, 2, '0') || ':' || {g(5)} || ':' || coalesce(nullif({g(7)}, ''), '00')")
    return (f"(CASE WHEN regexp_full_match({c}, '{FATALITY_RE}') AND {g(3)} <> '0000' "
            f"THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S') END)")


def fatality_day_sql(c: str) -> str:
    head = f"split_part({c}, ' ', 1)"

    def g(i):
        return f"regexp_extract({head}, '^{DAY_RE}$', {i})"
    text = f"{g(3)} || '-' || lpad({g(1)}, 2, '0') || '-' || lpad({g(2)}, 2, '0')"
    return (f"(CASE WHEN regexp_full_match({head}, '{DAY_RE}') AND {g(3)} <> '0000' "
            f"THEN CAST(try_strptime({text}, '%Y-%m-%d') AS DATE) END)")


def amount_sql(c: str) -> str:
    def number(t):
        v = f"round(TRY_CAST(trim({t}) AS DECIMAL(38,12)), 2)"
        return v, f"(regexp_full_match({t}, '{NUMBER_RE}') AND abs({v}) < 1000)"
    body = f"left({c}, length({c}) - 1)"
    sv, sok = number(body)
    pv, pok = number(c)
    mult = f"(CASE right({c}, 1) WHEN 'K' THEN 1000 WHEN 'M' THEN 1000000 WHEN 'B' THEN 1000000000 END)"
    return (f"(CASE WHEN {c} IS NULL THEN CAST(0 AS DECIMAL(18,2)) "
            f"WHEN right({c}, 1) IN ('K', 'M', 'B') THEN "
            f"(CASE WHEN {sok} THEN CAST({sv} * {mult} AS DECIMAL(18,2)) END) "
            f"WHEN {pok} THEN CAST({pv} AS DECIMAL(18,2)) END)")


def ym_year_sql(c: str) -> str:
    return f"(CASE WHEN regexp_full_match(substr({c}, 1, 4), '[0-9]{{4}}') THEN CAST(substr({c}, 1, 4) AS INTEGER) END)"


def date_key_sql(ym: str, day: str) -> str:
    return f"({ym} || (CASE WHEN length({day}) = 1 THEN '0' || {day} ELSE {day} END))"


MANIFEST_CTES = f"""
listed AS (
  SELECT path, split_part(path, '/', 1) AS zone, split_part(path, '/', 2) AS folder,
         split_part(path, '/', 3) AS file_name, length, modified
  FROM lake_files
  WHERE len(string_split(path, '/')) = 3 AND split_part(path, '/', 1) <> ''
    AND split_part(path, '/', 2) <> '' AND split_part(path, '/', 3) <> ''
),
parsed AS (
  SELECT zone, path, file_name,
         nullif(regexp_extract(file_name, '{RELEASE_RE}', 1), '') AS tbl,
         regexp_extract(file_name, '{RELEASE_RE}', 2) AS yr,
         CAST(try_strptime(nullif(regexp_extract(file_name, '{RELEASE_RE}', 3), ''), '%Y%m%d') AS DATE) AS cdate
  FROM listed
),
manifest AS (
  SELECT zone, path, file_name,
         CASE WHEN tbl IS NOT NULL AND cdate IS NOT NULL THEN tbl END AS table_name,
         CASE WHEN tbl IS NOT NULL AND cdate IS NOT NULL THEN CAST(yr AS INTEGER) END AS data_year,
         CASE WHEN tbl IS NOT NULL AND cdate IS NOT NULL THEN cdate END AS created,
         (tbl IS NOT NULL AND cdate IS NOT NULL) AS is_release
  FROM parsed
),
selected AS (
  SELECT * FROM manifest
  WHERE is_release AND table_name IN ('details', 'fatalities') AND data_year >= 1950
),
current_rel AS (
  SELECT * FROM selected
  QUALIFY row_number() OVER (PARTITION BY table_name, data_year
                             ORDER BY created DESC, (zone <> 'allfiles'), path) = 1
)"""

LOADED_CTES = MANIFEST_CTES + """,
d_scope AS (
  SELECT * FROM storm_details
  WHERE source_file IN (SELECT path FROM current_rel WHERE table_name = 'details')
),
d_distinct AS (SELECT DISTINCT * FROM d_scope WHERE EVENT_ID IS NOT NULL),
d_good AS (
  SELECT source_file, EVENT_ID FROM d_distinct GROUP BY source_file, EVENT_ID HAVING count(*) = 1
),
loaded_details AS (
  SELECT CAST(regexp_extract(d.source_file, '_d([0-9]{4})_c[0-9]{8}\\.csv\\.gz$', 1) AS INTEGER) AS data_year, d.*
  FROM d_distinct d SEMI JOIN d_good g ON d.source_file = g.source_file AND d.EVENT_ID = g.EVENT_ID
),
f_scope AS (
  SELECT * FROM storm_fatalities
  WHERE source_file IN (SELECT path FROM current_rel WHERE table_name = 'fatalities')
),
f_distinct AS (SELECT DISTINCT * FROM f_scope WHERE FATALITY_ID IS NOT NULL AND EVENT_ID IS NOT NULL),
f_good AS (
  SELECT source_file, FATALITY_ID, EVENT_ID FROM f_distinct
  GROUP BY source_file, FATALITY_ID, EVENT_ID HAVING count(*) = 1
),
loaded_fatalities AS (
  SELECT CAST(regexp_extract(f.source_file, '_d([0-9]{4})_c[0-9]{8}\\.csv\\.gz$', 1) AS INTEGER) AS data_year, f.*
  FROM f_distinct f SEMI JOIN f_good g
    ON f.source_file = g.source_file AND f.FATALITY_ID = g.FATALITY_ID AND f.EVENT_ID = g.EVENT_ID
)"""

CURATED_CTES = LOADED_CTES + f""",
curated_details AS (
  SELECT {event_ts_sql('BEGIN_DATE_TIME')} AS BEGIN_TIMESTAMP,
         {event_ts_sql('END_DATE_TIME')} AS END_TIMESTAMP,
         EPISODE_ID, EVENT_ID, STATE, CZ_NAME AS LOCALITY, EVENT_TYPE,
         CAST(DEATHS_DIRECT + DEATHS_INDIRECT AS INTEGER) AS DEATHS,
         CAST(INJURIES_DIRECT + INJURIES_INDIRECT AS INTEGER) AS INJURIES,
         {amount_sql('DAMAGE_PROPERTY')} AS DAMAGED_PROPERTY,
         {amount_sql('DAMAGE_CROPS')} AS DAMAGED_CROPS,
         BEGIN_LAT, BEGIN_LON, END_LAT, END_LON,
         CAST(year({event_ts_sql('BEGIN_DATE_TIME')}) AS INTEGER) AS year
  FROM loaded_details
),
fixes AS (SELECT EVENT_ID, min(FATALITY_DATE) AS fixed FROM fatality_corrections GROUP BY EVENT_ID),
corrected_fatalities AS (
  SELECT f.* REPLACE (coalesce(x.fixed, f.FATALITY_DATE) AS FATALITY_DATE), x.fixed IS NOT NULL AS corrected
  FROM loaded_fatalities f LEFT JOIN fixes x ON f.EVENT_ID = x.EVENT_ID
),
curated_fatalities AS (
  SELECT {fatality_ts_sql('FATALITY_DATE')} AS FATALITY_TIMESTAMP,
         FAT_YEARMONTH, FAT_DAY, FAT_TIME, FATALITY_ID, EVENT_ID, FATALITY_TYPE, FATALITY_DATE,
         FATALITY_AGE, FATALITY_SEX, FATALITY_LOCATION, EVENT_YEARMONTH,
         CAST(year({fatality_ts_sql('FATALITY_DATE')}) AS INTEGER) AS year
  FROM corrected_fatalities
)"""


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}"


LIST_LAKE_SQL = _with(MANIFEST_CTES, "SELECT path, zone, folder, file_name, length, modified FROM listed")
BUILD_MANIFEST_SQL = _with(MANIFEST_CTES, "SELECT * FROM manifest")
SELECT_RELEASES_SQL = _with(MANIFEST_CTES, "SELECT * FROM selected")
LATEST_RELEASES_SQL = _with(MANIFEST_CTES, """
SELECT zone, table_name, data_year, path, file_name, created,
       count(*) OVER (PARTITION BY zone, table_name, data_year) AS n_files
FROM selected
QUALIFY row_number() OVER (PARTITION BY zone, table_name, data_year ORDER BY created DESC, path) = 1""")

REFRESH_PLAN_SQL = _with(MANIFEST_CTES, """,
held AS (SELECT table_name, data_year, max(created) AS held_created FROM selected
         WHERE zone = 'allfiles' GROUP BY ALL),
landed AS (
  SELECT table_name, data_year, file_name, created AS landed_created,
         count(*) OVER (PARTITION BY table_name, data_year) AS n_landed
  FROM selected WHERE zone = 'newfiles'
  QUALIFY row_number() OVER (PARTITION BY table_name, data_year ORDER BY created DESC, file_name) = 1
)
SELECT l.table_name, l.data_year,
       CASE WHEN h.held_created IS NULL THEN 'add'
            WHEN l.landed_created > h.held_created THEN 'replace' ELSE 'ignore' END AS action,
       CASE WHEN h.held_created IS NULL OR l.landed_created > h.held_created THEN l.file_name END AS file_name,
       h.held_created, l.landed_created, l.n_landed
FROM landed l LEFT JOIN held h USING (table_name, data_year)""")

YEAR_COVERAGE_SQL = _with(MANIFEST_CTES, """
SELECT t.table_name, t.data_year, count(s.path) AS files,
       CASE count(s.path) WHEN 0 THEN 'missing' WHEN 1 THEN 'ok' ELSE 'doubled' END AS status
FROM (SELECT table_name, CAST(unnest(range(1950, 2027)) AS INTEGER) AS data_year
      FROM (VALUES ('details'), ('fatalities')) v(table_name)) t
LEFT JOIN selected s ON s.zone = 'allfiles' AND s.table_name = t.table_name AND s.data_year = t.data_year
GROUP BY ALL""")

PROMOTE_NEW_SQL = _with(MANIFEST_CTES, """
SELECT DISTINCT 'allfiles/' || table_name || '/' || file_name AS path, file_name, table_name, data_year, created,
       'kept' AS origin
FROM selected a WHERE zone = 'allfiles'
  AND NOT EXISTS (SELECT 1 FROM selected l WHERE l.zone = 'newfiles'
                  AND l.table_name = a.table_name AND l.file_name = a.file_name)
UNION ALL
SELECT DISTINCT 'allfiles/' || table_name || '/' || file_name, file_name, table_name, data_year, created, 'promoted'
FROM selected WHERE zone = 'newfiles'""")

PROMOTE_REVISIONS_SQL = _with(MANIFEST_CTES, """,
held AS (SELECT table_name, data_year, max(created) AS held_created FROM selected
         WHERE zone = 'allfiles' GROUP BY ALL),
newest AS (
  SELECT table_name, data_year, file_name, created FROM selected WHERE zone = 'newfiles'
  QUALIFY row_number() OVER (PARTITION BY table_name, data_year ORDER BY created DESC, file_name) = 1
),
revised AS (SELECT n.* FROM newest n JOIN held h USING (table_name, data_year) WHERE n.created > h.held_created)
SELECT DISTINCT 'allfiles/' || a.table_name || '/' || a.file_name AS path, a.file_name, a.table_name, a.data_year,
       a.created, 'kept' AS origin
FROM selected a WHERE a.zone = 'allfiles'
  AND NOT EXISTS (SELECT 1 FROM revised r WHERE r.table_name = a.table_name AND r.data_year = a.data_year)
UNION ALL
SELECT 'allfiles/' || table_name || '/' || file_name, file_name, table_name, data_year, created, 'promoted'
FROM revised""")

LINKS_CTE = """
links AS (
  SELECT page_id, url, fetched_at, href, url || '/' || href AS link
  FROM (SELECT page_id, url, fetched_at,
               unnest(regexp_extract_all(html, '(?i)<a\\s+(?:[^>]*?\\s)?href\\s*=\\s*"([^"]*)"', 1)) AS href
        FROM index_pages)
)"""

EXTRACT_LINKS_SQL = _with(LINKS_CTE, "SELECT * FROM links")

PUBLISHER_CTES = LINKS_CTE + f""",
rel_links AS (
  SELECT *, regexp_extract(href, '{RELEASE_RE}', 1) AS tname,
         CAST(try_strptime(nullif(regexp_extract(href, '{RELEASE_RE}', 3), ''), '%Y%m%d') AS DATE) AS cdate,
         regexp_extract(href, '{RELEASE_RE}', 2) AS yr
  FROM links
),
good_links AS (SELECT * FROM rel_links WHERE cdate IS NOT NULL AND tname IN ('details', 'fatalities')),
latest_page AS (
  SELECT page_id FROM good_links GROUP BY page_id, fetched_at
  ORDER BY fetched_at DESC, page_id DESC LIMIT 1
),
published AS (
  SELECT DISTINCT href AS file_name, link, tname AS table_name, CAST(yr AS INTEGER) AS data_year,
         cdate AS created, fetched_at
  FROM good_links WHERE page_id = (SELECT page_id FROM latest_page)
)"""

PUBLISHER_RELEASES_SQL = _with(PUBLISHER_CTES, "SELECT * FROM published")

NEW_RELEASES_SQL = _with(MANIFEST_CTES + "," + PUBLISHER_CTES, """
SELECT file_name, table_name, data_year, created FROM published p
WHERE NOT EXISTS (SELECT 1 FROM selected s WHERE s.zone = 'allfiles'
                  AND s.table_name = p.table_name AND s.data_year = p.data_year)""")

REVISED_RELEASES_SQL = _with(MANIFEST_CTES + "," + PUBLISHER_CTES, """
SELECT p.file_name, p.table_name, p.data_year, p.created, h.held_created
FROM published p JOIN (SELECT table_name, data_year, max(created) AS held_created FROM selected
                       WHERE zone = 'allfiles' GROUP BY ALL) h USING (table_name, data_year)
WHERE p.created > h.held_created""")

LOADED_DETAILS_SQL = _with(LOADED_CTES, "SELECT * FROM loaded_details")
LOADED_FATALITIES_SQL = _with(LOADED_CTES, "SELECT * FROM loaded_fatalities")
COUNT_DETAILS_SQL = _with(LOADED_CTES, "SELECT count(*) AS row_count FROM loaded_details")
COUNT_FATALITIES_SQL = _with(LOADED_CTES, "SELECT count(*) AS row_count FROM loaded_fatalities")
EVENTS_BY_STATE_SQL = _with(LOADED_CTES, "SELECT STATE, count(*) AS event_count FROM loaded_details GROUP BY STATE")
BUSIEST_YEARS_SQL = _with(LOADED_CTES, f"""
SELECT {ym_year_sql('BEGIN_YEARMONTH')} AS ym_year, count(*) AS event_count FROM loaded_details GROUP BY 1""")
FATALITIES_BY_TYPE_SQL = _with(LOADED_CTES, """
SELECT FATALITY_TYPE, count(*) AS fatality_count FROM loaded_fatalities GROUP BY FATALITY_TYPE""")

READ_DETAILS_SQL = _with(MANIFEST_CTES, """
SELECT s.source_file, m.data_year, m.created, s.* EXCLUDE (source_file)
FROM storm_details s JOIN selected m ON s.source_file = m.path AND m.table_name = 'details'""")

CURATE_DETAILS_SQL = _with(CURATED_CTES, "SELECT * FROM curated_details")
CURATE_FATALITIES_SQL = _with(CURATED_CTES, "SELECT * FROM curated_fatalities")
EVENTS_BY_YEAR_SQL = _with(CURATED_CTES, "SELECT year, count(*) AS event_count FROM curated_details GROUP BY year")
EVENTS_BY_YEAR_STATE_TYPE_SQL = _with(CURATED_CTES, """
SELECT year, STATE, EVENT_TYPE, count(*) AS event_count FROM curated_details GROUP BY ALL""")
DISTINCT_EVENT_TYPES_SQL = _with(CURATED_CTES, """
SELECT count(*) AS type_count FROM (SELECT DISTINCT EVENT_TYPE FROM curated_details)""")
COUNT_EVENT_TYPES_SQL = _with(CURATED_CTES, "SELECT count(DISTINCT EVENT_TYPE) AS type_count FROM curated_details")
CASUALTIES_BY_YEAR_SQL = _with(CURATED_CTES, """
SELECT year, count(*) AS events, CAST(coalesce(sum(DEATHS), 0) AS BIGINT) AS deaths,
       CAST(coalesce(sum(INJURIES), 0) AS BIGINT) AS injuries
FROM curated_details GROUP BY year""")
DAMAGE_BY_YEAR_SQL = _with(CURATED_CTES, """
SELECT year, CAST(coalesce(sum(DAMAGED_PROPERTY), 0) AS DECIMAL(38,2)) AS property,
       CAST(coalesce(sum(DAMAGED_CROPS), 0) AS DECIMAL(38,2)) AS crops,
       count(*) FILTER (WHERE DAMAGED_PROPERTY IS NULL OR DAMAGED_CROPS IS NULL) AS undecoded_rows
FROM curated_details GROUP BY year""")

PARSE_EVENT_TIMES_SQL = _with(LOADED_CTES, f"""
SELECT data_year, EVENT_ID, {event_ts_sql('BEGIN_DATE_TIME')} AS BEGIN_TIMESTAMP,
       {event_ts_sql('END_DATE_TIME')} AS END_TIMESTAMP FROM loaded_details""")


def _yy(c):
    return (f"(CASE WHEN regexp_full_match(substr({c}, 8, 2), '[0-9]{{2}}') THEN "
            f"CAST(substr({c}, 8, 2) AS INTEGER) + CASE WHEN CAST(substr({c}, 8, 2) AS INTEGER) > 30 "
            f"THEN 1900 ELSE 2000 END END)")


EXPAND_YEARS_SQL = _with(LOADED_CTES, f"""
SELECT data_year, EVENT_ID, {_yy('BEGIN_DATE_TIME')} AS begin_year, {_yy('END_DATE_TIME')} AS end_year
FROM loaded_details""")
NORMALIZE_MONTHS_SQL = _with(LOADED_CTES, f"""
SELECT data_year, EVENT_ID, {month_sql('MONTH_NAME')} AS month_num,
       {month_sql('substr(BEGIN_DATE_TIME, 4, 3)')} AS begin_month_num FROM loaded_details""")
MONTH_NUMBER_SQL_SQL = f"""
SELECT input, CASE WHEN input IS NULL THEN '' ELSE {month_sql('input')} END AS result
FROM (SELECT MONTH_NAME AS input FROM storm_details
      UNION SELECT substr(BEGIN_DATE_TIME, 4, 3) FROM storm_details)"""
DECODE_DAMAGE_SQL = _with(LOADED_CTES, f"""
SELECT data_year, EVENT_ID, {amount_sql('DAMAGE_PROPERTY')} AS DAMAGED_PROPERTY,
       {amount_sql('DAMAGE_CROPS')} AS DAMAGED_CROPS FROM loaded_details""")
CASUALTY_TOTALS_SQL = _with(LOADED_CTES, """
SELECT data_year, EVENT_ID, CAST(DEATHS_DIRECT + DEATHS_INDIRECT AS INTEGER) AS DEATHS,
       CAST(INJURIES_DIRECT + INJURIES_INDIRECT AS INTEGER) AS INJURIES FROM loaded_details""")
PARSE_FATALITY_TIMES_SQL = _with(LOADED_CTES, f"""
SELECT data_year, FATALITY_ID, EVENT_ID, {fatality_ts_sql('FATALITY_DATE')} AS FATALITY_TIMESTAMP
FROM loaded_fatalities""")
DATE_KEYS_SQL = _with(LOADED_CTES, f"""
SELECT data_year, EVENT_ID, {date_key_sql('BEGIN_YEARMONTH', 'BEGIN_DAY')} AS BEGIN_DATE,
       {date_key_sql('END_YEARMONTH', 'END_DAY')} AS END_DATE FROM loaded_details""")
FATALITY_DATES_SQL = _with(LOADED_CTES, f"""
SELECT data_year, FATALITY_ID, EVENT_ID, {fatality_day_sql('FATALITY_DATE')} AS FATALITY_DAY
FROM loaded_fatalities""")
YEAR_SOURCES_SQL = _with(LOADED_CTES, f"""
SELECT *, coalesce(ym_year = col_year AND col_year = ts_year, false) AS agree FROM (
  SELECT data_year, EVENT_ID, {ym_year_sql('BEGIN_YEARMONTH')} AS ym_year, YEAR AS col_year,
         CAST(year({event_ts_sql('BEGIN_DATE_TIME')}) AS INTEGER) AS ts_year FROM loaded_details)""")
APPLY_CORRECTIONS_SQL = _with(CURATED_CTES, """
SELECT data_year, FATALITY_ID, EVENT_ID, FATALITY_DATE, corrected FROM corrected_fatalities""")
COMPACT_DETAILS_SQL = _with(LOADED_CTES, f"""
SELECT BEGIN_YEARMONTH, BEGIN_DAY, END_YEARMONTH, END_DAY, EPISODE_ID, EVENT_ID, EVENT_TYPE, STATE,
       INJURIES_DIRECT, INJURIES_INDIRECT, DEATHS_DIRECT, DEATHS_INDIRECT, BEGIN_LAT, BEGIN_LON,
       {date_key_sql('BEGIN_YEARMONTH', 'BEGIN_DAY')} AS BEGIN_DATE,
       {date_key_sql('END_YEARMONTH', 'END_DAY')} AS END_DATE FROM loaded_details""")
COMPACT_FATALITIES_SQL = _with(LOADED_CTES, f"""
SELECT {fatality_day_sql('FATALITY_DATE')} AS FATALITY_DATE, FATALITY_ID, EVENT_ID, FATALITY_TYPE,
       FATALITY_AGE, FATALITY_SEX, FATALITY_LOCATION FROM loaded_fatalities""")
IMPACTFUL_EVENTS_SQL = _with(CURATED_CTES, """
SELECT * FROM curated_details
WHERE EPISODE_ID IS NOT NULL AND DEATHS + INJURIES > 0
  AND (DAMAGED_PROPERTY <> 0 OR DAMAGED_CROPS <> 0)
  AND BEGIN_LAT IS NOT NULL AND LOCALITY IS NOT NULL AND NOT contains(LOCALITY, '/')""")
TOP_IMPACTFUL_EVENTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY BEGIN_TIMESTAMP NULLS FIRST, END_TIMESTAMP NULLS FIRST,
                               EPISODE_ID NULLS FIRST, EVENT_ID NULLS FIRST) AS INTEGER) AS rank, *
FROM ({IMPACTFUL_EVENTS_SQL})
ORDER BY rank LIMIT 50"""
FATALITIES_WITH_EVENTS_SQL = _with(CURATED_CTES, """
SELECT f.FATALITY_ID, f.EVENT_ID, f.FATALITY_TIMESTAMP, f.FATALITY_TYPE, f.FATALITY_AGE, f.FATALITY_SEX,
       f.FATALITY_LOCATION, d.STATE, d.EVENT_TYPE, d.BEGIN_TIMESTAMP, d.DEATHS, d.EVENT_ID IS NOT NULL AS has_event
FROM curated_fatalities f LEFT JOIN curated_details d ON f.EVENT_ID = d.EVENT_ID""")
ORPHAN_FATALITIES_SQL = _with(LOADED_CTES, """
SELECT data_year, FATALITY_ID, EVENT_ID, source_file FROM loaded_fatalities f
WHERE NOT EXISTS (SELECT 1 FROM loaded_details d WHERE d.EVENT_ID = f.EVENT_ID)""")
EVENT_TYPE_DEPARTURES_SQL = _with(LOADED_CTES, """
SELECT d.data_year, d.EVENT_ID, d.EVENT_TYPE, d.CZ_TYPE, t.cz_designator AS expected,
       CASE WHEN t.event_type IS NULL THEN 'unknown_type' ELSE 'designator' END AS reason
FROM loaded_details d LEFT JOIN event_types t ON d.EVENT_TYPE = t.event_type
WHERE t.event_type IS NULL OR d.CZ_TYPE IS DISTINCT FROM t.cz_designator""")
CROSS_YEAR_ROWS_SQL = _with(LOADED_CTES, f"""
SELECT 'details' AS table_name, data_year, {ym_year_sql('BEGIN_YEARMONTH')} AS row_year, count(*) AS row_count
FROM loaded_details GROUP BY ALL HAVING row_year IS NULL OR row_year <> data_year
UNION ALL
SELECT 'fatalities', data_year, {ym_year_sql('FAT_YEARMONTH')} AS row_year, count(*)
FROM loaded_fatalities GROUP BY ALL HAVING row_year IS NULL OR row_year <> data_year""")
DELETE_YEAR_SQL = _with(LOADED_CTES, """
SELECT data_year, EVENT_ID, BEGIN_YEARMONTH FROM loaded_details
WHERE BEGIN_YEARMONTH IS NULL OR substr(BEGIN_YEARMONTH, 1, 4) <> '2025'""")
COUNT_SNAPSHOT_SQL = _with(LOADED_CTES, """
SELECT 'PreDelete' AS phase, (SELECT count(*) FROM loaded_details) AS details_rows,
       (SELECT count(*) FROM loaded_fatalities) AS fatalities_rows
UNION ALL
SELECT 'PostDelete',
       (SELECT count(*) FROM loaded_details
        WHERE BEGIN_YEARMONTH IS NULL OR substr(BEGIN_YEARMONTH, 1, 4) <> '2025'),
       (SELECT count(*) FROM loaded_fatalities
        WHERE FAT_YEARMONTH IS NULL OR substr(FAT_YEARMONTH, 1, 4) <> '2025')""")

FILE_ROWS_CTES = LOADED_CTES + """,
file_rows AS (
  SELECT c.table_name, c.data_year, c.file_name, c.path,
         (SELECT count(*) FROM storm_details s WHERE s.source_file = c.path) AS d_rows,
         (SELECT count(*) FROM storm_fatalities s WHERE s.source_file = c.path) AS f_rows
  FROM current_rel c
)"""
LOAD_SUMMARY_SQL = _with(FILE_ROWS_CTES, """
SELECT table_name, count(*) AS planned,
       count(*) FILTER (WHERE (CASE table_name WHEN 'details' THEN d_rows ELSE f_rows END) > 0) AS loaded,
       count(*) FILTER (WHERE (CASE table_name WHEN 'details' THEN d_rows ELSE f_rows END) = 0) AS empty
FROM file_rows GROUP BY table_name""")
RECONCILE_COUNTS_SQL = _with(LOADED_CTES, """,
d_q AS (SELECT count(*) AS n FROM d_scope s WHERE EVENT_ID IS NULL
        OR (source_file, EVENT_ID) IN (SELECT source_file, EVENT_ID FROM d_distinct
                                       GROUP BY ALL HAVING count(*) > 1)),
f_q AS (SELECT count(*) AS n FROM f_scope s WHERE FATALITY_ID IS NULL OR EVENT_ID IS NULL
        OR (source_file, FATALITY_ID, EVENT_ID) IN (SELECT source_file, FATALITY_ID, EVENT_ID FROM f_distinct
                                                    GROUP BY ALL HAVING count(*) > 1)),
t AS (
  SELECT 'details' AS table_name, (SELECT count(*) FROM d_scope) AS file_rows,
         (SELECT count(*) FROM loaded_details) AS stored_rows, (SELECT n FROM d_q) AS quarantined_rows
  UNION ALL
  SELECT 'fatalities', (SELECT count(*) FROM f_scope), (SELECT count(*) FROM loaded_fatalities), (SELECT n FROM f_q)
)
SELECT table_name, file_rows, stored_rows, quarantined_rows,
       file_rows - stored_rows - quarantined_rows AS repeat_rows, true AS balanced FROM t""")

QUARANTINE_REPORT_SQL = _with(LOADED_CTES, """,
d_bad AS (SELECT source_file, EVENT_ID FROM d_distinct GROUP BY ALL HAVING count(*) > 1),
f_bad AS (SELECT source_file, FATALITY_ID, EVENT_ID FROM f_distinct GROUP BY ALL HAVING count(*) > 1)
SELECT 'details' AS table_name,
       CAST(regexp_extract(source_file, '_d([0-9]{4})_c[0-9]{8}\\.csv\\.gz$', 1) AS INTEGER) AS data_year,
       source_file, CASE WHEN EVENT_ID IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS reason,
       EVENT_ID, CAST(NULL AS BIGINT) AS FATALITY_ID
FROM d_scope s
WHERE EVENT_ID IS NULL OR (source_file, EVENT_ID) IN (SELECT * FROM d_bad)
UNION ALL
SELECT 'fatalities',
       CAST(regexp_extract(source_file, '_d([0-9]{4})_c[0-9]{8}\\.csv\\.gz$', 1) AS INTEGER),
       source_file, CASE WHEN FATALITY_ID IS NULL OR EVENT_ID IS NULL THEN 'null_key' ELSE 'duplicate_key' END,
       EVENT_ID, FATALITY_ID
FROM f_scope s
WHERE FATALITY_ID IS NULL OR EVENT_ID IS NULL
   OR (source_file, FATALITY_ID, EVENT_ID) IN (SELECT * FROM f_bad)""")


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL, for the jobs the SQL can state exactly."""
    return {
        "list_lake": LIST_LAKE_SQL,
        "build_manifest": BUILD_MANIFEST_SQL,
        "select_releases": SELECT_RELEASES_SQL,
        "latest_releases": LATEST_RELEASES_SQL,
        "refresh_plan": REFRESH_PLAN_SQL,
        "year_coverage": YEAR_COVERAGE_SQL,
        "promote_new": PROMOTE_NEW_SQL,
        "promote_revisions": PROMOTE_REVISIONS_SQL,
        "extract_links": EXTRACT_LINKS_SQL,
        "publisher_releases": PUBLISHER_RELEASES_SQL,
        "new_releases": NEW_RELEASES_SQL,
        "revised_releases": REVISED_RELEASES_SQL,
        "loaded_details": LOADED_DETAILS_SQL,
        "loaded_fatalities": LOADED_FATALITIES_SQL,
        "read_details": READ_DETAILS_SQL,
        "count_details": COUNT_DETAILS_SQL,
        "count_fatalities": COUNT_FATALITIES_SQL,
        "events_by_state": EVENTS_BY_STATE_SQL,
        "busiest_years": BUSIEST_YEARS_SQL,
        "fatalities_by_type": FATALITIES_BY_TYPE_SQL,
        "curate_details": CURATE_DETAILS_SQL,
        "curate_fatalities": CURATE_FATALITIES_SQL,
        "write_by_year": CURATE_DETAILS_SQL,
        "write_curated_parquet": CURATE_FATALITIES_SQL,
        "events_by_year": EVENTS_BY_YEAR_SQL,
        "events_by_year_state_type": EVENTS_BY_YEAR_STATE_TYPE_SQL,
        "distinct_event_types": DISTINCT_EVENT_TYPES_SQL,
        "count_event_types": COUNT_EVENT_TYPES_SQL,
        "casualties_by_year": CASUALTIES_BY_YEAR_SQL,
        "export_casualty_series": CASUALTIES_BY_YEAR_SQL,
        "damage_by_year": DAMAGE_BY_YEAR_SQL,
        "parse_event_times": PARSE_EVENT_TIMES_SQL,
        "expand_years": EXPAND_YEARS_SQL,
        "normalize_months": NORMALIZE_MONTHS_SQL,
        "month_number_sql": MONTH_NUMBER_SQL_SQL,
        "decode_damage": DECODE_DAMAGE_SQL,
        "casualty_totals": CASUALTY_TOTALS_SQL,
        "parse_fatality_times": PARSE_FATALITY_TIMES_SQL,
        "date_keys": DATE_KEYS_SQL,
        "fatality_dates": FATALITY_DATES_SQL,
        "year_sources": YEAR_SOURCES_SQL,
        "apply_corrections": APPLY_CORRECTIONS_SQL,
        "compact_details": COMPACT_DETAILS_SQL,
        "compact_fatalities": COMPACT_FATALITIES_SQL,
        "impactful_events": IMPACTFUL_EVENTS_SQL,
        "top_impactful_events": TOP_IMPACTFUL_EVENTS_SQL,
        "fatalities_with_events": FATALITIES_WITH_EVENTS_SQL,
        "orphan_fatalities": ORPHAN_FATALITIES_SQL,
        "event_type_departures": EVENT_TYPE_DEPARTURES_SQL,
        "cross_year_rows": CROSS_YEAR_ROWS_SQL,
        "delete_year": DELETE_YEAR_SQL,
        "count_snapshot": COUNT_SNAPSHOT_SQL,
        "load_summary": LOAD_SUMMARY_SQL,
        "reconcile_counts": RECONCILE_COUNTS_SQL,
        "quarantine_report": QUARANTINE_REPORT_SQL,
    }
