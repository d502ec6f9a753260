"""Reference SQL (DuckDB dialect) for the sheet, lookup and question jobs.

Restated from the rules over the stored tables; tests compare the Spark
jobs with these statements.
"""

from sheetstar.plans.star_sql import REPORT_DATES_SQL, _DATE_NAMES, _WS

_STRIP = "regexp_replace({x}, '^" + _WS + "+|" + _WS + "+$', '', 'g')"


def _strip(x: str) -> str:
    return _STRIP.replace("{x}", x)


# True when every sheet cell (metadata excluded) is null.
_BLANK = (
    "coalesce(*COLUMNS(lambda c: c NOT IN ('source_file', 'file_time', 'row_id')), chr(1)) = chr(1)"
)

_CLEAN = f"""
clean AS (
  SELECT r.*, lower({_strip('r.jurisdiction')}) AS country, d.report_date AS parsed_date
  FROM rating_rows r JOIN ({REPORT_DATES_SQL}) d USING (row_id)
  WHERE r.jurisdiction IS NOT NULL AND d.report_date IS NOT NULL
)"""

REPORT_DATES_PARSE_SQL = f"SELECT row_id, raw, report_date FROM ({REPORT_DATES_SQL})"

SHEET_ROW_QUARANTINE_SQL = f"""
WITH d AS ({REPORT_DATES_SQL}),
r AS (SELECT row_id, source_file, jurisdiction, {_BLANK} AS blank FROM rating_rows)
SELECT r.row_id, r.source_file,
       CASE WHEN r.blank THEN 'blank' WHEN r.jurisdiction IS NULL THEN 'null_key' ELSE 'bad_date' END AS reason
FROM r JOIN d USING (row_id)
WHERE r.blank OR r.jurisdiction IS NULL OR d.report_date IS NULL"""

DATE_FORMAT_PROFILE_SQL = f"""
WITH d AS ({REPORT_DATES_SQL})
SELECT CASE WHEN raw IS NULL THEN 'null' WHEN format_index IS NULL THEN 'unparsed'
            ELSE list_extract({_DATE_NAMES}, format_index) END AS format,
       count(*) AS n_rows
FROM d GROUP BY 1"""

COUNTRY_NAME_VARIANTS_SQL = f"""
SELECT lower({_strip('jurisdiction')}) AS country, jurisdiction AS raw_name, count(*) AS n_rows
FROM rating_rows WHERE jurisdiction IS NOT NULL GROUP BY jurisdiction"""

LOOKUP_DUPLICATE_KEYS_SQL = f"""
SELECT lower({_strip('pays')}) AS key, count(*) AS n_rows,
       count(DISTINCT continent) + max(CASE WHEN continent IS NULL THEN 1 ELSE 0 END) AS n_continents
FROM continent_lookup WHERE pays IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"""

UNMATCHED_COUNTRIES_SQL = f"""
WITH {_CLEAN.strip()}
SELECT country, count(*) AS n_rows, min(row_id) AS first_row FROM clean
WHERE country NOT IN (SELECT lower({_strip('pays')}) FROM continent_lookup WHERE pays IS NOT NULL)
GROUP BY country"""

UNUSED_LOOKUP_ENTRIES_SQL = f"""
WITH {_CLEAN.strip()}
SELECT lower({_strip('pays')}) AS key, continent FROM continent_lookup
WHERE pays IS NULL OR lower({_strip('pays')}) NOT IN (SELECT country FROM clean)"""

COUNTRY_CONTINENT_ENRICH_SQL = f"""
WITH {_CLEAN.strip()}
SELECT c.row_id, c.country, l.continent FROM clean c
LEFT JOIN (SELECT lower({_strip('pays')}) AS k, continent FROM continent_lookup WHERE pays IS NOT NULL) l
ON c.country = l.k"""

REPORT_LATEST_COPIES_SQL = f"""
WITH {_CLEAN.strip()}
SELECT country, parsed_date AS report_date,
       arg_max(row_id, (file_time, row_id)) AS row_id,
       arg_max(source_file, (file_time, row_id)) AS source_file,
       count(*) AS n_copies
FROM clean GROUP BY country, parsed_date"""

LATE_FILE_ARRIVALS_SQL = """
SELECT source_file,
       CAST(regexp_extract(source_file, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS snapshot_day,
       min(file_time) AS file_time,
       epoch_us(min(file_time) - CAST(CAST(regexp_extract(source_file, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS TIMESTAMP)) / 3600000000.0 AS lag_hours,
       count(*) AS n_rows
FROM rating_rows GROUP BY source_file"""

_SCORED_CELLS = f"""
narrow AS (SELECT row_id, country, parsed_date, file_time, COLUMNS('^(r[0-9]+|io[0-9]+)$') FROM clean),
cells AS (
  FROM narrow UNPIVOT INCLUDE NULLS (cell FOR col IN (COLUMNS('^(r[0-9]+|io[0-9]+)$')))
),
scored AS (
  SELECT row_id, country, parsed_date AS report_date, file_time, cell AS raw,
         CASE WHEN col LIKE 'io%' THEN 'EFF' ELSE 'TC' END AS type,
         CASE WHEN col LIKE 'io%' THEN upper(col) ELSE 'R.' || substr(col, 2) END AS metric_code,
         CAST(CASE WHEN col LIKE 'io%' THEN
           CASE upper({_strip('cell')}) WHEN 'HE' THEN 4 WHEN 'SE' THEN 3 WHEN 'ME' THEN 2 WHEN 'LE' THEN 1 ELSE 0 END
         ELSE
           CASE upper({_strip('cell')}) WHEN 'C' THEN 4 WHEN 'LC' THEN 3 WHEN 'PC' THEN 2 WHEN 'NC' THEN 1 ELSE 0 END
         END AS DOUBLE) AS score_numeric
  FROM cells
)"""

UNMAPPED_RATING_VALUES_SQL = f"""
WITH {_CLEAN.strip()}, {_SCORED_CELLS.strip()}
SELECT type, raw AS raw_value, count(*) AS n_cells FROM scored
WHERE raw IS NOT NULL AND score_numeric = 0 GROUP BY type, raw"""

METRIC_COVERAGE_SQL = f"""
WITH {_CLEAN.strip()}, {_SCORED_CELLS.strip()}
SELECT metric_code, type,
       count(*) FILTER (WHERE score_numeric > 0) AS n_rated,
       count(*) FILTER (WHERE score_numeric = 0) AS n_unrated,
       count(DISTINCT country) FILTER (WHERE score_numeric > 0) AS n_countries_rated
FROM scored GROUP BY metric_code, type"""

RATINGS_LONG_SQL = f"""
WITH {_CLEAN.strip()}, {_SCORED_CELLS.strip()}
SELECT row_id, country, report_date, metric_code, type, score_numeric FROM scored WHERE score_numeric > 0"""

REPORT_REVISIONS_SQL = f"""
WITH {_CLEAN.strip()}, {_SCORED_CELLS.strip()}
SELECT country, report_date, metric_code, count(DISTINCT score_numeric) AS n_distinct_scores,
       arg_max(score_numeric, (file_time, row_id)) AS latest_score
FROM scored GROUP BY country, report_date, metric_code HAVING count(DISTINCT score_numeric) >= 2"""

_REQUESTS = f"""
req AS (SELECT DISTINCT ON (request_id) * FROM question_requests ORDER BY request_id),
parsed AS (
  SELECT request_id, received_at, session_id,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN body END AS j
  FROM req
),
typed AS (
  SELECT *, json_type(j) AS t,
         CASE WHEN json_type(j) = 'OBJECT' THEN json_extract(j, '$."question"') END AS q
  FROM parsed
),
falsy AS (
  SELECT *, (j IS NULL OR t = 'NULL'
             OR (t = 'ARRAY' AND json_array_length(j) = 0)
             OR (t = 'OBJECT' AND j::JSON = '{{}}'::JSON)
             OR (t IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(j AS DOUBLE) = 0)
             OR (t = 'BOOLEAN' AND j::JSON = 'false'::JSON)
             OR (t = 'VARCHAR' AND json_extract_string(j, '$') = '')) AS is_falsy
  FROM typed
),
extracted AS (
  SELECT request_id, received_at, session_id,
         CASE WHEN is_falsy THEN 400 WHEN t <> 'OBJECT' THEN 500 WHEN q IS NULL THEN 400
              WHEN json_type(q) <> 'VARCHAR' THEN 500
              WHEN {_strip("json_extract_string(q, '$')")} = '' THEN 400 END AS status,
         {_strip("json_extract_string(q, '$')")} AS text
  FROM falsy
)"""

QUESTION_EXTRACT_SQL = f"""
WITH {_REQUESTS.strip()}
SELECT request_id, CASE WHEN status IS NULL THEN text END AS question, status,
       CASE status WHEN 400 THEN 'empty_question' WHEN 500 THEN 'internal' END AS error
FROM extracted"""

RATE_LIMIT_MINUTES_SQL = f"""
WITH {_REQUESTS.strip()}
SELECT date_trunc('minute', received_at) AS minute, count(*) AS n_calls
FROM extracted WHERE status IS NULL GROUP BY 1 HAVING count(*) > 30"""

REQUEST_REPLY_RECONCILE_SQL = f"""
WITH {_REQUESTS.strip()},
reps AS (SELECT DISTINCT request_id FROM model_replies),
ids AS (SELECT request_id FROM extracted UNION SELECT request_id FROM reps)
SELECT ids.request_id, e.status IS NULL AND e.request_id IS NOT NULL AS accepted0,
       e.request_id IS NOT NULL AS known, r.request_id IS NOT NULL AS has_reply
FROM ids LEFT JOIN extracted e USING (request_id) LEFT JOIN reps r USING (request_id)"""

REQUEST_REPLY_RECONCILE_SQL = f"""
WITH x AS ({REQUEST_REPLY_RECONCILE_SQL})
SELECT request_id, CASE WHEN known THEN accepted0 END AS accepted, has_reply,
       CASE WHEN NOT known THEN 'orphan_reply'
            WHEN accepted0 AND has_reply THEN 'answered'
            WHEN accepted0 THEN 'missing_reply'
            WHEN has_reply THEN 'unexpected_reply'
            ELSE 'not_called' END AS state
FROM x"""
