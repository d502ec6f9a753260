"""Reference SQL (DuckDB dialect) for the ratings star and its aggregates.

These statements restate the star's rules literally over the stored tables
``rating_rows`` and ``continent_lookup``: the fact table is keyed by joining
on (country, continent) with null continents matching, and the view joins
the fact to both dimensions by id. Tests compare the Spark jobs, which use
cheaper but equivalent plans, against them.
"""

# Unicode white space as Python's str.strip() sees it, for RE2.
_WS = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

# The parsed report date of a stripped text t, trying the formats in order.
_DATE_CANDIDATES = r"""
    [
      {'i': 1, 'ok': regexp_full_match(t, '(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})'),
       'y': regexp_extract(t, '^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$', 1),
       'mo': regexp_extract(t, '^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$', 2),
       'd': regexp_extract(t, '^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$', 3),
       'h': regexp_extract(t, '^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$', 4),
       'mi': regexp_extract(t, '^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$', 5),
       's': regexp_extract(t, '^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$', 6)},
      {'i': 2, 'ok': regexp_full_match(t, '(\d{4})-(\d{1,2})-(\d{1,2})T(\d{1,2}):(\d{1,2}):(\d{1,2})'),
       'y': regexp_extract(t, '^(\d{4})-(\d{1,2})-(\d{1,2})T(\d{1,2}):(\d{1,2}):(\d{1,2})$', 1),
       'mo': regexp_extract(t, '^(\d{4})-(\d{1,2})-(\d{1,2})T(\d{1,2}):(\d{1,2}):(\d{1,2})$', 2),
       'd': regexp_extract(t, '^(\d{4})-(\d{1,2})-(\d{1,2})T(\d{1,2}):(\d{1,2}):(\d{1,2})$', 3),
       'h': regexp_extract(t, '^(\d{4})-(\d{1,2})-(\d{1,2})T(\d{1,2}):(\d{1,2}):(\d{1,2})$', 4),
       'mi': regexp_extract(t, '^(\d{4})-(\d{1,2})-(\d{1,2})T(\d{1,2}):(\d{1,2}):(\d{1,2})$', 5),
       's': regexp_extract(t, '^(\d{4})-(\d{1,2})-(\d{1,2})T(\d{1,2}):(\d{1,2}):(\d{1,2})$', 6)},
      {'i': 3, 'ok': regexp_full_match(t, '(\d{4})-(\d{1,2})-(\d{1,2})'),
       'y': regexp_extract(t, '^(\d{4})-(\d{1,2})-(\d{1,2})$', 1),
       'mo': regexp_extract(t, '^(\d{4})-(\d{1,2})-(\d{1,2})$', 2),
       'd': regexp_extract(t, '^(\d{4})-(\d{1,2})-(\d{1,2})$', 3), 'h': '0', 'mi': '0', 's': '0'},
      {'i': 4, 'ok': regexp_full_match(t, '(\d{4})/(\d{1,2})/(\d{1,2})'),
       'y': regexp_extract(t, '^(\d{4})/(\d{1,2})/(\d{1,2})$', 1),
       'mo': regexp_extract(t, '^(\d{4})/(\d{1,2})/(\d{1,2})$', 2),
       'd': regexp_extract(t, '^(\d{4})/(\d{1,2})/(\d{1,2})$', 3), 'h': '0', 'mi': '0', 's': '0'},
      {'i': 5, 'ok': regexp_full_match(t, '(\d{1,2})/(\d{1,2})/(\d{4})'),
       'y': regexp_extract(t, '^(\d{1,2})/(\d{1,2})/(\d{4})$', 3),
       'mo': regexp_extract(t, '^(\d{1,2})/(\d{1,2})/(\d{4})$', 1),
       'd': regexp_extract(t, '^(\d{1,2})/(\d{1,2})/(\d{4})$', 2), 'h': '0', 'mi': '0', 's': '0'},
      {'i': 6, 'ok': regexp_full_match(t, '(\d{1,2})/(\d{1,2})/(\d{4})'),
       'y': regexp_extract(t, '^(\d{1,2})/(\d{1,2})/(\d{4})$', 3),
       'mo': regexp_extract(t, '^(\d{1,2})/(\d{1,2})/(\d{4})$', 2),
       'd': regexp_extract(t, '^(\d{1,2})/(\d{1,2})/(\d{4})$', 1), 'h': '0', 'mi': '0', 's': '0'},
      {'i': 7, 'ok': regexp_full_match(t, '(\d{1,2}) ([A-Za-z]{3}) (\d{4})'),
       'y': regexp_extract(t, '^(\d{1,2}) ([A-Za-z]{3}) (\d{4})$', 3),
       'mo': CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                  lower(regexp_extract(t, '^(\d{1,2}) ([A-Za-z]{3}) (\d{4})$', 2))) AS VARCHAR),
       'd': regexp_extract(t, '^(\d{1,2}) ([A-Za-z]{3}) (\d{4})$', 1), 'h': '0', 'mi': '0', 's': '0'},
      {'i': 8, 'ok': regexp_full_match(t, '(\d{1,2}) ([A-Za-z]+) (\d{4})'),
       'y': regexp_extract(t, '^(\d{1,2}) ([A-Za-z]+) (\d{4})$', 3),
       'mo': CAST(list_position(['january','february','march','april','may','june','july','august',
                  'september','october','november','december'],
                  lower(regexp_extract(t, '^(\d{1,2}) ([A-Za-z]+) (\d{4})$', 2))) AS VARCHAR),
       'd': regexp_extract(t, '^(\d{1,2}) ([A-Za-z]+) (\d{4})$', 1), 'h': '0', 'mi': '0', 's': '0'},
      {'i': 9, 'ok': regexp_full_match(t, '([A-Za-z]{3}) (\d{1,2}), (\d{4})'),
       'y': regexp_extract(t, '^([A-Za-z]{3}) (\d{1,2}), (\d{4})$', 3),
       'mo': CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                  lower(regexp_extract(t, '^([A-Za-z]{3}) (\d{1,2}), (\d{4})$', 1))) AS VARCHAR),
       'd': regexp_extract(t, '^([A-Za-z]{3}) (\d{1,2}), (\d{4})$', 2), 'h': '0', 'mi': '0', 's': '0'},
      {'i': 10, 'ok': regexp_full_match(t, '([A-Za-z]+) (\d{1,2}), (\d{4})'),
       'y': regexp_extract(t, '^([A-Za-z]+) (\d{1,2}), (\d{4})$', 3),
       'mo': CAST(list_position(['january','february','march','april','may','june','july','august',
                  'september','october','november','december'],
                  lower(regexp_extract(t, '^([A-Za-z]+) (\d{1,2}), (\d{4})$', 1))) AS VARCHAR),
       'd': regexp_extract(t, '^([A-Za-z]+) (\d{1,2}), (\d{4})$', 2), 'h': '0', 'mi': '0', 's': '0'},
      {'i': 11, 'ok': regexp_full_match(t, '([A-Za-z]{3}) (\d{4})'),
       'y': regexp_extract(t, '^([A-Za-z]{3}) (\d{4})$', 2),
       'mo': CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                  lower(regexp_extract(t, '^([A-Za-z]{3}) (\d{4})$', 1))) AS VARCHAR),
       'd': '1', 'h': '0', 'mi': '0', 's': '0'},
      {'i': 12, 'ok': regexp_full_match(t, '([A-Za-z]+) (\d{4})'),
       'y': regexp_extract(t, '^([A-Za-z]+) (\d{4})$', 2),
       'mo': CAST(list_position(['january','february','march','april','may','june','july','august',
                  'september','october','november','december'],
                  lower(regexp_extract(t, '^([A-Za-z]+) (\d{4})$', 1))) AS VARCHAR),
       'd': '1', 'h': '0', 'mi': '0', 's': '0'},
      {'i': 13, 'ok': regexp_full_match(t, '(\d{4})-(\d{1,2})'),
       'y': regexp_extract(t, '^(\d{4})-(\d{1,2})$', 1),
       'mo': regexp_extract(t, '^(\d{4})-(\d{1,2})$', 2), 'd': '1', 'h': '0', 'mi': '0', 's': '0'},
      {'i': 14, 'ok': regexp_full_match(t, '(\d{4})'),
       'y': regexp_extract(t, '^(\d{4})$', 1), 'mo': '1', 'd': '1', 'h': '0', 'mi': '0', 's': '0'}
    ]"""

_DATE_NAMES = r"""['yyyy-MM-dd HH:mm:ss', 'yyyy-MM-dd''T''HH:mm:ss', 'yyyy-M-d', 'yyyy/M/d',
      'M/d/yyyy', 'd/M/yyyy', 'd MMM yyyy', 'd MMMM yyyy', 'MMM d, yyyy', 'MMMM d, yyyy',
      'MMM yyyy', 'MMMM yyyy', 'yyyy-MM', 'yyyy']"""

# Parsed report date (and the index of the format that read it) per sheet row.
REPORT_DATES_SQL = rf"""
WITH src AS (
  SELECT row_id, report_date AS raw,
         regexp_replace(report_date, '^{_WS}+|{_WS}+$', '', 'g') AS t
  FROM rating_rows
),
cand AS (
  SELECT row_id, unnest({_DATE_CANDIDATES}) AS c FROM src WHERE t IS NOT NULL
),
valid AS (
  SELECT row_id, c.i AS i,
         make_timestamp(CAST(c.y AS BIGINT), CAST(c.mo AS BIGINT), CAST(c.d AS BIGINT),
                        CAST(c.h AS BIGINT), CAST(c.mi AS BIGINT), CAST(c.s AS DOUBLE)) AS ts
  FROM cand
  WHERE c.ok AND c.mo IS NOT NULL AND c.mo <> ''
    AND CAST(c.mo AS INT) BETWEEN 1 AND 12
    AND CAST(c.d AS INT) BETWEEN 1 AND CASE WHEN CAST(c.mo AS INT) BETWEEN 1 AND 12
        THEN day(last_day(make_date(CAST(c.y AS INT), CAST(c.mo AS INT), 1))) ELSE 0 END
    AND CAST(c.h AS INT) < 24 AND CAST(c.mi AS INT) < 60 AND CAST(c.s AS INT) < 60
),
firsts AS (
  SELECT row_id, arg_min(ts, i) AS ts, min(i) AS i FROM valid GROUP BY row_id
)
SELECT s.row_id, s.raw, CAST(f.ts AS TIMESTAMP) AS report_date, f.i AS format_index
FROM src s LEFT JOIN firsts f USING (row_id)
"""

# The dashboard view of a full refresh, restated from the rules; the
# {carried} slots pass extra sheet columns (such as file_time) through.
_VIEW_TEMPLATE = rf"""
WITH dates AS ({REPORT_DATES_SQL}),
clean AS (
  SELECT r.*, lower(regexp_replace(r.jurisdiction, '^{_WS}+|{_WS}+$', '', 'g')) AS country,
         d.report_date AS parsed_date
  FROM rating_rows r JOIN dates d USING (row_id)
  WHERE r.jurisdiction IS NOT NULL AND d.report_date IS NOT NULL
),
lk AS (
  SELECT lower(regexp_replace(pays, '^{_WS}+|{_WS}+$', '', 'g')) AS lookup_key, continent
  FROM continent_lookup WHERE pays IS NOT NULL
),
enriched AS (
  SELECT c.*, lk.continent FROM clean c LEFT JOIN lk ON c.country = lk.lookup_key
),
firsts AS (SELECT country, min(row_id) AS first_row FROM enriched GROUP BY country),
dim_country AS (
  SELECT DISTINCT e.country, e.continent,
         CAST(dense_rank() OVER (ORDER BY f.first_row) AS BIGINT) AS country_id
  FROM enriched e JOIN firsts f USING (country)
),
cells AS (
  UNPIVOT (SELECT row_id, country, continent, parsed_date{{carried}}, COLUMNS('^(r[0-9]+|io[0-9]+)$') FROM enriched)
  ON COLUMNS('^(r[0-9]+|io[0-9]+)$') INTO NAME col VALUE cell
),
scored AS (
  SELECT country, continent, parsed_date AS report_date{{carried}}, col,
         CASE WHEN col LIKE 'r%' AND col NOT LIKE 'io%' THEN 'TC' ELSE 'EFF' END AS type,
         CASE WHEN col LIKE 'io%' THEN upper(col) ELSE 'R.' || substr(col, 2) END AS metric_code,
         CASE WHEN col LIKE 'io%' THEN 1000 + CAST(substr(col, 3) AS INT)
              ELSE CAST(substr(col, 2) AS INT) END AS sheet_order,
         CAST(CASE WHEN col LIKE 'io%' THEN
           CASE upper(regexp_replace(cell, '^{_WS}+|{_WS}+$', '', 'g'))
             WHEN 'HE' THEN 4 WHEN 'SE' THEN 3 WHEN 'ME' THEN 2 WHEN 'LE' THEN 1 ELSE 0 END
         ELSE
           CASE upper(regexp_replace(cell, '^{_WS}+|{_WS}+$', '', 'g'))
             WHEN 'C' THEN 4 WHEN 'LC' THEN 3 WHEN 'PC' THEN 2 WHEN 'NC' THEN 1 ELSE 0 END
         END AS DOUBLE) AS score_numeric
  FROM cells
),
rated AS (SELECT * FROM scored WHERE score_numeric > 0),
dim_metric AS (
  SELECT metric_code, type, CAST(row_number() OVER (ORDER BY min(sheet_order)) AS BIGINT) AS metric_id
  FROM rated GROUP BY metric_code, type
),
fact AS (
  SELECT dc.country_id, dm.metric_id, r.report_date, r.score_numeric{{carried_r}}
  FROM rated r
  LEFT JOIN dim_country dc ON r.country = dc.country AND r.continent IS NOT DISTINCT FROM dc.continent
  LEFT JOIN dim_metric dm ON r.metric_code = dm.metric_code AND r.type = dm.type
)
SELECT f.country_id, dc.country, dc.continent, f.report_date, dm.metric_code, dm.type, f.score_numeric{{carried_f}}
FROM fact f JOIN dim_country dc ON f.country_id = dc.country_id
JOIN dim_metric dm ON f.metric_id = dm.metric_id
"""

DASHBOARD_VIEW_ROWS_SQL = (
    _VIEW_TEMPLATE.replace("{carried}", "").replace("{carried_r}", "").replace("{carried_f}", "")
)
_VIEW_WITH_FILE_TIME = (
    _VIEW_TEMPLATE.replace("{carried}", ", file_time")
    .replace("{carried_r}", ", r.file_time")
    .replace("{carried_f}", ", f.file_time")
)

# Per snapshot day: the average per country over view rows of files landed before the next day.
DASHBOARD_AS_OF_DAYS_SQL = f"""
WITH v AS ({_VIEW_WITH_FILE_TIME}),
days AS (
  SELECT DISTINCT CAST(regexp_extract(source_file, 'dt=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE) AS snapshot_day
  FROM rating_rows WHERE regexp_matches(source_file, 'dt=[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
)
SELECT d.snapshot_day, v.country, avg(v.score_numeric) AS score_moyen
FROM days d JOIN v ON v.file_time < d.snapshot_day + INTERVAL 1 DAY
GROUP BY d.snapshot_day, v.country
"""

_VIEW = f"WITH v AS ({DASHBOARD_VIEW_ROWS_SQL})\n"

AVG_SCORE_BY_COUNTRY_SQL = _VIEW + """
SELECT country, avg(score_numeric) AS score_moyen FROM v GROUP BY country"""

TOP_COUNTRIES_BY_MAX_SQL = _VIEW + """
SELECT CAST(row_number() OVER (ORDER BY max_score DESC, country COLLATE "binary") AS INT) AS position,
       country, max_score
FROM (SELECT country, max(score_numeric) AS max_score FROM v GROUP BY country)
ORDER BY max_score DESC, country LIMIT 5"""

AVG_SCORE_FOR_TYPE_SQL = _VIEW + """
SELECT 'TC' AS type, avg(score_numeric) AS avg_score, count(*) AS n_facts FROM v WHERE type = 'TC'"""

AVG_SCORE_BY_CONTINENT_SQL = _VIEW + """
SELECT continent, avg(score_numeric) AS avg_score, count(*) AS n_facts,
       count(DISTINCT country) AS n_countries
FROM v GROUP BY continent"""

AVG_SCORE_BY_METRIC_SQL = _VIEW + """
SELECT metric_code, type, avg(score_numeric) AS avg_score, count(*) AS n_facts,
       count(DISTINCT country) AS n_countries
FROM v GROUP BY metric_code, type"""

RATING_DISTRIBUTION_BY_METRIC_SQL = _VIEW + """
SELECT metric_code, type, score_numeric, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY metric_code) AS share
FROM v GROUP BY metric_code, type, score_numeric"""

COUNTRY_TYPE_SCORES_SQL = _VIEW + """
SELECT country, avg(score_numeric) FILTER (WHERE type = 'TC') AS tc_avg,
       avg(score_numeric) FILTER (WHERE type = 'EFF') AS eff_avg,
       count(DISTINCT report_date) AS n_report_dates
FROM v GROUP BY country"""

CONTINENT_COUNTRY_RANK_SQL = _VIEW + """
SELECT continent, country, avg_score,
       CAST(rank() OVER (PARTITION BY continent ORDER BY avg_score DESC) AS INT) AS rank
FROM (SELECT continent, country, avg(score_numeric) AS avg_score FROM v GROUP BY continent, country)"""

TOP_COUNTRIES_PER_CONTINENT_SQL = _VIEW + """
SELECT continent, position, country, avg_score FROM (
  SELECT continent, country, avg_score,
         CAST(row_number() OVER (PARTITION BY continent ORDER BY avg_score DESC, country) AS INT) AS position
  FROM (SELECT continent, country, avg(score_numeric) AS avg_score FROM v GROUP BY continent, country)
) WHERE position <= 3"""

SCORE_ROLLUP_CONTINENT_TYPE_SQL = _VIEW + """
SELECT CASE GROUPING(continent, type) WHEN 0 THEN 'continent,type' WHEN 1 THEN 'continent'
            WHEN 2 THEN 'type' ELSE 'all' END AS level,
       continent, type, avg(score_numeric) AS avg_score, count(*) AS n_facts
FROM v GROUP BY GROUPING SETS ((continent, type), (continent), (type), ())"""

COUNTRY_LATEST_REPORT_SQL = _VIEW + """
SELECT v.country, v.report_date AS latest_report_date, avg(score_numeric) AS avg_score, count(*) AS n_facts
FROM v JOIN (SELECT country, max(report_date) AS d FROM v GROUP BY country) m
  ON v.country = m.country AND v.report_date = m.d
GROUP BY v.country, v.report_date"""

SCORE_CHANGE_BETWEEN_REPORTS_SQL = _VIEW + """
SELECT country, metric_code, report_date, score,
       lag(report_date) OVER w AS previous_date, lag(score) OVER w AS previous_score,
       score - lag(score) OVER w AS change
FROM (SELECT country, metric_code, report_date, avg(score_numeric) AS score
      FROM v GROUP BY country, metric_code, report_date)
WINDOW w AS (PARTITION BY country, metric_code ORDER BY report_date)"""

RUNNING_AVERAGE_BY_COUNTRY_SQL = _VIEW + """
SELECT country, report_date,
       CAST(sum(n) OVER w AS BIGINT) AS n_facts_to_date, sum(s) OVER w / sum(n) OVER w AS running_avg
FROM (SELECT country, report_date, sum(score_numeric) AS s, count(*) AS n FROM v GROUP BY country, report_date)
WINDOW w AS (PARTITION BY country ORDER BY report_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

YEARLY_AVERAGE_BY_TYPE_SQL = _VIEW + """
SELECT CAST(year(report_date) AS INT) AS year, type, avg(score_numeric) AS avg_score,
       count(*) AS n_facts, count(DISTINCT country) AS n_countries
FROM v GROUP BY 1, 2"""

REPORTS_PER_YEAR_SQL = _VIEW + """
SELECT CAST(year(report_date) AS INT) AS year, count(*) AS n_reports, count(DISTINCT country) AS n_countries
FROM (SELECT DISTINCT country, report_date FROM v) GROUP BY 1"""

COMPLIANCE_SHARE_BY_COUNTRY_SQL = _VIEW + """
SELECT country,
       count(*) FILTER (WHERE type = 'TC') AS tc_facts,
       CASE WHEN count(*) FILTER (WHERE type = 'TC') > 0 THEN
         count(*) FILTER (WHERE type = 'TC' AND score_numeric >= 3) / count(*) FILTER (WHERE type = 'TC') END AS tc_share,
       count(*) FILTER (WHERE type = 'EFF') AS eff_facts,
       CASE WHEN count(*) FILTER (WHERE type = 'EFF') > 0 THEN
         count(*) FILTER (WHERE type = 'EFF' AND score_numeric >= 3) / count(*) FILTER (WHERE type = 'EFF') END AS eff_share
FROM v GROUP BY country"""

TC_EFF_CORRELATION_SQL = _VIEW + """
SELECT count(*) AS n_countries,
       CASE WHEN count(*) >= 2 AND var_pop(tc_avg) > 0 AND var_pop(eff_avg) > 0
            THEN corr(tc_avg, eff_avg) END AS correlation
FROM (SELECT country, avg(score_numeric) FILTER (WHERE type = 'TC') AS tc_avg,
             avg(score_numeric) FILTER (WHERE type = 'EFF') AS eff_avg FROM v GROUP BY country)
WHERE tc_avg IS NOT NULL AND eff_avg IS NOT NULL"""

EFF_FROM_TC_REGRESSION_SQL = _VIEW + """
SELECT count(*) AS n_countries,
       CASE WHEN count(*) >= 2 AND var_pop(tc_avg) > 0 THEN regr_intercept(eff_avg, tc_avg) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(tc_avg) > 0 THEN regr_slope(eff_avg, tc_avg) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(tc_avg) > 0 THEN regr_r2(eff_avg, tc_avg) END AS r2
FROM (SELECT country, avg(score_numeric) FILTER (WHERE type = 'TC') AS tc_avg,
             avg(score_numeric) FILTER (WHERE type = 'EFF') AS eff_avg FROM v GROUP BY country)
WHERE tc_avg IS NOT NULL AND eff_avg IS NOT NULL"""
