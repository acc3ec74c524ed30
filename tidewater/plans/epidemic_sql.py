"""Reference SQL (DuckDB dialect) for the epidemic jobs, used by the tests as an oracle."""

DEDUP_CTE = """
d1 AS (
  SELECT c.area_id, CAST(c.reported_at AS DATE) AS day, c.region_name, c.country, c.total_cases, c.deaths,
         c.hospitalized
  FROM (SELECT DISTINCT * FROM daily_counts) c
  QUALIFY row_number() OVER (PARTITION BY c.area_id, CAST(c.reported_at AS DATE)
                             ORDER BY c.reported_at DESC, c.total_cases DESC, c.deaths DESC NULLS LAST,
                                      c.hospitalized DESC NULLS LAST) = 1
)"""

DAILY_SERIES_SQL = f"""
WITH {DEDUP_CTE},
s AS (SELECT *, min(CASE WHEN total_cases > 0 THEN day END) OVER (PARTITION BY area_id) AS first_day FROM d1)
SELECT area_id, day, CAST(row_number() OVER (PARTITION BY area_id ORDER BY day) - 1 AS INTEGER) AS t,
       region_name, total_cases, deaths, hospitalized
FROM s WHERE day >= first_day
"""

SERIES_BY_LEVEL_SQL = f"""
WITH {DEDUP_CTE},
lv AS (
  SELECT 'area' AS level, CAST(area_id AS VARCHAR) AS series_id, day, total_cases, deaths, hospitalized FROM d1
  UNION ALL
  SELECT 'region', region_name, day, sum(total_cases), sum(deaths), sum(hospitalized) FROM d1 GROUP BY region_name, day
  UNION ALL
  SELECT 'nation', country, day, sum(total_cases), sum(deaths), sum(hospitalized) FROM d1 GROUP BY country, day
)
SELECT level, series_id, day, measure, CAST(value AS BIGINT) FROM (
  SELECT level, series_id, day, 'total_cases' AS measure, total_cases AS value FROM lv
  UNION ALL SELECT level, series_id, day, 'deaths', deaths FROM lv
  UNION ALL SELECT level, series_id, day, 'hospitalized', hospitalized FROM lv)
"""

DAILY_CHANGE_SQL = f"""
WITH s AS ({DAILY_SERIES_SQL}),
l AS (SELECT area_id, day, total_cases, lag(total_cases) OVER (PARTITION BY area_id ORDER BY day) AS prev FROM s)
SELECT area_id, day, total_cases, total_cases - prev AS diff, 100.0 * (total_cases / prev - 1) AS pct_change
FROM l WHERE prev IS NOT NULL AND prev <> 0
"""

EXPANDING_PREFIXES_SQL = f"""
WITH s AS ({DAILY_SERIES_SQL}),
p AS (SELECT area_id, day AS end_day, CAST(row_number() OVER w AS INTEGER) AS m, list(total_cases) OVER w AS vals
      FROM s WINDOW w AS (PARTITION BY area_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT area_id, end_day, m, vals FROM p WHERE m >= 20
"""
