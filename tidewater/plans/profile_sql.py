"""Reference SQL (DuckDB dialect) for the dashboard jobs, used by the tests as an oracle."""

from tidewater.plans.housing_sql import LISTING_ETL_SQL

CARD_COLUMNS = ["rooms_raw", "baths_raw", "floor_raw", "condition_band", "energy_class", "guaranteed"]

VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, CAST({c} AS VARCHAR) AS value, count(*) AS n FROM listings GROUP BY {c}"
    for c in CARD_COLUMNS)

LISTING_COLUMNS = ["card_id", "fetched_at", "page_no", "search_url", "ownership", "condition_band", "energy_class",
                   "floor_band", "lift", "price_raw", "old_price_raw", "discount_raw", "rooms_raw", "area_raw",
                   "baths_raw", "floor_raw", "guaranteed", "title", "url", "image_url"]

COLUMN_CARDINALITY_SQL = " UNION ALL ".join(
    f"SELECT '{c}', count(*) - count({c}), count(DISTINCT {c}) + CASE WHEN count(*) > count({c}) THEN 1 ELSE 0 END "
    f"FROM listings" for c in LISTING_COLUMNS)


def summary_sql(table: str, columns: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}', round_even(avg({c}) * 100, 0) / 100, round_even(stddev_samp({c}) * 100, 0) / 100, "
        f"round_even(median({c}) * 100, 0) / 100, round_even(min({c}) * 100, 0) / 100, "
        f"round_even(max({c}) * 100, 0) / 100 FROM (SELECT CAST({c} AS DOUBLE) AS {c} FROM {table})"
        for c in columns)


NUMERIC_SUMMARY_SQL = summary_sql("daily_counts", ["total_cases", "deaths", "hospitalized"])

PRICE_HISTOGRAM_SQL = f"""
WITH v AS (SELECT price_per_sqm AS x FROM ({LISTING_ETL_SQL}) WHERE price_per_sqm IS NOT NULL),
s AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 20 AS w FROM v),
b AS (SELECT CASE WHEN s.w = 0 THEN 1 ELSE least(CAST(floor((x - s.lo) / s.w) AS INTEGER) + 1, 20) END AS bin
      FROM v, s),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT r.bin, s.lo + (r.bin - 1) * s.w, s.lo + r.bin * s.w, coalesce(c.n, 0)
FROM (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 21)) r CROSS JOIN s LEFT JOIN c USING (bin)
"""

CROSSFILTER_COUNTS_SQL = f"""
SELECT floor, count(*) FROM ({LISTING_ETL_SQL})
WHERE area BETWEEN 50 AND 100 AND price BETWEEN 150000 AND 400000 GROUP BY floor
"""

FILTERED_SHAPE_SQL = """
SELECT count(*), 8 FROM daily_counts WHERE total_cases BETWEEN 100 AND 10000 AND deaths BETWEEN 0 AND 500
"""

PAGED_BROWSE_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY price_per_sqm ASC NULLS LAST, area DESC NULLS LAST, card_id) AS pos,
         card_id, price, area, price_per_sqm
  FROM ({LISTING_ETL_SQL}) WHERE price IS NOT NULL AND auction = 'no_asta')
WHERE pos BETWEEN 21 AND 30
"""

FIRST_SEEN_CODES_SQL = " UNION ALL ".join(
    f"""SELECT '{c}', value, CAST(row_number() OVER (ORDER BY first_card_id) - 1 AS INTEGER), first_card_id FROM (
          SELECT CAST({c} AS VARCHAR) AS value, min(card_id) AS first_card_id FROM ({LISTING_ETL_SQL}) GROUP BY 1)"""
    for c in ["rooms", "baths", "floor", "auction", "condition_band", "energy_class", "floor_band"])

QUANTILE_BOX_TRIM_SQL = f"""
WITH r AS (SELECT card_id, price, area FROM ({LISTING_ETL_SQL}) WHERE price IS NOT NULL AND area IS NOT NULL),
q AS (SELECT quantile_cont(price, 0.05) AS p5, quantile_cont(price, 0.95) AS p95,
             quantile_cont(area, 0.05) AS a5, quantile_cont(area, 0.95) AS a95 FROM r)
SELECT card_id, price, area FROM r, q WHERE price BETWEEN p5 AND p95 AND area BETWEEN a5 AND a95
"""
