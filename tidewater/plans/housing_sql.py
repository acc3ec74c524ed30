"""Reference SQL (DuckDB dialect) for the housing jobs, used by the tests as an independent oracle.

The statements compute the same results the naive way: spatial ones compare every address
with every place, so they also check that the cube joins lose no pair. Tables are
registered as views under their own names.
"""

from tidewater.functions.geo import CENTRE_LAT, CENTRE_LON, distance_sql

WS = r"[\pZ\t-\r\x{85}]"


def key_sql(x: str) -> str:
    """Address key of a SQL expression, as in ``tidewater.functions.text.address_key``."""
    padded = (f"regexp_replace(translate(regexp_replace(replace(lower({x}), 'f.lli', 'fratelli'), "
              rf"'([@#!?+&*\[\]\-%.:/();$=><|{{}}^''`])', ' \1 ', 'g'), 'èéùàòì', 'eeuaoi'), "
              rf"'([0-9]+)', ' \1 ', 'g')")
    return (f"array_to_string(list_sort(list_filter(string_split_regex({padded}, '{WS}+'), "
            f"lambda s: s <> '')), ' ')")


GAZETTEER_CTE = f"""
g0 AS (
  SELECT lower(street_type || ' ' || street_name || ' ' || number_full) AS address,
         residential, municipio, zone_id, zone_name, street_type, number_full, street_name,
         avg(lon) AS lon, avg(lat) AS lat, min(civic_id) AS first_civic_id
  FROM civic_numbers
  WHERE residential IS NOT NULL AND municipio IS NOT NULL AND zone_id IS NOT NULL AND zone_name IS NOT NULL
    AND street_type IS NOT NULL AND number_full IS NOT NULL AND street_name IS NOT NULL
  GROUP BY ALL
),
gaz AS (
  SELECT address, {key_sql('address')} AS key, street_type, street_name, number_full, zone_id, zone_name,
         municipio, lon, lat, first_civic_id
  FROM g0 WHERE lon IS NOT NULL AND lat IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY address ORDER BY first_civic_id) = 1
)"""

GAZETTEER_BUILD_SQL = f"WITH {GAZETTEER_CTE} SELECT * FROM gaz"

KEYWORDS = ["via privata", "via", "viale", "piazzetta", "foro", "cavalcavia", "giardino", "vicolo", "passaggio",
            "sito", "parco", "sottopasso", "piazza", "piazzale", "largo", "corso", "alzaia", "strada", "ripa",
            "galleria", "foro", "bastioni"]


def phrase_sql(title: str) -> str:
    """Street phrase of a title, by substring search (no look-ahead), as an independent check."""
    t = f"replace(regexp_replace(lower({title}), ',( *[0-9])', '\\1', 'g'), 'v.le', 'viale')"
    kws = ", ".join(f"'{k}'" for k in reversed(KEYWORDS))
    start = f"(instr(t, k || ' ') + length(k) + 1)"
    cand = (f"list_filter(list_transform([{kws}], lambda k: CASE WHEN regexp_matches(t, '\\b' || k || '\\b') "
            f"AND instr(t, k || ' ') > 0 AND instr(substr(t, {start}), ',') > 0 "
            f"THEN k || ' ' || substr(t, {start}, instr(substr(t, {start}), ',') - 1) END), lambda x: x IS NOT NULL)")
    phrase = f"coalesce({cand}[1], '')"
    cleaned = f"trim(regexp_replace(regexp_replace({phrase}, '[:.\\-_;,'']', ' ', 'g'), '{WS}+', ' ', 'g'))"
    return f"(SELECT CASE WHEN t IS NULL THEN NULL ELSE {cleaned} END FROM (SELECT {t} AS t))"


def _num(x: str, delete: str) -> str:
    return f"TRY_CAST(regexp_replace(regexp_replace({x}, '{WS}', '', 'g'), '{delete}', '', 'g') AS DOUBLE)"


LISTING_ETL_SQL = f"""
SELECT card_id, url, fetched_at, search_url,
       {_num('price_raw', 'da|€|[.]')} AS price,
       {_num('old_price_raw', 'da|€|[.]')} AS old_price,
       CASE WHEN contains(price_raw, 'da') THEN 'asta' ELSE 'no_asta' END AS auction,
       {_num('discount_raw', '[()%-]')} AS discount,
       {_num('area_raw', 'm2')} AS area,
       CASE WHEN {_num('area_raw', 'm2')} = 0 THEN NULL
            ELSE {_num('price_raw', 'da|€|[.]')} / {_num('area_raw', 'm2')} END AS price_per_sqm,
       regexp_replace(rooms_raw, '{WS}', '', 'g') AS rooms,
       regexp_replace(baths_raw, '{WS}', '', 'g') AS baths,
       CASE regexp_replace(floor_raw, '{WS}', '', 'g') WHEN 'T' THEN 'Terra' WHEN 'R' THEN 'Piano Rialzato'
            WHEN 'S' THEN 'Seminterrato' WHEN 'A' THEN 'Ultimo'
            ELSE regexp_replace(floor_raw, '{WS}', '', 'g') END AS floor,
       guaranteed, condition_band, energy_class, floor_band, lift,
       {phrase_sql('title')} AS address
FROM listings
"""

STREET_PHRASE_SQL = f"SELECT card_id, {phrase_sql('title')} AS address FROM listings"

ADDRESS_KEY_SQL = f"""
SELECT card_id, {key_sql('address')} AS key FROM ({STREET_PHRASE_SQL})
"""

EXACT_GEOCODE_SQL = f"""
WITH {GAZETTEER_CTE},
byk AS (SELECT * FROM gaz QUALIFY row_number() OVER (PARTITION BY key ORDER BY first_civic_id) = 1),
cards AS (SELECT card_id, {key_sql('address')} AS key FROM ({STREET_PHRASE_SQL}) WHERE address <> '')
SELECT c.card_id, c.key, b.address IS NOT NULL AS matched, b.address AS matched_address, b.zone_id, b.zone_name,
       b.lat, b.lon
FROM cards c LEFT JOIN byk b ON c.key = b.key
"""

LISTING_CURRENT_STATE_SQL = f"""
WITH agg AS (
  SELECT url, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(*) AS times_seen,
         count(DISTINCT {_num('price_raw', 'da|€|[.]')}) > 1 AS price_changed
  FROM listings GROUP BY url
),
cur AS (
  SELECT url, card_id, fetched_at, price_raw, title, area_raw FROM listings
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, card_id DESC) = 1
)
SELECT url, card_id, fetched_at, first_seen, last_seen, times_seen, price_changed, price_raw, title, area_raw
FROM agg JOIN cur USING (url)
"""

STORE_POINTS_CTE = """
st0 AS (
  SELECT feature_id,
         coalesce(CASE WHEN contains(lower(trim(properties.brand)), 'esselunga') THEN 'esselunga'
                       WHEN contains(lower(trim(properties.brand)), 'carrefour') THEN 'carrefour'
                       WHEN contains(lower(trim(properties.brand)), 'conad') THEN 'conad'
                       WHEN contains(lower(trim(properties.brand)), 'coop') THEN 'coop'
                       WHEN contains(lower(trim(properties.brand)), 'lidl') THEN 'lidl' END,
                  lower(trim(properties.brand))) AS brand,
         lower(trim(properties.street)) AS street_key, point IS NULL AS imputed, point[1] AS p_lon, point[2] AS p_lat
  FROM map_features WHERE layer = 'store'
),
sm AS (
  SELECT lower(street_type || ' ' || street_name) AS street_key, avg(lon) AS s_lon, avg(lat) AS s_lat
  FROM civic_numbers WHERE lon IS NOT NULL AND lat IS NOT NULL GROUP BY 1
),
stores AS (
  SELECT feature_id, brand, CASE WHEN imputed THEN s_lon ELSE p_lon END AS lon,
         CASE WHEN imputed THEN s_lat ELSE p_lat END AS lat, imputed
  FROM st0 LEFT JOIN sm USING (street_key)
  WHERE brand IN ('esselunga', 'carrefour', 'conad', 'coop', 'lidl')
)"""

STORE_POINTS_SQL = f"WITH {STORE_POINTS_CTE} SELECT * FROM stores WHERE lon IS NOT NULL AND lat IS NOT NULL"

METRO_STOPS_SQL = """
SELECT feature_id, properties.stop_id AS stop_id, properties.name AS name, properties.lines AS lines,
       split_part(properties.lines, ',', 1) AS line_first,
       CASE WHEN length(properties.lines) = 1 THEN ''
            ELSE reverse(split_part(reverse(properties.lines), ',', 1)) END AS line_last,
       point[1] AS lon, point[2] AS lat
FROM map_features WHERE layer = 'metro'
"""

PARK_CENTRES_SQL = """
SELECT feature_id, properties.name AS name, properties.area_sqm AS area_sqm,
       list_avg(list_transform(rings[1], lambda v: v[1])) AS lon, list_avg(list_transform(rings[1], lambda v: v[2])) AS lat
FROM map_features
WHERE layer = 'park' AND properties.area_sqm > 10000 AND contains(properties.name, 'PARCO')
  AND rings IS NOT NULL AND len(rings) > 0 AND rings[1] IS NOT NULL AND len(rings[1]) > 0
"""

DIST = distance_sql("g.lat", "g.lon", "p.lat", "p.lon")

STORES_WITHIN_RADII_SQL = f"""
WITH {GAZETTEER_CTE}, {STORE_POINTS_CTE},
p AS (SELECT * FROM stores WHERE lon IS NOT NULL AND lat IS NOT NULL),
d AS (SELECT g.address, {DIST} AS dist FROM gaz g, p)
SELECT g.address, CAST(count_if(dist <= 0.25) AS BIGINT), CAST(count_if(dist <= 0.5) AS BIGINT),
       CAST(count_if(dist <= 1.0) AS BIGINT)
FROM gaz g LEFT JOIN d USING (address) GROUP BY g.address
"""

NEAREST_STORE_BY_BRAND_SQL = f"""
WITH {GAZETTEER_CTE}, {STORE_POINTS_CTE},
p AS (SELECT * FROM stores WHERE lon IS NOT NULL AND lat IS NOT NULL),
d AS (SELECT g.address, p.brand, min({DIST}) AS dist FROM gaz g, p GROUP BY ALL)
SELECT g.address,
  (SELECT dist FROM d WHERE d.address = g.address AND brand = 'esselunga'),
  (SELECT dist FROM d WHERE d.address = g.address AND brand = 'carrefour'),
  (SELECT dist FROM d WHERE d.address = g.address AND brand = 'conad'),
  (SELECT dist FROM d WHERE d.address = g.address AND brand = 'coop'),
  (SELECT dist FROM d WHERE d.address = g.address AND brand = 'lidl')
FROM gaz g
"""

NEAREST_METRO_SQL = f"""
WITH {GAZETTEER_CTE}, p AS ({METRO_STOPS_SQL}),
d AS (SELECT g.address, p.feature_id, p.name, p.lines, p.line_first, p.line_last, {DIST} AS dist
      FROM gaz g, p WHERE p.lon IS NOT NULL AND p.lat IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY g.address ORDER BY dist, p.feature_id) = 1)
SELECT g.address, d.name, d.lines, d.line_first, d.line_last, d.dist FROM gaz g LEFT JOIN d USING (address)
"""

NEAREST_PARK_SQL = f"""
WITH {GAZETTEER_CTE}, p AS ({PARK_CENTRES_SQL}),
d AS (SELECT g.address, p.area_sqm, {DIST} AS dist FROM gaz g, p
      QUALIFY row_number() OVER (PARTITION BY g.address ORDER BY dist, p.feature_id) = 1)
SELECT g.address, d.area_sqm, d.dist FROM gaz g LEFT JOIN d USING (address)
"""

INCIDENTS_WITHIN_1KM_SQL = f"""
WITH {GAZETTEER_CTE},
p AS (SELECT category, gps[1] AS lat, gps[2] AS lon FROM incident_reports WHERE gps IS NOT NULL),
d AS (SELECT g.address, p.category FROM gaz g, p WHERE {DIST} < 1.0)
SELECT g.address,
  CAST(coalesce(count_if(category = 'violenza-sessuale'), 0) AS BIGINT), CAST(coalesce(count_if(category = 'rapine'), 0) AS BIGINT),
  CAST(coalesce(count_if(category = 'furti'), 0) AS BIGINT), CAST(coalesce(count_if(category = 'omicidi'), 0) AS BIGINT),
  CAST(coalesce(count_if(category = 'droga'), 0) AS BIGINT), CAST(coalesce(count_if(category = 'campi-nomadi'), 0) AS BIGINT),
  CAST(count(category) AS BIGINT)
FROM gaz g LEFT JOIN d USING (address) GROUP BY g.address
"""

DISTANCE_TO_CENTRE_SQL = f"""
WITH {GAZETTEER_CTE}
SELECT address, {distance_sql('lat', 'lon', str(CENTRE_LAT), str(CENTRE_LON))} FROM gaz
"""
