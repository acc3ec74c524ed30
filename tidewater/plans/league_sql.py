"""Reference SQL (DuckDB dialect) for the fantasy-league jobs, used by the tests as an oracle.

The best-team statement enumerates every five-item set of a league, the brute-force
definition the per-league search must agree with.
"""

WS = r"[\pZ\t-\r\x{85}]"

UNIQUE_TEAMS_SQL = rf"""
WITH b AS (
  SELECT league, regexp_replace(team_name, '^{WS}+|{WS}+$', '', 'g') AS name, ballot_id,
         list_filter(picks, lambda p: contains(p, 'artists/')) AS picks
  FROM league_ballots)
SELECT league, name, ballot_id, picks FROM b WHERE name <> ''
QUALIFY row_number() OVER (PARTITION BY league, name ORDER BY ballot_id) = 1
"""


def tally_sql(source: str) -> str:
    return f"""
SELECT league, item_path, CAST(count(*) AS BIGINT) AS frequency, CAST(count_if(pos = 0) AS BIGINT) AS captain,
       CAST(sum(5 - pos) AS BIGINT) AS weight
FROM (SELECT league, unnest(kp) AS item_path, generate_subscripts(kp, 1) - 1 AS pos
      FROM (SELECT league, list_filter(picks, lambda p: contains(p, 'artists/')) AS kp FROM ({source})))
GROUP BY league, item_path
"""


BALLOT_TALLY_SQL = tally_sql("SELECT league, picks FROM league_ballots")

PREFERENCE_SCORES_SQL = f"""
SELECT t.league, t.item_path, i.display_name, i.cost, i.points, t.frequency, t.weight,
       t.weight / (5.0 * t.frequency) AS score, t.weight / (5.0 * t.frequency) / i.cost AS score_per_cost
FROM ({tally_sql(UNIQUE_TEAMS_SQL)}) t LEFT JOIN league_items i USING (item_path)
"""

BEST_TEAM_SQL = f"""
WITH s AS (SELECT * FROM ({PREFERENCE_SCORES_SQL}) WHERE cost IS NOT NULL),
c AS (
  SELECT a.league, [a.item_path, b.item_path, c.item_path, d.item_path, e.item_path] AS items,
         a.cost + b.cost + c.cost + d.cost + e.cost AS total_cost,
         a.score + b.score + c.score + d.score + e.score AS total_score
  FROM s a JOIN s b ON a.league = b.league AND a.item_path < b.item_path
           JOIN s c ON b.league = c.league AND b.item_path < c.item_path
           JOIN s d ON c.league = d.league AND c.item_path < d.item_path
           JOIN s e ON d.league = e.league AND d.item_path < e.item_path
  WHERE a.cost + b.cost + c.cost + d.cost + e.cost <= 100
),
m AS (SELECT *, max(total_score) OVER (PARTITION BY league) AS top FROM c),
pick AS (SELECT league, items, total_score, total_cost FROM m WHERE total_score >= top - 1e-9
         QUALIFY row_number() OVER (PARTITION BY league ORDER BY items) = 1)
SELECT p.league, s.item_path, s.display_name, s.cost, s.score, p.total_score, CAST(p.total_cost AS BIGINT)
FROM pick p JOIN s ON s.league = p.league AND list_contains(p.items, s.item_path)
"""

LEAGUE_TALLY_EXPORT_SQL = f"""
SELECT league, measure, item_path, value FROM (
  SELECT league, item_path, 'frequency' AS measure, frequency AS value FROM ({tally_sql(UNIQUE_TEAMS_SQL)})
  UNION ALL SELECT league, item_path, 'captain', captain FROM ({tally_sql(UNIQUE_TEAMS_SQL)}) WHERE captain > 0
  UNION ALL SELECT league, item_path, 'weight', weight FROM ({tally_sql(UNIQUE_TEAMS_SQL)}))
"""

BEST_TEAM_EXPORT_SQL = f"""
SELECT league, CAST(row_number() OVER (PARTITION BY league ORDER BY score DESC, item_path) AS INTEGER) AS rank,
       item_path, display_name, cost, score
FROM ({BEST_TEAM_SQL})
"""
