"""DuckDB SQL stating what the market and recovery jobs return."""

from pitchlake.plans.ingest_sql import COUNTRIES_CTE, ENRICHED_COLUMNS_SQL, enriched_from
from pitchlake.plans.merge_sql import BASE_CTE, CURRENT_VIEW_SQL

PLAYER_VALUE_VS_PEERS_SQL = f"""WITH players AS (
  SELECT * FROM ({CURRENT_VIEW_SQL}) WHERE age IS NOT NULL AND fifa_score IS NOT NULL AND value_n IS NOT NULL),
peers AS (
  SELECT age, fifa_score, COUNT(*) AS peers, list_sort(list(value_n))[CAST((COUNT(*) + 1) // 2 AS INTEGER)] AS peer_median
  FROM players GROUP BY age, fifa_score)
SELECT continent, country_code, player_id, player_name, club, age, fifa_score, value_n, peers, peer_median,
       CASE WHEN peer_median <> 0 THEN CAST(value_n AS DOUBLE) / CAST(peer_median AS DOUBLE) END AS ratio
FROM players JOIN peers USING (age, fifa_score)"""

# Each kept row against the newest row of its identity in an earlier file or the keyed table.
CLUB_TRANSFER_BALANCE_SQL = f"""WITH {BASE_CTE},
states AS (
  SELECT continent, country_code, player_id, nullif(trim(club), '') AS club, value_n, TIMESTAMP '0001-01-01' AS t, '' AS f FROM base
  UNION ALL
  SELECT continent, country_code, player_id, nullif(trim(club), ''), value_n, file_time, file_name FROM kept),
moves AS (
  SELECT n.f, n.player_id, o.club AS old_club, n.club AS new_club, MAX(n.value_n) AS value_n
  FROM states n JOIN states o USING (continent, country_code, player_id)
  WHERE (o.t, o.f) = (SELECT MAX((e.t, e.f)) FROM states e WHERE e.continent = n.continent AND e.country_code = n.country_code
                        AND e.player_id = n.player_id AND (e.t, e.f) < (n.t, n.f))
    AND o.club IS DISTINCT FROM n.club
  GROUP BY ALL)
SELECT club, SUM(came) AS arrivals, SUM(1 - came) AS departures,
       CAST(COALESCE(SUM(value_n) FILTER (came = 1), 0) AS DOUBLE) AS value_in,
       CAST(COALESCE(SUM(value_n) FILTER (came = 0), 0) AS DOUBLE) AS value_out
FROM (SELECT new_club AS club, 1 AS came, value_n FROM moves UNION ALL SELECT old_club, 0, value_n FROM moves)
WHERE club IS NOT NULL GROUP BY club"""

ONE_ROW_PER_PLAYER_SQL = f"""WITH {BASE_CTE},
changes AS (
  SELECT *, CAST(NULL AS TIMESTAMP) AS file_time, CAST(NULL AS VARCHAR) AS file_name, CAST(NULL AS BIGINT) AS line_no FROM base
  UNION ALL BY NAME SELECT {ENRICHED_COLUMNS_SQL}, file_time, file_name, line_no FROM kept),
newest AS (
  SELECT * FROM changes QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY file_time DESC NULLS LAST,
    file_name DESC NULLS LAST, last_update_time DESC NULLS LAST, line_no DESC NULLS LAST, continent, country_code) = 1)
SELECT {ENRICHED_COLUMNS_SQL} FROM newest n WHERE NOT EXISTS (
  SELECT 1 FROM player_deletes d WHERE d.player_id = n.player_id AND d.continent = n.continent
    AND (n.file_time IS NULL OR d.file_time >= n.file_time))"""

_SPELT = "lower(nfc_normalize(trim({}, ' ' || chr(9) || chr(10) || chr(13) || chr(160))))"

RECOVER_UNMATCHED_PLAYERS_SQL = f"""WITH {COUNTRIES_CTE.replace('countries AS', 'listed AS', 1)},
spelt AS (
  SELECT DISTINCT nationality FROM player_feed WHERE nationality NOT IN (SELECT name FROM listed WHERE name IS NOT NULL)),
countries AS (
  SELECT l.* REPLACE (s.nationality AS name), l.name AS own_name
  FROM spelt s JOIN listed l ON {_SPELT.format('s.nationality')} = {_SPELT.format('l.name')}),
recovered AS ({enriched_from('player_feed', ', p.nationality, c.own_name')})
SELECT nationality, own_name AS country_name, {ENRICHED_COLUMNS_SQL.removeprefix('country_name, ')} FROM recovered"""
