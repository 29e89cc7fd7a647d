"""DuckDB SQL stating what the keyed-table and merge jobs return.

The first delivered file is the default batch of the single-file jobs; the
history jobs state each file's comparison with the state before it through
window functions over the identity's events.
"""

from pitchlake.plans.ingest_sql import COUNTRIES_CTE, ENRICHED_COLUMNS_SQL, enriched_from
from pitchlake.plans.reports_sql import REPORT_LINES

_IDENTITY = "continent, country_code, player_id"

_BASE = f"""enriched AS (
  {enriched_from('player_feed')}
),
base AS (
  SELECT {ENRICHED_COLUMNS_SQL} FROM (
    SELECT *, row_number() OVER (PARTITION BY {_IDENTITY} ORDER BY last_update_time DESC NULLS LAST,
      salary DESC NULLS LAST, value DESC NULLS LAST, club DESC NULLS LAST, player_name DESC NULLS LAST,
      country_name DESC NULLS LAST, age DESC NULLS LAST, fifa_score DESC NULLS LAST) AS rn
    FROM enriched
    WHERE continent IS NOT NULL AND country_code IS NOT NULL AND player_id IS NOT NULL)
  WHERE rn = 1
)"""

_KEPT = f"""enriched_changes AS (
  {enriched_from('player_changes', ', p.file_name, p.file_time, p.line_no')}
),
kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name, {_IDENTITY}
                                 ORDER BY last_update_time DESC NULLS LAST, line_no DESC NULLS LAST) AS rn
    FROM enriched_changes
    WHERE continent IS NOT NULL AND country_code IS NOT NULL AND player_id IS NOT NULL)
  WHERE rn = 1
),
first_file AS (
  SELECT file_name FROM player_changes ORDER BY file_time, file_name LIMIT 1
),
batch AS (SELECT * FROM kept WHERE file_name = (SELECT file_name FROM first_file))"""

BASE_CTE = f"{COUNTRIES_CTE},\n{_BASE},\n{_KEPT}"

LOAD_KEYED_TABLE_SQL = f"WITH {BASE_CTE} SELECT * FROM base"

LATEST_CHANGE_PER_KEY_SQL = f"WITH {BASE_CTE} SELECT {ENRICHED_COLUMNS_SQL}, line_no, file_name FROM batch"

MERGE_FILE_UPSERT_SQL = f"""WITH {BASE_CTE}
SELECT b.* FROM base b ANTI JOIN batch n USING ({_IDENTITY})
UNION ALL
SELECT {ENRICHED_COLUMNS_SQL} FROM batch"""

MERGE_FILE_STAGED_SQL = f"""WITH {BASE_CTE}
SELECT {', '.join('n.' + c.strip() for c in ENRICHED_COLUMNS_SQL.split(','))}, CAST(1 AS INTEGER) AS stage_id
FROM batch n JOIN base b USING ({_IDENTITY})
WHERE n.salary_n IS DISTINCT FROM b.salary_n"""

_COMPARED = ("country_name", "player_name", "age", "value", "fifa_score", "club", "salary", "salary_n", "value_n")

CHANGED_ROWS_ANY_COLUMN_SQL = f"""WITH {BASE_CTE}
SELECT {', '.join('n.' + c.strip() for c in ENRICHED_COLUMNS_SQL.split(','))}
FROM batch n JOIN base b USING ({_IDENTITY})
WHERE {' OR '.join(f'n.{c} IS DISTINCT FROM b.{c}' for c in _COMPARED)}"""

UPSERT_OUTCOME_COUNTS_SQL = f"""WITH {BASE_CTE}
SELECT (SELECT COUNT(*) FROM batch n SEMI JOIN base b USING ({_IDENTITY})) AS updated,
       (SELECT COUNT(*) FROM batch n ANTI JOIN base b USING ({_IDENTITY})) AS inserted,
       (SELECT COUNT(*) FROM base b ANTI JOIN batch n USING ({_IDENTITY})) AS untouched"""

APPLY_DELETES_SQL = f"""WITH {BASE_CTE}
SELECT b.* FROM base b ANTI JOIN player_deletes d ON b.player_id = d.player_id AND b.continent = d.continent"""

UNMATCHED_DELETE_LINES_SQL = f"""WITH {BASE_CTE}
SELECT d.file_name, d.file_time, d.player_id, d.player_name, d.continent,
       CASE WHEN d.player_id IN (SELECT player_id FROM base) THEN 'wrong_continent' ELSE 'unknown_player' END AS reason
FROM player_deletes d ANTI JOIN base b ON b.player_id = d.player_id AND b.continent = d.continent"""

_EVENTS = f"""{BASE_CTE},
identities AS (SELECT DISTINCT {_IDENTITY} FROM (SELECT {_IDENTITY} FROM base UNION ALL SELECT {_IDENTITY} FROM kept)),
delete_events AS (
  SELECT DISTINCT i.continent, i.country_code, i.player_id, d.file_name, d.file_time
  FROM player_deletes d JOIN identities i ON i.player_id = d.player_id AND i.continent = d.continent
),
row_events AS (
  SELECT {ENRICHED_COLUMNS_SQL}, CAST(NULL AS TIMESTAMP) AS t, 0 AS kind, CAST(NULL AS VARCHAR) AS f FROM base
  UNION ALL
  SELECT {ENRICHED_COLUMNS_SQL}, file_time, 0, file_name FROM kept
),
events AS (
  SELECT * FROM row_events
  UNION ALL
  SELECT NULL, player_id, NULL, country_code, NULL, continent, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
         file_time, 1, file_name FROM delete_events
)"""

CURRENT_VIEW_SQL = f"""WITH {_EVENTS}
SELECT {ENRICHED_COLUMNS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY {_IDENTITY} ORDER BY t DESC NULLS LAST, kind DESC, f DESC NULLS LAST) AS rn
  FROM events)
WHERE rn = 1 AND kind = 0"""

# Changes since the initial load: the current view against the keyed table.
CHANGES_SINCE_SQL = f"""WITH now AS ({CURRENT_VIEW_SQL}),
loaded AS ({LOAD_KEYED_TABLE_SQL})
SELECT 'insert' AS change, n.* FROM now n ANTI JOIN loaded USING ({_IDENTITY})
UNION ALL
SELECT 'delete', l.* FROM loaded l ANTI JOIN now USING ({_IDENTITY})
UNION ALL
SELECT 'update', n.* FROM (SELECT * FROM now EXCEPT SELECT * FROM loaded) n SEMI JOIN loaded USING ({_IDENTITY})"""

# The current view without the first delivered change file.
WITHDRAW_DELIVERY_SQL = f"""WITH player_changes AS (
  SELECT * FROM main.player_changes
  WHERE file_name <> (SELECT file_name FROM main.player_changes ORDER BY file_time, file_name LIMIT 1)
),
{CURRENT_VIEW_SQL.removeprefix("WITH ")}"""

# The current view with two more countries on the list.
ADD_MISSING_COUNTRIES_SQL = f"""WITH country_feed AS (
  SELECT page_no, body FROM main.country_feed
  UNION ALL
  SELECT 0, '[{{"code": "EMR", "name": "Eastmarch", "countryContinent": "EU"}}, {{"code": "NIS", "name": "Norland Isles", "countryContinent": "EU"}}]'
),
{CURRENT_VIEW_SQL.removeprefix("WITH ")}"""

PLAYER_VERSIONS_SQL = f"""WITH {_EVENTS}
SELECT {ENRICHED_COLUMNS_SQL}, t AS valid_from, valid_to FROM (
  SELECT *, lead(t) OVER (PARTITION BY {_IDENTITY} ORDER BY t ASC NULLS FIRST, kind ASC, f ASC NULLS FIRST) AS valid_to
  FROM events)
WHERE kind = 0"""

_WITH_PREVIOUS = f"""{_EVENTS},
ordered AS (
  SELECT *,
    lag(salary_n) OVER w AS prev_salary,
    lag(last_update_time) OVER w AS prev_time,
    row_number() OVER w AS pos
  FROM row_events
  WINDOW w AS (PARTITION BY {_IDENTITY} ORDER BY t ASC NULLS FIRST, kind ASC, f ASC NULLS FIRST)
)"""

SALARY_CHANGE_HISTORY_SQL = f"""WITH {_WITH_PREVIOUS}
SELECT continent, country_code, player_id, f AS file_name, t AS changed_at, prev_salary AS old_salary,
       salary_n AS new_salary
FROM ordered WHERE f IS NOT NULL AND pos > 1 AND salary_n IS DISTINCT FROM prev_salary"""

LATE_CHANGE_ROWS_SQL = f"""WITH {_WITH_PREVIOUS}
SELECT continent, country_code, player_id, f AS file_name, last_update_time AS change_time, prev_time AS stored_time
FROM ordered WHERE f IS NOT NULL AND pos > 1 AND last_update_time < prev_time"""

_FILE_NUMBERS = """file_numbers AS (
  SELECT file_name, CAST(row_number() OVER (ORDER BY file_time, file_name) AS INTEGER) AS stage_id
  FROM (SELECT file_name, MIN(file_time) AS file_time FROM player_changes GROUP BY file_name)
)"""

INCREMENTAL_FILE_STAGE_SQL = f"""WITH {_WITH_PREVIOUS}, {_FILE_NUMBERS}
SELECT {', '.join('o.' + c.strip() for c in ENRICHED_COLUMNS_SQL.split(','))}, n.stage_id
FROM ordered o JOIN file_numbers n ON o.f = n.file_name
WHERE o.f IS NOT NULL AND o.pos > 1 AND o.salary_n IS DISTINCT FROM o.prev_salary"""

COMPACT_STAGES_SQL = f"""WITH {_WITH_PREVIOUS}, {_FILE_NUMBERS},
staged AS (
  SELECT o.*, n.stage_id FROM ordered o JOIN file_numbers n ON o.f = n.file_name
  WHERE o.f IS NOT NULL AND o.pos > 1 AND o.salary_n IS DISTINCT FROM o.prev_salary
),
newest AS (
  SELECT {ENRICHED_COLUMNS_SQL} FROM (
    SELECT *, row_number() OVER (PARTITION BY {_IDENTITY} ORDER BY stage_id DESC) AS rn FROM staged)
  WHERE rn = 1
)
SELECT b.* FROM base b ANTI JOIN newest n USING ({_IDENTITY})
UNION ALL SELECT * FROM newest"""

_ALL_FILES_MERGED = f"""WITH {BASE_CTE},
collapsed AS (
  SELECT {ENRICHED_COLUMNS_SQL} FROM (
    SELECT *, row_number() OVER (PARTITION BY {_IDENTITY} ORDER BY file_time DESC NULLS LAST, file_name DESC NULLS LAST) AS rn
    FROM kept)
  WHERE rn = 1
),
merged AS (
  SELECT b.* FROM base b ANTI JOIN collapsed n USING ({_IDENTITY})
  UNION ALL SELECT * FROM collapsed
)"""

INITIALIZE_THEN_MERGE_SQL = f"{_ALL_FILES_MERGED} SELECT * FROM merged"

STREAM_SUMMARY_REFRESH_SQL = f"""{_ALL_FILES_MERGED}
SELECT continent, country_name, club, CAST(SUM(value_n) AS DOUBLE) AS total_value,
       CAST(SUM(salary_n) AS DOUBLE) AS total_salary
FROM merged GROUP BY continent, country_name, club"""

SUMMARY_AFTER_MERGE_SQL = f"""WITH {_EVENTS},
current_rows AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY {_IDENTITY} ORDER BY t DESC NULLS LAST, kind DESC, f DESC NULLS LAST) AS rn
    FROM events)
  WHERE rn = 1 AND kind = 0
)
SELECT continent, country_name, club, CAST(SUM(value_n) AS DOUBLE) AS total_value,
       CAST(SUM(salary_n) AS DOUBLE) AS total_salary
FROM current_rows GROUP BY continent, country_name, club"""

WEEKLY_REFRESH_SQL = f"WITH summary AS ({SUMMARY_AFTER_MERGE_SQL}),\n{REPORT_LINES}"

STAGE_DELETES_SQL = """WITH numbers AS (
  SELECT file_name, CAST(row_number() OVER (ORDER BY file_time, file_name) AS INTEGER) AS stage_id
  FROM (SELECT file_name, MIN(file_time) AS file_time FROM player_deletes GROUP BY file_name)
)
SELECT DISTINCT n.stage_id, d.player_id, d.continent FROM player_deletes d JOIN numbers n USING (file_name)"""

PROCESSED_FILE_LEDGER_SQL = f"""WITH {COUNTRIES_CTE},
enriched_changes AS (
  {enriched_from('player_changes', ', p.file_name')}
),
lines AS (SELECT file_name, MIN(file_time) AS file_time, COUNT(*) AS lines FROM player_changes GROUP BY file_name),
made AS (
  SELECT file_name, COUNT(*) AS enriched_rows, COUNT(DISTINCT ({_IDENTITY})) AS identities
  FROM enriched_changes GROUP BY file_name
)
SELECT l.file_name, l.file_time, l.lines, COALESCE(m.enriched_rows, 0) AS enriched_rows,
       COALESCE(m.identities, 0) AS identities
FROM lines l LEFT JOIN made m USING (file_name)"""

STAGED_READ_VIEW_SQL = COMPACT_STAGES_SQL

CONTINENT_MOVES_SQL = f"""WITH {BASE_CTE}, {_FILE_NUMBERS},
first_seen AS (
  SELECT {_IDENTITY}, MIN(pos) AS pos FROM (
    SELECT {_IDENTITY}, 0 AS pos FROM base
    UNION ALL
    SELECT {_IDENTITY}, stage_id FROM kept JOIN file_numbers USING (file_name))
  GROUP BY {_IDENTITY}
)
SELECT k.player_id, f.file_name, b.continent AS from_continent, b.country_code AS from_country_code,
       k.continent AS to_continent, k.country_code AS to_country_code
FROM first_seen k
JOIN first_seen b ON b.player_id = k.player_id AND b.continent <> k.continent AND b.pos < k.pos
JOIN file_numbers f ON f.stage_id = k.pos"""

CLUB_SALARY_TREND_SQL = f"""WITH {_WITH_PREVIOUS}, {_FILE_NUMBERS},
files AS (
  SELECT n.stage_id AS pos, n.file_name, t.file_time FROM file_numbers n
  JOIN (SELECT file_name, MIN(file_time) AS file_time FROM player_changes GROUP BY file_name) t USING (file_name)
),
ev AS (
  SELECT r.*, COALESCE(n.stage_id, 0) AS pos,
         lag(club) OVER (PARTITION BY {_IDENTITY} ORDER BY COALESCE(n.stage_id, 0)) AS prev_club,
         lag(salary_n) OVER (PARTITION BY {_IDENTITY} ORDER BY COALESCE(n.stage_id, 0)) AS prev_pay,
         row_number() OVER (PARTITION BY {_IDENTITY} ORDER BY COALESCE(n.stage_id, 0)) AS nth
  FROM row_events r LEFT JOIN file_numbers n ON r.f = n.file_name
),
positions AS (SELECT 0 AS step UNION ALL SELECT stage_id FROM file_numbers),
state AS (
  SELECT p.step, e.club, e.salary_n FROM positions p JOIN ev e ON e.pos <= p.step
  QUALIFY row_number() OVER (PARTITION BY p.step, e.continent, e.country_code, e.player_id ORDER BY e.pos DESC) = 1
),
totals AS (
  SELECT step, club, COUNT(*) AS players, SUM(COALESCE(salary_n, 0)) AS total FROM state GROUP BY step, club
),
effective AS (
  SELECT * FROM ev WHERE nth = 1 OR club IS DISTINCT FROM prev_club OR salary_n IS DISTINCT FROM prev_pay
),
touched AS (
  SELECT pos AS step, club FROM effective
  UNION
  SELECT pos, prev_club FROM effective WHERE nth > 1
)
SELECT f.file_name, f.file_time, t.club, COALESCE(s.players, 0) AS players,
       CAST(COALESCE(s.total, 0) AS DOUBLE) AS total_salary
FROM touched t
LEFT JOIN totals s ON s.step = t.step AND s.club IS NOT DISTINCT FROM t.club
LEFT JOIN files f ON f.pos = t.step"""

STAGED_READ_WITH_DELETES_SQL = f"""WITH {_WITH_PREVIOUS},
numbers AS (
  SELECT file_name, kind, row_number() OVER (ORDER BY file_time, kind, file_name) AS stage_id FROM (
    SELECT file_name, 0 AS kind, MIN(file_time) AS file_time FROM player_changes GROUP BY file_name
    UNION ALL
    SELECT file_name, 1, MIN(file_time) FROM player_deletes GROUP BY file_name)
),
delete_stages AS (
  SELECT DISTINCT d.player_id, d.continent, n.stage_id
  FROM player_deletes d JOIN numbers n ON d.file_name = n.file_name AND n.kind = 1
),
numbered AS (
  SELECT o.*, COALESCE(n.stage_id, 0) AS stage_id,
         lag(COALESCE(n.stage_id, 0)) OVER (PARTITION BY {_IDENTITY} ORDER BY COALESCE(n.stage_id, 0)) AS prev_stage
  FROM ordered o LEFT JOIN numbers n ON o.f = n.file_name AND n.kind = 0
),
staged AS (
  SELECT * FROM numbered o
  WHERE o.f IS NOT NULL AND o.pos > 1 AND (o.salary_n IS DISTINCT FROM o.prev_salary OR EXISTS (
    SELECT 1 FROM delete_stages d WHERE d.player_id = o.player_id AND d.continent = o.continent
      AND d.stage_id > o.prev_stage AND d.stage_id < o.stage_id))
),
candidates AS (
  SELECT {ENRICHED_COLUMNS_SQL}, 0 AS stage_id FROM base
  UNION ALL
  SELECT {ENRICHED_COLUMNS_SQL}, stage_id FROM staged
),
latest AS (
  SELECT * FROM candidates
  QUALIFY row_number() OVER (PARTITION BY {_IDENTITY} ORDER BY stage_id DESC) = 1
),
tombstones AS (
  SELECT d.player_id, d.continent, MAX(n.stage_id) AS deleted_at
  FROM player_deletes d JOIN numbers n ON d.file_name = n.file_name AND n.kind = 1
  GROUP BY d.player_id, d.continent
)
SELECT {', '.join('l.' + c.strip() for c in ENRICHED_COLUMNS_SQL.split(','))}
FROM latest l LEFT JOIN tombstones t ON l.player_id = t.player_id AND l.continent = t.continent
WHERE t.deleted_at IS NULL OR l.stage_id > t.deleted_at"""
