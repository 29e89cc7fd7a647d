"""DuckDB SQL stating what the data-check jobs return."""

from pitchlake.plans.ingest_sql import COUNTRIES_CTE, integer, money, trimmed


def _bad_money(col: str) -> str:
    return f"({col} IS NOT NULL AND {trimmed(col)} <> '' AND {money(col)} IS NULL)"


def _invalid_int(col: str) -> str:
    return f"({col} IS NOT NULL AND {integer(col)} IS NULL)"


_NAMES = f"{COUNTRIES_CTE}, names AS (SELECT DISTINCT name FROM countries WHERE name IS NOT NULL)"

UNMATCHED_NATIONALITIES_SQL = f"""WITH {_NAMES}
SELECT nationality, COUNT(*) AS lines FROM player_feed p ANTI JOIN names n ON p.nationality = n.name
GROUP BY nationality"""

DUPLICATE_COUNTRY_NAMES_SQL = f"""WITH {COUNTRIES_CTE}
SELECT name, COUNT(*) AS objects, list_sort(list_distinct(list(code))) AS codes
FROM countries WHERE name IS NOT NULL GROUP BY name HAVING COUNT(*) >= 2"""

COUNTRY_FEED_ISSUES_SQL = f"""WITH {COUNTRIES_CTE},
flagged AS (
  SELECT *, CASE WHEN name IS NOT NULL THEN COUNT(*) OVER (PARTITION BY name) END AS names,
            CASE WHEN code IS NOT NULL THEN COUNT(*) OVER (PARTITION BY code) END AS codes
  FROM countries
)
SELECT page_no, code, name, 'missing_code' AS issue FROM flagged WHERE code IS NULL
UNION ALL SELECT page_no, code, name, 'missing_name' FROM flagged WHERE name IS NULL
UNION ALL SELECT page_no, code, name, 'bad_continent' FROM flagged
  WHERE countryContinent IS NULL OR countryContinent NOT IN ('AF', 'AS', 'EU', 'NA', 'SA', 'OC', 'AN')
UNION ALL SELECT page_no, code, name, 'duplicate_name' FROM flagged WHERE names > 1
UNION ALL SELECT page_no, code, name, 'duplicate_code' FROM flagged WHERE codes > 1"""

QUARANTINE_BAD_MONEY_SQL = f"""SELECT * FROM (
  SELECT *, {_bad_money('value')} AS bad_value, {_bad_money('salary')} AS bad_salary FROM player_feed)
WHERE bad_value OR bad_salary"""


def _check_conditions(matched: str, extra: dict[str, str]) -> dict[str, str]:
    checks = {
        "nationality_unmatched": f"NOT {matched}",
        "value_bad": _bad_money("value"),
        "salary_bad": _bad_money("salary"),
        "age_invalid": _invalid_int("age"),
        "score_invalid": _invalid_int("fifa_score"),
        "club_missing": "(club IS NULL OR club = '')",
    }
    checks.update(extra)
    return checks


_FEED_CHECKS = _check_conditions("(nationality IN (SELECT name FROM names))", {"time_missing": "last_update_time IS NULL"})

PLAYER_LINE_VALIDATION_SQL = (
    f"WITH {_NAMES}\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{name}' AS \"check\", CAST(COUNT(*) FILTER (WHERE {cond}) AS BIGINT) AS failing_lines FROM player_feed"
        for name, cond in _FEED_CHECKS.items()
    )
    + """
UNION ALL
SELECT 'repeated_line', CAST(COALESCE(SUM(n - 1), 0) AS BIGINT) FROM (
  SELECT COUNT(*) AS n FROM player_feed
  GROUP BY player_id, name, age, nationality, fifa_score, club, value, salary, last_update_time)"""
)

_FILE_CHECKS = _check_conditions(
    "(nationality IN (SELECT name FROM names))",
    {"late": "last_update_time < file_time - INTERVAL 7 DAYS"},
)

_CHANGE_CONTENT = "file_time, last_update_time, player_id, name, age, nationality, fifa_score, club, value, salary"

CHANGE_FILE_VALIDATION_SQL = (
    f"WITH {_NAMES}\n"
    + "\nUNION ALL\n".join(
        f"SELECT file_name, '{name}' AS \"check\", CAST(COUNT(*) FILTER (WHERE {cond}) AS BIGINT) AS failing_lines "
        "FROM player_changes GROUP BY file_name"
        for name, cond in _FILE_CHECKS.items()
    )
    + f"""
UNION ALL
SELECT file_name, 'repeated_line', CAST(SUM(n - 1) AS BIGINT)
FROM (SELECT file_name, COUNT(*) AS n FROM player_changes GROUP BY file_name, {_CHANGE_CONTENT})
GROUP BY file_name"""
)

DEDUPE_PLAYER_FEED_SQL = "SELECT DISTINCT * FROM player_feed"
