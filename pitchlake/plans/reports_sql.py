"""DuckDB SQL stating what the summary and report jobs return."""

from pitchlake.plans.ingest_sql import ENRICHED_CTE, ENRICHED_PLAYERS_SQL, legacy_text, trimmed

SUMMARY_CTE = f"""{ENRICHED_CTE},
summary AS (
  SELECT continent, country_name, club, CAST(SUM(value_n) AS DOUBLE) AS total_value,
         CAST(SUM(salary_n) AS DOUBLE) AS total_salary
  FROM enriched GROUP BY continent, country_name, club
)"""

PREPARE_SUMMARY_SQL = f"WITH {SUMMARY_CTE} SELECT * FROM summary"


def _plain(col: str) -> str:
    t = trimmed(col)
    return f"(CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+(\\.[0-9]+)?$') THEN TRY_CAST({t} AS DOUBLE) END)"


PREPARE_SUMMARY_LEGACY_SQL = f"""WITH {ENRICHED_CTE}
SELECT continent, country_name, club, SUM({_plain(legacy_text('value'))}) AS total_value,
       SUM({_plain(legacy_text('salary'))}) AS total_salary
FROM enriched GROUP BY continent, country_name, club"""

SUMMARY_RECONCILIATION_SQL = f"""WITH {SUMMARY_CTE},
s AS (SELECT continent, SUM(total_value) AS summary_value FROM summary GROUP BY continent),
d AS (SELECT continent, CAST(SUM(value_n) AS DOUBLE) AS detail_value FROM enriched GROUP BY continent)
SELECT COALESCE(s.continent, d.continent) AS continent, summary_value, detail_value,
       COALESCE((summary_value IS NULL AND detail_value IS NULL) OR abs(summary_value - detail_value) <= 0.005, false) AS matches
FROM s FULL OUTER JOIN d ON s.continent = d.continent"""

TOP_COUNTRIES_BY_SALARY_SQL = f"""WITH {SUMMARY_CTE}
SELECT country_name, SUM(total_salary) AS total_value FROM summary GROUP BY country_name
ORDER BY total_value DESC NULLS LAST, country_name ASC NULLS LAST LIMIT 3"""

TOP_CLUBS_BY_SALARY_SQL = f"""WITH {SUMMARY_CTE}
SELECT club, SUM(total_salary) AS total_value FROM summary GROUP BY club
ORDER BY total_value DESC NULLS LAST, club ASC NULLS LAST LIMIT 5"""

MOST_VALUABLE_CLUB_SQL = f"""WITH {SUMMARY_CTE}
SELECT club, SUM(total_value) AS total_value FROM summary GROUP BY club
ORDER BY total_value DESC NULLS LAST, club ASC NULLS LAST LIMIT 1"""

_BLOCS = """blocs AS (
  SELECT 'America' AS continent, (SELECT SUM(total_value) FROM summary WHERE continent IN ('SA', 'NA')) AS total_value, 0 AS tie
  UNION ALL
  SELECT 'Europe', (SELECT SUM(total_value) FROM summary WHERE continent = 'EU'), 1
)"""

BEST_BLOC_SQL = f"""WITH {SUMMARY_CTE},
{_BLOCS}
SELECT continent, total_value FROM blocs ORDER BY total_value DESC NULLS LAST, tie LIMIT 1"""

# The report lines over a summary named ``summary``.
REPORT_LINES = f"""{_BLOCS},
countries_r AS (
  SELECT country_name AS label, SUM(total_salary) AS total_value FROM summary GROUP BY country_name
  ORDER BY total_value DESC NULLS LAST, label ASC NULLS LAST LIMIT 3),
clubs_r AS (
  SELECT club AS label, SUM(total_salary) AS total_value FROM summary GROUP BY club
  ORDER BY total_value DESC NULLS LAST, label ASC NULLS LAST LIMIT 5),
bloc_r AS (SELECT continent AS label, total_value FROM blocs ORDER BY total_value DESC NULLS LAST, tie LIMIT 1)
SELECT 'top_countries' AS report,
       CAST(row_number() OVER (ORDER BY total_value DESC NULLS LAST, label ASC NULLS LAST) AS INTEGER) AS rank,
       label, total_value FROM countries_r
UNION ALL
SELECT 'top_clubs', CAST(row_number() OVER (ORDER BY total_value DESC NULLS LAST, label ASC NULLS LAST) AS INTEGER),
       label, total_value FROM clubs_r
UNION ALL
SELECT 'best_bloc', 1, label, total_value FROM bloc_r"""

REPORT_SUITE_SQL = f"WITH {SUMMARY_CTE},\n{REPORT_LINES}"

CONTINENTS_SQL = f"""WITH {SUMMARY_CTE}
SELECT g.countryContinent AS continent, COUNT(*) AS countries,
  (SELECT COUNT(*) FROM player_feed p WHERE EXISTS (
     SELECT 1 FROM countries c WHERE c.countryContinent = g.countryContinent AND c.name = p.nationality)) AS player_lines,
  (SELECT SUM(s.total_salary) FROM summary s WHERE s.continent = g.countryContinent) AS total_salary
FROM countries g WHERE g.countryContinent IS NOT NULL GROUP BY g.countryContinent"""


def _per_continent(label: str, k: int) -> str:
    return f"""per_continent AS (
  SELECT continent, CAST(rn AS INTEGER) AS rank, {label}, total_salary FROM (
    SELECT continent, {label}, total_salary,
           row_number() OVER (PARTITION BY continent ORDER BY total_salary DESC NULLS LAST, {label} ASC NULLS LAST) AS rn
    FROM (SELECT continent, {label}, SUM(total_salary) AS total_salary FROM summary GROUP BY continent, {label}))
  WHERE rn <= {k}
)"""


TOP_COUNTRIES_PER_CONTINENT_SQL = f"WITH {SUMMARY_CTE}, {_per_continent('country_name', 3)} SELECT * FROM per_continent"

TOP_CLUBS_PER_CONTINENT_SQL = f"WITH {SUMMARY_CTE}, {_per_continent('club', 5)} SELECT * FROM per_continent"

TOP_CLUBS_OF_CONTINENT_WINNERS_SQL = f"""WITH {SUMMARY_CTE}, {_per_continent('club', 5)}
SELECT continent, club, total_salary FROM per_continent
ORDER BY total_salary DESC NULLS LAST, club ASC NULLS LAST, continent ASC LIMIT 5"""

TOP_COUNTRIES_OF_CONTINENT_WINNERS_SQL = f"""WITH {SUMMARY_CTE}, {_per_continent('country_name', 3)}
SELECT continent, country_name, total_salary FROM per_continent
ORDER BY total_salary DESC NULLS LAST, country_name ASC NULLS LAST, continent ASC LIMIT 3"""

VALUE_BY_CONTINENT_SQL = f"""WITH {ENRICHED_CTE}
SELECT continent, CAST(SUM(value_n) AS DOUBLE) AS total_value FROM enriched GROUP BY continent"""

VALUE_BY_COUNTRY_SQL = f"""WITH {ENRICHED_CTE}
SELECT continent, country_name, CAST(SUM(value_n) AS DOUBLE) AS total_value
FROM enriched GROUP BY continent, country_name"""

ROWS_PER_CONTINENT_SQL = f"""WITH {ENRICHED_CTE}
SELECT continent, COUNT(*) AS rows FROM enriched GROUP BY continent"""

FILTERED_VALUE_TOTAL_SQL = f"""WITH {ENRICHED_CTE}
SELECT CAST(SUM(value_n) FILTER (WHERE continent IN ('SA', 'NA')) AS DOUBLE) AS total_value FROM enriched"""

CONTINENT_VS_RIVAL_SQL = f"""WITH {ENRICHED_CTE},
totals AS (SELECT continent, CAST(SUM(value_n) AS DOUBLE) AS total_value FROM enriched GROUP BY continent),
rival AS (SELECT * FROM totals WHERE continent <> 'EU' ORDER BY total_value DESC NULLS LAST, continent LIMIT 1)
SELECT * FROM (SELECT * FROM totals WHERE continent = 'EU' UNION ALL SELECT * FROM rival)
ORDER BY total_value DESC NULLS LAST, continent LIMIT 1"""

CLUB_CONTINENT_SPREAD_SQL = f"""WITH {ENRICHED_CTE}
SELECT club, COUNT(DISTINCT continent) AS continents, CAST(SUM(salary_n) AS DOUBLE) AS total_salary
FROM enriched WHERE club IS NOT NULL GROUP BY club HAVING COUNT(DISTINCT continent) >= 2"""

YOUNG_PLAYERS_SQL = f"""WITH players_now AS ({ENRICHED_PLAYERS_SQL})
SELECT continent, country_name, COUNT(DISTINCT player_id) AS players, MAX(fifa_score) AS best_score
FROM players_now WHERE age <= 21 GROUP BY continent, country_name"""
