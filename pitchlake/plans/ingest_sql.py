"""DuckDB SQL stating what the ingest jobs return, over the raw tables as views.

These are independent statements of the same rules (written for DuckDB, not
Spark), used by the tests to check the Spark jobs. The fragments below are
shared by the SQL of the other job modules.
"""

# Fields of a country object, all text.
_COUNTRY_JSON_TYPE = (
    '[{"code":"VARCHAR","name":"VARCHAR","fullName":"VARCHAR","iso3":"VARCHAR",'
    '"number":"VARCHAR","countryContinent":"VARCHAR"}]'
)

COUNTRIES_CTE = f"""countries AS (
  SELECT page_no, e.code AS code, e.name AS name, e.fullName AS fullName, e.iso3 AS iso3,
         e.number AS number, e.countryContinent AS countryContinent
  FROM (SELECT page_no, unnest(from_json(body, '{_COUNTRY_JSON_TYPE}')) AS e
        FROM country_feed
        WHERE json_valid(body) AND json_type(body) = 'ARRAY')
)"""

_PATTERN = r"'^€?([0-9]+)(\.([0-9]+))?([KM]?)$'"


def trimmed(col: str) -> str:
    return rf"regexp_replace({col}, '^\s+|\s+$', '', 'g')"


def money(col: str) -> str:
    """Exact amount of money text as DECIMAL(18,2), null when unreadable or too large."""
    t = f"upper({trimmed(col)})"
    suffix = f"regexp_extract({t}, {_PATTERN}, 4)"
    shift = f"(CASE {suffix} WHEN 'K' THEN 3 WHEN 'M' THEN 6 ELSE 0 END)"
    number = (
        f"TRY_CAST(regexp_extract({t}, {_PATTERN}, 1) || '.' || "
        f"substr(regexp_extract({t}, {_PATTERN}, 3) || '000000000', 1, {shift} + 3) AS DECIMAL(30,9))"
    )
    mult = f"(CASE {suffix} WHEN 'K' THEN 1000 WHEN 'M' THEN 1000000 ELSE 1 END)"
    return f"(CASE WHEN regexp_matches({t}, {_PATTERN}) THEN TRY_CAST({number} * {mult} AS DECIMAL(18,2)) END)"


def integer(col: str) -> str:
    """Trimmed text of an optional sign and digits as INTEGER, else null."""
    t = trimmed(col)
    return f"(CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+$') THEN TRY_CAST({t} AS INTEGER) END)"


def legacy_text(col: str) -> str:
    return f"replace(replace(replace({col}, '€', ''), 'K', '000'), 'M', '000000')"


ENRICHED_COLUMNS_SQL = (
    "country_name, player_id, player_name, country_code, age, continent, value, fifa_score, "
    "club, salary, salary_n, value_n, last_update_time"
)


def enriched_from(source: str, extra: str = "") -> str:
    """SELECT of the enriched rows of a table of raw player lines (alias p)."""
    return f"""SELECT c.name AS country_name, p.player_id, p.name AS player_name, c.code AS country_code,
         {integer('p.age')} AS age, c.countryContinent AS continent, p.value,
         {integer('p.fifa_score')} AS fifa_score, CASE WHEN p.club <> '' THEN p.club END AS club,
         p.salary, {money('p.salary')} AS salary_n, {money('p.value')} AS value_n,
         p.last_update_time{extra}
  FROM {source} p JOIN countries c ON p.nationality = c.name
  WHERE c.countryContinent IN ('AF', 'AS', 'EU', 'NA', 'SA', 'OC', 'AN')"""


ENRICHED_CTE = f"""{COUNTRIES_CTE},
enriched AS (
  {enriched_from('player_feed')}
)"""

COUNTRY_FEED_ROWS_SQL = f"WITH {COUNTRIES_CTE} SELECT * FROM countries"

NORMALIZE_MONEY_SQL = f"""SELECT player_id, value, salary, {money('value')} AS value_n, {money('salary')} AS salary_n
FROM player_feed"""

NORMALIZE_MONEY_TEXTUAL_SQL = f"""SELECT player_id, value, salary, {legacy_text('value')} AS value_t,
       {legacy_text('salary')} AS salary_t
FROM player_feed"""

CAST_PLAYER_NUMBERS_SQL = f"""SELECT player_id, age, fifa_score, {integer('age')} AS age_i,
       {integer('fifa_score')} AS fifa_score_i
FROM player_feed"""

ENRICHED_PLAYERS_SQL = f"WITH {ENRICHED_CTE} SELECT {ENRICHED_COLUMNS_SQL} FROM enriched"

PLAYERS_OF_EUROPE_SQL = f"WITH {ENRICHED_CTE} SELECT {ENRICHED_COLUMNS_SQL} FROM enriched WHERE continent = 'EU'"

PLAYERS_OUTSIDE_EUROPE_SQL = (
    f"WITH {ENRICHED_CTE} SELECT {ENRICHED_COLUMNS_SQL} FROM enriched WHERE continent <> 'EU'"
)

# The CSV export read back: empty text comes back as null, all else is exact.
WRITE_CONTINENT_CSV_SQL = f"""WITH {ENRICHED_CTE}
SELECT NULLIF(country_name, '') AS country_name, player_id, NULLIF(player_name, '') AS player_name,
       NULLIF(country_code, '') AS country_code, age, continent, NULLIF(value, '') AS value, fifa_score,
       NULLIF(club, '') AS club, NULLIF(salary, '') AS salary, salary_n, value_n, last_update_time
FROM enriched"""
