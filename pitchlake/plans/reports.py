"""Reports over the stored summary and over the detail rows.

Every ranking states its full order: the measure descending with nulls last,
then the label ascending by code point (the null club after named ones), so
ties always resolve the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql import types as T

from pitchlake.operators.aggregates import filtered_total, reaggregate, sum_by
from pitchlake.operators.ranking import top_k, top_k_per_group
from pitchlake.operators.sketches import approx_distinct_per_group, approx_quantiles_per_group
from pitchlake.plans.ingest import countries, enriched_players
from pitchlake.plans.summary import build_summary
from pitchlake.schemas import SUMMARY
from pitchlake.session import RunFolder
from pitchlake.sources.catalog import sql_over_views
from pitchlake.sources.files import read_parquet, write_parquet
from pitchlake.sources.tables import read_table

# Blocs compared by the bloc report: label and member continents, in the
# order that wins a tie.
BLOCS = (("America", ("SA", "NA")), ("Europe", ("EU",)))

YOUNG_PLAYERS_QUERY = """SELECT continent, country_name, COUNT(DISTINCT player_id) AS players, MAX(fifa_score) AS best_score
FROM players_now WHERE age <= 21 GROUP BY continent, country_name"""


# Countries, player lines and salaries of each continent. Players are counted by nationality
# first, so a common one meets its countries as a single row.
CONTINENTS_QUERY = """WITH listed AS (
  SELECT countryContinent AS continent, COUNT(*) AS countries FROM countries
  WHERE countryContinent IS NOT NULL GROUP BY countryContinent),
names AS (SELECT DISTINCT countryContinent AS continent, name FROM countries),
players AS (SELECT nationality, COUNT(*) AS player_lines FROM fifa_players GROUP BY nationality),
lines AS (
  SELECT continent, SUM(player_lines) AS player_lines FROM names JOIN players ON name = nationality GROUP BY continent),
pay AS (SELECT continent, SUM(total_salary) AS total_salary FROM fifa_prepare GROUP BY continent)
SELECT continent, countries, COALESCE(player_lines, 0) AS player_lines, total_salary
FROM listed LEFT JOIN lines USING (continent) LEFT JOIN pay USING (continent)"""


def _by_total(total: str, label: str, *then: str) -> list[Column]:
    return [F.desc_nulls_last(total), F.asc_nulls_last(label), *[F.asc_nulls_last(c) for c in then]]


def top_countries(summary: DataFrame, k: int = 3) -> DataFrame:
    """The k countries with the greatest salary total, labelled ``total_value`` as the report always was."""
    sums = reaggregate(summary, ["country_name"], "total_salary", "total_value")
    return top_k(sums, _by_total("total_value", "country_name"), k)


def top_clubs(summary: DataFrame, k: int = 5) -> DataFrame:
    """The k clubs with the greatest salary total (``total_value``); the null club competes."""
    sums = reaggregate(summary, ["club"], "total_salary", "total_value")
    return top_k(sums, _by_total("total_value", "club"), k)


def most_valuable(summary: DataFrame, k: int = 1) -> DataFrame:
    """The club(s) with the greatest summed market value."""
    sums = reaggregate(summary, ["club"], "total_value", "total_value")
    return top_k(sums, _by_total("total_value", "club"), k)


def bloc_totals(summary: DataFrame, blocs=BLOCS) -> DataFrame:
    """One row per bloc: its label, its value total and its tie order.

    A single pass computes every bloc's conditional sum; the wide row is then
    unpivoted. A bloc without values keeps a null total.
    """
    sums = summary.agg(
        *[F.sum(F.when(F.col("continent").isin(*members), F.col("total_value"))).alias(f"_b{i}") for i, (_, members) in enumerate(blocs)]
    )
    rows = F.array(
        *[
            F.struct(F.lit(label).alias("continent"), F.col(f"_b{i}").alias("total_value"), F.lit(i).alias("_tie"))
            for i, (label, _) in enumerate(blocs)
        ]
    )
    return sums.select(F.inline(rows))


def best_bloc_of(summary: DataFrame, blocs=BLOCS) -> DataFrame:
    """Exactly one row: the bloc with the greater total; a tie or two nulls go to the first bloc."""
    ranked = top_k(bloc_totals(summary, blocs), [F.desc_nulls_last("total_value"), F.asc("_tie")], 1)
    return ranked.select("continent", "total_value")


def store_report(spark: SparkSession, report: DataFrame, path: str, order: Sequence[Column]) -> DataFrame:
    """Replace the stored report at ``path``; return its rows in report order."""
    write_parquet(report.coalesce(1), path, mode="overwrite")
    stored = read_parquet(spark, path, report.schema)
    return stored.orderBy(*order) if order else stored


def per_continent(summary: DataFrame, label: str, k: int) -> DataFrame:
    """Within each continent, the k labels (countries or clubs) with the greatest salary total."""
    sums = reaggregate(summary, ["continent", label], "total_salary", "total_salary")
    ranked = top_k_per_group(sums, ["continent"], _by_total("total_salary", label), k)
    return ranked.select("continent", F.col("rank").cast("int").alias("rank"), label, "total_salary")


def winners_of_continents(per_continent_rows: DataFrame, label: str, k: int) -> DataFrame:
    """The k best rows among the continents' leaders, without adding a label's continents together."""
    picked = top_k(per_continent_rows, _by_total("total_salary", label, "continent"), k)
    return picked.select("continent", label, "total_salary")


def value_per_continent(enriched: DataFrame) -> DataFrame:
    """Total market value per continent from detail rows."""
    sums = sum_by(enriched, ["continent"], {"total_value": "value_n"})
    return sums.select("continent", F.col("total_value").cast("double").alias("total_value"))


def focus_vs_rival(totals: DataFrame, focus: str = "EU") -> DataFrame:
    """The focus continent or its strongest rival, whichever total is greater.

    The rival is the best continent other than the focus; ties go to the
    smaller code and null totals rank last, at both steps.
    """
    order = [F.desc_nulls_last("total_value"), F.asc("continent")]
    named = totals.where(F.col("continent").isNotNull()).withColumn("own", F.col("continent") == focus)
    return top_k(top_k_per_group(named, ["own"], order, 1), order, 1).select(*totals.columns)


# ---------------------------------------------------------------- jobs


# The report jobs read the summary stored at ``summary_path`` and replace the report at
# ``target``. Without these paths they build the summary and write to a fresh folder.


def _stored_summary(spark: SparkSession, tables_dir: str, run: RunFolder, summary_path: str | None = None) -> DataFrame:
    return read_parquet(spark, summary_path, SUMMARY) if summary_path else build_summary(spark, tables_dir, run.path("summary"))


def top_countries_by_salary(
    spark: SparkSession, tables_dir: str, k: int = 3, summary_path: str | None = None, target: str | None = None
) -> DataFrame:
    """Report and store the k countries whose players earn the most in total."""
    run = RunFolder(spark, "top_countries")
    report = top_countries(_stored_summary(spark, tables_dir, run, summary_path), k)
    return store_report(spark, report, target or run.path("top_countries"), _by_total("total_value", "country_name"))


def top_clubs_by_salary(
    spark: SparkSession, tables_dir: str, k: int = 5, summary_path: str | None = None, target: str | None = None
) -> DataFrame:
    """Report and store the k clubs whose players earn the most in total."""
    run = RunFolder(spark, "top_clubs")
    report = top_clubs(_stored_summary(spark, tables_dir, run, summary_path), k)
    return store_report(spark, report, target or run.path("top_clubs"), _by_total("total_value", "club"))


def most_valuable_club(
    spark: SparkSession, tables_dir: str, summary_path: str | None = None, target: str | None = None
) -> DataFrame:
    """Report and store the club whose players have the highest total market value."""
    run = RunFolder(spark, "most_valuable_club")
    report = most_valuable(_stored_summary(spark, tables_dir, run, summary_path), 1)
    return store_report(spark, report, target or run.path("most_valuable_club"), _by_total("total_value", "club"))


def best_bloc(
    spark: SparkSession, tables_dir: str, summary_path: str | None = None, target: str | None = None
) -> DataFrame:
    """Report and store whichever of America and Europe has the greater player value."""
    run = RunFolder(spark, "best_bloc")
    report = best_bloc_of(_stored_summary(spark, tables_dir, run, summary_path))
    return store_report(spark, report, target or run.path("best_bloc"), [F.desc_nulls_last("total_value")])


def query_players(spark: SparkSession, tables_dir: str, query: str = YOUNG_PLAYERS_QUERY) -> DataFrame:
    """Answer an analyst's SQL over the enriched players, named ``players_now``; by default the young players per country."""
    return sql_over_views(spark, {"players_now": enriched_players(spark, tables_dir)}, query)


def query_views(
    spark: SparkSession, tables_dir: str, query: str = CONTINENTS_QUERY, summary_path: str | None = None
) -> DataFrame:
    """Answer any SELECT over the views ``countries``, ``fifa_players`` (the raw lines) and ``fifa_prepare`` (the summary).

    By default: how many countries and players each continent has, and what they earn.
    """
    views = {
        "countries": countries(spark, tables_dir),
        "fifa_players": read_table(spark, tables_dir, "player_feed"),
        "fifa_prepare": _stored_summary(spark, tables_dir, RunFolder(spark, "views"), summary_path),
    }
    return sql_over_views(spark, views, query)


def report_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analysis stage: rebuild the summary, then store the three standard reports.

    Each report reads the stored summary. The result lists every report line
    with its report name and rank.
    """
    run = RunFolder(spark, "report_suite")
    return store_standard_reports(spark, _stored_summary(spark, tables_dir, run), run)


def store_standard_reports(spark: SparkSession, summary: DataFrame, folder: RunFolder) -> DataFrame:
    """Replace the three standard reports in ``folder``; return every line with its report name and rank."""
    stored = [
        ("top_countries", store_report(spark, top_countries(summary), folder.path("top_countries"), []), "country_name"),
        ("top_clubs", store_report(spark, top_clubs(summary), folder.path("top_clubs"), []), "club"),
        ("best_bloc", store_report(spark, best_bloc_of(summary), folder.path("best_bloc"), []), None),
    ]
    lines = None
    for name, rows, label in stored:
        label_col = F.col(label) if label else F.col("continent")
        numbered = Window.partitionBy("report").orderBy(*_by_total("total_value", "label"))
        part = rows.select(
            F.lit(name).alias("report"), label_col.cast(T.StringType()).alias("label"), "total_value"
        ).withColumn("rank", F.row_number().over(numbered))
        lines = part if lines is None else lines.unionByName(part)
    return lines.select("report", F.col("rank").cast("int").alias("rank"), "label", "total_value")


def top_countries_per_continent(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Within each continent, the k countries with the greatest salary total."""
    run = RunFolder(spark, "countries_per_continent")
    return per_continent(_stored_summary(spark, tables_dir, run), "country_name", k)


def top_clubs_per_continent(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Within each continent, the k clubs with the greatest salary total."""
    run = RunFolder(spark, "clubs_per_continent")
    return per_continent(_stored_summary(spark, tables_dir, run), "club", k)


def top_clubs_of_continent_winners(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k best clubs among each continent's top k, continent totals kept apart."""
    run = RunFolder(spark, "club_winners")
    return winners_of_continents(per_continent(_stored_summary(spark, tables_dir, run), "club", k), "club", k)


def top_countries_of_continent_winners(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k best countries among each continent's top k, continent totals kept apart."""
    run = RunFolder(spark, "country_winners")
    rows = per_continent(_stored_summary(spark, tables_dir, run), "country_name", k)
    return winners_of_continents(rows, "country_name", k)


def value_by_continent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total player market value per continent, from the detail rows."""
    return value_per_continent(enriched_players(spark, tables_dir))


def value_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total player market value per continent and country name, from the detail rows."""
    sums = sum_by(enriched_players(spark, tables_dir), ["continent", "country_name"], {"total_value": "value_n"})
    return sums.select("continent", "country_name", F.col("total_value").cast("double").alias("total_value"))


def rows_per_continent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of enriched player rows per continent that has any."""
    return enriched_players(spark, tables_dir).groupBy("continent").agg(F.count(F.lit(1)).alias("rows"))


def filtered_value_total(spark: SparkSession, tables_dir: str, continents: Sequence[str] = ("SA", "NA")) -> DataFrame:
    """Total player value over a set of continents, as exactly one row."""
    enriched = enriched_players(spark, tables_dir)
    total = filtered_total(enriched, F.col("continent").isin(*continents), "value_n", "total_value")
    return total.select(F.col("total_value").cast("double").alias("total_value"))


def continent_vs_rival(spark: SparkSession, tables_dir: str, focus: str = "EU") -> DataFrame:
    """Europe's total player value against its strongest rival continent; the larger wins."""
    return focus_vs_rival(value_per_continent(enriched_players(spark, tables_dir)), focus)


def approx_distinct_players_per_club(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct players per club (the null club a group), in fixed memory."""
    return approx_distinct_per_group(enriched_players(spark, tables_dir), ["club"], "player_id", "players_est")


def approx_salary_quantiles_by_continent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile salary per continent."""
    rows = enriched_players(spark, tables_dir).where(F.col("salary_n").isNotNull())
    return approx_quantiles_per_group(rows, ["continent"], "salary_n", {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def club_continent_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clubs whose players come from two or more continents, with their salary total.

    Rows are first reduced to one per (club, continent) on the map side, then
    to one per club, so a very large club never gathers its rows in one task.
    """
    rows = enriched_players(spark, tables_dir).where(F.col("club").isNotNull())
    per_continent_rows = rows.groupBy("club", "continent").agg(F.sum("salary_n").alias("_salary"))
    per_club = per_continent_rows.groupBy("club").agg(
        F.count(F.lit(1)).alias("continents"), F.sum("_salary").cast("double").alias("total_salary")
    )
    return per_club.where(F.col("continents") >= 2)
