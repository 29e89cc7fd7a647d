"""Ingest: raw player lines joined to the country list, parsed, partitioned by continent.

The country list is a small dimension (a few hundred objects), joined to the
player lines by exact name. Lines whose nationality matches no country are
dropped; a name listed for two countries gives two rows. Money and integer
text are parsed with built-in expressions, so the whole ingest is one scan,
one broadcast join and one partitioned write.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from pitchlake.functions.money import money_text_legacy, with_money_amounts
from pitchlake.functions.numbers import parse_int
from pitchlake.functions.sql_functions import call_named, register_legacy_money_function
from pitchlake.operators.joins import join_dimension
from pitchlake.operators.ranking import head
from pitchlake.schemas import CONTINENTS, ENRICHED, ENRICHED_COLUMNS, PLAYER_FEED
from pitchlake.session import RunFolder
from pitchlake.sources.country_feed import country_rows
from pitchlake.sources.files import (
    read_delivered_csv,
    read_partitioned,
    read_partitioned_csv,
    scan_partitions,
    write_parquet,
    write_partitioned_csv,
    write_partitioned_parquet,
)
from pitchlake.sources.tables import read_table


def countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The country list as rows, one per country object of the fetched pages."""
    return country_rows(read_table(spark, tables_dir, "country_feed"))


def enrich_players(lines: DataFrame, country_list: DataFrame, keep: Sequence[str] = (), match: str = "name") -> DataFrame:
    """Join raw player lines to their countries and parse numbers and money.

    ``lines`` has the raw player columns (player_id, name, age, nationality,
    fifa_score, club, value, salary, last_update_time); ``keep`` names further
    columns to carry along (a change file's name, time and line number), ``match`` the
    column of the country list that a nationality must equal. Only
    countries of the seven known continents take part. An empty club becomes
    null; everything else is copied as it is.
    """
    dim = country_list.where(F.col("countryContinent").isin(*CONTINENTS)).select(
        F.col(match).alias("_match"),
        F.col("name").alias("_country_name"),
        F.col("code").alias("_country_code"),
        F.col("countryContinent").alias("_continent"),
    )
    joined = join_dimension(lines, dim, F.col("nationality") == F.col("_match"))
    parsed = with_money_amounts(joined, {"salary_n": "salary", "value_n": "value"})
    return parsed.select(
        F.col("_country_name").alias("country_name"),
        F.col("player_id"),
        F.col("name").alias("player_name"),
        F.col("_country_code").alias("country_code"),
        parse_int("age").alias("age"),
        F.col("_continent").alias("continent"),
        F.col("value"),
        parse_int("fifa_score").alias("fifa_score"),
        F.when(F.col("club") != "", F.col("club")).alias("club"),
        F.col("salary"),
        F.col("salary_n"),
        F.col("value_n"),
        F.col("last_update_time"),
        *keep,
    )


def write_enriched(
    spark: SparkSession, enriched: DataFrame, path: str, mode: str = "errorifexists"
) -> DataFrame:
    """Store enriched players partitioned by continent and return the stored rows.

    Continents without rows get no folder; an existing table is an error
    unless ``mode`` asks to replace it.
    """
    write_partitioned_parquet(enriched.select(*ENRICHED_COLUMNS), path, "continent", mode=mode)
    return read_partitioned(spark, path, ENRICHED, "continent")


def enriched_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched rows of the full player file (not stored)."""
    return enrich_players(read_table(spark, tables_dir, "player_feed"), countries(spark, tables_dir))


# ---------------------------------------------------------------- jobs


def country_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per country object of the fetched list, fields as sent."""
    return countries(spark, tables_dir)


def normalize_money(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact decimal amounts of the value and salary text of every raw player line."""
    feed = read_table(spark, tables_dir, "player_feed").select("player_id", "value", "salary")
    return with_money_amounts(feed, {"value_n": "value", "salary_n": "salary"})


def normalize_money_textual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy textual money cleaning, for parity with outputs made with it.

    The cleaning is the registered SQL function, applied by name, so SQL
    queries of the same session can call it too.
    """
    name = register_legacy_money_function(spark)
    feed = read_table(spark, tables_dir, "player_feed")
    return feed.select(
        "player_id",
        "value",
        "salary",
        call_named(name, "value").alias("value_t"),
        call_named(name, "salary").alias("salary_t"),
    )


def cast_player_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age and score text of raw player lines as integers; malformed text is null."""
    feed = read_table(spark, tables_dir, "player_feed")
    return feed.select(
        "player_id",
        "age",
        "fifa_score",
        parse_int("age").alias("age_i"),
        parse_int("fifa_score").alias("fifa_score_i"),
    )


def ingest_enriched_players(
    spark: SparkSession, tables_dir: str, target: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Build and store the enriched players table; return its stored rows."""
    path = target or RunFolder(spark, "ingest").path("players")
    return write_enriched(spark, enriched_players(spark, tables_dir), path, mode=mode)


def ingest_player_csv(
    spark: SparkSession,
    players_csv: str,
    country_list: DataFrame,
    target: str,
    misfits: str,
    mode: str = "errorifexists",
) -> DataFrame:
    """Load a delivered player CSV file or folder into the enriched players table at ``target``; return its stored rows.

    Lines with more or fewer fields than the header are stored in ``misfits`` instead,
    for somebody to look at. An existing table is replaced only with ``mode="overwrite"``.
    """
    lines, unfit = read_delivered_csv(spark, players_csv, PLAYER_FEED)
    stored = write_enriched(spark, enrich_players(lines, country_list), target, mode=mode)
    write_parquet(unfit, misfits, mode=mode)
    return stored


def write_continent_csv(spark: SparkSession, tables_dir: str, target: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Export enriched players as header CSV, one folder per continent; return them read back."""
    path = target or RunFolder(spark, "continent_csv").path("players_csv")
    write_partitioned_csv(enriched_players(spark, tables_dir), path, "continent", values=CONTINENTS, mode=mode)
    return read_partitioned_csv(spark, path, ENRICHED, "continent")


def read_continent_partitions(
    spark: SparkSession, tables_dir: str, continents: Sequence[str] = CONTINENTS
) -> DataFrame:
    """Store the enriched table, then read only the listed continents' partitions."""
    path = RunFolder(spark, "continent_partitions").path("players")
    write_enriched(spark, enriched_players(spark, tables_dir), path)
    return scan_partitions(spark, path, ENRICHED, "continent", continents)


def players_of_continent(spark: SparkSession, tables_dir: str, continent: str = "EU") -> DataFrame:
    """Enriched players of one continent."""
    return enriched_players(spark, tables_dir).where(F.col("continent") == continent)


def players_outside_europe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched players of every continent but Europe (a null continent is excluded)."""
    return enriched_players(spark, tables_dir).where(F.col("continent") != "EU")


def preview_players(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` enriched players by continent, country code, id, time and value text."""
    order = [F.asc_nulls_first(c) for c in ("continent", "country_code", "player_id", "last_update_time", "value")]
    return head(enriched_players(spark, tables_dir), n, order)


def legacy_text_columns(df: DataFrame) -> DataFrame:
    """Add ``value_t`` and ``salary_t``: the legacy textual cleaning of the money text."""
    return df.withColumns({"value_t": money_text_legacy("value"), "salary_t": money_text_legacy("salary")})
