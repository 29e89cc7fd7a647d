"""Data checks on the raw feeds before they are ingested or merged.

Each check is a column predicate; all checks of a table are counted in one
pass. Lookups against the country names use the size-checked dimension join,
so the player lines never shuffle for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from pitchlake.functions.money import with_money_amounts
from pitchlake.functions.numbers import parse_int, trim_space
from pitchlake.operators.aggregates import count_failing
from pitchlake.operators.joins import join_dimension
from pitchlake.plans.ingest import countries
from pitchlake.schemas import CONTINENTS, PLAYER_CHANGES, PLAYER_FEED
from pitchlake.session import RunFolder
from pitchlake.sources.files import read_parquet, write_parquet
from pitchlake.sources.tables import read_table

# Lines more than this many days older than their file count as late.
LATE_AFTER_DAYS = 7


def bad_money(col: str, amount: str) -> Column:
    """Money text that is present and not blank, yet whose parsed ``amount`` is null."""
    return F.col(col).isNotNull() & (trim_space(col) != "") & F.col(amount).isNull()


def with_amounts(df: DataFrame) -> DataFrame:
    """Add ``_value_n`` and ``_salary_n``, the parsed money of a raw line."""
    return with_money_amounts(df, {"_value_n": "value", "_salary_n": "salary"})


def invalid_int(col: str) -> Column:
    """Integer text that is present but not a whole number that fits an int."""
    return F.col(col).isNotNull() & parse_int(col).isNull()


def with_country_match(lines: DataFrame, country_list: DataFrame) -> DataFrame:
    """Add ``_matched``: whether the line's nationality equals some country name exactly."""
    names = country_list.where(F.col("name").isNotNull()).select(F.col("name").alias("_name")).distinct()
    joined = join_dimension(lines, names, F.col("nationality") == F.col("_name"), how="left")
    return joined.withColumn("_matched", F.col("_name").isNotNull()).drop("_name")


def _line_checks(df: DataFrame) -> dict[str, Column]:
    return {
        "nationality_unmatched": ~F.col("_matched"),
        "value_bad": bad_money("value", "_value_n"),
        "salary_bad": bad_money("salary", "_salary_n"),
        "age_invalid": invalid_int("age"),
        "score_invalid": invalid_int("fifa_score"),
        "club_missing": F.col("club").isNull() | (F.col("club") == ""),
    }


def repeated_lines(df: DataFrame, columns: list[str], keys: list[str] = ()) -> DataFrame:
    """Per key, the number of lines equal in ``columns`` to an earlier line (n copies count n - 1).

    Copies are counted per distinct line with a map-side combined aggregate,
    so a line repeated a million times travels as one partial count per task.
    """
    copies = df.groupBy(*keys, *columns).agg(F.count(F.lit(1)).alias("_n"))
    return copies.groupBy(*keys).agg(F.sum(F.col("_n") - 1).cast("bigint").alias("failing_lines"))


# ---------------------------------------------------------------- jobs


def unmatched_nationalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nationality texts that match no country name, with their number of lines."""
    feed = read_table(spark, tables_dir, "player_feed")
    names = countries(spark, tables_dir).where(F.col("name").isNotNull()).select(F.col("name").alias("_name")).distinct()
    unmatched = join_dimension(feed, names, F.col("nationality") == F.col("_name"), how="left_anti")
    return unmatched.groupBy("nationality").agg(F.count(F.lit(1)).alias("lines"))


def duplicate_country_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country names given to more than one country object, with their distinct codes."""
    rows = countries(spark, tables_dir).where(F.col("name").isNotNull())
    per_name = rows.groupBy("name").agg(
        F.count(F.lit(1)).alias("objects"), F.array_sort(F.collect_set("code")).alias("codes")
    )
    return per_name.where(F.col("objects") >= 2)


def country_feed_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every problem of every country object: missing fields, bad continents, duplicates.

    The country list is a small dimension; the duplicate checks are counts
    over windows by name and by code.
    """
    rows = countries(spark, tables_dir)
    by_name = Window.partitionBy("name")
    by_code = Window.partitionBy("code")
    flagged = rows.withColumns(
        {
            "_names": F.when(F.col("name").isNotNull(), F.count(F.lit(1)).over(by_name)),
            "_codes": F.when(F.col("code").isNotNull(), F.count(F.lit(1)).over(by_code)),
        }
    )
    issues = F.array(
        F.when(F.col("code").isNull(), F.lit("missing_code")),
        F.when(F.col("name").isNull(), F.lit("missing_name")),
        F.when(~F.coalesce(F.col("countryContinent").isin(*CONTINENTS), F.lit(False)), F.lit("bad_continent")),
        F.when(F.col("_names") > 1, F.lit("duplicate_name")),
        F.when(F.col("_codes") > 1, F.lit("duplicate_code")),
    )
    listed = flagged.select("page_no", "code", "name", F.explode(issues).alias("issue"))
    return listed.where(F.col("issue").isNotNull())


def quarantine_bad_money(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Set aside raw lines whose money text cannot be read, flagged per column, in a side table."""
    feed = read_table(spark, tables_dir, "player_feed")
    flagged = with_amounts(feed).withColumns(
        {"bad_value": bad_money("value", "_value_n"), "bad_salary": bad_money("salary", "_salary_n")}
    )
    bad = flagged.where(F.col("bad_value") | F.col("bad_salary")).drop("_value_n", "_salary_n")
    path = target or RunFolder(spark, "quarantine").path("quarantine")
    write_parquet(bad, path, mode="overwrite")
    return read_parquet(spark, path, bad.schema)


def player_line_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of raw player lines failing each check before ingest."""
    feed = read_table(spark, tables_dir, "player_feed")
    matched = with_amounts(with_country_match(feed, countries(spark, tables_dir)))
    checks = _line_checks(matched)
    checks["time_missing"] = F.col("last_update_time").isNull()
    counts = count_failing(matched, checks)
    repeats = repeated_lines(feed, PLAYER_FEED.fieldNames()).select(
        F.lit("repeated_line").alias("check"), F.coalesce("failing_lines", F.lit(0)).cast("bigint").alias("failing_lines")
    )
    return counts.unionByName(repeats)


def change_file_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered delta file, the number of lines failing each check, zeros included."""
    changes = read_table(spark, tables_dir, "player_changes")
    matched = with_amounts(with_country_match(changes, countries(spark, tables_dir)))
    checks = _line_checks(matched)
    checks["late"] = F.col("last_update_time") < F.col("file_time") - F.expr(f"INTERVAL {LATE_AFTER_DAYS} DAYS")
    counts = count_failing(matched, checks, ["file_name"])
    content = [c for c in PLAYER_CHANGES.fieldNames() if c not in ("file_name", "line_no")]
    files = changes.select("file_name").distinct()
    repeats = files.join(repeated_lines(changes, content, ["file_name"]), "file_name", "left").select(
        "file_name",
        F.lit("repeated_line").alias("check"),
        F.coalesce("failing_lines", F.lit(0)).cast("bigint").alias("failing_lines"),
    )
    return counts.unionByName(repeats)


def dedupe_player_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw player file with verbatim repeated lines dropped (nulls equal nulls)."""
    return read_table(spark, tables_dir, "player_feed").distinct()
