"""The stored summary: value and salary per continent, country and club.

One grouped aggregate over the enriched rows serves every report; reports
read the stored Parquet summary instead of rescanning the detail rows.
Sums are taken over exact decimals and turned into doubles only at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pitchlake.functions.money import plain_number
from pitchlake.operators.aggregates import sum_by
from pitchlake.plans.ingest import enriched_players, legacy_text_columns
from pitchlake.schemas import SUMMARY
from pitchlake.session import RunFolder
from pitchlake.sources.files import read_parquet, write_parquet

SUMMARY_KEYS = ("continent", "country_name", "club")


def summarize(enriched: DataFrame) -> DataFrame:
    """Sum value_n and salary_n per (continent, country_name, club); a null club is a group."""
    sums = sum_by(enriched, SUMMARY_KEYS, {"total_value": "value_n", "total_salary": "salary_n"})
    return sums.select(
        *SUMMARY_KEYS,
        F.col("total_value").cast("double").alias("total_value"),
        F.col("total_salary").cast("double").alias("total_salary"),
    )


def store_summary(spark: SparkSession, summary: DataFrame, path: str) -> DataFrame:
    """Replace the stored summary at ``path`` and return the stored rows."""
    write_parquet(summary, path, mode="overwrite")
    return read_parquet(spark, path, SUMMARY)


def build_summary(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Summarize the enriched player file into the summary table at ``path``."""
    return store_summary(spark, summarize(enriched_players(spark, tables_dir)), path)


def summarize_legacy(enriched: DataFrame) -> DataFrame:
    """The summary with money read the legacy way: textual cleaning, then a plain number.

    ``'€1.3M'`` counts as 1.3 here, as it did in outputs made before the exact
    reading; the job exists to compare against those.
    """
    text = legacy_text_columns(enriched)
    sums = sum_by(
        text,
        SUMMARY_KEYS,
        {"total_value": plain_number("value_t"), "total_salary": plain_number("salary_t")},
    )
    return sums.select(*SUMMARY_KEYS, "total_value", "total_salary")


def reconcile(summary: DataFrame, enriched: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Per continent, the summary's value total beside the detail rows' total.

    Both sides are reduced to one row per continent before they meet, so the
    join is between two tiny tables.
    """
    s = summary.groupBy("continent").agg(F.sum(F.col("total_value").cast("decimal(38,2)")).cast("double").alias("summary_value"))
    d = enriched.groupBy("continent").agg(F.sum("value_n").cast("double").alias("detail_value"))
    both = s.join(d, "continent", "full_outer")
    matches = (F.col("summary_value").isNull() & F.col("detail_value").isNull()) | (
        F.abs(F.col("summary_value") - F.col("detail_value")) <= tolerance
    )
    return both.select(
        "continent", "summary_value", "detail_value", F.coalesce(matches, F.lit(False)).alias("matches")
    )


def summary_state(rows: DataFrame) -> DataFrame:
    """Exact running state of the summary: per group, rows, decimal sums and non-null counts.

    Unlike the stored summary this can be updated by adding and subtracting
    rows: the counts say when a group has no rows left and when a sum has no
    value behind it (and so is null).
    """
    return rows.groupBy(*SUMMARY_KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("value_n").cast("decimal(38,2)").alias("value_sum"),
        F.count("value_n").alias("value_count"),
        F.sum("salary_n").cast("decimal(38,2)").alias("salary_sum"),
        F.count("salary_n").alias("salary_count"),
    )


_STATE_MEASURES = ("rows", "value_sum", "value_count", "salary_sum", "salary_count")


def shift_state(state: DataFrame, added: DataFrame, removed: DataFrame) -> DataFrame:
    """The summary state after rows ``added`` come in and rows ``removed`` go out.

    Only the changed rows are aggregated; the old state joins them through one
    grouped sum, and groups left without rows disappear.
    """
    minus = summary_state(removed).select(*SUMMARY_KEYS, *[(-F.col(m)).alias(m) for m in _STATE_MEASURES])
    parts = state.unionByName(summary_state(added)).unionByName(minus)
    merged = parts.groupBy(*SUMMARY_KEYS).agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("value_sum").cast("decimal(38,2)").alias("value_sum"),
        F.sum("value_count").cast("bigint").alias("value_count"),
        F.sum("salary_sum").cast("decimal(38,2)").alias("salary_sum"),
        F.sum("salary_count").cast("bigint").alias("salary_count"),
    )
    return merged.where(F.col("rows") > 0)


def summary_of_state(state: DataFrame) -> DataFrame:
    """The stored summary's rows from a summary state."""
    return state.select(
        *SUMMARY_KEYS,
        F.when(F.col("value_count") > 0, F.col("value_sum")).cast("double").alias("total_value"),
        F.when(F.col("salary_count") > 0, F.col("salary_sum")).cast("double").alias("total_salary"),
    )


# ---------------------------------------------------------------- jobs


def prepare_summary(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Rebuild and store the summary from the player file; return the stored rows."""
    path = target or RunFolder(spark, "summary").path("summary")
    return build_summary(spark, tables_dir, path)


def prepare_summary_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary rebuilt with the legacy textual money cleaning."""
    return summarize_legacy(enriched_players(spark, tables_dir))


def summary_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check per continent that the stored summary adds up to the detail rows."""
    enriched = enriched_players(spark, tables_dir)
    stored = store_summary(spark, summarize(enriched), RunFolder(spark, "reconciliation").path("summary"))
    return reconcile(stored, enriched)
