"""Checks on the exam results file (student, subject, year, score as text).

Year and score are read as integers before they are compared or maximised,
so ``'100'`` beats ``'99'`` and malformed text such as ``'20O8'`` is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pitchlake.functions.numbers import digits_int, parse_int
from pitchlake.operators.aggregates import max_by_group, row_count
from pitchlake.operators.ranking import head, sort_desc
from pitchlake.sources.tables import read_table


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "student_scores")


def student_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of lines of the exam file, repeats and nulls included."""
    return row_count(_scores(spark, tables_dir))


def first_student_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first exam line by student, subject, year and score (nulls first), with its year as an int."""
    order = [F.asc_nulls_first(c) for c in ("student_id", "subject", "year", "score")]
    return head(_scores(spark, tables_dir), 1, order).withColumn("year_i", digits_int("year"))


def students_subject_since_year(
    spark: SparkSession, tables_dir: str, subject: str = "Modern Art", first_year: int = 2007
) -> DataFrame:
    """Exam lines of one subject (exact text) from ``first_year`` on."""
    rows = _scores(spark, tables_dir)
    return rows.where((F.col("subject") == subject) & (parse_int("year") >= first_year))


def max_score_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest score of each year (the null year a group), best year first."""
    rows = _scores(spark, tables_dir).select(parse_int("year").alias("year"), parse_int("score").alias("score"))
    tops = max_by_group(rows, ["year"], "score", "top")
    return sort_desc(tops, "top", F.asc_nulls_last("year"))
