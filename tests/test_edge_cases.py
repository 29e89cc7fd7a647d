"""Inputs without rows, malformed country pages and full replaces under a dynamic session default."""

from pyspark.sql import functions as F

from pitchlake.operators.aggregates import count_failing
from pitchlake.sources.country_feed import country_rows
from pitchlake.sources.files import read_partitioned, read_partitioned_csv, write_partitioned_csv, write_partitioned_parquet


def test_checks_on_an_empty_table_count_zero(spark):
    empty = spark.createDataFrame([], "a int")
    got = count_failing(empty, {"missing": F.col("a").isNull(), "negative": F.col("a") < 0})
    assert {tuple(r) for r in got.collect()} == {("missing", 0), ("negative", 0)}


def test_only_pages_that_are_arrays_of_objects_give_countries(spark):
    # Made-up pages.
    pages = ["[null]", '[{"code": "AA"}, null]', '[{"code": "AA"}] more', "[1]", "[]", '{"code": "AA"}', ' [{"code": "BB"}]\n']
    feed = spark.createDataFrame(list(enumerate(pages)), "page_no int, body string")
    assert [(r.page_no, r.code) for r in country_rows(feed).collect()] == [(6, "BB")]


def test_a_full_replace_leaves_no_old_partition(spark, tmp_path):
    rows = spark.createDataFrame([(1, "EU"), (2, "AS")], "k int, p string")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        write_partitioned_parquet(rows, str(tmp_path / "t"), "p", mode="overwrite")
        write_partitioned_parquet(rows.where("k = 1"), str(tmp_path / "t"), "p", mode="overwrite")
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [tuple(r) for r in read_partitioned(spark, str(tmp_path / "t"), rows.schema, "p").collect()] == [(1, "EU")]


def test_an_export_without_rows_reads_as_an_empty_table(spark, tmp_path):
    rows = spark.createDataFrame([], "k int, p string")
    write_partitioned_csv(rows, str(tmp_path / "t"), "p")
    assert read_partitioned_csv(spark, str(tmp_path / "t"), rows.schema, "p").collect() == []
