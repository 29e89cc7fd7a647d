"""Sources and sinks round trips, and what the physical plans of the jobs contain."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from pitchlake.plans import ingest, merge, students
from pitchlake.schemas import ENRICHED, PLAYER_FEED
from pitchlake.sources.catalog import register_table, sql_over_views
from pitchlake.sources.files import (
    read_partitioned,
    read_partitioned_csv,
    read_players_csv,
    scan_partitions,
    write_partitioned_csv,
    write_partitioned_parquet,
    written_partitions,
)
from pitchlake.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_csv_export_round_trips_dirty_rows(spark, data_root, tmp_path):
    enriched = ingest.enriched_players(spark, f"{data_root}/odd")
    path = str(tmp_path / "csv")
    write_partitioned_csv(enriched, path, "continent")
    back = read_partitioned_csv(spark, path, ENRICHED, "continent")

    def canon(df):
        # Empty text may come back as null; everything else must be identical.
        cols = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes]
        return df.select(*cols)

    assert canon(back).exceptAll(canon(enriched)).count() == 0
    assert canon(enriched).exceptAll(canon(back)).count() == 0
    folders = {name for name in os.listdir(path) if name.startswith("continent=")}
    assert folders == {f"continent={r.continent}" for r in enriched.select("continent").distinct().collect()}


def test_written_partitions_are_known_without_reading_a_row(spark, tmp_path):
    values = ["NA", "01", "1", "a/b %41=+c", "É", None]
    path, empty = str(tmp_path / "table"), str(tmp_path / "empty")
    rows = spark.createDataFrame([(v, n) for n, v in enumerate(values)], "p string, n int")
    write_partitioned_parquet(rows, path, "p")
    write_partitioned_parquet(rows.where("n < 0"), empty, "p")
    # Made-up content that no reader of tables could read.
    os.makedirs(f"{path}/p=EU")
    (tmp_path / "table/p=EU/part-0.parquet").write_text("no table")
    assert sorted(written_partitions(spark, path, "p"), key=str) == sorted([*values, "EU"], key=str)
    assert written_partitions(spark, empty, "p") == []


def test_csv_export_fails_when_target_exists(spark, tmp_path):
    df = spark.createDataFrame([("EU", "x")], "continent string, v string")
    path = str(tmp_path / "csv")
    write_partitioned_csv(df, path, "continent")
    with pytest.raises(Exception):
        write_partitioned_csv(df, path, "continent")
    write_partitioned_csv(df, path, "continent", mode="overwrite")


def test_players_csv_reader_binds_by_header_name(spark, tmp_path):
    # Made-up player file whose header order differs from the table's.
    path = tmp_path / "players.csv"
    path.write_text(
        "salary,name,player_id,age,nationality,fifa_score,club,value,last_update_time\n"
        '"€1K","A. Name",7,"27","Alba","70","","€45K","2026-01-02T03:04:05.123456"\n'
    )
    row = read_players_csv(spark, str(path)).first()
    assert row.player_id == 7 and row.salary == "€1K" and row.value == "€45K" and row.name == "A. Name"
    assert row.last_update_time.microsecond == 123456
    assert read_players_csv(spark, str(path)).schema == PLAYER_FEED


def test_sql_over_views_matches_dataframe_filter(spark, data_root):
    scores = read_table(spark, f"{data_root}/sf0.001", "student_scores")
    by_sql = sql_over_views(
        spark,
        {"scores": scores},
        "SELECT * FROM scores WHERE subject = 'Modern Art' "
        "AND CASE WHEN trim(year) RLIKE '^[+-]?[0-9]+$' THEN try_cast(trim(year) AS INT) END >= 2007",
    )
    by_df = students.students_subject_since_year(spark, f"{data_root}/sf0.001")
    assert by_sql.exceptAll(by_df).count() == 0 and by_df.exceptAll(by_sql).count() == 0


def test_register_table_sees_partitions_and_can_be_replaced(spark, tmp_path):
    df = spark.createDataFrame([(1, "EU"), (2, "NA"), (3, "NA")], "id int, continent string")
    first, second = str(tmp_path / "v1"), str(tmp_path / "v2")
    write_partitioned_parquet(df, first, "continent")
    write_partitioned_parquet(df.where("id > 1"), second, "continent")
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("continent", T.StringType())])
    assert register_table(spark, "registered_players", first, schema, "continent").count() == 3
    assert register_table(spark, "registered_players", second, schema, "continent").count() == 2
    assert os.path.exists(first)


def test_partition_scan_prunes_folders(spark, tmp_path):
    df = spark.createDataFrame([(1, "EU"), (2, "NA"), (3, "AF")], "id int, continent string")
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("continent", T.StringType())])
    path = str(tmp_path / "t")
    write_partitioned_parquet(df, path, "continent")
    scan = scan_partitions(spark, path, schema, "continent", ["NA", "AN"])
    assert [r.id for r in scan.collect()] == [2]
    plan = plan_of(scan)
    assert "PartitionFilters: [continent" in plan and "IN (NA,AN)" in plan
    assert read_partitioned(spark, path, schema, "continent").count() == 3


def test_enrichment_broadcasts_the_country_list(spark, data_root):
    plan = plan_of(ingest.enriched_players(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_single_file_batch_filter_reaches_the_scan(spark, data_root):
    plan = plan_of(merge.latest_change_per_key(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(file_name), EqualTo(file_name" in plan


def test_register_table_refuses_to_replace_a_managed_table(spark, tmp_path):
    from pyspark.sql import types as T

    spark.sql("DROP TABLE IF EXISTS managed_players_probe")
    spark.createDataFrame([(1, "EU")], "id int, continent string").write.saveAsTable("managed_players_probe")
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("continent", T.StringType())])
    path = str(tmp_path / "t")
    write_partitioned_parquet(spark.createDataFrame([(2, "NA")], schema), path, "continent")
    with pytest.raises(ValueError):
        register_table(spark, "managed_players_probe", path, schema, "continent")
    assert spark.table("managed_players_probe").count() == 1
    spark.sql("DROP TABLE managed_players_probe")
