"""The service entry point: build the keyed table, merge pending files once, record them."""

from __future__ import annotations

from datetime import datetime

from pitchlake.plans.merge import merge_pending_files, read_keyed
from pitchlake.sources.files import read_parquet
from pitchlake.schemas import ENRICHED_COLUMNS
import pytest
from pyspark.sql import types as T

LEDGER = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("file_time", T.TimestampNTZType()),
        T.StructField("lines", T.LongType()),
        T.StructField("enriched_rows", T.LongType()),
        T.StructField("identities", T.LongType()),
    ]
)


def rows(df):
    return sorted((tuple(r) for r in df.select(*ENRICHED_COLUMNS).collect()), key=repr)


def test_rerun_without_initialize_applies_nothing_twice(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.001"
    keyed, ledger = str(tmp_path / "keyed"), str(tmp_path / "ledger")
    first = rows(merge_pending_files(spark, tables, keyed, ledger, initialize=True))
    files = read_parquet(spark, ledger, LEDGER).count()
    assert files == spark.read.parquet(f"{tables}/player_changes.parquet").select("file_name").distinct().count()

    again = rows(merge_pending_files(spark, tables, keyed, ledger, initialize=False))
    assert again == first
    assert read_parquet(spark, ledger, LEDGER).count() == files
    assert rows(read_keyed(spark, keyed)) == first


def test_compaction_retires_folded_stages(spark, data_root, tmp_path):
    from pitchlake.plans.merge import (
        all_kept_rows,
        delta_lines,
        active_stages,
        compact,
        read_stages,
        stage_rows,
        staged_by_file,
        store_keyed,
        keyed_rows,
    )
    from pitchlake.plans.ingest import enriched_players

    tables = f"{data_root}/sf0.001"
    base = store_keyed(spark, keyed_rows(enriched_players(spark, tables)), str(tmp_path / "keyed"))
    files = delta_lines(spark, tables).select("file_name", "file_time")
    stage_rows(staged_by_file(spark, base, all_kept_rows(spark, tables), files), str(tmp_path / "stages"))
    stages = read_stages(spark, str(tmp_path / "stages"))
    assert stages.count() > 0
    target, retired = str(tmp_path / "keyed_v2"), str(tmp_path / "retired")
    first = rows(compact(spark, base, stages, target, retired))
    assert active_stages(spark, str(tmp_path / "stages"), retired).count() == 0
    assert rows(compact(spark, base, read_stages(spark, str(tmp_path / "stages")), target, retired)) == first


def test_shifting_the_summary_state_equals_rebuilding_it(spark, data_root):
    from pitchlake.operators.keyed import upsert
    from pitchlake.plans.ingest import enriched_players
    from pitchlake.plans.merge import file_batch, keyed_rows
    from pitchlake.plans.summary import shift_state, summarize, summary_of_state, summary_state
    from pitchlake.schemas import IDENTITY

    tables = f"{data_root}/odd"
    base = keyed_rows(enriched_players(spark, tables))
    batch = file_batch(spark, tables, None).select(*ENRICHED_COLUMNS)
    removed = base.join(batch.select(*IDENTITY), list(IDENTITY), "left_semi")
    shifted = summary_of_state(shift_state(summary_state(base), batch, removed))
    rebuilt = summarize(upsert(base, batch, IDENTITY))
    assert shifted.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(shifted).count() == 0


def test_run_folders_live_under_the_checkpoint_folder(spark):
    from pitchlake.session import RunFolder, checkpoint_root

    root = checkpoint_root(spark)
    a, b = RunFolder(spark, "job"), RunFolder(spark, "job")
    assert a.root.startswith(root) and b.root.startswith(root) and a.root != b.root


def test_stages_after_a_compaction_stay_active(spark, tmp_path):
    from pyspark.sql import functions as F

    from pitchlake.plans.merge import STAGED, active_stages, compact, read_stages, stage_rows

    # Made-up base and stages.
    base = spark.createDataFrame(
        [("Alba", 1, "P1", "AA", 20, "EU", "€1M", 70, "Club", "€1K", None, None, None)],
        T.StructType([f for f in STAGED.fields if f.name != "stage_id"]),
    )
    stages_root = str(tmp_path / "stages")
    stage_rows(base.withColumn("stage_id", F.lit(1)), stages_root)
    compact(spark, base, read_stages(spark, stages_root), str(tmp_path / "keyed_v2"), str(tmp_path / "retired"))
    stage_rows(base.withColumn("stage_id", F.lit(2)), stages_root)
    assert [r.stage_id for r in active_stages(spark, stages_root, str(tmp_path / "retired")).collect()] == [2]
    # A second compaction folds stage 2 and leaves the record of the first one alone.
    newer = active_stages(spark, stages_root, str(tmp_path / "retired"))
    compact(spark, base, newer, str(tmp_path / "keyed_v3"), str(tmp_path / "retired"))
    assert active_stages(spark, stages_root, str(tmp_path / "retired")).isEmpty()


def test_merging_into_an_existing_table_keeps_it(spark, data_root, tmp_path):
    from pitchlake.plans.merge import initialize_then_merge

    paths = {"keyed_path": str(tmp_path / "keyed"), "ledger_path": str(tmp_path / "ledger")}
    built = rows(initialize_then_merge(spark, f"{data_root}/sf0.001", **paths))
    assert rows(initialize_then_merge(spark, f"{data_root}/sf0.001", initialize=False, **paths)) == built
    with pytest.raises(ValueError):
        initialize_then_merge(spark, f"{data_root}/sf0.001", initialize=False)


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_salaries_of_the_base_are_those_of_its_rows(spark, data_root, table):
    from pitchlake.plans.merge import base_salaries, build_base

    found = base_salaries(spark, f"{data_root}/{table}")
    wanted = build_base(spark, f"{data_root}/{table}").select(*found.columns)
    assert found.exceptAll(wanted).isEmpty() and wanted.exceptAll(found).isEmpty()
    assert "club" not in found._jdf.queryExecution().executedPlan().toString()


def test_only_rows_of_change_files_are_compared_by_source(spark):
    from pitchlake.plans.merge import without_outdated

    schema = "continent string, country_code string, player_id long, file_time timestamp_ntz, file_name string"
    days = [datetime(2026, 1, day) for day in range(1, 4)]
    # 1 comes from the full file, 2 to 5 from change files, of which one has no name and one no time; 6 is new.
    stored = [(1, None, None), (2, days[1], "b"), (3, days[1], "b"), (4, days[1], None), (5, None, "b")]
    rows = [(1, days[0], "a"), (2, days[0], "a"), (3, days[2], "c"), (4, days[0], "a"), (5, None, "a"), (6, days[0], "a"), (1, None, None)]
    stored, rows = (spark.createDataFrame([("EU", "ALB", *r) for r in x], schema) for x in (stored, rows))
    kept = without_outdated(stored, rows)
    assert sorted((r.player_id, r.file_name or "") for r in kept.collect()) == [(1, ""), (1, "a"), (3, "c"), (6, "a")]
    # Those of the full file are dropped before the join.
    assert "isnotnull(file_time" in kept._jdf.queryExecution().optimizedPlan().toString()
