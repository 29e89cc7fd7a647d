"""Generic operators on small made-up tables, including their plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitchlake.operators.aggregates import count_failing, filtered_total, sum_by
from pitchlake.operators.history import state_as_of_now, timeline, versions
from pitchlake.operators.joins import changed_rows, join_dimension
from pitchlake.operators.keyed import apply_deletes, delete_from_partitions, latest_per_key, upsert, upsert_partitions
from pitchlake.operators.ranking import top_k, top_k_per_group
from pitchlake.operators.sketches import approx_distinct_per_group, approx_quantiles_per_group
from pitchlake.sources.versions import current_folders, read_current, switch_partitions
from pyspark.sql import types as T

TABLE = T.StructType().add("k", T.IntegerType()).add("v", T.StringType()).add("p", T.StringType())


def table_rows(spark, path):
    return sorted(tuple(r) for r in read_current(spark, path, TABLE, "p").collect())


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_join_dimension_drops_unmatched_and_fans_out(spark):
    facts = spark.createDataFrame([(1, "A"), (2, "B"), (3, "Z")], "id int, k string")
    dim = spark.createDataFrame([("A", "x"), ("B", "y"), ("B", "z")], "name string, v string")
    out = join_dimension(facts, dim, F.col("k") == F.col("name"))
    assert sorted((r.id, r.v) for r in out.collect()) == [(1, "x"), (2, "y"), (2, "z")]
    assert "BroadcastHashJoin" in plan_of(out)


def test_join_dimension_above_limit_does_not_force_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        facts = spark.range(100).withColumnRenamed("id", "k")
        dim = spark.range(100).withColumnRenamed("id", "name")
        out = join_dimension(facts, dim, F.col("k") == F.col("name"), max_broadcast_rows=10)
        assert out.count() == 100
        assert "BroadcastHashJoin" not in plan_of(out)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_sum_by_null_group_and_all_null(spark):
    df = spark.createDataFrame(
        [("a", 1.0), ("a", None), (None, 2.0), (None, 3.0), ("b", None)], "club string, v double"
    )
    got = {r.club: r.total for r in sum_by(df, ["club"], {"total": "v"}).collect()}
    assert got == {"a": 1.0, None: 5.0, "b": None}


def test_filtered_total_is_one_row_even_without_matches(spark):
    df = spark.createDataFrame([("EU", 1.0)], "c string, v double")
    rows = filtered_total(df, F.col("c").isin("SA", "NA"), "v", "t").collect()
    assert len(rows) == 1 and rows[0].t is None


def test_top_k_ties_go_to_smaller_key_and_nulls_last(spark):
    df = spark.createDataFrame([("b", 5.0), ("a", 5.0), ("c", None), ("d", 4.0), (None, 5.0)], "k string, v double")
    got = top_k(df, [F.desc_nulls_last("v"), F.asc_nulls_last("k")], 4).collect()
    assert [r.k for r in got] == ["a", "b", None, "d"]
    assert "TakeOrderedAndProject" in plan_of(top_k(df, [F.desc("v")], 2))


def test_top_k_per_group_numbers_from_one(spark):
    df = spark.createDataFrame(
        [("EU", "x", 3.0), ("EU", "y", 5.0), ("EU", "z", 1.0), ("AF", "x", 2.0)], "g string, k string, v double"
    )
    got = top_k_per_group(df, ["g"], [F.desc("v"), F.asc("k")], 2).orderBy("g", "rank").collect()
    assert [(r.g, r.k, r.rank) for r in got] == [("AF", "x", 1), ("EU", "y", 1), ("EU", "x", 2)]


def test_latest_per_key_prunes_before_the_shuffle(spark):
    df = spark.createDataFrame([(1, 1, "old"), (1, 3, "new"), (1, 2, "mid"), (2, None, "only")], "k int, t int, v string")
    out = latest_per_key(df, ["k"], [F.desc_nulls_last("t")])
    assert sorted((r.k, r.v) for r in out.collect()) == [(1, "new"), (2, "only")]
    assert "WindowGroupLimit" in plan_of(out)


def test_upsert_replaces_inserts_and_is_repeatable(spark):
    base = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    batch = spark.createDataFrame([(2, "B"), (3, "C")], "k int, v string")
    once = upsert(base, batch, ["k"])
    twice = upsert(once, batch, ["k"])
    expected = [(1, "a"), (2, "B"), (3, "C")]
    assert sorted(tuple(r) for r in once.collect()) == expected
    assert sorted(tuple(r) for r in twice.collect()) == expected


def test_changed_rows_compares_nulls_as_values(spark):
    old = spark.createDataFrame([(1, 10), (2, None), (3, 5), (4, None)], "k int, s int")
    new = spark.createDataFrame([(1, None), (2, 7), (3, 5), (4, None), (9, 1)], "k int, s int")
    got = sorted(r.k for r in changed_rows(new, old, ["k"], ["s"]).collect())
    assert got == [1, 2]


def test_apply_deletes_repeated_keys_act_once(spark):
    rows = spark.createDataFrame([(1, "EU"), (1, "AF"), (2, "EU")], "id int, c string")
    deletes = spark.createDataFrame([(1, "EU")] * 5 + [(7, "EU")], "id int, c string")
    got = sorted(tuple(r) for r in apply_deletes(rows, deletes, ["id", "c"]).collect())
    assert got == [(1, "AF"), (2, "EU")]


def test_count_failing_lists_zero_counts(spark):
    df = spark.createDataFrame([("f1", 1), ("f1", -1), ("f2", 3)], "f string, x int")
    got = {(r.f, r.check): r.failing_lines for r in count_failing(df, {"negative": F.col("x") < 0}, ["f"]).collect()}
    assert got == {("f1", "negative"): 1, ("f2", "negative"): 0}


def _events(spark):
    base = spark.createDataFrame([("k1", "v0"), ("k2", "w0")], "key string, val string")
    changes = spark.createDataFrame(
        [("k1", "v1", "2026-01-05 06:00:00", "f1"), ("k1", "v2", "2026-01-19 06:00:00", "f3")],
        "key string, val string, file_time string, file_name string",
    ).withColumn("file_time", F.col("file_time").cast("timestamp_ntz"))
    deletes = spark.createDataFrame(
        [("k1", "2026-01-12 06:00:00", "d1"), ("k2", "2026-01-12 06:00:00", "d1"), ("k1", "2026-01-19 06:00:00", "d3")],
        "key string, file_time string, file_name string",
    ).withColumn("file_time", F.col("file_time").cast("timestamp_ntz"))
    return timeline(base, changes, deletes)


def test_state_as_of_now_delete_after_change_at_equal_time(spark):
    got = sorted(tuple(r) for r in state_as_of_now(_events(spark), ["key"]).collect())
    # k1: changed, deleted, changed again and deleted at that same time; k2 deleted.
    assert got == []


def test_versions_close_at_deletes(spark):
    got = sorted(
        (r.val, str(r.valid_from), str(r.valid_to)) for r in versions(_events(spark), ["key"]).collect()
    )
    assert got == [
        ("v0", "None", "2026-01-05 06:00:00"),
        ("v1", "2026-01-05 06:00:00", "2026-01-12 06:00:00"),
        ("v2", "2026-01-19 06:00:00", "2026-01-19 06:00:00"),
        ("w0", "None", "2026-01-12 06:00:00"),
    ]


def test_later_change_brings_a_deleted_key_back(spark):
    base = spark.createDataFrame([("k1", "v0")], "key string, val string")
    changes = spark.createDataFrame([("k1", "v1", "2026-02-01 00:00:00", "f2")], "key string, val string, file_time string, file_name string")
    changes = changes.withColumn("file_time", F.col("file_time").cast("timestamp_ntz"))
    deletes = spark.createDataFrame([("k1", "2026-01-01 00:00:00", "d1")], "key string, file_time string, file_name string")
    deletes = deletes.withColumn("file_time", F.col("file_time").cast("timestamp_ntz"))
    got = [tuple(r) for r in state_as_of_now(timeline(base, changes, deletes), ["key"]).collect()]
    assert got == [("k1", "v1")]


def test_upsert_partitions_leaves_untouched_partitions_alone(spark, tmp_path):
    path = str(tmp_path / "table")
    switch_partitions(spark, path, spark.createDataFrame([(1, "a", "EU"), (2, "b", "AF"), (3, "c", "NA")], TABLE), "p")
    before = current_folders(spark, path)[1]
    batch = spark.createDataFrame([(1, "A", "EU"), (4, "d", "NA")], TABLE)
    upsert_partitions(spark, path, batch, ["p", "k"], "p", TABLE)
    upsert_partitions(spark, path, batch, ["p", "k"], "p", TABLE)
    assert table_rows(spark, path) == [(1, "A", "EU"), (2, "b", "AF"), (3, "c", "NA"), (4, "d", "NA")]
    after = current_folders(spark, path)[1]
    assert after["AF"] == before["AF"] and after["EU"] != before["EU"]


def test_an_interrupted_upsert_loses_nothing_and_can_be_repeated(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    switch_partitions(spark, path, spark.createDataFrame([(1, "a", "EU"), (2, "b", "EU"), (3, "c", "NA")], TABLE), "p")
    batch = spark.createDataFrame([(1, "A", "EU"), (4, "d", "AF")], TABLE)

    def stop(*_):
        raise RuntimeError("stopped before the switch")

    with monkeypatch.context() as m:
        m.setattr("pitchlake.sources.versions._record", stop)
        with pytest.raises(RuntimeError, match="before the switch"):
            upsert_partitions(spark, path, batch, ["p", "k"], "p", TABLE)
    assert table_rows(spark, path) == [(1, "a", "EU"), (2, "b", "EU"), (3, "c", "NA")]
    upsert_partitions(spark, path, batch, ["p", "k"], "p", TABLE)
    assert table_rows(spark, path) == [(1, "A", "EU"), (2, "b", "EU"), (3, "c", "NA"), (4, "d", "AF")]


def test_deletes_write_only_partitions_that_lose_rows(spark, tmp_path):
    path = str(tmp_path / "table")
    switch_partitions(spark, path, spark.createDataFrame([(1, "a", "EU"), (2, "b", "AF"), (3, "c", "NA"), (4, "d", "NA")], TABLE), "p")
    before = current_folders(spark, path)[1]
    # 9 is unknown, and 1 lies in another partition than its line says.
    lines = spark.createDataFrame([(3, "NA"), (3, "NA"), (2, "AF"), (9, "EU"), (1, "NA")], "k int, p string")
    delete_from_partitions(spark, path, lines, ["k", "p"], "p", TABLE)
    assert table_rows(spark, path) == [(1, "a", "EU"), (4, "d", "NA")]
    after = current_folders(spark, path)[1]
    assert set(after) == {"EU", "NA"} and after["EU"] == before["EU"]
    delete_from_partitions(spark, path, lines, ["k", "p"], "p", TABLE)
    assert current_folders(spark, path)[1] == after
    delete_from_partitions(spark, path, spark.createDataFrame([(1, "EU"), (4, "NA")], "k int, p string"), ["k", "p"], "p", TABLE)
    assert table_rows(spark, path) == []


def test_sketches_stay_within_bounds(spark):
    df = spark.range(20000).select((F.col("id") % 3).alias("g"), (F.col("id") % 5000).alias("player"), F.col("id").cast("decimal(18,2)").alias("x"))
    counts = {r.g: r.n for r in approx_distinct_per_group(df, ["g"], "player", "n").collect()}
    for g, n in counts.items():
        assert abs(n - 5000) <= 500, (g, n)
    q = approx_quantiles_per_group(df.where(F.col("g") == 0), ["g"], "x", {"p50": 0.5}).first()
    assert abs(float(q.p50) - 10000) <= 0.01 * 20000


def test_merge_on_read_newest_stage_and_tombstones(spark):
    from pitchlake.operators.keyed import merge_on_read

    base = spark.createDataFrame([(1, "EU", "a"), (2, "EU", "b"), (3, "AF", "c")], "id int, c string, v string")
    stages = spark.createDataFrame(
        [(1, "EU", "a1", 1), (1, "EU", "a2", 2), (2, "EU", "b3", 3), (4, "EU", "d1", 1)], "id int, c string, v string, stage_id int"
    )
    deletes = spark.createDataFrame([(2, "EU", 3), (3, "AF", 1), (4, "EU", 0)], "id int, c string, stage_id int")
    got = sorted(tuple(r) for r in merge_on_read(base, stages, ["id", "c"], delete_stages=deletes, delete_keys=["id", "c"]).collect())
    # 2 is updated and deleted at stage 3 (the delete comes after); 4 is deleted before it is staged.
    assert got == [(1, "EU", "a2"), (4, "EU", "d1")]


def test_inputs_are_spread_only_where_the_setting_asks_for_it(spark):
    from pitchlake.sources.tables import INPUT_PARTITIONS, spread

    few = spark.range(10).coalesce(1)
    assert spread(spark, few) is few
    spark.conf.set(INPUT_PARTITIONS, "3")
    try:
        assert spread(spark, few).rdd.getNumPartitions() == 3
    finally:
        spark.conf.unset(INPUT_PARTITIONS)


def shuffles_on_a_path(plan) -> int:
    """The largest number of shuffles that any row passes in a physical plan."""
    if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
        return shuffles_on_a_path(plan.initialPlan())
    below = [shuffles_on_a_path(plan.children().apply(n)) for n in range(plan.children().size())]
    return max(below, default=0) + (plan.getClass().getSimpleName() == "ShuffleExchangeExec")


def test_merge_on_read_shuffles_a_keyed_base_once(spark):
    from pitchlake.operators.keyed import latest_per_key, merge_on_read

    rows = spark.createDataFrame([(1, "EU", "a", 1), (1, "EU", "b", 2), (2, "EU", None, 1)], "id int, c string, v string, stage_id int")
    base = latest_per_key(rows, ["id", "c"], [F.desc("stage_id")]).drop("stage_id")
    merged = merge_on_read(base, rows.where("id = 2"), ["id", "c"])
    assert sorted(merged.collect()) == [(1, "EU", "b"), (2, "EU", None)]
    assert shuffles_on_a_path(merged._jdf.queryExecution().executedPlan()) == 1
