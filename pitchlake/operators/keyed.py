"""Keyed-table maintenance over plain partitioned Parquet.

A keyed table holds one row per identity. Batches are collapsed to their
newest row per identity, then upserted (copy-on-write of the partitions they
touch) or compared with the stored rows to stage only real changes
(merge-on-read). Deletes remove identities by key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql import types as T

from pitchlake.sources.versions import read_current, switch_partitions


def reject_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key columns are all present; rows with a null key are not stored."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Of the rows sharing a key, keep the first under ``order`` (newest first, say).

    Plans as a window group limit: each task keeps only its first row per key
    before the shuffle, so a key repeated across a third of the table moves as
    one row per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def upsert(base: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored rows whose key is not in the batch, plus every batch row.

    A batch row replaces the stored row of its key even when the stored one is
    newer; ``batch`` must hold at most one row per key (see
    :func:`latest_per_key`). Applying the same batch twice gives the same rows.
    """
    kept = base.join(batch.select(*keys), list(keys), "left_anti")
    return kept.unionByName(batch.select(*base.columns))


def apply_deletes(df: DataFrame, delete_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key matches no delete line; repeated delete lines act once.

    Delete keys are de-duplicated first (combined on the map side), so a key
    repeated many times costs one row in the join.
    """
    return df.join(delete_keys.select(*keys).distinct(), list(keys), "left_anti")


def upsert_partitions(
    spark: SparkSession,
    table_path: str,
    batch: DataFrame,
    keys: Sequence[str],
    partition_by: str,
    schema: T.StructType,
) -> None:
    """Upsert ``batch`` into the stored table, writing only the partitions it touches.

    Their merged rows are written once, beside the old ones, and then switched to; a run
    that dies before leaves the table as it was. Rerunning with the same batch gives the
    same table. The batch is read three times, so store one that is costly to work out.
    """
    touched = [row[0] for row in batch.select(partition_by).distinct().collect()]
    if touched:
        stored = read_current(spark, table_path, schema, partition_by, touched)
        switch_partitions(spark, table_path, upsert(stored, batch.select(*schema.fieldNames()), keys), partition_by, touched)


def delete_from_partitions(
    spark: SparkSession, table_path: str, delete_keys: DataFrame, keys: Sequence[str], partition_by: str, schema: T.StructType
) -> None:
    """Remove the rows whose key is in ``delete_keys``, writing only the partitions that lose any."""
    stored, gone = read_current(spark, table_path, schema, partition_by), delete_keys.select(*keys).distinct()
    touched = [row[0] for row in stored.join(gone, list(keys), "left_semi").select(partition_by).distinct().collect()]
    if touched:
        stored = read_current(spark, table_path, schema, partition_by, touched)
        switch_partitions(spark, table_path, apply_deletes(stored, gone, keys), partition_by, touched)


def merge_on_read(
    base: DataFrame,
    stages: DataFrame,
    keys: Sequence[str],
    stage: str = "stage_id",
    delete_stages: DataFrame | None = None,
    delete_keys: Sequence[str] | None = None,
) -> DataFrame:
    """The base combined with numbered stages: the newest stage of each key wins.

    The base is stage 0 and holds each key once. ``delete_stages`` hold ``delete_keys``
    (a subset of ``keys``) and a stage number on the same scale; a delete removes every key
    it covers unless a later stage brings the key back, and at equal stage
    numbers the delete comes after the update. Nothing is rewritten: this is
    how readers see staged changes before they are compacted. A base that already lies
    by ``keys``, as :func:`latest_per_key` leaves it, is not shuffled again.
    """
    newest = latest_per_key(stages.select(*base.columns, stage), keys, [F.desc(stage)])
    values = [c for c in base.columns if c not in keys]
    newest = newest.select(*keys, stage, *[F.col(c).alias(f"_staged_{c}") for c in values])
    staged = F.col(stage).isNotNull()
    latest = base.join(newest, list(keys), "full_outer").select(
        *keys,
        F.coalesce(stage, F.lit(0)).alias(stage),
        *[F.when(staged, F.col(f"_staged_{c}")).otherwise(F.col(c)).alias(c) for c in values],
    )
    if delete_stages is None:
        return latest.select(*base.columns)
    group = list(delete_keys or keys)
    last_delete = delete_stages.groupBy(*group).agg(F.max(stage).alias("_deleted_at"))
    alive = latest.join(last_delete, group, "left").where(
        F.col("_deleted_at").isNull() | (F.col(stage) > F.col("_deleted_at"))
    )
    return alive.select(*base.columns)
