"""Partitioned tables that change by switching partitions to newly written folders.

A change writes the new rows of the partitions it touches to a fresh folder. Only when
they are complete, one small record says which folder now holds each partition. Until
then readers see the table as it was, so a job that dies halfway loses nothing and can
simply be repeated. Nothing is overwritten or deleted: folders that no record of interest
names can be removed by the storage's own retention rules.

A table has one writer at a time, and its partition values are never null.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from pitchlake.sources.files import read_if_present, scan_partitions, write_parquet, write_partitioned_parquet, written_partitions

# One row for each change: the folder of every partition that has rows after it.
_RECORD = T.StructType().add("version", T.LongType()).add("folders", T.MapType(T.StringType(), T.StringType()))


def current_folders(spark: SparkSession, path: str) -> tuple[int, dict[str, str]]:
    """The number of the table's last change and the folder of each partition; (0, {}) before the first."""
    records = read_if_present(spark, f"{path}/changes/*", _RECORD)
    last = None if records is None else records.orderBy(F.desc("version")).first()
    return (last["version"], last["folders"]) if last else (0, {})


def read_current(
    spark: SparkSession, path: str, schema: T.StructType, column: str, values: Collection[str] | None = None
) -> DataFrame:
    """The table's rows as of now, on demand only the partitions ``values``."""
    held: dict[str, list[str]] = {}
    for value, folder in current_folders(spark, path)[1].items():
        if values is None or value in values:
            held.setdefault(folder, []).append(value)
    rows = spark.createDataFrame([], schema)
    for number, (folder, own) in enumerate(sorted(held.items())):
        part = scan_partitions(spark, f"{path}/{folder}", schema, column, own)
        rows = rows.unionByName(part) if number else part
    return rows


def switch_partitions(
    spark: SparkSession, path: str, rows: DataFrame, column: str, replaced: Collection[str] | None = None
) -> None:
    """Replace the partitions ``replaced`` (all by default) by ``rows``; those without new rows disappear."""
    folder = f"rows-{uuid.uuid4().hex}"
    write_partitioned_parquet(rows, f"{path}/{folder}", column)
    written = written_partitions(spark, f"{path}/{folder}", column)
    version, folders = current_folders(spark, path)
    kept = {} if replaced is None else {v: f for v, f in folders.items() if v not in replaced}
    _record(spark, path, version + 1, kept | {value: folder for value in written})


def _record(spark: SparkSession, path: str, version: int, folders: dict[str, str]) -> None:
    record = spark.createDataFrame([(version, folders)], _RECORD).coalesce(1)
    write_parquet(record, f"{path}/changes/{uuid.uuid4().hex}", mode="errorifexists")
