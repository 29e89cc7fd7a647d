"""Naming tables and DataFrames so they can be queried with SQL."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def sql_over_views(spark: SparkSession, views: Mapping[str, DataFrame], query: str) -> DataFrame:
    """Register each DataFrame as a temporary view under its name, then run ``query``."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: T.StructType,
    partition_by: str,
    folders: Mapping[str, str] | None = None,
) -> DataFrame:
    """Make a partitioned Parquet folder queryable as table ``name``.

    The table is external: dropping or re-registering it never deletes the
    files. An existing table of the same name is replaced only if it is an
    external registration too; a managed table (whose drop would delete its
    data) is left alone and reported. Partition folders that already exist
    are added to the catalog, since a fresh partitioned table otherwise lists
    none and reads as empty. ``folders`` names the folder of each partition where
    they don't all lie in ``path``.
    """
    columns = [f for f in schema.fields if f.name != partition_by] + [schema[partition_by]]
    if spark.catalog.tableExists(name):
        existing = spark.catalog.getTable(name)
        if existing.tableType != "EXTERNAL":
            raise ValueError(f"{name} exists as a {existing.tableType} table; only external registrations are replaced")
        spark.sql(f"DROP TABLE {name}")
    spark.sql(
        f"CREATE TABLE {name} ({_ddl(T.StructType(columns))}) USING parquet "
        f"PARTITIONED BY (`{partition_by}`) LOCATION '{path}'"
    )
    if folders is None:
        spark.catalog.recoverPartitions(name)
    for value, folder in (folders or {}).items():
        spark.sql(f"ALTER TABLE {name} ADD PARTITION (`{partition_by}` = '{value}') LOCATION '{folder}'")
    return spark.table(name).select(*schema.fieldNames())
