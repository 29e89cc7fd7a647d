"""Shared helpers of the document operations: tables, staged results, Arrow slices, hashing."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from pitchlake.session import RunFolder


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table of ``tables_dir``: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def staged(spark: SparkSession, df: DataFrame, folder: RunFolder, name: str) -> DataFrame:
    """Write ``df`` to the run's shared folder and read it back, so that later steps start from files."""
    df.write.mode("errorifexists").parquet(folder.path(name))
    return spark.read.schema(df.schema).parquet(folder.path(name))


def join_groups(rows: DataFrame, groups: DataFrame, key: str, row_id: str, parts: int = 32) -> DataFrame:
    """Join each row with its group's row, the rows of a group spread over ``parts`` tasks.

    ``groups`` has one row per ``key``. It is repeated for each part, so it should leave
    out groups of a single row. A group that holds a third of all rows is shared by many tasks.
    """
    spread = rows.withColumn("part", F.pmod(F.xxhash64(row_id), F.lit(parts)).cast("int"))
    repeated = groups.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return spread.join(repeated, [key, "part"], "left").drop("part")


def drop_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id is among those of ``ids``; all columns stay, whatever their names."""
    name = "dropped".ljust(max(map(len, docs.columns)) + 1, "_")  # longer than any column's name
    dropped = ids.select(F.col("doc_id").alias(name))
    return docs.join(dropped, docs["doc_id"] == dropped[name], "left_anti")


def slices(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in small slices, so that few texts exist as Python objects at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
