"""Deal rows into numbered shards by jump consistent hashing.

The shard of a row follows from its key and the number of shards alone, with no table
of ring positions. When shards are appended, only the rows that the new shards take
are moved. Rows are numbered within each shard from counts per input task, so that no
shard has to pass through one task.

Defined results: rows with equal keys share a shard; a null key is a key of its own;
a null text has no bytes; an empty table gives no rows; columns other than doc_id and
text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from pitchlake.llm.tables import documents, mix, staged
from pitchlake.session import RunFolder

SHARDS = 16


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key: follow the key's random jumps to the last one below ``shards``."""
    state = keys.astype(np.uint64)
    shard, jump = np.zeros(len(state), np.int64), np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = jump[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        scale = float(1 << 31) / ((state[moving] >> np.uint64(33)).astype(np.float64) + 1)
        jump[moving] = ((shard[moving] + 1) * scale).astype(np.int64)
        moving = moving[jump[moving] < shards]
    return shard


def assign_shards(rows: DataFrame, shards: int) -> DataFrame:
    """Replace the 64-bit column ``key`` by shard, grown_shard (with one shard more), task and place.

    ``place`` counts the rows of a shard within the task that read them.
    """

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(shards, np.int64)
        for batch in batches:
            keys = mix(batch.column("key").to_numpy().view(np.uint64))
            shard, place = jump_hash(keys, shards), np.empty(len(keys), np.int64)
            for s in np.unique(shard):
                here = np.flatnonzero(shard == s)
                place[here] = seen[s] + np.arange(len(here))
                seen[s] += len(here)
            new = [shard, jump_hash(keys, shards + 1), np.full(len(keys), task), place]
            kept = [n for n in batch.schema.names if n != "key"]
            yield pa.RecordBatch.from_arrays(
                [batch.column(n) for n in kept] + [pa.array(c, k) for c, k in zip(new, _NEW_ARROW)], kept + _NEW
            )

    fields = [f for f in rows.schema.fields if f.name != "key"]
    kinds = [T.IntegerType(), T.IntegerType(), T.IntegerType(), T.LongType()]
    schema = T.StructType(fields + [T.StructField(n, k) for n, k in zip(_NEW, kinds)])
    return rows.mapInArrow(assign, schema)


_NEW = ["shard", "grown_shard", "task", "place"]
_NEW_ARROW = [pa.int32(), pa.int32(), pa.int32(), pa.int64()]


def number_slots(assigned: DataFrame) -> DataFrame:
    """Turn task and place into ``slot``, numbered from 0 without gaps in each shard."""
    counts = assigned.groupBy("shard", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    numbered = assigned.join(starts, ["shard", "task"])
    return numbered.withColumn("slot", F.col("first") + F.col("place")).drop("first", "task", "place")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal the whole documents table into 16 shards by doc_id; one row per document."""
    rows = documents(spark, tables_dir).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64("doc_id").alias("key"),
    )
    # The numbering reads these rows twice, so both times must see the same tasks.
    assigned = staged(spark, assign_shards(rows, SHARDS), RunFolder(spark, "sharding"), "assigned")
    return number_slots(assigned).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
