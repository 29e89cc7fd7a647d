"""Exact duplicates by two-pass Bloom filtering, with built-in expressions only.

Texts are equal when they are the same after deleting ASCII white space. The first
pass gives every text two positions in a Bloom filter and keeps the positions that
two or more texts hit. In the second pass a text whose two positions are both kept is
possibly repeated. Only those rows are shuffled and compared by their full checksum;
the others are unique and pass straight through. A full filter costs speed, never
results.

Of equal texts, the row with the most code points in the original text stays, then
the one with the smallest doc_id (null first).

Defined results: a null text counts as empty, and all-white texts equal the empty
text; an empty table gives no rows; extra columns are kept by ``drop_copies`` whatever
their names.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pitchlake.llm.tables import documents, join_groups, staged
from pitchlake.session import RunFolder

_WHITE = r"[\x20\x09-\x0D]+"
# One block of the filter is what bitmap_construct_agg builds: 32768 bits in 4096 bytes.
_BLOCK_BITS = 32_768
_BITS_PER_TEXT = 16
# The filter goes to every executor, so it has a greatest size. With 200 million texts it
# is reached; with a billion, about one unique text in six is compared as well.
FILTER_BYTES = 256 << 20


def text_key(text: Column) -> Column:
    """SHA-256 (32 bytes) of the text without ASCII white space."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), _WHITE, ""), 256))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _positions(key: Column) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(_BLOCK_BITS)) for seed in (1, 2)]


def repeat_filter(keys: DataFrame, blocks: int, least: int = 2) -> DataFrame:
    """First pass: the filter blocks (filter_block, filter_bits) of positions hit by ``least`` or more keys."""
    hits = keys.select(
        _block(F.col("key"), blocks).alias("filter_block"),
        F.explode(F.array_distinct(F.array(*_positions(F.col("key"))))).alias("position"),
    )
    repeated = hits.groupBy("filter_block", "position").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    return repeated.groupBy("filter_block").agg(F.bitmap_construct_agg("position").alias("filter_bits"))


def flag_possible_repeats(rows: DataFrame, filter_rows: DataFrame, blocks: int) -> DataFrame:
    """Second pass: add ``repeated`` to rows that have a ``key``; false means that the key is surely not in the filter."""

    def is_set(position: Column) -> Column:
        byte = F.substring(F.col("filter_bits"), (position / 8).cast("int") + 1, F.lit(1))
        return F.conv(F.hex(byte), 16, 10).cast("bigint").bitwiseAND(
            F.element_at(F.array(*[F.lit(1 << b) for b in range(8)]), (position % 8).cast("int") + 1)
        ) != 0

    first, second = (is_set(p) for p in _positions(F.col("key")))
    joined = rows.withColumn("filter_block", _block(F.col("key"), blocks)).join(F.broadcast(filter_rows), "filter_block", "left")
    flagged = joined.withColumn("repeated", F.coalesce(first & second, F.lit(False)))
    return flagged.drop("filter_block", "filter_bits")


def filter_blocks(rows: int) -> int:
    """How many blocks a filter of so many keys has."""
    return max(1, min(math.ceil(rows * _BITS_PER_TEXT / _BLOCK_BITS), FILTER_BYTES * 8 // _BLOCK_BITS))


def mark_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row per document: which row of its group of equal texts stays, and how large the group is."""
    folder = RunFolder(spark, "exact-copies")
    keys = docs.select(
        F.col("doc_id"),
        text_key(F.col("text")).alias("key"),
        F.coalesce(F.char_length("text"), F.lit(0)).alias("code_points"),
    )
    keys = staged(spark, keys, folder, "keys")
    blocks = filter_blocks(keys.count())
    flagged = flag_possible_repeats(keys, repeat_filter(keys, blocks), blocks)

    possible = flagged.where("repeated").select("doc_id", "key", "code_points")
    groups = possible.groupBy("key").agg(
        F.min(F.struct((-F.col("code_points")).alias("rank"), F.col("doc_id"))).alias("stays"),
        F.count("*").alias("group_size"),
    )
    several = F.col("group_size").isNotNull()
    compared = join_groups(possible, groups.where("group_size > 1"), "key", "doc_id").select(
        "doc_id",
        "key",
        F.when(several, F.col("stays.doc_id")).otherwise(F.col("doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
    unique = flagged.where("not repeated").select(
        "doc_id", "key", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size")
    )
    return compared.unionByName(unique).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("key")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept.

    Rows that are surely unique are not shuffled. Among the others each task first
    reduces its own rows to one per text, so a group that holds a third of the table
    never meets in one task.
    """
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), text_key(docs["text"]).alias("key"))
    blocks = filter_blocks(docs.count())
    flagged = flag_possible_repeats(keyed, repeat_filter(keyed.select("key"), blocks), blocks)
    rank = F.struct(-F.coalesce(F.char_length("row.text"), F.lit(0)), F.col("row.doc_id"))
    compared = flagged.where("repeated").groupBy("key").agg(F.min_by("row", rank).alias("row")).select("row.*")
    return flagged.where("not repeated").select("row.*").unionByName(compared)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mark the exact duplicates of the whole documents table."""
    return mark_copies(spark, documents(spark, tables_dir))
