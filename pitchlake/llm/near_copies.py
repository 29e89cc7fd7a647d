"""Near-duplicate documents: similarity sketches, banding and exact comparison.

1. Every document gets a fast similarity sketch of its word shingles, cut into bands.
   Documents with the same set of shingles are one set from here on.
2. Different sets that agree in a whole band may be similar. The bands are as long as
   the wanted similarity allows: with 32 bands of 7 coordinates, two sets at 0.85 miss
   each other about 4 times in a million, and with bands of 5 two sets at 0.8 about 3
   times. Sets below 0.3 rarely meet.
3. Sets connected by shared bands form a neighbourhood. One task compares a whole
   neighbourhood by its full sets, walking from each set to the similar ones it has
   not reached yet, and returns one link per set reached, never all pairs. A common
   neighbourhood is dealt into blocks, and each task compares two of them. One that is
   too large even so is compared band by band, each band in as many blocks as it needs,
   so memory stays bounded and no pair is left out.
4. The links' connected components are the groups.

Sets are told apart by 64-bit numbers, which two different sets share with a
probability of 2^-64.

Defined results: texts without words, and null texts, are linked with nothing;
repeated rows share their document's group; a null doc_id is never the smallest of a
group unless it is alone; an empty table gives no rows; columns other than doc_id and
text are ignored, or kept by ``drop_near_copies``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from pitchlake.llm.components import connected_components
from pitchlake.llm.exact_copies import filter_blocks, flag_possible_repeats, repeat_filter
from pitchlake.llm.shingles import band_keys, set_id, shingles, sketch
from pitchlake.llm.tables import documents, drop_ids, join_groups, slices, staged
from pitchlake.session import RunFolder

SIMILARITY_PERCENT = 85
BANDS = 32
# The share of pairs at the wanted similarity that may agree in no band.
MISSED = 1e-5
# Shingles that one task holds and compares at once.
TASK_SHINGLES = 2_000_000
# Neighbourhoods with more shingles are shared by several tasks, in this many blocks.
SHARED_SHINGLES, SHARED_BLOCKS = 50_000, 8
# Sets to compare whose list is small enough for every executor (24 bytes each). A longer
# list goes there as a Bloom filter, so that only texts to compare are shuffled.
BROADCAST_SETS = 500_000


def band_rows(percent: int) -> int:
    """The most coordinates a band can have so that hardly any pair of this similarity is missed."""
    return max((n for n in range(2, 17) if (1 - (percent / 100) ** n) ** BANDS <= MISSED), default=1)


def sketch_documents(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """doc_id, set_id and n_shingles of every document, with its band keys."""
    size = BANDS * band_rows(percent)

    def sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1024):
            sets = (shingles(text.as_py()) for text in batch.column(1))
            rows = [
                (set_id(s), len(s), band_keys(sketch(s, size), BANDS)) if len(s) else (None, 0, None)
                for s in sets
            ]
            ids, sizes, bands = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "set_id", "n_shingles", "bands"],
            )

    schema = "doc_id bigint, set_id bigint, n_shingles bigint, bands array<bigint>"
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(sketches, schema)


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """(member, first member) for every set reached from an earlier one through similar sets."""
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    marked = np.zeros(int(codes.max()) + 1, bool)
    waiting, links = np.ones(len(sets), bool), []
    for root in range(len(sets)):
        if not waiting[root]:
            continue
        waiting[root], reached = False, [root]
        while reached and waiting.any():
            at = reached.pop()
            own = codes[starts[at] : starts[at] + sizes[at]]
            marked[own] = True
            both = np.add.reduceat(marked[codes], starts, dtype=np.int64)
            marked[own] = False
            similar = np.flatnonzero(waiting & (100 * both >= percent * (sizes + sizes[at] - both)))
            waiting[similar] = False
            reached.extend(similar.tolist())
            links.extend((n, root) for n in similar.tolist())
    return links


def _link_group(table: pa.Table, percent: int) -> pa.Table:
    """Links within one group of texts; a text whose set is not the wanted one shares only its doc_id."""
    found: dict[int, np.ndarray] = {}
    for wanted, text in zip(table["set_id"].to_pylist(), table["text"]):
        if wanted not in found and set_id(elements := shingles(text.as_py())) == wanted:
            found[wanted] = elements
    ids = np.array(list(found), np.int64)
    links = np.array(spanning_links(list(found.values()), percent) if len(ids) > 1 else [], np.int64).reshape(-1, 2)
    return pa.table({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})


def similar_sets(spark: SparkSession, docs: DataFrame, sketches: DataFrame, folder: RunFolder, percent: int) -> DataFrame:
    """Links (a, b) between different sets of at least the wanted similarity, enough to connect every group."""
    sets = sketches.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")
    )
    sets = staged(spark, sets, folder, "sets")
    in_bands = sets.select("set_id", F.explode("bands").alias("band"))
    shared = in_bands.groupBy("band").agg(F.min("set_id").alias("first"), F.max("set_id").alias("last")).where("first < last")
    meetings = staged(spark, in_bands.join(shared.select("band", "first"), "band"), folder, "meetings")

    near = connected_components(spark, meetings.select(F.col("set_id").alias("a"), F.col("first").alias("b")), folder, "near")
    members = near.select(F.col("vertex").alias("set_id"), "root").join(sets.drop("bands"), "set_id")
    sizes = members.groupBy("root").agg(F.sum("n_shingles").alias("total"))
    members = staged(spark, members.join(sizes, "root"), folder, "members")

    blocks = F.when(F.col("total") > SHARED_SHINGLES, SHARED_BLOCKS).otherwise(1)
    small = _in_blocks(members.where(F.col("total") <= TASK_SHINGLES).withColumn("blocks", blocks), "root")
    large = members.where(F.col("total") > TASK_SHINGLES)
    compared = small if large.isEmpty() else small.unionByName(_by_band(large, meetings))
    compared = staged(spark, compared, folder, "compared")

    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), F.col("text").cast("string").alias("text"))
    if (count := compared.count()) <= BROADCAST_SETS:
        compared = F.broadcast(compared)
    else:
        texts = _texts_to_compare(texts, compared, filter_blocks(count))
    texts = texts.join(compared, F.col("id").eqNullSafe(F.col("doc_id")))

    def link(table: pa.Table) -> pa.Table:
        return _link_group(table, percent)

    return texts.select("task", "set_id", "text").groupBy("task").applyInArrow(link, "a bigint, b bigint")


def _texts_to_compare(texts: DataFrame, compared: DataFrame, blocks: int) -> DataFrame:
    """``texts`` without most of those that are compared with nothing, found without a shuffle."""
    ids = repeat_filter(compared.select(F.col("doc_id").alias("key")), blocks, least=1)
    return flag_possible_repeats(texts.withColumn("key", F.col("id")), ids, blocks).where("repeated").select("id", "text")


def _in_blocks(rows: DataFrame, key: str) -> DataFrame:
    """Deal the sets of each ``key`` into its number of ``blocks``, and every two blocks into a task."""
    own = F.pmod(F.xxhash64("set_id"), "blocks").cast("int")
    blocks = F.sequence(F.lit(0), F.col("blocks").cast("int") - 1)
    others = F.when(F.col("blocks") <= 2, F.array(F.lit(0))).otherwise(F.array_except(blocks, F.array("own")))
    dealt = rows.withColumn("own", F.when(F.col("blocks") <= 2, 0).otherwise(own))
    dealt = dealt.select("doc_id", "set_id", F.col(key).alias("key"), "own", F.explode(others).alias("other"))
    task = F.struct("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    return dealt.select("doc_id", "set_id", task.alias("task"))


def _by_band(large: DataFrame, meetings: DataFrame) -> DataFrame:
    """Deal the sets of large neighbourhoods into a task for each shared band, or for each two blocks of one."""
    rows = meetings.select("set_id", "band").join(large.select("doc_id", "set_id", "n_shingles"), "set_id")
    blocks = rows.groupBy("band").agg(F.ceil(2 * F.sum("n_shingles") / TASK_SHINGLES).alias("blocks"))
    return _in_blocks(rows.join(blocks, "band"), "band")


def group_near_copies(spark: SparkSession, docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """One row per document with the smallest doc_id of its group of near copies, similar by at least ``percent``."""
    folder = RunFolder(spark, "near-copies")
    sketches = staged(spark, sketch_documents(docs, percent), folder, "sketches")
    links = staged(spark, similar_sets(spark, docs, sketches, folder, percent), folder, "links")
    roots = connected_components(spark, links, folder, "groups")

    rows = sketches.where("set_id is not null").select("doc_id", "n_shingles", "set_id")
    grouped = rows.join(roots, rows["set_id"] == roots["vertex"], "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "set_id").alias("root")
    )
    groups = grouped.groupBy("root").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    placed = join_groups(grouped, groups, "root", "doc_id")
    placed = placed.select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("component_id"))
    empty = sketches.where("set_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    everything = placed.unionByName(empty)
    return everything.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``docs`` with one document of each group of near copies, all columns kept.

    Rows without a doc_id stay, and so do all rows of a doc_id of which one stays.
    """
    stays = group_near_copies(spark, docs, percent).groupBy("doc_id").agg(F.bool_or("kept").alias("any"))
    return drop_ids(docs, stays.where("not any"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the near duplicates of the whole documents table."""
    return group_near_copies(spark, documents(spark, tables_dir))
