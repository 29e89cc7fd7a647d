"""Token files: corpora of token ids in a compact byte-aligned form, written and read by Spark tasks.

A token file is a Parquet table whose rows are blocks of whole documents. In a block,
ids are replaced by their rank of frequency in that block, so that the most frequent
ones take a single byte. Each rank takes one to four bytes. The lengths stand apart in
control bytes, four to a byte, so a reader looks up the lengths of four ids at once
and never branches on the data. Blocks describe themselves: a lost task is written
again alone, and no pass over the corpus is needed first.

Block columns: part (write task), first_token (ids before it in the part), n_tokens,
doc_ids, doc_tokens (ids per document), ranked_ids (the id of each rank), control, data.
Parts, and blocks in a part, are in ascending order of doc_id, null first.

Defined results: a null or empty text has only the end id; repeated rows are written
once each; an empty table gives an empty file; columns other than doc_id and text are
ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from pitchlake.llm.chunk_tokens import encoder
from pitchlake.llm.tables import documents, slices, tokenizer_path
from pitchlake.session import RunFolder

BLOCK_TOKENS = 1_000_000

_BLOCK = (
    "part int, first_token bigint, n_tokens bigint, doc_ids array<bigint>, doc_tokens array<bigint>, "
    "ranked_ids binary, control binary, data binary"
)
_BLOCK_ARROW = pa.schema(
    [("part", pa.int32()), ("first_token", pa.int64()), ("n_tokens", pa.int64())]
    + [("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64()))]
    + [(name, pa.binary()) for name in ("ranked_ids", "control", "data")]
)
# The byte lengths of the four numbers that a control byte describes.
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def encode_block(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """(ranked_ids, control, data) of a block of ids."""
    used, which, times = np.unique(ids, return_inverse=True, return_counts=True)
    order = np.argsort(-times, kind="stable")
    rank_of = np.empty(len(order), "<u4")
    rank_of[order] = np.arange(len(order))
    ranks = rank_of[which]
    lengths = 1 + (ranks > 0xFF) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[: len(ranks)] = lengths - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) < lengths[:, None]]
    return used[order].astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def decode_block(ranked_ids: bytes, control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ids of a block, by table lookup: lengths from control bytes, ids from ranks."""
    lengths = _LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    ranks = np.zeros((n, 4), np.uint8)
    ranks[np.arange(4) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return np.frombuffer(ranked_ids, "<u4")[ranks.view("<u4").reshape(-1)]


def write_token_file(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode ``docs`` in ascending order of doc_id, an end id after each, into a new token file."""

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer, False).encode, np.array([end_id], "<u4").tobytes()
        part, first, size, doc_ids, texts = TaskContext.get().partitionId(), 0, 0, [], []

        def block() -> pa.RecordBatch:
            coded = encode_block(np.frombuffer(b"".join(texts), "<u4"))
            row = (part, first, size, doc_ids, [len(t) // 4 for t in texts], *coded)
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _BLOCK_ARROW)], schema=_BLOCK_ARROW)

        for batch in slices(batches):
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                doc_ids.append(doc_id)
                texts.append(encode(text or "") + end)
                size += len(texts[-1]) // 4
                if size >= BLOCK_TOKENS:
                    yield block()
                    first, size, doc_ids, texts = first + size, 0, [], []
        if texts:
            yield block()

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, _BLOCK).write.mode("errorifexists").parquet(path)


def read_token_file(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Per document of a token file: its place in the corpus, length and checksum, and on demand its ids."""
    stored = spark.read.schema(_BLOCK).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per write task.
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))

    def texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            block = batch.to_pylist()[0]
            ids = decode_block(block["ranked_ids"], block["control"], block["data"], block["n_tokens"])
            lengths = np.array(block["doc_tokens"], np.int64)
            ends = np.cumsum(lengths)
            own = [ids[b - n : b] for b, n in zip(ends.tolist(), lengths.tolist())]
            columns = {
                "doc_id": pa.array(block["doc_ids"], pa.int64()),
                "start": pa.array(block["part_start"] + block["first_token"] + ends - lengths),
                "n_tokens": pa.array(lengths),
                "ids_crc32": pa.array([zlib.crc32(x.tobytes()) for x in own], pa.int64()),
            }
            if with_ids:
                columns["ids"] = pa.array([x.astype(np.int32) for x in own], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids
    return stored.join(F.broadcast(parts), "part").mapInArrow(texts, schema)


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the whole documents table as a token file and read it back; one row per document."""
    path = RunFolder(spark, "token-file").path("tokens")
    write_token_file(documents(spark, tables_dir), path, tokenizer_path("word_bpe_49k.json"), end_id=1)
    return read_token_file(spark, path)
