"""Pack documents into training sequences of a fixed length, best fit decreasing.

Documents are tokenised where they lie. A document longer than a sequence is cut
into full sequences and one shorter first piece. Full pieces are sequences of their
own; the shorter ones are dealt evenly into groups of bounded size, and each group
is packed by itself: longest piece first, each into the open sequence with the least
room that still holds it. A segment tree over the remaining room finds that sequence
in logarithmic time. Only piece lengths are shuffled, never texts.

Defined results: a null or empty text is one piece that holds only the end id;
repeated rows and null doc_ids are packed like any other row; an empty table gives
no pieces; columns other than doc_id and text are ignored.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from pitchlake.llm.chunk_tokens import encoder, open_tokenizer
from pitchlake.llm.tables import documents, slices, staged, tokenizer_path
from pitchlake.session import RunFolder

SEQUENCE_TOKENS = 2048
# Documents packed together by one task. Larger groups leave fewer half-empty sequences.
GROUP_DOCUMENTS = 50_000

_PIECE = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


class OpenSequences:
    """Open sequences by remaining room, in a segment tree whose nodes tell whether a room below is in use."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.used = bytearray(2 * self.leaves)
        self.ids: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, sequence: int) -> None:
        self.ids[room].append(sequence)
        node = room + self.leaves
        while node and not self.used[node]:
            self.used[node] = 1
            node >>= 1

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) with the least room of at least ``length``."""
        node = length + self.leaves
        if not self.used[node]:
            while node > 1 and (node & 1 or not self.used[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.used[2 * node])
        room = node - self.leaves
        sequence = self.ids[room].pop()
        if not self.ids[room]:
            self.used[node] = 0
            node >>= 1
            while node and not (self.used[2 * node] or self.used[2 * node + 1]):
                self.used[node] = 0
                node >>= 1
        return room, sequence


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; ``lengths`` must be in descending order."""
    tree, opened = OpenSequences(capacity), 0
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i, length in enumerate(lengths.tolist()):
        found = tree.take_tightest(length)
        if found is None:
            found = capacity, opened
            opened += 1
        room, sequence[i] = found
        offset[i] = capacity - room
        if room > length:
            tree.add(room - length, int(sequence[i]))
    return sequence, offset


def tokenize_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = 0, with_ids: bool = False
) -> DataFrame:
    """One row per piece: its place in the document, length and checksum, and with ``with_ids`` its token ids.

    The ids are bytes, two for each id if the vocabulary allows it and else four; ``read_ids`` reads them.
    """
    kind = _id_type(tokenizer)

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer, True).encode, np.array([end_id], "<u4").tobytes()
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encode(text or "") + end
                total = len(ids) // 4
                cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
                for n, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    part = ids[4 * a : 4 * b]
                    row = (doc_id, n, a, b - a, zlib.crc32(part))
                    rows.append((*row, np.frombuffer(part, "<u4").astype(kind).tobytes()) if with_ids else row)
            yield _batch(rows, with_ids)

    schema = _PIECE + (", ids binary" if with_ids else "")
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(pieces, schema)


def _id_type(tokenizer: str) -> str:
    """The smallest type that holds every token id of the tokenizer."""
    return "<u2" if max(open_tokenizer(tokenizer).get_vocab().values()) < 2**16 else "<u4"


def read_ids(pieces: DataFrame, tokenizer: str) -> DataFrame:
    """Turn the bytes in the column ``ids`` into lists of token ids."""
    kind = _id_type(tokenizer)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            at = batch.schema.get_field_index("ids")
            parts = [np.frombuffer(ids.as_buffer(), kind) for ids in batch.column(at)]
            ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, kind), *parts]).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([ids if n == at else c for n, c in enumerate(batch.columns)], batch.schema.names)

    fields = [T.StructField(f.name, T.ArrayType(T.IntegerType())) if f.name == "ids" else f for f in pieces.schema]
    return pieces.mapInArrow(read, T.StructType(fields))


def _batch(rows: list[tuple], with_ids: bool) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()] + [pa.binary()] * with_ids
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
    columns = list(zip(*rows)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names[: len(kinds)])


def pack_pieces(pieces: DataFrame, groups: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each piece, packing ``groups`` evenly dealt groups side by side."""
    places = [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    schema = T.StructType([*pieces.schema.fields, *places])

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        short = []
        for batch in batches:
            length = batch.column("length").to_numpy()
            full = length >= capacity
            whole = batch.filter(pa.array(full))
            if whole.num_rows:
                yield _placed(whole, first + np.arange(whole.num_rows), np.zeros(whole.num_rows, np.int64))
                first += whole.num_rows
            if not full.all():
                short.append(batch.filter(pa.array(~full)))
        if short:
            table = pa.Table.from_batches(short).combine_chunks()
            table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
            sequence, offset = best_fit_decreasing(table["length"].to_numpy(), capacity)
            start = 0
            for batch in table.to_batches(max_chunksize=10_000):
                end = start + batch.num_rows
                yield _placed(batch, first + sequence[start:end], offset[start:end])
                start = end

    return pieces.repartition(groups).mapInArrow(pack, schema)


def _placed(batch: pa.RecordBatch, sequence: np.ndarray, offset: np.ndarray) -> pa.RecordBatch:
    columns = [*batch.columns, pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "sequence_id", "offset"])


def packed_training_rows(spark: SparkSession, docs: DataFrame, tokenizer: str) -> DataFrame:
    """The pieces of ``docs`` with their token ids and places, ready to be read as training sequences.

    Token ids are written once and joined to the places, which are worked out from
    the lengths alone.
    """
    folder = RunFolder(spark, "packing")
    pieces = tokenize_pieces(docs, tokenizer, with_ids=True)
    stored = staged(spark, pieces.withColumn("piece_key", F.monotonically_increasing_id()), folder, "pieces")
    groups = max(1, math.ceil(docs.count() / GROUP_DOCUMENTS))
    placed = pack_pieces(stored.drop("ids"), groups)
    return read_ids(placed.join(stored.select("piece_key", "ids"), "piece_key").drop("piece_key"), tokenizer)


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the whole documents table into sequences of 2048 tokens; one row per piece."""
    docs = documents(spark, tables_dir)
    groups = max(1, math.ceil(docs.count() / GROUP_DOCUMENTS))
    return pack_pieces(tokenize_pieces(docs, tokenizer_path("byte_bpe_50k.json")), groups)
