"""Fill-in-the-middle training texts, built and undone with piece tables.

A piece table describes a text without copying it: a list of descriptors
(buffer, start, stop) over buffers that never change, here the document and the
sentinels. Cutting a document splits its one descriptor in three, an arrangement puts
them in another order between sentinels, and the inverse order gives the document
back. Digests are taken piece by piece.

Where a document is cut, and whether and how it is arranged, follows from its doc_id
alone, so a lost task gives the same texts again. Documents that contain a sentinel
stay plain, for they could not be told apart from arranged ones.

Defined results: a null or empty text stays plain and empty; a null doc_id counts as
empty text where places are chosen; repeated rows give repeated rows; texts of any
length are cut whole, in time that grows with the length; an empty table gives no rows;
columns other than doc_id and text are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from pitchlake.llm.tables import documents, slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# The order in which each form shows the prefix (0), middle (1) and suffix (2), each after its sentinel.
FORMS = {"psm": ((PREFIX, 0), (SUFFIX, 2), (MIDDLE, 1)), "spm": ((SUFFIX, 2), (PREFIX, 0), (MIDDLE, 1))}

# (buffer, start, stop)
Piece = tuple[str, int, int]


def cut(text: str, first: int, second: int) -> list[Piece]:
    """Prefix, middle and suffix of ``text``, cut after ``first`` and ``second`` characters."""
    return [(text, 0, first), (text, first, second), (text, second, len(text))]


def arrange(pieces: list[Piece], form: str) -> list[Piece]:
    """The pieces in the order of ``form``, a sentinel before each; plain pieces stay as they are."""
    if form == "plain":
        return pieces
    return [piece for mark, n in FORMS[form] for piece in ((mark, 0, len(mark)), pieces[n])]


def restore(output: str, form: str) -> list[Piece]:
    """The pieces of the document that ``arrange`` turned into ``output``, in their first order."""
    if form == "plain":
        return [(output, 0, len(output))]
    starts = []
    for mark, _ in FORMS[form]:
        starts.append(output.index(mark, starts[-1] if starts else 0) + len(mark))
    stops = [start - len(mark) for start, (mark, _) in zip(starts[1:], FORMS[form][1:])] + [len(output)]
    pieces = {n: (output, start, stop) for (_, n), start, stop in zip(FORMS[form], starts, stops)}
    return [pieces[n] for n in range(3)]


def joined(pieces: list[Piece]) -> str:
    """The text that the pieces describe."""
    return "".join(buffer[start:stop] for buffer, start, stop in pieces)


def digest(pieces: list[Piece]) -> str:
    """The SHA-256 of the text that the pieces describe, which is never put together."""
    state = hashlib.sha256()
    for buffer, start, stop in pieces:
        state.update(buffer[start:stop].encode())
    return state.hexdigest()


def choose(doc_id: int | None, text: str, plain_percent: int, spm_percent: int) -> tuple[str, int, int]:
    """(form, first cut, second cut) of a document, from numbers that its id gives."""
    drawn = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, three, four = (int(drawn[n : n + 8], 16) for n in (0, 8, 16, 24))
    first, second = sorted((one % (len(text) + 1), two % (len(text) + 1)))
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or three % 100 >= 100 - plain_percent:
        return "plain", first, second
    return "spm" if four % 100 < spm_percent else "psm", first, second


_ARRANGED = pa.schema(
    [("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64())]
    + [("middle_chars", pa.int64()), ("output", pa.large_string()), ("output_sha256", pa.string())]
)


def fill_in_middle(docs: DataFrame, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """Arrange documents for fill-in-the-middle training; one row per document.

    ``output`` is the text to train on and ``form`` says how to read it: plain, psm
    (prefix, suffix, middle) or spm (suffix, prefix, middle). ``plain_percent`` of the
    documents stay plain, and ``spm_percent`` of the others become spm.
    """

    def arranged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                text = text or ""
                form, first, second = choose(doc_id, text, plain_percent, spm_percent)
                pieces = arrange(cut(text, first, second), form)
                lengths = (None, None) if form == "plain" else (first, second - first)
                rows.append((doc_id, len(text), form, *lengths, joined(pieces), digest(pieces)))
            columns = zip(*rows) if rows else [()] * len(_ARRANGED)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ARRANGED)], schema=_ARRANGED)

    kinds = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string, output_sha256 string"
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(arranged, kinds)


def restore_texts(arranged: DataFrame) -> DataFrame:
    """Turn ``output`` back into the document's text, with its digest in ``restored_sha256``; other columns stay."""
    kept = [c for c in arranged.columns if c != "output"]

    def restored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            pairs = zip(batch.column("output").to_pylist(), batch.column("form").to_pylist())
            pieces = [restore(output, form) for output, form in pairs]
            new = [pa.array(map(joined, pieces), pa.large_string()), pa.array(map(digest, pieces), pa.string())]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *new], [*kept, "text", "restored_sha256"])

    schema = arranged.select(*kept, F.col("output").alias("text"), F.lit("").alias("restored_sha256")).schema
    return arranged.mapInArrow(restored, schema)


def fill_in_middle_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrange the whole documents table, restore it, and return both digests per document."""
    return restore_texts(fill_in_middle(documents(spark, tables_dir))).drop("text")
