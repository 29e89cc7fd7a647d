"""Passages that occur more than once, found to the byte by a suffix sort and cut out.

A byte goes if a run of ``LENGTH`` bytes that covers it also starts anywhere else. To
bring equal runs together without moving every suffix of the corpus, each run is filed
under an anchor: the one of its stretches of ``ANCHOR`` bytes whose hash is lowest, the
first if several are. Equal runs have equal anchors at the same distance, and neighbouring
runs mostly share theirs, so there is one anchor for about 75 bytes.

1. Anchors are counted over all documents. Runs with an anchor of their own are unique.
2. An anchor whose surroundings are the same everywhere needs no more: all its runs repeat.
   This settles the inside of every long copy.
3. For the others, mostly at the edges of copies, one example of each kind of surroundings
   is fetched, and the suffixes that start at equal distances from the anchor are sorted.
   Suffixes are compared by prefix polynomial hashes: a binary search finds how far two
   of them agree, and neighbours in the order agree farthest. Bytes are compared where
   hashes say that a whole run is equal.
4. Anchors that stand in more than ``SORTED_TOGETHER`` places are too common for one
   task. Their runs are counted by hash instead, added up before they are shuffled.

Defined results: a null text counts as empty; texts shorter than ``LENGTH`` bytes stay
whole; matches never cross documents, but a document may repeat itself; repeated rows are
copies of each other; an empty table gives no rows; long texts are read in blocks, with the
same result; columns other than doc_id and text are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from pitchlake.llm.tables import documents, mix, slices, staged
from pitchlake.session import RunFolder

LENGTH = 200
ANCHOR = 50
# An anchor is the lowest of so many stretches, and stands at most REACH - 1 bytes after a run's start.
REACH = LENGTH - ANCHOR + 1
SORTED_TOGETHER = 64
BLOCK_BYTES = 1 << 20
# Surroundings that a task sorts at once.
SORTED_ROWS = 20_000

_BASE = 0x9E3779B97F4A7C15
_HIGH = np.uint64(0xFFFFFFFF00000000)
_BYTE_HASHES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03))


@lru_cache(1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """The powers of the hashes' base and of its inverse, for all places of a block."""
    powers = np.ones((2, BLOCK_BYTES + LENGTH), np.uint64)
    powers[0, 1:], powers[1, 1:] = _BASE, pow(_BASE, -1, 2**64)
    return tuple(np.multiply.accumulate(powers, axis=1))


def _prefix_hashes(data: np.ndarray) -> np.ndarray:
    """The hash of each beginning of ``data``, from none to all of its bytes."""
    hashes = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_HASHES[data] * _powers()[0][: len(data)], out=hashes[1:])
    return hashes


def anchors(data: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """The anchors of a text: hash, hash of the surroundings, place, and bytes before and after that their runs cover."""
    first = 0
    while first + LENGTH <= len(data):
        block = data[first : first + BLOCK_BYTES]
        hashes, inverse = _prefix_hashes(block), _powers()[1]
        own = (hashes[ANCHOR:] - hashes[:-ANCHOR]) * inverse[: len(block) - ANCHOR + 1]
        lowest = own & _HIGH | np.arange(len(own), dtype=np.uint64)
        # The lowest of 1, 2, 4, ... neighbours, then of REACH.
        width = 1
        while width * 2 <= REACH:
            lowest = np.minimum(lowest[:-width], lowest[width:])
            width *= 2
        lowest = np.minimum(lowest[: len(block) - LENGTH + 1], lowest[REACH - width :])
        places = (lowest & ~_HIGH).astype(np.int64)
        starts = np.flatnonzero(np.append(True, places[1:] != places[:-1]))
        ends = np.append(starts[1:], len(places)) - 1 + LENGTH
        next_first = first + len(places)
        if first + len(block) < len(data) and len(starts) > 1:
            # The last anchor's runs go on in the next block.
            next_first, starts, ends = first + int(starts[-1]), starts[:-1], ends[:-1]
        at = places[starts]
        around = (hashes[ends] - hashes[starts]) * inverse[starts] + (at - starts).astype(np.uint64)
        yield mix(own[at]), mix(around), at + first, at - starts, ends - at
        first = next_first


def _agreement(hashes: np.ndarray, one: np.ndarray, two: np.ndarray, start: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many bytes from ``start`` on rows ``one`` and ``two`` agree, by binary search over their prefix hashes."""
    low, high = np.zeros(len(one), np.int64), most.copy()
    from_one, from_two = hashes[one, start], hashes[two, start]
    for _ in range(int(most.max(initial=0)).bit_length()):
        middle = (low + high + 1) >> 1
        same = hashes[one, start + middle] - from_one == hashes[two, start + middle] - from_two
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def sort_suffixes(letters: np.ndarray, hashes: np.ndarray, rows: np.ndarray, start: np.ndarray, group: np.ndarray) -> np.ndarray:
    """The order of the suffixes of ``rows`` from ``start`` on within each group, by merging ever longer runs.

    ``group`` is ascending, and ``start`` is the same in a group. A suffix's place among
    those of the run it is merged with comes from a binary search; equal ones keep their order.
    """
    order, count = np.arange(len(rows)), len(rows)
    begin = np.searchsorted(group, group)
    size = np.searchsorted(group, group, "right") - begin
    width = 1
    while width < size.max(initial=0):
        place = np.arange(count) - begin
        run = place // width
        other = np.minimum((run ^ 1) * width, size)
        low, high = other.copy(), np.minimum(other + width, size)
        stop = high.copy()
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) >> 1
            one, two, at = rows[order[open_]], rows[order[begin[open_] + middle]], start[open_]
            most = letters.shape[1] - at
            agree = _agreement(hashes, one, two, at, most)
            ended = agree == most
            at = np.minimum(at + agree, letters.shape[1] - 1)
            less = np.where(ended, run[open_] % 2 == 1, letters[two, at] < letters[one, at])
            low[open_], high[open_] = np.where(less, middle + 1, low[open_]), np.where(less, high[open_], middle)
        merged = begin + (run // 2) * 2 * width + place % width + low - np.minimum(other, stop)
        order[merged] = order.copy()
        width *= 2
    return order


def repeated_runs(letters: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The longest and shortest distance before the anchor at which each row starts a run that another row of its group has.

    ``letters`` holds each row's surroundings, the anchor at column REACH - 1. Rows without
    such a run get -1 and LENGTH. The farther back suffixes start, the fewer rows agree with
    them, so they agree to the same place or an earlier one. Where both ends of a range of
    distances give the same place, so do all between; only other ranges are halved and sorted.
    """
    weights = mix(np.arange(1, letters.shape[1] + 1, dtype=np.uint64)) | np.uint64(1)
    hashes = np.zeros((len(letters), letters.shape[1] + 1), np.uint64)
    np.cumsum(mix(letters.astype(np.uint64) + np.uint64(1)) * weights, axis=1, out=hashes[:, 1:])
    longest, shortest = np.full(len(letters), -1), np.full(len(letters), LENGTH)

    def reach(rows: np.ndarray, back: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """How far past the anchor each suffix that starts ``back`` before it agrees with its best partner."""
        start = REACH - 1 - back
        order = sort_suffixes(letters, hashes, rows, start, groups)
        one, two = order[:-1], order[1:]
        near = groups[:-1] == groups[1:]
        one, two = one[near], two[near]
        agree = _agreement(hashes, rows[one], rows[two], start[one], letters.shape[1] - start[one])
        # Hashes may collide, so whole runs are compared by their bytes.
        whole = np.flatnonzero(agree >= LENGTH)
        for part in np.array_split(whole, len(whole) // 20_000 + 1):
            columns = start[one[part], None] + np.arange(LENGTH)
            differs = letters[rows[one[part], None], columns] != letters[rows[two[part], None], columns]
            agree[part] = np.where(differs.any(axis=1), differs.argmax(axis=1), agree[part])
        best = np.zeros(len(rows), np.int64)
        np.maximum.at(best, one, agree)
        np.maximum.at(best, two, agree)
        return best - back

    rows, groups = np.arange(len(letters)), group
    low, high = np.zeros(len(rows), np.int64), np.full(len(rows), REACH - 1)
    at_low, at_high = reach(rows, low, groups), reach(rows, high, groups)
    while len(rows):
        # Rows that reach too little for a whole run are nobody's partner in this range either.
        able = at_low + high >= LENGTH
        rows, groups, low, high, at_low, at_high = (x[able] for x in (rows, groups, low, high, at_low, at_high))
        for back, reached in ((low, at_low), (high, at_high)):
            found = reached + back >= LENGTH
            np.maximum.at(longest, rows[found], back[found])
            np.minimum.at(shortest, rows[found], back[found])
        same = at_low == at_high
        np.minimum.at(shortest, rows[same], np.maximum(low, LENGTH - at_low)[same])
        # A range is settled for all its rows or for none, as they are each other's partners.
        names, number = np.unique(groups, return_inverse=True)
        unsettled = np.bincount(number, ~same & (high - low > 1), len(names))[number] > 0
        rows, low, high, at_low, at_high = (x[unsettled] for x in (rows, low, high, at_low, at_high))
        number = number[unsettled]
        middle = (low + high) >> 1
        at_middle = reach(rows, middle, number)
        rows, groups = np.concatenate([rows, rows]), np.concatenate([number * 2, number * 2 + 1])
        low, high = np.concatenate([low, middle]), np.concatenate([middle, high])
        at_low, at_high = np.concatenate([at_low, at_middle]), np.concatenate([at_middle, at_high])
        order = np.argsort(groups, kind="stable")
        rows, groups, low, high, at_low, at_high = (x[order] for x in (rows, groups, low, high, at_low, at_high))
    return longest, shortest


_KEY = ["doc_id", "text_hash"]
_ANCHOR = pa.schema(
    [("doc_id", pa.int64()), ("text_hash", pa.int64()), ("anchor", pa.int64()), ("around", pa.int64())]
    + [("at", pa.int64()), ("before", pa.int16()), ("after", pa.int16())]
)
_SURROUNDINGS = pa.schema([("anchor", pa.int64()), ("around", pa.int64()), ("places", pa.int64()), ("missing", pa.int16()), ("bytes", pa.binary())])
_FOUND = pa.schema([("anchor", pa.int64()), ("around", pa.int64()), ("before", pa.int16()), ("after", pa.int16())])


def _columns(schema: pa.Schema) -> str:
    names = {pa.int64(): "bigint", pa.int16(): "smallint", pa.binary(): "binary", pa.string(): "string"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in schema)


def _find_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each anchor of each text."""
    for batch in slices(batches):
        found = [[] for _ in range(6)]
        for row, text in enumerate(batch.column("text")):
            for columns in anchors(np.frombuffer(text.as_buffer() or b"", np.uint8)):
                for held, column in zip(found, (np.full(len(columns[0]), row), *columns)):
                    held.append(column)
        if found[0]:
            row, anchor, around, at, before, after = map(np.concatenate, found)
            keys = [batch.column(name).take(pa.array(row)) for name in _KEY]
            own = [anchor.view(np.int64), around.view(np.int64), at, before.astype(np.int16), after.astype(np.int16)]
            yield pa.RecordBatch.from_arrays([*keys, *map(pa.array, own)], schema=_ANCHOR)


def _cut_surroundings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes that the runs of the wanted anchors cover; ``missing`` says how many fewer than REACH - 1 stand in front."""
    for batch in slices(batches):
        rows = []
        for text, wanted in zip(batch.column("text"), batch.column("wanted").to_pylist()):
            data = text.as_buffer()
            for w in wanted:
                around = data[w["at"] - w["before"] : w["at"] + w["after"]]
                rows.append((w["anchor"], w["around"], w["places"], REACH - 1 - w["before"], bytes(around)))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _SURROUNDINGS)], schema=_SURROUNDINGS)


def _letters(missing: np.ndarray, parts: pa.Array) -> np.ndarray:
    """The surroundings as rows of equal width; what is missing is filled with numbers that only its row has."""
    letters = np.repeat(np.arange(256, 256 + len(parts), dtype=np.uint32)[:, None], REACH - 1 + LENGTH, axis=1)
    ends = np.frombuffer(parts.buffers()[1], np.int32)[parts.offset : parts.offset + len(parts) + 1]
    columns = np.arange(letters.shape[1])
    inside = (columns >= missing[:, None]) & (columns < (missing + np.diff(ends))[:, None])
    letters[inside] = np.frombuffer(parts.buffers()[2], np.uint8)[ends[0] : ends[-1]]
    return letters


def _sort_surroundings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How far repeated runs reach before and after each anchor; the rows come ordered by anchor."""

    def settled(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        anchor = table["anchor"].to_numpy()
        group = np.cumsum(np.append(0, anchor[1:] != anchor[:-1]))
        letters = _letters(table["missing"].to_numpy().astype(np.int64), table["bytes"].combine_chunks())
        longest, shortest = repeated_runs(letters, group)
        found = [table["anchor"].combine_chunks(), table["around"].combine_chunks()]
        reach = [pa.array(longest.astype(np.int16)), pa.array((LENGTH - shortest).astype(np.int16))]
        return pa.RecordBatch.from_arrays(found + reach, schema=_FOUND).filter(pa.array(longest >= 0))

    held = None
    for batch in batches:
        held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        if held.num_rows >= SORTED_ROWS:
            anchor = held["anchor"].to_numpy()
            # The last anchor may go on in the next batch.
            whole = int(np.searchsorted(anchor, anchor[-1]))
            if whole:
                yield settled(held.slice(0, whole))
                held = held.slice(whole)
    if held is not None and held.num_rows:
        yield settled(held)


def _hash_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each whole run in the surroundings, and how far before the anchor it starts."""
    for batch in slices(batches, 1000):
        runs, rows, backs = [], [], []
        for row, (missing, part) in enumerate(zip(batch.column("missing").to_pylist(), batch.column("bytes"))):
            hashes = _prefix_hashes(np.frombuffer(part.as_buffer(), np.uint8))
            count = len(hashes) - LENGTH
            runs.append((hashes[LENGTH:] - hashes[:-LENGTH]) * _powers()[1][:count])
            rows.append(np.full(count, row))
            backs.append(REACH - 1 - missing - np.arange(count))
        if runs:
            keys = [batch.column(name).take(pa.array(np.concatenate(rows))) for name in ("anchor", "around")]
            own = [pa.array(mix(np.concatenate(runs)).view(np.int64)), pa.array(np.concatenate(backs).astype(np.int16))]
            yield pa.RecordBatch.from_arrays([*keys, *own], ["anchor", "around", "run", "back"])


def _count_runs(surroundings: DataFrame) -> DataFrame:
    """As ``_sort_surroundings``, by counting the hashes of runs; no anchor's rows have to meet in one task."""
    runs = surroundings.mapInArrow(_hash_runs, "anchor bigint, around bigint, run bigint, back smallint")
    repeated = runs.groupBy("anchor", "run").agg(F.count("*").alias("n")).where("n > 1").select("anchor", "run")
    reach = runs.join(repeated, ["anchor", "run"]).groupBy("anchor", "around")
    return reach.agg(F.max("back").alias("before"), (LENGTH - F.min("back")).cast("smallint").alias("after"))


def find_repeats(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, spans): the repeated byte ranges of each text that has any, one for each anchor."""
    texts, folder = keyed_texts(docs), RunFolder(spark, "repeated-passages")
    found = texts.mapInArrow(_find_anchors, _columns(_ANCHOR))
    counted = found.groupBy("anchor").agg(F.count("*").alias("places"), (F.min("around") != F.max("around")).alias("mixed"))
    # Stored first, so that Spark can split the rows of a very common anchor in the join.
    common = staged(spark, counted.where("places > 1"), folder, "common-anchors")
    shared = staged(spark, found.join(common, "anchor"), folder, "shared-anchors")

    mixed = shared.where("mixed")
    place = F.struct(*_KEY, "at").alias("place")
    same = [F.first(c).alias(c) for c in ("places", "before", "after")]
    kinds = mixed.groupBy("anchor", "around").agg(F.count("*").alias("copies"), F.min(place).alias("place"), *same)
    example = F.struct("anchor", "around", "places", "place.at", "before", "after")
    wanted = kinds.groupBy("place.doc_id", "place.text_hash").agg(F.collect_list(example).alias("wanted"))
    same_text = [F.col("t.doc_id").eqNullSafe(F.col("w.doc_id")), F.col("t.text_hash") == F.col("w.text_hash")]
    asked = texts.alias("t").join(wanted.alias("w"), same_text).select("t.text", "w.wanted")
    surroundings = staged(spark, asked.mapInArrow(_cut_surroundings, _columns(_SURROUNDINGS)), folder, "surroundings")
    few = surroundings.where(F.col("places") <= SORTED_TOGETHER).repartition("anchor").sortWithinPartitions("anchor")
    reach = few.mapInArrow(_sort_surroundings, _columns(_FOUND)).union(_count_runs(surroundings.where(F.col("places") > SORTED_TOGETHER)))

    # Surroundings that occur twice repeat as a whole; others as far as a partner was found.
    reach = reach.groupBy("anchor", "around").agg(F.max("before").alias("far_before"), F.max("after").alias("far_after"))
    kinds = kinds.select("anchor", "around", "copies").join(reach, ["anchor", "around"], "left")
    settled = mixed.join(staged(spark, kinds, folder, "reach"), ["anchor", "around"])
    whole = F.col("copies") > 1
    before = F.greatest(F.when(whole, F.col("before")), "far_before")
    after = F.greatest(F.when(whole, F.col("after")), "far_after")
    spans = settled.select(*_KEY, (F.col("at") - before).alias("start"), (F.col("at") + after).alias("stop")).where("start is not null")
    sure = shared.where("not mixed").select(*_KEY, F.expr("at - before").alias("start"), F.expr("at + after").alias("stop"))
    return sure.union(spans).groupBy(*_KEY).agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def keyed_texts(docs: DataFrame) -> DataFrame:
    """doc_id, text as bytes, and the text's hash; rows with the same key have the same text and so the same repeats."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("bigint"), text.cast("binary").alias("text"), F.xxhash64(text).alias("text_hash"))


_REST = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows = []
        for doc_id, text, spans in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("spans")):
            data = np.frombuffer(text.as_buffer() or b"", np.uint8)
            change = np.zeros(len(data) + 2, np.int32)
            if spans.is_valid:
                start, stop = spans.values.flatten()
                np.add.at(change, start.to_numpy() + 1, 1)
                np.add.at(change, stop.to_numpy() + 1, -1)
            gone = np.cumsum(change) > 0
            n_spans = np.count_nonzero(gone[1:] & ~gone[:-1])
            rows.append((doc_id, len(data), np.count_nonzero(gone), n_spans, data[~gone[1:-1]].tobytes()))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _REST)], schema=_REST)


def remove_repeats(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Cut every repeated passage out; per document its size, what was removed, and the ``kept`` bytes.

    All copies of a passage go, the first one too. A cut may part the bytes of a character,
    so ``kept`` is binary.
    """
    repeats = find_repeats(spark, docs)
    same_text = [F.col("t.doc_id").eqNullSafe(F.col("r.doc_id")), F.col("t.text_hash") == F.col("r.text_hash")]
    marked = keyed_texts(docs).alias("t").join(repeats.alias("r"), same_text, "left").select("t.doc_id", "t.text", "r.spans")
    return marked.mapInArrow(_remove_spans, _columns(_REST))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove repeated passages of 200 bytes and more from the whole documents table; one row per document."""
    rest = remove_repeats(spark, documents(spark, tables_dir))
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
