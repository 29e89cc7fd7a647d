"""Phrase collocations: word sequences that occur far more often than their parts would by chance.

Phrases are counted with weighted acyclic automata. Each task sorts the word windows
that start at its words, at most five words long, and builds an automaton from them:
a state for each sequence of words, shared by all windows that begin with it, and
the number of those windows as its weight. That number is how often the sequence occurs,
so one window a word counts phrases of every length.

The automata are cut by ranges of their first words, and one task unites the parts of a
range, adding up the weights. Ranges are set from a sample of the texts, so that a word
or a pair that begins a third of all windows is dealt over many ranges; sequences that
reach over a range's border are added up afterwards. The sample decides only who counts
what. Last, the counted phrases are composed with the counts of their parts in joins.

Defined results: a null or empty text has no words; a null lang counts as ``und``;
repeated rows count each time; long texts are read whole, and no phrase runs over the end
of a text; ties in score go to the commoner phrase, then to the first in byte order; an
empty table gives no rows; columns other than text and lang are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from pitchlake.llm.tables import documents, join_groups, mix, slices, staged
from pitchlake.session import RunFolder

MAX_WORDS = 5
# Words whose windows a task holds at once, and bytes of text whose windows make up a range.
BLOCK_WORDS = 1_500_000
RANGE_BYTES = 16_000_000
# Documents read, for each range, to set the ranges' borders.
SAMPLE_DOCS = 100

# What a byte is: 0 part of a word, 1 white space, 2 the end of a piece.
_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \t")] = 1
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

# A window's place: 63 bits, of which the first word gives 21 and the next three 14 each.
_PLACE_BITS = (21, 14, 14, 14)


def read_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words of ``texts`` in lower case, the piece that each stands in, and its text's position."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    kind = _KIND[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets[:-1]] = True
    first = first[:-1]
    in_word = kind == 0
    starts = in_word.copy()
    starts[1:] &= ~in_word[:-1] | first[1:]
    starts = np.flatnonzero(starts)
    ends = np.append(np.cumsum(in_word, dtype=np.int32)[starts] - 1, np.count_nonzero(in_word)).astype(np.int32)
    letters = pa.py_buffer(_LOWER[data[in_word]])
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), letters])
    pieces = np.cumsum((kind == 2) | first, dtype=np.int32)[starts]
    return words, pieces, np.searchsorted(offsets, starts, "right") - 1


def windows(ids: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    """A row for each word: its id and those of the words after it in its piece, then -1."""
    rows = np.full((len(ids), MAX_WORDS), -1, np.int32)
    for n in range(MAX_WORDS):
        size = max(len(ids) - n, 0)
        rows[:size, n] = np.where(pieces[n:] == pieces[:size], ids[n:], -1)
    return rows


def places(rows: np.ndarray, words: list[bytes], lang: str) -> np.ndarray:
    """Where each window stands: windows with the same first words are neighbours."""
    codes = np.array([zlib.crc32(w) for w in words] + [0], np.uint64)
    place = np.zeros(len(rows), np.uint64)
    for n, bits in enumerate(_PLACE_BITS):
        code = mix(codes[rows[:, n]] + np.uint64(zlib.crc32(lang.encode()) << 32 if n == 0 else n))
        place = place << np.uint64(bits) | code >> np.uint64(64 - bits)
    return place.astype(np.int64)


def unite(rows: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted different windows with their summed weights."""
    if not len(rows):
        return rows, weights
    wide = (rows + 1).astype(np.uint64)
    order = np.lexsort((wide[:, 4], wide[:, 2] << np.uint64(32) | wide[:, 3], wide[:, 0] << np.uint64(32) | wide[:, 1]))
    rows, weights = rows[order], weights[order]
    new = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]).any(axis=1)))
    return rows[new], np.add.reduceat(weights, new)


def build_automaton(rows: np.ndarray, weights: np.ndarray, words: pa.Array) -> dict[str, bytes]:
    """The automaton of sorted windows: each adds arcs only where it leaves the path of the one before.

    ``paths`` has, for each window, its number of words and how many of them it shares with
    the window before; ``arcs`` the other words, numbered in ``words``.
    """
    differs = np.ones((len(rows), MAX_WORDS), bool)
    differs[1:] = np.logical_or.accumulate(rows[1:] != rows[:-1], axis=1)
    used, arcs = np.unique(rows[differs & (rows >= 0)], return_inverse=True)
    paths = (rows >= 0).sum(axis=1) * 8 + MAX_WORDS - differs.sum(axis=1)
    parts = {
        "paths": paths.astype(np.uint8).tobytes(),
        "arcs": arcs.astype("<u4").tobytes(),
        "weights": weights.astype("<u8").tobytes(),
        "words": b"\n".join(words.take(pa.array(used)).to_pylist()),
    }
    return {name: len(part).to_bytes(8, "little") + pa.compress(part, "zstd", asbytes=True) for name, part in parts.items()}


def read_automaton(parts: dict[str, bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """The windows, weights and words that ``build_automaton`` was given."""
    parts = {k: pa.decompress(v[8:], int.from_bytes(v[:8], "little"), "zstd", asbytes=True) for k, v in parts.items()}
    paths = np.frombuffer(parts["paths"], np.uint8)
    columns = np.arange(MAX_WORDS)
    inside = columns < (paths >> 3)[:, None]
    own = columns >= (paths & 7)[:, None]
    rows = np.full((len(paths), MAX_WORDS), -1, np.int32)
    rows[own & inside] = np.frombuffer(parts["arcs"], "<u4")
    # Shared words come from the last window that has its own at that position.
    source = np.maximum.accumulate(np.where(own, np.arange(len(paths))[:, None], 0), axis=0)
    return np.take_along_axis(rows, source, axis=0), np.frombuffer(parts["weights"], "<i8"), parts["words"].split(b"\n")


_PARTS = ["paths", "arcs", "weights", "words"]
_AUTOMATON = pa.schema([("lang", pa.string()), ("range", pa.int32())] + [(p, pa.binary()) for p in _PARTS])
_COUNTED = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("words", pa.int32()), ("times", pa.int64())])


def _texts(docs: DataFrame) -> DataFrame:
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang")
    return docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), lang)


def range_borders(docs: DataFrame) -> list[int]:
    """Places that cut all windows into ranges of about ``RANGE_BYTES`` of text; none for a small table."""
    texts = _texts(docs)
    size = texts.agg(F.count("*").alias("docs"), F.sum(F.octet_length("text")).alias("bytes")).first()
    ranges = -(-(size["bytes"] or 0) // RANGE_BYTES)
    if ranges < 2:
        return []

    def sampled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, pieces, text = read_words(batch.column(0))
            coded, langs = words.dictionary_encode(), np.array(batch.column(1).to_pylist(), object)[text]
            rows, names = windows(coded.indices.to_numpy(), pieces), coded.dictionary.to_pylist()
            for lang in set(langs):
                yield pa.RecordBatch.from_pydict({"place": pa.array(places(rows[langs == lang], names, lang))})

    found = texts.sample(min(1.0, ranges * SAMPLE_DOCS / size["docs"]), 1).mapInArrow(sampled, "place bigint")
    shares = [n / ranges for n in range(1, ranges)]
    borders = found.agg(F.percentile_approx("place", shares, 20 * ranges).alias("borders")).first()["borders"]
    return sorted(set(borders or []))


def count_phrases(docs: DataFrame, min_times: int) -> DataFrame:
    """(lang, phrase, words, times) of all phrases of one to five words that occur ``min_times`` or more.

    An empty phrase of no words has the number of all words of its language.
    """
    borders, block_words = np.array(range_borders(docs), np.int64), BLOCK_WORDS

    def automata(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, numbers_of = [], 0, {}

        def built() -> Iterator[pa.RecordBatch]:
            coded = pa.chunked_array([h[0] for h in held]).dictionary_encode().combine_chunks()
            ids, words = coded.indices.to_numpy(), coded.dictionary
            # Pieces of different slices must not run into each other.
            pieces = np.concatenate([h[1] * 2 + n % 2 for n, h in enumerate(held)])
            langs = np.concatenate([h[2] for h in held])
            names, rows = words.to_pylist(), windows(ids, pieces)
            for lang, number in numbers_of.items():
                own = rows[langs == number]
                if not len(own):
                    continue
                own, weights = unite(own, np.ones(len(own), np.int64))
                target = np.searchsorted(borders, places(own, names, lang), "right")
                order = np.argsort(target, kind="stable")
                for part in np.split(order, np.flatnonzero(np.diff(target[order])) + 1):
                    row = [lang, int(target[part[0]]), *build_automaton(own[part], weights[part], words).values()]
                    yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _AUTOMATON)], schema=_AUTOMATON)

        for batch in slices(batches):
            words, pieces, text = read_words(batch.column(0))
            if len(words):
                langs = [numbers_of.setdefault(lang, len(numbers_of)) for lang in batch.column(1).to_pylist()]
                held.append((words, pieces, np.array(langs, np.int32)[text]))
                size += len(words)
            if size >= block_words:
                yield from built()
                held, size = [], 0
        if held:
            yield from built()

    def united(key: tuple, automata: pa.Table) -> pa.Table:
        lang, number = (k.as_py() for k in key)
        read = [read_automaton(row) for row in automata.select(_PARTS).to_pylist()]
        coded = pa.chunked_array([pa.array(words, pa.binary()) for _, _, words in read]).dictionary_encode().combine_chunks()
        ids, first, all_rows = coded.indices.to_numpy(), 0, []
        for rows, _, words in read:
            # -1, the end of a window, stays.
            all_rows.append(np.append(ids[first : first + len(words)], np.int32(-1))[rows])
            first += len(words)
        rows, weights = unite(np.concatenate(all_rows), np.concatenate([weights for _, weights, _ in read]))
        names = coded.dictionary.to_pylist()
        place = places(rows, names, lang)
        low = borders[number - 1] if number > 0 else 0
        high = borders[number] if number < len(borders) else 2**63 - 1
        found = [("", 0, int(weights.sum()))]
        new = np.zeros(len(rows), bool)
        new[0] = True
        free = sum(_PLACE_BITS)
        for n in range(MAX_WORDS):
            new[1:] |= rows[1:, n] != rows[:-1, n]
            states = np.flatnonzero(new)
            times = np.add.reduceat(weights, states)
            free -= _PLACE_BITS[n] if n < len(_PLACE_BITS) else 0
            start = place[states] >> free << free
            whole = (start >= low) & (start + (2**free - 1) < high)
            for state, total in zip(*(x[(rows[states, n] >= 0) & ((times >= min_times) | ~whole)] for x in (states, times))):
                found.append((b" ".join(names[w] for w in rows[state, : n + 1]).decode(), n + 1, int(total)))
        columns = [[lang] * len(found), *zip(*found)]
        return pa.table([pa.array(c, f.type) for c, f in zip(columns, _COUNTED)], schema=_COUNTED)

    parts = _texts(docs).mapInArrow(automata, "lang string, range int, " + ", ".join(f"{p} binary" for p in _PARTS))
    counted = parts.groupBy("lang", "range").applyInArrow(united, "lang string, phrase string, words int, times bigint")
    return counted.groupBy("lang", "phrase", "words").agg(F.sum("times").alias("times")).where((F.col("times") >= min_times) | (F.col("words") == 0))


def score_phrases(counted: DataFrame) -> DataFrame:
    """The phrases of two words and more in ``counted`` with the counts of their parts and their score.

    A phrase is cut in two where that gives the lowest score, 1000 times the number of
    its occurrences over that expected from its parts. Phrases that never occur
    outside a longer one are left out.
    """
    phrases = counted.where("words >= 2").withColumnRenamed("times", "a")
    totals = counted.where("words = 0").select("lang", F.col("times").alias("n"))
    parts = counted.where("words between 1 and 4").select("lang", "phrase", "times")
    cut = phrases.withColumns({"k": F.explode(F.sequence(F.lit(1), F.col("words") - 1)), "list": F.split("phrase", " ")})
    cut = cut.withColumns({"head": F.array_join(F.slice("list", F.lit(1), F.col("k")), " "), "tail": F.array_join(F.slice("list", F.col("k") + 1, F.col("words")), " ")})
    cut = cut.join(parts.toDF("lang", "head", "l"), ["lang", "head"]).join(parts.toDF("lang", "tail", "r"), ["lang", "tail"])
    # One language may hold most phrases.
    cut = join_groups(cut, totals, "lang", "phrase")
    wide = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "n", "l", "r")}
    cut = cut.withColumns({"above": F.lit(1000).cast("decimal(4,0)") * wide["a"] * wide["n"], "below": wide["l"] * wide["r"]})
    cut = cut.withColumn("score", F.expr("above div below"))
    scored = cut.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("best"))

    # A longer phrase that is as common as this one has a part of just one word more that is, too.
    inner = phrases.where("words >= 3").withColumn("list", F.split("phrase", " "))
    ends = F.array(F.slice("list", F.lit(1), F.col("words") - 1), F.slice("list", F.lit(2), F.col("words") - 1))
    inner = inner.select("lang", F.explode(ends).alias("part"), "a").select("lang", F.array_join("part", " ").alias("phrase"), "a")
    longer = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    free = scored.join(longer, ["lang", "phrase"], "left").where("longer is null or longer < a")
    return free.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")


def mine_collocations(spark: SparkSession, docs: DataFrame, min_times: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of each language among phrases that occur ``min_times`` or more."""
    counted = staged(spark, count_phrases(docs, min_times), RunFolder(spark, "collocations"), "phrases")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = score_phrases(counted).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 2000 collocations of each language in the whole documents table."""
    return mine_collocations(spark, documents(spark, tables_dir))
