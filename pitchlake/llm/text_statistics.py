"""Statistics of whole texts, in built-in expressions.

Words are runs of characters other than ASCII white space. An expression that is
needed more than once is bound to a lambda's variable, so it is worked out once per row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, functions as F

_WHITE = r"[\x20\x09-\x0D]+"

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_capitals",
    "n_marked_words",
)


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def share(part: str, whole: str) -> Column:
    """One statistic as a share of another; 0 where there is nothing."""
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def _without(text: Column, pattern: str) -> Column:
    return F.char_length(F.regexp_replace(text, pattern, "")).cast("bigint")


def _windows(words: Column) -> Column:
    """A hash of each three neighbouring words, in order."""
    places = F.sequence(F.lit(0), F.size(words) - 3)
    return F.transform(places, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))


def _covered(hashes: Column) -> Column:
    """Number of words in windows whose hash occurs twice or more."""

    def repeated_places(found: Column) -> Column:
        def repeated(x: Column, n: Column) -> Column:
            return (F.get(found, n - 1)["hash"] == x["hash"]) | (F.get(found, n + 1)["hash"] == x["hash"])

        return F.sort_array(F.transform(F.filter(found, repeated), lambda x: x["place"]))

    placed = F.transform(hashes, lambda h, n: F.struct(h.alias("hash"), n.alias("place")))
    start = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("bigint").alias("total"))
    return F.aggregate(
        bind(F.sort_array(placed), repeated_places),
        start,
        lambda seen, place: F.struct(
            place.alias("last"), (seen["total"] + F.least(F.lit(3), place - seen["last"])).alias("total")
        ),
        lambda seen: seen["total"],
    )


def repeated_window_words(words: Column) -> Column:
    """Number of words in three-word windows found twice or more in ``words``."""

    def count(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("bigint")).otherwise(_covered(hashes))

    return F.when(F.size(words) < 4, F.lit(0).cast("bigint")).otherwise(bind(_windows(words), count))


def repeated_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return bind(lines, lambda found: (F.size(found) - F.size(F.array_distinct(found))).cast("bigint"))


def text_statistics(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """doc_id, the columns ``keep`` and the ``STATISTICS`` of each text, all bigint; a null text counts as empty.

    n_symbols counts the characters ``#*$%&|<>``, n_capitals the capital letters, and
    n_marked_words the words that end in something other than a letter, digit, full
    stop or comma.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.filter(F.split(text, _WHITE), lambda w: w != "")
    counts = bind(
        words,
        lambda w: F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            repeated_window_words(w).alias("n_repeat_words"),
            F.size(F.array_distinct(w)).cast("bigint").alias("n_distinct_words"),
        ),
    )
    stats = docs.select(
        "doc_id",
        *keep,
        counts.alias("counts"),
        _without(text, _WHITE).alias("word_chars"),
        _without(text, r"[^#*$%&|<>]+").alias("n_symbols"),
        repeated_lines(text).alias("n_dup_lines"),
        _without(text, r"[^\p{Lu}]+").alias("n_capitals"),
        F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s.,](?=\s|$)")).cast("bigint").alias("n_marked_words"),
    )
    counted = [c for c in stats.columns if c not in ("doc_id", "counts", *keep)]
    return stats.select("doc_id", *keep, "counts.*", *counted).select("doc_id", *keep, *STATISTICS)
