"""Joins: dimension lookups and change detection between a batch and stored rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

# A dimension is broadcast only when it has at most this many rows; larger
# ones take the shuffle join, which adaptive execution may still turn into a
# broadcast once it has measured the real sizes.
MAX_BROADCAST_ROWS = 200_000


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on: Column | str | Sequence[str],
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join a fact table to a dimension, broadcasting the dimension when it is small.

    The dimension is counted first; only a dimension within
    ``max_broadcast_rows`` is broadcast, so a feed that grows unexpectedly
    falls back to a shuffle join instead of exhausting executor memory. A
    broadcast join also makes skew in the fact's join key harmless: no fact
    row moves.
    """
    if dim.count() <= max_broadcast_rows:
        dim = F.broadcast(dim)
    return fact.join(dim, on, how)


def differs(left: Column, right: Column) -> Column:
    """True when two values differ, nulls compared as values (null equals null)."""
    return ~left.eqNullSafe(right)


def changed_rows(
    new: DataFrame, old: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Rows of ``new`` whose key exists in ``old`` and that differ in any of ``columns``.

    A left semi join with the difference as a residual condition: each new
    row is returned at most once, inserts (keys absent from ``old``) are not
    returned, and a change to or from null counts as a change.
    """
    n, o = new.alias("n"), old.alias("o")
    cond = [F.col(f"n.{k}") == F.col(f"o.{k}") for k in keys]
    diff = None
    for c in columns:
        d = differs(F.col(f"n.{c}"), F.col(f"o.{c}"))
        diff = d if diff is None else diff | d
    return n.join(o, cond + [diff], "left_semi")
