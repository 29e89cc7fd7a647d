"""Top-k, per-group top-k and ordered previews.

Orderings are stated completely (measure, then tie-breaking keys, with null
placement) so results are repeatable. ``top_k`` plans as a per-task top-k
followed by a merge of k-row lists (no global sort), and ``top_k_per_group``
as a window group limit that prunes each task's rows before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order`` (fewer if fewer exist)."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered from 1 in ``rank``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def head(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """A repeatable preview: the first ``n`` rows in a stated order."""
    return df.orderBy(*order).limit(n)


def sort_desc(df: DataFrame, column: str, *then: Column) -> DataFrame:
    """Full sort on ``column`` descending, nulls last, then the given orderings."""
    return df.orderBy(F.desc_nulls_last(column), *then)
