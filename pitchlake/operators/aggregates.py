"""Grouped and ungrouped aggregates.

All of these are declarative ``groupBy().agg()`` plans, so Spark combines
partial results on the map side before the shuffle: a key holding a third of
all rows leaves each task as one partial row, not as a third of the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sum_by(df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column | str]) -> DataFrame:
    """One row per distinct key; each output column sums its measure (nulls skipped).

    A null key is a group of its own. A group whose values are all null sums
    to null.
    """
    return df.groupBy(*keys).agg(*[F.sum(_col(m)).alias(name) for name, m in measures.items()])


def reaggregate(summary: DataFrame, keys: Sequence[str], measure: str, alias: str | None = None) -> DataFrame:
    """Sum an already summed amount of money to a coarser grain, exact to the cent, so that ties stay ties."""
    return summary.groupBy(*keys).agg(F.sum(F.col(measure).cast("decimal(38,2)")).cast("double").alias(alias or measure))


def filtered_total(df: DataFrame, predicate: Column, measure: Column | str, alias: str) -> DataFrame:
    """Exactly one row: the sum of ``measure`` over rows matching ``predicate``, null if none."""
    return df.agg(F.sum(F.when(predicate, _col(measure))).alias(alias))


def max_by_group(df: DataFrame, keys: Sequence[str], measure: Column | str, alias: str) -> DataFrame:
    """Greatest value of ``measure`` per key, nulls skipped."""
    return df.groupBy(*keys).agg(F.max(_col(measure)).alias(alias))


def row_count(df: DataFrame, alias: str = "rows") -> DataFrame:
    """Exactly one row holding the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def count_failing(df: DataFrame, checks: Mapping[str, Column], keys: Sequence[str] = ()) -> DataFrame:
    """Number of rows failing each check, as one row per (keys..., check).

    Every check is counted in the same single pass (a conditional count per
    check), and the wide row is then unpivoted, so checks with no failing row
    still appear with 0.
    """
    counts = df.groupBy(*keys).agg(
        *[F.count_if(cond).alias(name) for name, cond in checks.items()]
    )
    return counts.unpivot(list(keys), list(checks), "check", "failing_lines")
