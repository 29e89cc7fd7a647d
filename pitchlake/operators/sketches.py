"""Approximate aggregates for very large groups.

Both are mergeable sketches that Spark combines on the map side: a
HyperLogLog++ register set per group for distinct counts and a
Greenwald-Khanna summary per group for quantiles. Memory per group is fixed by
the accuracy, not by the group's size, so a club or continent holding a third
of all rows costs the same as a small one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, functions as F


def approx_distinct_per_group(
    df: DataFrame, keys: Sequence[str], column: str, alias: str, rsd: float = 0.02
) -> DataFrame:
    """Estimated number of distinct non-null ``column`` values per group.

    The estimate is clamped to ``[1, rows in the group]``: a group cannot have
    fewer than one or more distinct values than it has rows.
    """
    agg = df.groupBy(*keys).agg(
        F.approx_count_distinct(column, rsd).alias("_est"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return agg.select(*keys, F.least(F.greatest(F.col("_est"), F.lit(1)), F.col("_rows")).cast("bigint").alias(alias))


def approx_quantiles_per_group(
    df: DataFrame, keys: Sequence[str], column: str, quantiles: Mapping[str, float], accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of ``column`` per group; each answer is a value that occurs.

    The rank error is at most ``1 / accuracy`` of the group's count.
    """
    qs = list(quantiles.values())
    agg = df.groupBy(*keys).agg(F.percentile_approx(column, qs, accuracy).alias("_q"))
    return agg.select(*keys, *[F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)])
