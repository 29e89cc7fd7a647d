"""Generic DataFrame operations; none of them knows about players."""

from pitchlake.operators.aggregates import (
    count_failing,
    filtered_total,
    max_by_group,
    reaggregate,
    row_count,
    sum_by,
)
from pitchlake.operators.joins import changed_rows, differs, join_dimension
from pitchlake.operators.keyed import (
    apply_deletes,
    latest_per_key,
    reject_null_keys,
    upsert,
    upsert_partitions,
)
from pitchlake.operators.ranking import head, sort_desc, top_k, top_k_per_group
from pitchlake.operators.sketches import approx_distinct_per_group, approx_quantiles_per_group

__all__ = [
    "apply_deletes",
    "approx_distinct_per_group",
    "approx_quantiles_per_group",
    "changed_rows",
    "count_failing",
    "differs",
    "filtered_total",
    "head",
    "join_dimension",
    "latest_per_key",
    "max_by_group",
    "reaggregate",
    "reject_null_keys",
    "row_count",
    "sort_desc",
    "sum_by",
    "top_k",
    "top_k_per_group",
    "upsert",
    "upsert_partitions",
]
