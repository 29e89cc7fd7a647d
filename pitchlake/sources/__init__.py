"""Reading and writing tables: raw feeds, partitioned Parquet and CSV, the catalog."""

from pitchlake.sources.country_feed import country_rows
from pitchlake.sources.files import (
    read_delivered_csv,
    read_partitioned,
    read_partitioned_csv,
    scan_partitions,
    stage_parquet,
    write_parquet,
    write_partitioned_csv,
    write_partitioned_parquet,
)
from pitchlake.sources.tables import read_table

__all__ = [
    "country_rows",
    "read_delivered_csv",
    "read_partitioned",
    "read_partitioned_csv",
    "read_table",
    "scan_partitions",
    "stage_parquet",
    "write_parquet",
    "write_partitioned_csv",
    "write_partitioned_parquet",
]
