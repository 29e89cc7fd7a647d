"""Structured Streaming jobs that apply delivered files exactly once."""

from pitchlake.streaming.delivered_files import (
    delete_stream,
    file_stream,
    incremental_file_merge,
    incremental_file_stage,
    merge_delta_stream,
    read_ledger,
    stage_delta_stream,
    stream_deletes,
    stream_summary_refresh,
)

__all__ = [
    "delete_stream",
    "file_stream",
    "incremental_file_merge",
    "incremental_file_stage",
    "merge_delta_stream",
    "read_ledger",
    "stage_delta_stream",
    "stream_deletes",
    "stream_summary_refresh",
]
