"""Readers and writers at the edges of the jobs."""

from tidemill.sources.files import (
    read_csv,
    read_lines,
    read_log_tree,
    read_table,
    write_bucketed,
    write_clustered,
    write_csv,
    write_partitioned,
)

__all__ = [
    "read_csv",
    "read_lines",
    "read_log_tree",
    "read_table",
    "write_bucketed",
    "write_clustered",
    "write_csv",
    "write_partitioned",
]
