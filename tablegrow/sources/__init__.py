"""Where rows come from and go to: Parquet folders, catalog tables and scratch space."""

from tablegrow.sources.tables import read_table, table_scan, table_path
from tablegrow.sources.storage import materialize, release_scratch, scratch_path, scratch_root
from tablegrow.sources.sinks import append_once, append_rows, committed_runs, record_run

__all__ = [
    "read_table",
    "table_scan",
    "table_path",
    "scratch_root",
    "scratch_path",
    "materialize",
    "release_scratch",
    "append_once",
    "committed_runs",
    "record_run",
]
