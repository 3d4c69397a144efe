"""Readers and writers: stored tables, text folders, delimited logs, sinks, listings."""

from quarry.sources.tables import read_table, read_table_stream, table_path
from quarry.sources.delimited import (
    delimited_columns,
    log_field_columns,
    log_line_problem,
    parse_log_lines,
    quarantine_log_lines,
    read_delimited,
    read_delimited_log,
    validate_log_lines,
)

__all__ = [
    "read_table", "read_table_stream", "table_path",
    "log_field_columns", "log_line_problem", "parse_log_lines", "quarantine_log_lines",
    "delimited_columns", "read_delimited", "read_delimited_log", "validate_log_lines",
    
    
]
