"""Input readers: declared-schema table scans, text lines and session dumps."""

from clicklens.sources.packed import parse_packed_sessions, read_packed_sessions
from clicklens.sources.tables import (
    read_table,
    scan_actions,
    scan_products,
    scan_text,
    scan_users,
    table_path,
    task_lookup,
    text_lines,
)

__all__ = [
    "parse_packed_sessions",
    "read_packed_sessions",
    "read_table",
    "scan_actions",
    "scan_products",
    "scan_text",
    "scan_users",
    "table_path",
    "task_lookup",
    "text_lines",
]
