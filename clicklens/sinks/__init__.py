"""Output tables with per-task replacement, and text exports."""

from clicklens.sinks.tables import (
    export_csv_lines,
    read_csv_lines,
    read_task_rows,
    replace_task_partitions,
    replace_task_rows,
    table_location,
    write_text_lines,
)

__all__ = [
    "export_csv_lines",
    "read_csv_lines",
    "read_task_rows",
    "replace_task_partitions",
    "replace_task_rows",
    "table_location",
    "write_text_lines",
]
