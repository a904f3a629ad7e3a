"""Column expressions shared by the operators. All are built-in Spark SQL
functions, so they stay inside whole-stage code generation."""

from clicklens.functions.parsing import (
    epoch_day,
    epoch_hour,
    format_time,
    half_up_ratio,
    id_list,
    join_list,
    sample_hash,
    strict_date,
    strict_int,
    strict_long,
    strict_timestamp,
)

__all__ = [
    "epoch_day",
    "epoch_hour",
    "format_time",
    "half_up_ratio",
    "id_list",
    "join_list",
    "sample_hash",
    "strict_date",
    "strict_int",
    "strict_long",
    "strict_timestamp",
]
