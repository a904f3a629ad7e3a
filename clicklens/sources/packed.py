"""Reader of session dumps: text lines of packed ``key=value`` records.

A line reads ``(<id>,name=value|name=value|...)``. Each field is pulled out
with one regular expression, all inside the JVM: a field takes the value of
the first segment ``NAME=VALUE`` whose value is non-empty and has no ``=``
other than trailing ones (which are dropped). Segments with an empty value or
an inner ``=`` are skipped, and a field given twice keeps its first valid
value.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.parsing import id_list, strict_int, strict_long, strict_timestamp, text_list
from clicklens.sources.tables import read_table

# Field names of a packed session record, in the order they are written.
PACKED_FIELDS = [
    "sessionid",
    "searchKeywords",
    "clickCategoryIds",
    "visitLength",
    "stepLength",
    "startTime",
    "age",
    "professional",
    "city",
    "sex",
]


def field_pattern(name: str) -> str:
    return r"(?:^|\|)" + re.escape(name) + r"=([^|=]+)=*(?:\||$)"


def packed_field(record, name: str):
    """Value text of one field of a packed record, or null."""
    return F.nullif(F.regexp_extract(record, field_pattern(name), 1), F.lit(""))


def parse_packed_sessions(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Typed sessions from packed dump lines; malformed lines are skipped."""
    v = F.col(value_col)
    counted = lines.where(v.startswith("(") & v.endswith(")") & v.contains(","))
    body = F.substring(v, 2, F.length(v) - 2)  # without the enclosing parentheses
    comma = F.instr(body, ",")
    staged = counted.select(
        F.substring(body, F.lit(1), comma - 1).alias("line_id"),
        F.substring(body, comma + 1, F.length(body)).alias("record"),
    )
    rec = F.col("record")
    return staged.select(
        "line_id",
        packed_field(rec, "sessionid").alias("session_id"),
        text_list(packed_field(rec, "searchKeywords")).alias("search_keywords"),
        id_list(packed_field(rec, "clickCategoryIds"), trim=False).alias("click_category_ids"),
        strict_long(packed_field(rec, "visitLength")).alias("visit_length"),
        strict_long(packed_field(rec, "stepLength")).alias("step_length"),
        strict_timestamp(packed_field(rec, "startTime")).alias("start_time"),
        strict_int(packed_field(rec, "age")).alias("age"),
        packed_field(rec, "professional").alias("professional"),
        packed_field(rec, "city").alias("city"),
        packed_field(rec, "sex").alias("sex"),
    )


def read_packed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed sessions from the ``session_dump`` table of a data folder."""
    return parse_packed_sessions(read_table(spark, data_dir, "session_dump"))


def read_packed_text(spark: SparkSession, path: str) -> DataFrame:
    """Typed sessions from a folder of packed text lines (as written by
    :func:`clicklens.operators.packed.write_packed_sessions`)."""
    return parse_packed_sessions(spark.read.text(path))
