"""Readers of the shop's tables.

Every table is read with its declared schema (``clicklens.schemas``), never
inferred. A data folder holds one ``<table>.parquet`` per table; Parquet keeps
predicate pushdown and column pruning, so a report that needs two columns of
the action log reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.schemas import ACTION_COLUMNS, TABLE_SCHEMAS, TYPED_ACTIONS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_typed_actions(spark: SparkSession, path: str) -> DataFrame:
    """The typed action table written by the ingest job: Parquet partitioned
    by filing ``date`` (null dates in the default partition). Filters on
    ``date`` prune whole partitions, so a date-bounded job reads only its
    days and never re-parses the raw log."""
    return spark.read.schema(TYPED_ACTIONS).parquet(path).select(*ACTION_COLUMNS)


def _scan_and_register(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df = read_table(spark, data_dir, name)
    df.createOrReplaceTempView(name)
    return df


def scan_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw action log, rows exactly as stored, exposed as view
    ``user_visit_action``."""
    return _scan_and_register(spark, data_dir, "user_visit_action")


def scan_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user table as stored, exposed as view ``user_info``."""
    return _scan_and_register(spark, data_dir, "user_info")


def scan_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product catalog as stored, exposed as view ``product_info``."""
    return _scan_and_register(spark, data_dir, "product_info")


def text_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut each text at newlines into numbered lines.

    Empty lines between newlines are kept; a final newline does not open an
    extra empty line; null or empty text gives no lines. Characters are kept
    exactly (a carriage return before a newline stays in its line)."""
    text = F.col(text_col)
    pieces = F.split(text, "\n", -1)
    lines = F.when(text.endswith("\n"), F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)
    return (
        docs.where(text.isNotNull() & (F.length(text) > 0))
        .select(F.col(id_col), F.posexplode(lines).alias("pos", "line"))
        .select(F.col(id_col), (F.col("pos") + 1).cast("int").alias("line_no"), "line")
    )


def scan_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document text as numbered lines: ``doc_id, line_no, line``."""
    return text_lines(read_table(spark, data_dir, "documents"))


def task_lookup(tasks: DataFrame, task_id: int) -> DataFrame:
    """The task row with this id, or no row. The filter on the key column is
    pushed down to the Parquet scan."""
    return tasks.where(F.col("task_id") == F.lit(int(task_id)))
