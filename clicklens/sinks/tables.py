"""Output tables and text exports.

Report tables are Parquet folders partitioned by ``task_id``. A job replaces
only its own task's partition, so reruns and task retries never leave a second
copy and other tasks' rows stay untouched:

* :func:`replace_task_rows` replaces the single ``task_id=<T>`` folder. The new rows
  are complete before the old ones go, so a failed rerun loses nothing. An empty
  result replaces the folder by an empty one, so an empty rerun removes T's earlier rows.
* :func:`replace_task_partitions` writes many tasks at once with dynamic
  partition overwrite, replacing exactly the tasks present in the data.
* :func:`replace_rows_of_tasks` does the same for given tasks, and empties those without new rows.

Write errors propagate; nothing is swallowed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklens.config import materialize


def table_location(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def _with_task_id(schema: T.StructType) -> T.StructType:
    fields = [f for f in schema.fields if f.name != "task_id"]
    return T.StructType([T.StructField("task_id", T.LongType())] + fields)


def replace_task_rows(df: DataFrame, root: str, table: str, task_id: int) -> None:
    """Replace task ``task_id``'s rows of ``table`` with ``df``'s rows."""
    rows = materialize(df.drop("task_id").withColumn("task_id", F.lit(int(task_id))))
    if rows.isEmpty():
        rows.drop("task_id").write.mode("overwrite").parquet(f"{table_location(root, table)}/task_id={int(task_id)}")
    else:
        replace_task_partitions(rows, root, table)


def replace_task_partitions(df: DataFrame, root: str, table: str) -> None:
    """Replace the rows of every task present in ``df`` (dynamic overwrite)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("task_id")
        .parquet(table_location(root, table))
    )


def replace_rows_of_tasks(df: DataFrame, root: str, table: str, tasks: DataFrame) -> DataFrame:
    """Replace the rows of every task of ``tasks`` (task_id) by its rows in ``df``, if it has any, and
    return what is now stored for these tasks."""
    spark, rows = df.sparkSession, materialize(df)
    replace_task_partitions(rows.hint("rebalance", "task_id"), root, table)
    stored = read_task_rows(spark, root, table, rows.schema).join(tasks.select("task_id"), "task_id", "left_semi")
    # Only tasks that had rows before and have none now are left to be emptied.
    earlier = stored.select("task_id").distinct().join(rows.select("task_id").distinct(), "task_id", "left_anti").collect()
    for task in earlier:
        replace_task_rows(rows.where(F.lit(False)), root, table, task.task_id)
    return stored if not earlier else read_task_rows(spark, root, table, rows.schema).join(tasks.select("task_id"), "task_id", "left_semi")


def read_task_rows(
    spark: SparkSession, root: str, table: str, schema: T.StructType, task_id: int | None = None
) -> DataFrame:
    """Rows of an output table (optionally one task's), ``task_id`` read back
    as a 64-bit integer and first in column order."""
    full = _with_task_id(schema)
    df = spark.read.schema(full).parquet(table_location(root, table))
    if task_id is not None:
        df = df.where(F.col("task_id") == F.lit(int(task_id)))
    return df.select(*[f.name for f in full.fields])


def export_csv_lines(df: DataFrame, path: str, header: bool = True) -> None:
    """Write a table as comma-separated UTF-8 text: nulls as empty fields,
    fields holding a comma, quote or newline wrapped in quotes with inner
    quotes doubled, no whitespace trimming. With ``header`` each file starts
    with the column names."""
    (
        df.write.mode("overwrite")
        .option("header", "true" if header else "false")
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_csv_lines(spark: SparkSession, path: str, columns: list[str], header: bool = True) -> DataFrame:
    """The records of an exported folder without header lines, each as one row (line), whole
    where a field holds newlines."""
    text = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    options = {
        "sep": ",", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    }
    reader = spark.read.schema(text).options(**options, multiLine="true", lineSep="\n", header=str(header).lower(), encoding="UTF-8")
    return reader.csv(path).select(F.to_csv(F.struct(*[F.col(f"`{c}`") for c in columns]), options).alias("line"))


def write_text_lines(df: DataFrame, path: str, column: str = "value") -> None:
    """Write one text line per row (replacing the folder's earlier output)."""
    df.select(F.col(column).alias("value")).write.mode("overwrite").text(path)
