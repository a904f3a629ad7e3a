"""The action log laid out for look-ups of one session or one user.

Rows are ordered first by a few wide ranges of session ids, then by user, and cut into files of equal
size. With n files, a session lies within one range, so in about the square root of n of them,
and a user in about one file of each range. A small index holds the smallest and largest ids of each file;
a look-up reads it and opens only the files that can hold the id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.schemas import TYPED_ACTIONS

ID_COLUMNS = ("session_id", "user_id")


def _bounds(rows: DataFrame, key: Column, key_type: str, columns: tuple[str, ...]) -> DataFrame:
    """(key, min_<column>, max_<column>, ...): the smallest and largest value of each of ``columns`` for each ``key``.

    To find the smallest text of each group, Spark sorts all rows of a task, which takes memory in proportion to
    them. So each batch of rows is first cut down to its own smallest and largest values."""
    names = ["key", *[f"{f}_{c}" for c in columns for f in ("min", "max")]]

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key in batch.column(0).unique():
                own = batch.filter(pc.equal(batch.column(0), key))
                ends = [pc.min_max(column) for column in own.columns[1:]]
                values = [key, *[pair[f] for pair in ends for f in ("min", "max")]]
                yield pa.RecordBatch.from_arrays([pa.array([v.as_py()], v.type) for v in values], names)

    types = dict(rows.select(*columns).dtypes)
    schema = ", ".join([f"key {key_type}", *[f"{f}_{c} {types[c]}" for c in columns for f in ("min", "max")]])
    found = rows.select(key.alias("key"), *columns).mapInArrow(summarise, schema)
    return found.groupBy("key").agg(*[(F.min if name.startswith("min_") else F.max)(name).alias(name) for name in names[1:]])


def _range_starts(actions: DataFrame, ranges: int) -> list[str]:
    """The smallest session id of each of about equal ranges, but for the first."""
    ids = actions.select("session_id").distinct().repartitionByRange(ranges, "session_id")
    starts = _bounds(ids, F.spark_partition_id(), "int", ("session_id",)).collect()
    return sorted(r.min_session_id for r in starts)[1:]


def write_clustered(actions: DataFrame, path: str, files: int = 100) -> DataFrame:
    """Replace the table at ``path`` by ``actions`` in about ``files`` files (one for each row, if there are fewer
    rows) and return it read back. A large log needs more files, so that each stays readable by one task."""
    spark = actions.sparkSession
    starts = F.array(*map(F.lit, _range_starts(actions, math.isqrt(files)))).cast("array<string>")
    place = F.size(F.filter(starts, lambda start: start <= F.col("session_id")))
    # Session and row number part the rows of a user who fills more than a file, and repeated rows.
    staged = actions.withColumns({"_range": place, "_row": F.monotonically_increasing_id()})
    staged = staged.repartitionByRange(files, "_range", "user_id", "session_id", "_row").drop("_range", "_row")
    staged.write.mode("overwrite").parquet(f"{path}/data")
    stored = spark.read.schema(actions.schema).parquet(f"{path}/data")
    index = _bounds(stored, F.col("_metadata.file_path"), "string", ID_COLUMNS).withColumnRenamed("key", "file")
    index.coalesce(1).write.mode("overwrite").parquet(f"{path}/index")
    return stored


def files_holding(spark: SparkSession, path: str, column: str, value: str | int) -> list[str]:
    """The files of a clustered table that can hold ``value`` in ``column``, session_id or user_id."""
    index = spark.read.parquet(f"{path}/index")
    found = index.where(F.lit(value).between(F.col(f"min_{column}"), F.col(f"max_{column}")))
    return [r.file for r in found.select("file").collect()]


def look_up(spark: SparkSession, path: str, column: str, value: str | int) -> DataFrame:
    """The actions of one session or user, read from the files that can hold them."""
    files = files_holding(spark, path, column, value)
    if not files:
        return spark.createDataFrame([], TYPED_ACTIONS)
    return spark.read.schema(TYPED_ACTIONS).parquet(*files).where(F.col(column) == F.lit(value))
