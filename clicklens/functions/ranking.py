"""Consecutive 1-based ranks over a total order, computed without moving the
whole table into one task.

The rows are range-partitioned on the order keys, so partition i holds a
contiguous slice of the order and every row of partition i precedes every row
of partition i + 1. Each row's rank is its position inside its partition plus
the number of rows in all earlier partitions. The per-partition sizes form a
table with one row per partition (bounded by the partition count, not by the
data), which is the only thing ordered in a single task and is broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.config import materialize


def ranked(df: DataFrame, order: list[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """``df`` with a consecutive rank column for ``order``, which must be a
    total order (ties broken by a unique key) for ranks to be repeatable."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Written, since the slices must be the same for the sizes and for the rows.
    sliced = materialize(df.repartitionByRange(n, *order).withColumn("_slice", F.spark_partition_id()))
    local = sliced.withColumn("_pos", F.row_number().over(Window.partitionBy("_slice").orderBy(*order)))
    sizes = local.groupBy("_slice").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_slice", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    out = local.join(F.broadcast(offsets), "_slice")
    return out.withColumn(name, (F.col("_offset") + F.col("_pos")).cast("int")).drop("_slice", "_pos", "_offset")


def best_of_each(df: DataFrame, keys: list[str], order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in a total order, with their rank from
    1. Spark cuts every group to ``k`` rows per task before the shuffle."""
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(name, place).where(F.col(name) <= int(k))
