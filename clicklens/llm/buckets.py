"""Comparing the members of hash buckets without building a table of pairs.

A bucket of any size is dealt into parts of a bounded number of rows. Every
two parts, and every part by itself, form a tile, which one task compares in
memory. Buckets with one member are dropped before the rows are dealt.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.config import materialize


def tiles(members: DataFrame, part_rows: int) -> DataFrame:
    """`members` (bucket, id) with columns tile_a, tile_b and part: each member
    once for every tile of its bucket that it belongs to."""
    # Written, so that Spark can split a large bucket in the join.
    sizes = materialize(members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"))
    parts = F.ceil(F.col("size") / part_rows).cast("int")
    dealt = members.join(sizes, "bucket").withColumn("parts", parts)
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    dealt = dealt.withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return dealt.select(
        "bucket", F.least("part", "partner").alias("tile_a"), F.greatest("part", "partner").alias("tile_b"), "part", "id"
    )


def pairs(run: np.ndarray, apart: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of every two rows of the same run, as many calls as the longest
    run has rows. `run` is sorted. Where `apart` holds -1 a row meets all others of its
    run, else only those with another value there."""
    n, step = len(run), 1
    first = np.arange(n)
    while len(first := first[first + step < n]) and len(first := first[run[first] == run[first + step]]):
        second = first + step
        meet = (apart[first] < 0) | (apart[first] != apart[second])
        if meet.any():
            yield first[meet], second[meet]
        step += 1


def compare_tiles(
    dealt: DataFrame, compare: Callable[[pa.Table, np.ndarray, np.ndarray], pa.RecordBatch], schema: str
) -> DataFrame:
    """Brings the rows of each tile together and calls
    compare(table, run, apart) on whole tiles, several small ones at a time;
    run and apart are what :func:`pairs` takes."""
    keys = ["bucket", "tile_a", "tile_b"]

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            last = [batch.column(k)[batch.num_rows - 1].as_py() for k in keys]
            same = np.logical_and.reduce([batch.column(k).to_numpy() == v for k, v in zip(keys, last)])
            cut = int(np.argmin(same[::-1]))
            begin = 0 if same.all() else batch.num_rows - cut
            if begin or rest and [rest[-1].column(k)[0].as_py() for k in keys] != last:
                yield from done([*rest, batch.slice(0, begin)])
                rest = []
            rest.append(batch.slice(begin))
        yield from done(rest)

    def done(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not parts or not sum(p.num_rows for p in parts):
            return
        table = pa.Table.from_batches(parts).combine_chunks()
        bucket, a, b, part = (table.column(k).to_numpy() for k in (*keys, "part"))
        new = (np.diff(bucket) != 0) | (np.diff(a) != 0) | (np.diff(b) != 0)
        yield compare(table, np.concatenate([[0], np.cumsum(new)]), np.where(a == b, -1, part))

    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(whole, schema)
