"""Shared steps of the text operators: held-out rows, bounded training samples
and passing Arrow batches through a function."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for the quarter of ids that no model learns from: crc32 of the id
    as text leaves 2 when divided by 4. Rows without an id count as held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(True))


def unused(df: DataFrame, name: str) -> str:
    """`name`, followed by as many underscores as it takes to differ from all columns of `df`."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def training_sample(docs: DataFrame, labelled: DataFrame, rows: int) -> tuple[list[str], list]:
    """Whole texts and labels of about `rows` documents for each label value.

    `labelled` holds (doc_id, label); null labels, held-out ids and null texts
    are left out. The choice depends on the id alone and so is repeatable.
    Labels with fewer documents give all they have. Only the chosen ids, whose
    number this bounds, are sent to the scan of the texts."""
    known = labelled.select("doc_id", "label").where(F.col("label").isNotNull() & ~held_out(F.col("doc_id")))
    rates = known.groupBy("label").agg((F.lit(float(rows)) / F.count("*")).alias("rate"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    chosen = known.join(F.broadcast(rates), "label").where(place < F.col("rate")).dropDuplicates(["doc_id"])
    found = (
        docs.select("doc_id", "text")
        .where(F.col("text").isNotNull())
        .join(F.broadcast(chosen.select("doc_id", "label")), "doc_id")
        .toPandas()
        .sort_values(["doc_id", "text"])
    )
    return found["text"].tolist(), found["label"].tolist()


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Applies `function` to each Arrow batch of `df`; it returns any number
    of rows with the columns of `schema`."""
    return df.mapInArrow(lambda batches: map(function, batches), schema)
