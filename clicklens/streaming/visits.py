"""Visits kept current while the action log grows.

Each micro-batch stores the pieces of its own actions (see :mod:`clicklens.operators.visits`). Visits are
put together when they are read, so actions may come in any order and a late one
joins the visits that it connects. A batch that is replayed replaces its own pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklens.config import prepare_session
from clicklens.operators.actions import normalize_actions
from clicklens.operators.visits import GAP_SECONDS, PIECE_SCHEMA, visit_pieces, visits
from clicklens.schemas import ACTION_LOG
from clicklens.streaming.ad_clicks import stored_table


def read_action_stream(spark: SparkSession, path: str, files_per_trigger: int = 64) -> DataFrame:
    """The raw action log, a file pattern or a folder that receives files, read as a stream."""
    return spark.readStream.schema(ACTION_LOG).option("maxFilesPerTrigger", files_per_trigger).parquet(path)


def run_visits(spark: SparkSession, log: DataFrame, root: str, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Take in every action that is new since the last call and return all visits. Each gap needs a ``root`` of its own."""
    prepare_session(spark)

    def store(batch: DataFrame, batch_id: int) -> None:
        visit_pieces(normalize_actions(batch), gap_seconds).write.mode("overwrite").parquet(f"{root}/pieces/batch={batch_id}")

    writer = log.writeStream.foreachBatch(store).option("checkpointLocation", f"{root}/checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()
    return visits(stored_table(spark, f"{root}/pieces", PIECE_SCHEMA), gap_seconds)
