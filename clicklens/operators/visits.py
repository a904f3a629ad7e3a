"""Visits: a user's actions without an idle gap, whatever session ids the site gave.

Time is cut into slices as long as the gap. Two actions of one slice are always in one visit, so
a session's actions in a slice can be counted without putting them in order. Such pieces
can be stored, and pieces of actions that come later are simply added to them. Only
the slices of a user, of which a day has a fixed number, are then ordered to find the gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.config import materialize

GAP_SECONDS = 1800
PIECE_SCHEMA = "user_id bigint, session_id string, slice bigint, first timestamp, last timestamp, actions bigint"


def visit_pieces(actions: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Per user, session and slice of time: the first and last action and their number."""
    slice_ = F.floor(F.unix_seconds("action_time") / F.lit(int(gap_seconds)))
    return actions.groupBy("user_id", "session_id", slice_.alias("slice")).agg(
        F.min("action_time").alias("first"), F.max("action_time").alias("last"), F.count("*").alias("actions")
    )


def visits(pieces: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Visits from pieces of any batches: an action that comes `gap_seconds` or more after
    the one before starts a new visit."""
    slices = pieces.groupBy("user_id", "slice").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("actions").alias("actions")
    )
    in_time = Window.partitionBy("user_id").orderBy("slice")
    idle = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_time))
    begins = F.when(F.coalesce(idle >= int(gap_seconds) * 1_000_000, F.lit(True)), F.col("first"))
    # Written, so that Spark can split a slice with very many sessions in the join.
    placed = materialize(slices.withColumn("visit_start", begins).withColumn("visit_start", F.last("visit_start", True).over(in_time)))
    sessions = (
        pieces.join(placed.select("user_id", "slice", "visit_start"), ["user_id", "slice"])
        .groupBy("user_id", "visit_start")
        .agg(F.count_distinct("session_id").alias("sessions"))
    )
    whole = placed.groupBy("user_id", "visit_start").agg(F.max("last").alias("visit_end"), F.sum("actions").alias("actions"))
    return whole.join(sessions, ["user_id", "visit_start"]).select("user_id", "visit_start", "visit_end", "actions", "sessions")
