"""Percentiles of session duration over any days, from small stored summaries.

A day's durations in ascending order are cut into steps of a hundredth of their number (at least one
session); the summary keeps the longest of each step and how many sessions it stands for.
Summaries of several days are merged by putting their values in one order. Each
day then misplaces a value by less than one of its steps, all together by at most a hundredth of
all sessions, however many days are merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STEPS = 100
PERCENTILES = {"visit_length_p50": 50, "visit_length_p90": 90, "visit_length_p99": 99}
SUMMARY_SCHEMA = "day date, visit_length bigint, sessions bigint"


def duration_summaries(profiles: DataFrame, steps: int = STEPS) -> DataFrame:
    """Per day of start_time the summary of visit_length: at most about two values for each of `steps`."""
    counts = profiles.groupBy(F.to_date("start_time").alias("day"), "visit_length").agg(F.count("*").alias("n"))
    day = Window.partitionBy("day")
    up_to = day.orderBy("visit_length").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged = counts.select("day", "visit_length", "n", F.sum("n").over(day).alias("all"), F.sum("n").over(up_to).alias("up_to"))
    step = F.greatest(F.lit(1), F.floor(F.col("all") / int(steps)))

    def settled(place):
        # Sessions in whole steps up to a place; the last step may be shorter.
        return F.when(place == F.col("all"), place).otherwise(place - F.pmod(place, step))

    kept = staged.select("day", "visit_length", (settled(F.col("up_to")) - settled(F.col("up_to") - F.col("n"))).alias("sessions"))
    return kept.where("sessions > 0")


def duration_percentiles(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """For each row of `ranges` (day, first_day, last_day) with sessions: day, their exact number and the
    percentiles of their duration. The returned values are durations of real sessions."""
    covered = ranges.where("first_day <= last_day").select("day", F.explode(F.sequence("first_day", "last_day")).alias("summary_day"))
    merged = covered.join(summaries.withColumnRenamed("day", "summary_day"), "summary_day").groupBy("day", "visit_length").agg(F.sum("sessions").alias("sessions"))
    everything = Window.partitionBy("day")
    up_to = everything.orderBy("visit_length").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = merged.select("day", "visit_length", F.sum("sessions").over(everything).alias("n"), F.sum("sessions").over(up_to).alias("up_to"))
    # ceil(q * n) in whole numbers, so that no product is rounded.
    values = [F.min(F.when(F.col("up_to") * 100 >= F.col("n") * q, F.col("visit_length"))).alias(c) for c, q in PERCENTILES.items()]
    return placed.groupBy("day").agg(F.max("n").alias("session_count"), *values)
