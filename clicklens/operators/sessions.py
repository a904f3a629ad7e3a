"""Sessions: one row per ``session_id`` with its user, lists and measures.

A session is every valid action with one ``session_id``; it is never split by
time gaps. The roll-up is a single hash aggregate with partial (map-side)
aggregation: min/max/count combine before the shuffle, and the keyword and
category sets are de-duplicated per map task, so even a session holding a
large share of all rows ships one small partial row per map task.

Profiles attach the user's attributes after the roll-up, so the join sees one
row per session instead of one per action. The join is left to adaptive
execution: it becomes a broadcast join when the user table turns out small at
run time and a shuffled join (with skew splitting) otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.schemas import PROFILE_COLUMNS, SESSION_COLUMNS


def _measures(start, end, steps):
    return [
        start.alias("start_time"),
        (F.unix_seconds(end) - F.unix_seconds(start)).alias("visit_length"),
        steps.cast("bigint").alias("step_length"),
    ]


def session_rollup(actions: DataFrame) -> DataFrame:
    """One row per session: smallest user id, sorted distinct keywords and
    clicked categories (empty arrays, never null), earliest action time,
    duration in whole seconds and number of action rows."""
    agg = actions.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.sort_array(F.collect_set("search_keyword")).alias("search_keywords"),
        F.sort_array(F.collect_set("click_category_id")).alias("click_category_ids"),
        F.min("action_time").alias("_start"),
        F.max("action_time").alias("_end"),
        F.count(F.lit(1)).alias("_steps"),
    )
    return agg.select(
        "session_id",
        "user_id",
        "search_keywords",
        "click_category_ids",
        *_measures(F.col("_start"), F.col("_end"), F.col("_steps")),
    )


def session_profiles(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Sessions with their user's age, profession, city and sex; sessions of
    unknown users are dropped (inner join on the unique ``user_id``)."""
    attrs = users.select("user_id", "age", "professional", "city", "sex")
    return sessions.join(attrs, "user_id", "inner").select(*PROFILE_COLUMNS)


def session_recency(sessions: DataFrame, cutoff: dt.datetime | str) -> DataFrame:
    """Marks each session as starting strictly before or after ``cutoff`` (a
    UTC time) with the signed gap ``start_time - cutoff`` in seconds."""
    if isinstance(cutoff, str):
        cutoff = dt.datetime.fromisoformat(cutoff)
    if cutoff.tzinfo is None:
        cutoff = cutoff.replace(tzinfo=dt.timezone.utc)
    cut_secs = int(cutoff.timestamp())
    start = F.unix_seconds(F.col("start_time"))
    return sessions.select(
        "session_id",
        "start_time",
        (start < F.lit(cut_secs)).alias("is_before"),
        (start > F.lit(cut_secs)).alias("is_after"),
        (start - F.lit(cut_secs)).alias("gap_seconds"),
    )


def session_day_partials(actions: DataFrame) -> DataFrame:
    """Per (session, filing day) partial roll-ups.

    Sessions restricted to any set of filing days are merges of these rows
    (:func:`merge_session_partials`), which lets many date ranges share one
    pass over the actions."""
    return actions.groupBy("session_id", "date").agg(
        F.min("user_id").alias("user_id"),
        F.collect_set("search_keyword").alias("search_keywords"),
        F.collect_set("click_category_id").alias("click_category_ids"),
        F.min("action_time").alias("_start"),
        F.max("action_time").alias("_end"),
        F.count(F.lit(1)).alias("_steps"),
    )


def merge_session_partials(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Merge day partials into sessions per ``keys`` (which include
    ``session_id``)."""
    agg = partials.groupBy(*keys).agg(
        F.min("user_id").alias("user_id"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("search_keywords")))).alias("search_keywords"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("click_category_ids")))).alias("click_category_ids"),
        F.min("_start").alias("_start"),
        F.max("_end").alias("_end"),
        F.sum("_steps").alias("_steps"),
    )
    other = [k for k in keys if k != "session_id"]
    return agg.select(
        *other,
        *[c for c in SESSION_COLUMNS if c in ("session_id", "user_id", "search_keywords", "click_category_ids")],
        *_measures(F.col("_start"), F.col("_end"), F.col("_steps")),
    )
