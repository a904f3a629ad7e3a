"""Typed actions: validation, quarantine and row-level selections of the log.

The raw log arrives as text and can hold rows without a session or user, and
action times that are malformed or impossible. :func:`normalize_actions`
types the log and keeps only valid rows ("valid actions");
:func:`quarantined_actions` returns the others with their raw values and the
reason they were set aside. Both are projections and filters over one scan,
so they run as a single pipelined stage per file split.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.functions.parsing import epoch_day, epoch_hour, id_list, strict_date, strict_timestamp
from clicklens.schemas import ACTION_COLUMNS, ACTION_LOG, ID_LIST_COLUMNS

DateLike = dt.date | str | None


def _reject_reason() -> Column:
    return (
        F.when(F.col("session_id").isNull(), F.lit("missing session_id"))
        .when(F.col("user_id").isNull(), F.lit("missing user_id"))
        .when(F.col("action_time").isNull(), F.lit("missing action_time"))
        .when(strict_timestamp("action_time").isNull(), F.lit("invalid action_time"))
    )


def _typed_columns() -> list[Column]:
    cols = {
        "date": strict_date("date"),
        "action_time": strict_timestamp("action_time"),
        "search_keyword": F.nullif(F.col("search_keyword"), F.lit("")),
    }
    for name in ID_LIST_COLUMNS:
        cols[name] = id_list(name)
    return [cols.get(name, F.col(name)).alias(name) for name in ACTION_COLUMNS]


def normalize_actions(raw: DataFrame) -> DataFrame:
    """Valid actions, typed; one row per valid raw row (repeats stay).

    A row is valid when it has a session id, a user id and an action time that
    is exactly ``yyyy-MM-dd HH:mm:ss`` naming a real UTC time. ``date`` is the
    filing day parsed strictly (else null), an empty keyword becomes null and
    id lists become ``array<bigint>``."""
    return raw.where(_reject_reason().isNull()).select(*_typed_columns())


def quarantined_actions(raw: DataFrame) -> DataFrame:
    """Invalid rows with their raw values and the reason they were set aside."""
    raw_cols = [f.name for f in ACTION_LOG.fields]
    return (
        raw.select(*raw_cols, _reject_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def _as_date(value: DateLike) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def prefilter_filing_dates(raw: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Cheap filter on the raw ``date`` text that Parquet can push down.

    Strictly parsed filing days are ``yyyy-MM-dd`` text, whose byte order is
    the calendar order, so a text range keeps every row the exact date filter
    keeps; the exact filter still runs afterwards."""
    start, end = _as_date(start), _as_date(end)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("date") >= F.lit(start.isoformat()))
    if end is not None:
        cond = cond & (F.col("date") <= F.lit(end.isoformat()))
    return raw if start is None and end is None else raw.where(cond)


def date_range_condition(date_col: Column, start, end) -> Column:
    """``start <= date <= end`` with open (null) bounds; a null date passes
    only when both bounds are open. Bounds may be literals or columns."""
    start = start if isinstance(start, Column) else F.lit(_as_date(start)).cast("date")
    end = end if isinstance(end, Column) else F.lit(_as_date(end)).cast("date")
    both_open = start.isNull() & end.isNull()
    in_range = (start.isNull() | (date_col >= start)) & (end.isNull() | (date_col <= end))
    return both_open | (date_col.isNotNull() & in_range)


def actions_in_date_range(actions: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Valid actions filed within ``[start, end]``; the filed ``date`` decides,
    so a session crossing a bound keeps only its actions inside."""
    start, end = _as_date(start), _as_date(end)
    if start is None and end is None:
        return actions
    return actions.where(date_range_condition(F.col("date"), start, end))


def actions_by_session(actions: DataFrame) -> DataFrame:
    """Valid actions keyed by ``session_id`` (first column). No shuffle is
    forced here: the grouping or join that consumes the keyed rows decides
    the partitioning, so it is done once."""
    rest = [c for c in ACTION_COLUMNS if c != "session_id"]
    return actions.select("session_id", *rest)


def pay_actions(actions: DataFrame) -> DataFrame:
    """Valid actions that paid for at least one category."""
    return actions.where(F.size(F.col("pay_category_ids")) > 0).select(
        "date",
        "user_id",
        "session_id",
        "page_id",
        "action_time",
        "pay_category_ids",
        "pay_product_ids",
        "city_id",
    )


def calendar_keys(actions: DataFrame) -> DataFrame:
    """Day, ``yyyyMMdd``, ``yyyy-MM-dd_HH`` and ``HH:mm:ss`` keys of each
    action's UTC time, for partitioning and reports."""
    t = F.col("action_time")
    day = epoch_day(t)
    date_key = F.date_format(day, "yyyyMMdd")
    return actions.select(
        "session_id",
        "action_time",
        day.alias("day"),
        date_key.alias("date_key"),
        F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit("_"), F.lpad(epoch_hour(t).cast("string"), 2, "0")).alias(
            "date_hour"
        ),
        F.concat_ws(
            ":",
            F.lpad(epoch_hour(t).cast("string"), 2, "0"),
            F.lpad(F.minute(t).cast("string"), 2, "0"),
            F.lpad(F.second(t).cast("string"), 2, "0"),
        ).alias("time_of_day"),
        F.try_to_date(date_key, "yyyyMMdd").alias("date_key_day"),
    )


def recent_actions(actions: DataFrame, as_of: DateLike = None) -> DataFrame:
    """Actions filed on ``as_of`` ('today') or the day before ('yesterday').
    Without ``as_of`` the current UTC date is used."""
    as_of = _as_date(as_of)
    today = F.current_date() if as_of is None else F.lit(as_of)
    slice_ = F.when(F.col("date") == today, F.lit("today")).when(
        F.col("date") == F.date_sub(today, 1), F.lit("yesterday")
    )
    return actions.select(slice_.alias("slice"), *ACTION_COLUMNS).where(F.col("slice").isNotNull())
