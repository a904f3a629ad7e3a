"""Small hand-built input tables for the tests (all rows are made up)."""

from __future__ import annotations

from clicklens.schemas import ACTION_LOG, AD_CLICK_LOG, TASKS, USERS

_ACTION_DEFAULTS = {f.name: None for f in ACTION_LOG.fields}


def actions(spark, rows: list[dict]):
    """Raw action rows; unspecified columns are null. ``date`` defaults to
    the day of ``action_time``."""
    full = []
    for r in rows:
        row = dict(_ACTION_DEFAULTS)
        row.update(r)
        if "date" not in r and isinstance(row["action_time"], str) and len(row["action_time"]) >= 10:
            row["date"] = row["action_time"][:10]
        full.append(tuple(row[f.name] for f in ACTION_LOG.fields))
    return spark.createDataFrame(full, ACTION_LOG)


def users(spark, rows: list[dict]):
    defaults = {f.name: None for f in USERS.fields}
    return spark.createDataFrame([tuple({**defaults, **r}[f.name] for f in USERS.fields) for r in rows], USERS)


def tasks(spark, rows: list[dict]):
    defaults = {f.name: None for f in TASKS.fields}
    defaults["task_type"] = "session"
    return spark.createDataFrame([tuple({**defaults, **r}[f.name] for f in TASKS.fields) for r in rows], TASKS)


def click_messages(spark, rows: list[tuple]):
    """(partition, offset, ingest_time, value) tuples as queue messages."""
    return spark.createDataFrame([(o, p, "ad_click_log", t, v) for p, o, t, v in rows], AD_CLICK_LOG)


def write_tables(spark, folder: str, **tables) -> str:
    """Write DataFrames as ``<name>.parquet`` files of a data folder."""
    for name, df in tables.items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
