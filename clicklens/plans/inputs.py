"""Access to the shop's tables in one data folder, with the derived frames the
plans share (valid actions, sessions, profiles)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clicklens.config import prepare_session
from clicklens.operators.actions import (
    actions_in_date_range,
    normalize_actions,
    prefilter_filing_dates,
    quarantined_actions,
)
from clicklens.operators.cohort import TaskCriteria, load_criteria, task_parameters
from clicklens.operators.sessions import session_profiles, session_rollup
from clicklens.sources.tables import read_table, read_typed_actions


class TaskError(ValueError):
    """A job was started for an unknown task or one whose parameters are
    unusable."""


@dataclass
class ShopData:
    """The tables of one data folder.

    With ``typed_actions`` (the folder the ingest job wrote), valid actions
    are read from that date-partitioned table instead of being parsed from the
    raw log on every run."""

    spark: SparkSession
    data_dir: str
    typed_actions: str | None = None

    def __post_init__(self):
        prepare_session(self.spark)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def raw_actions(self, start=None, end=None) -> DataFrame:
        """The raw log; with bounds, pre-filtered on the filing-date text so
        that Parquet skips row groups outside the range."""
        return prefilter_filing_dates(self.table("user_visit_action"), start, end)

    def actions(self, start=None, end=None) -> DataFrame:
        """Valid actions, optionally restricted to filing days in a range."""
        if self.typed_actions:
            return actions_in_date_range(read_typed_actions(self.spark, self.typed_actions), start, end)
        return actions_in_date_range(normalize_actions(self.raw_actions(start, end)), start, end)

    def quarantine(self, start=None, end=None) -> DataFrame:
        return quarantined_actions(self.raw_actions(start, end))

    def users(self) -> DataFrame:
        return self.table("user_info")

    def tasks(self) -> DataFrame:
        return self.table("analysis_task")

    def task_parameters(self) -> DataFrame:
        return task_parameters(self.tasks())

    def sessions(self, start=None, end=None) -> DataFrame:
        return session_rollup(self.actions(start, end))

    def profiles(self, start=None, end=None) -> DataFrame:
        return session_profiles(self.sessions(start, end), self.users())

    def criteria(self, task_id: int | None = None) -> TaskCriteria | None:
        """Criteria of ``task_id``, or of the smallest valid task by default;
        None when there is no such task or it is invalid."""
        if task_id is None:
            # One small job: the first task (by id) whose parameters decode.
            rows = self.task_parameters().where("valid").orderBy("task_id").limit(1).collect()
            return TaskCriteria.from_row(rows[0]) if rows else None
        crit = load_criteria(self.tasks(), task_id)
        if crit is None or not crit.valid:
            return None
        return crit

    def require_criteria(self, task_id: int) -> TaskCriteria:
        """Criteria of a task a job was started for; raises TaskError when the
        task is unknown or its parameters do not decode."""
        crit = load_criteria(self.tasks(), task_id)
        if crit is None:
            raise TaskError(f"unknown task {task_id}")
        if not crit.valid:
            raise TaskError(f"task {task_id} has invalid parameters")
        return crit
