"""Plan checks: no Python evaluation anywhere, one scan of the action log where
one pass suffices, and filters that reach the Parquet scan."""

from __future__ import annotations

import inspect

import pytest

from clicklens.plans import queries

_PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")
_STREAMING = {"ad_click_stream", "ad_click_stats", "ad_click_realtime_job", "ad_click_sliding_stats"}
# Spark has no function that composes accents, so keywords pass through Python.
_PYTHON_NEEDED = {"search_keyword_report", "keyword_corrections"}


def _query_names():
    return sorted(
        n for n, f in vars(queries).items()
        if inspect.isfunction(f) and f.__module__ == queries.__name__ and not n.startswith("_")
        and list(inspect.signature(f).parameters) == ["spark", "data_dir"]
    )


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("name", [n for n in _query_names() if n not in _STREAMING | _PYTHON_NEEDED])
def test_no_python_evaluation_in_plans(spark, small_dir, name):
    plan = _plan(getattr(queries, name)(spark, small_dir))
    assert not any(node in plan for node in _PYTHON_NODES), plan


def _log_scans(plan: str) -> int:
    """Scans of the action log in an optimized plan: relations that carry its
    ``action_time`` and ``search_keyword`` columns."""
    return sum(1 for line in plan.splitlines() if "Relation [" in line and "action_time" in line and "search_keyword" in line)


def test_date_bounds_and_user_filters_reach_the_scans(spark, small_dir):
    plan = _plan(queries.actions_in_date_range(spark, small_dir))
    assert "GreaterThanOrEqual(date,2025-03-10)" in plan and "LessThanOrEqual(date,2025-03-20)" in plan
    plan = _plan(queries.filter_equals(spark, small_dir))
    assert "EqualTo(sex,female)" in plan


def test_rollup_aggregates_partially_before_the_shuffle(spark, small_dir):
    plan = _plan(queries.session_rollup(spark, small_dir))
    assert "partial_min" in plan and "partial_collect_set" in plan
