"""The clustered action log: complete, and few files to read for one session or user."""

from __future__ import annotations

from collections import Counter

import builders as b
import pytest
from compare import normalize
from pyspark.sql import functions as F

from clicklens.operators.actions import normalize_actions
from clicklens.plans import jobs
from clicklens.plans.inputs import ShopData
from clicklens.sinks.clustered import _bounds, files_holding, look_up, write_clustered


def _rows(df):
    return normalize(df.collect())


def test_clustered_log_reads_few_files_for_an_id(spark, data_root, scratch):
    data_dir, root = f"{data_root}/sf0.01", f"{scratch}/clustered"
    for _ in range(2):
        stored = jobs.clustered_action_log(spark, data_dir, root)
    actions = ShopData(spark, data_dir).actions()
    path = f"{root}/{jobs.CLUSTERED_ACTIONS}"
    assert _rows(stored) == _rows(actions)
    index = spark.read.parquet(f"{path}/index").collect()
    assert len(index) >= 64
    for column in ("session_id", "user_id"):
        counts = Counter(r[0] for r in actions.select(column).collect())
        usual = [v for v, n in counts.items() if n <= 0.01 * sum(counts.values())]
        read = sum(r[f"min_{column}"] <= v <= r[f"max_{column}"] for v in usual for r in index)
        assert read / len(usual) <= len(index) / 4
        value = min(usual)
        assert len(files_holding(spark, path, column, value)) == sum(r[f"min_{column}"] <= value <= r[f"max_{column}"] for r in index)
        assert _rows(look_up(spark, path, column, value)) == _rows(actions.where(actions[column] == value))
    assert look_up(spark, path, "user_id", -5).count() == 0


@pytest.mark.parametrize("rows", [0, 1, 40, 64, 130])
def test_small_logs_have_a_file_for_each_row(spark, scratch, rows):
    log = [{"session_id": f"s{k % 7}", "user_id": k % 3, "action_time": "2025-03-01 10:00:00"} for k in range(rows)]
    actions = normalize_actions(b.actions(spark, log).repartition(3))
    stored = write_clustered(actions, f"{scratch}/clustered-{rows}")
    assert stored.count() == rows
    assert spark.read.parquet(f"{scratch}/clustered-{rows}/index").count() >= min(rows, 64)


def test_rows_are_not_sorted_to_find_the_ends_of_a_file(spark):
    rows = spark.range(30_000).selectExpr("id % 3 AS file", "concat('s', id) AS session_id", "id AS user_id")
    found = _bounds(rows, F.col("file"), "bigint", ("session_id", "user_id"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan[plan.index("MapInArrow") :]
    ends = rows.groupBy("file").agg(F.min("session_id"), F.max("session_id"), F.min("user_id"), F.max("user_id"))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, ends.collect()))
