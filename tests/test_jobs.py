"""Storing jobs: ingest once, then run task jobs from the typed table; reruns
replace rather than append."""

from __future__ import annotations

from compare import normalize
from pyspark.sql import functions as F

from clicklens.operators.actions import normalize_actions, quarantined_actions
from clicklens.plans import jobs
from clicklens.plans.inputs import ShopData
from clicklens.sinks.tables import table_location
from clicklens.sources.tables import read_table


def _rows(df):
    return normalize(df.collect())


def test_ingest_keeps_every_row_once_and_reruns_replace(spark, odd_dir, scratch):
    root = f"{scratch}/ingest"
    raw = read_table(spark, odd_dir, "user_visit_action")
    first = jobs.action_log_ingest_job(spark, odd_dir, root)
    n_typed = first.count()
    again = jobs.action_log_ingest_job(spark, odd_dir, root)
    assert again.count() == n_typed
    assert _rows(again) == _rows(normalize_actions(raw))
    bad = spark.read.parquet(table_location(root, jobs.ACTION_QUARANTINE + "_all")).count()
    assert n_typed + bad == raw.count()
    assert bad == quarantined_actions(raw).count()


def test_jobs_on_the_typed_table_match_jobs_on_the_raw_log(spark, small_dir, scratch):
    root = f"{scratch}/typed-jobs"
    jobs.action_log_ingest_job(spark, small_dir, root)
    typed = table_location(root, jobs.TYPED_ACTIONS)
    data = ShopData(spark, small_dir)
    task = data.task_parameters().where("valid AND start_date IS NOT NULL").orderBy("task_id").first().task_id
    from_raw = jobs.session_aggregate_job(spark, small_dir, task, f"{scratch}/raw-out")
    from_typed = jobs.session_aggregate_job(spark, small_dir, task, f"{scratch}/typed-out", typed_actions=typed)
    assert _rows(from_raw) == _rows(from_typed)
    top_raw = jobs.top_category_job(spark, small_dir, task, f"{scratch}/raw-out")
    top_typed = jobs.top_category_job(spark, small_dir, task, f"{scratch}/typed-out", typed_actions=typed)
    assert _rows(top_raw) == _rows(top_typed)
    crit = data.require_criteria(task)
    bounded = ShopData(spark, small_dir, typed).actions(crit.start_date, crit.end_date)
    plan = bounded._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "date" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_sample_job_writes_sample_and_details_once(spark, small_dir, scratch):
    root = f"{scratch}/sample-job"
    data = ShopData(spark, small_dir)
    task = data.task_parameters().where("valid").orderBy("task_id").first().task_id
    first = _rows(jobs.session_random_extract_job(spark, small_dir, task, budget=1000, out_root=root))
    second = _rows(jobs.session_random_extract_job(spark, small_dir, task, budget=1000, out_root=root))
    assert first == second
    detail = spark.read.parquet(table_location(root, jobs.SESSION_DETAIL)).count()
    crit = data.require_criteria(task)
    sampled = {r[1] for r in first.elements()}
    expected = data.actions(crit.start_date, crit.end_date).where(F.col("session_id").isin(list(sampled) or [""])).count()
    assert detail == expected
