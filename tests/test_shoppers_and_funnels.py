"""Page funnels of all tasks, top category sessions, the click blacklist and
keyword clean-up."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import builders as b
import pytest
from compare import normalize
from pyspark.sql import functions as F

from clicklens.operators.shoppers import plain_keyword
from clicklens.plans import jobs, queries
from clicklens.plans.inputs import ShopData, TaskError
from clicklens.sinks.tables import table_location
from clicklens.streaming.ad_clicks import read_click_folder
from clicklens.streaming.blacklist import run_blacklist


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_funnel_of_all_tasks_equals_each_tasks_own(spark, request, scratch, folder):
    data_dir = request.getfixturevalue(folder)
    root = f"{scratch}/funnel-{folder}"
    got = jobs.session_funnel_by_task(spark, data_dir, root).collect()
    data = ShopData(spark, data_dir)
    pages = data.tasks().where("task_type = 'page'").select("task_id").distinct()
    usable = data.task_parameters().join(pages, "task_id").where("valid AND size(target_page_flow) >= 2")
    expected = [r for t in usable.select("task_id").collect() for r in jobs.page_conversion_job(spark, data_dir, t[0], f"{root}-own").collect()]
    assert normalize(got) == normalize(expected)
    rejected = spark.read.parquet(table_location(root, jobs.REJECTED_PAGE_TASKS))
    assert rejected.where("reason IS NULL").count() == 0
    assert {r[0] for r in rejected.collect()} | {r.task_id for r in got} == {r[0] for r in pages.collect()}


def test_funnel_cuts_sessions_at_the_bounds_of_each_task(spark, scratch):
    # Made-up log: sessions that run over several days, some rows without a day.
    rng = random.Random(5)
    start = dt.datetime(2025, 3, 1)
    log = []
    for _ in range(600):
        t = start + dt.timedelta(seconds=rng.randrange(4 * 86400))
        row = {"session_id": f"s{rng.randrange(40)}", "user_id": 1, "action_time": str(t), "page_id": rng.randrange(1, 4)}
        log.append(row | ({"date": None} if rng.random() < 0.05 else {}))
    flow = "'targetPageFlow':['1,2,3']"
    bounds = ["", ",'startDate':['2025-03-02']", ",'startDate':['2025-03-02'],'endDate':['2025-03-03']", ",'startDate':['2025-05-01']"]
    tasks = [{"task_id": k, "task_type": "page", "task_param": "{" + flow + x + "}"} for k, x in enumerate(bounds)]
    tasks += [{"task_id": 8, "task_type": "page", "task_param": "{'targetPageFlow':['1']}"}, {"task_id": 9, "task_type": "page"}]
    folder = b.write_tables(spark, f"{scratch}/funnel-made-up", user_visit_action=b.actions(spark, log), analysis_task=b.tasks(spark, tasks))
    got = jobs.session_funnel_by_task(spark, folder, f"{folder}-out").collect()
    expected = [r for k in range(4) for r in jobs.page_conversion_job(spark, folder, k, f"{folder}-own").collect()]
    assert normalize(got) == normalize(expected)
    assert [(r.transitions, r.visits, r.rate) for r in got if r.task_id == 3] == [(0, 0, None)] * 2
    rejected = spark.read.parquet(table_location(f"{folder}-out", jobs.REJECTED_PAGE_TASKS))
    assert {r[0] for r in rejected.collect()} == {8, 9}


def test_top_category_sessions_match_a_count_in_python(spark, small_dir, scratch):
    data = ShopData(spark, small_dir)
    rows = queries.top_category_sessions_job(spark, small_dir).collect()
    task = data.tasks().where("task_type = 'category'").select("task_id").join(data.task_parameters().where("valid"), "task_id")
    task_id = task.agg(F.min("task_id")).first()[0]
    top = {r.category_id for r in jobs.top_category_job(spark, small_dir, task_id, f"{scratch}/top-sessions").collect()}
    from clicklens.plans.reports import task_cohort_actions

    acts = task_cohort_actions(data, data.require_criteria(task_id)).where("click_product_id IS NOT NULL").collect()
    clicks = Counter((a.click_category_id, a.session_id) for a in acts if a.click_category_id in top)
    expected = []
    for category in top:
        own = sorted((-n, s) for (c, s), n in clicks.items() if c == category)[:10]
        expected += [(task_id, category, k + 1, s, -n) for k, (n, s) in enumerate(own)]
    assert normalize(rows) == normalize(expected)


def test_jobs_refuse_unknown_and_invalid_tasks_and_write_nothing(spark, small_dir, scratch):
    import os

    data = ShopData(spark, small_dir)
    invalid = data.task_parameters().where("NOT valid").first()
    root = f"{scratch}/refused"
    for task_id in [-1] + ([invalid.task_id] if invalid else []):
        for job in (jobs.top_category_sessions_job, jobs.top_category_job, jobs.session_aggregate_job):
            with pytest.raises(TaskError):
                job(spark, small_dir, task_id, root)
    assert not os.path.exists(root)


def test_blacklist_adds_up_batches_and_keeps_listed_users(spark, scratch):
    # Made-up clicks: user 1 clicks ad 7 three times on a day, in three files; user 2 on two days; user 3 on two ads.
    noon = dt.datetime(2025, 3, 1, 12, tzinfo=dt.timezone.utc)

    def click(offset, user, ad, hours=0):
        ms = int((noon + dt.timedelta(hours=hours)).timestamp() * 1000)
        return (0, offset, noon, f"{ms} North Aby {user} {ad}")

    folder, root = f"{scratch}/blacklist-in", f"{scratch}/blacklist-out"
    files = [[click(1, 1, 7), click(2, 2, 7), click(3, 3, 7)], [click(4, 1, 7, 1), click(5, 2, 7), click(6, 3, 8), click(1, 1, 7)]]
    for part in files:
        b.click_messages(spark, part).coalesce(1).write.mode("append").parquet(folder)
    assert run_blacklist(spark, read_click_folder(spark, folder, 1), root).collect() == []
    b.click_messages(spark, [click(7, 1, 7, 2), click(8, 2, 7, 24), click(9, 3, 8)]).coalesce(1).write.mode("append").parquet(folder)
    for _ in range(2):
        assert [r.user_id for r in run_blacklist(spark, read_click_folder(spark, folder, 1), root).collect()] == [1]
    b.click_messages(spark, [click(10, 1, 7, 2), click(11, 2, 7, 25), click(12, 2, 7, 26)]).coalesce(1).write.mode("append").parquet(folder)
    assert sorted(r.user_id for r in run_blacklist(spark, read_click_folder(spark, folder, 1), root).collect()) == [1, 2]


def test_keywords_differ_only_in_what_matters():
    assert plain_keyword("  Cafe\u0301\u3000 Noir\n") == "caf\u00e9 noir"
    assert plain_keyword("a\x1fb") == "a\x1fb"
    assert plain_keyword("\u2003 ") == ""
