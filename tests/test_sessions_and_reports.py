"""Hand-built cases for typing, sessions, cohorts and session reports."""

from __future__ import annotations

import datetime as dt

import builders as b
from pyspark.sql import functions as F

from clicklens.operators import actions as act
from clicklens.operators import cohort as coh
from clicklens.operators import sessions as ses


def _sessions(spark, rows):
    return ses.session_rollup(act.normalize_actions(b.actions(spark, rows)))


def test_lists_are_true_sets_in_sorted_order(spark):
    rows = [
        {"session_id": "s", "user_id": 1, "action_time": "2025-03-01 10:00:00", "click_category_id": 12, "click_product_id": 5},
        {"session_id": "s", "user_id": 1, "action_time": "2025-03-01 10:00:05", "click_category_id": 1, "click_product_id": 6},
        {"session_id": "s", "user_id": 1, "action_time": "2025-03-01 10:00:07", "search_keyword": "b"},
        {"session_id": "s", "user_id": 1, "action_time": "2025-03-01 10:00:08", "search_keyword": " b"},
        {"session_id": "s", "user_id": 1, "action_time": "2025-03-01 10:00:09", "search_keyword": "B"},
        {"session_id": "s", "user_id": 1, "action_time": "2025-03-01 10:00:09", "search_keyword": ""},
    ]
    row = _sessions(spark, rows).collect()[0]
    assert row.click_category_ids == [1, 12]
    assert row.search_keywords == [" b", "B", "b"]
    assert row.step_length == 6
    assert row.visit_length == 9


def test_empty_lists_are_arrays_not_null(spark):
    row = _sessions(spark, [{"session_id": "s", "user_id": 1, "action_time": "2025-03-01 10:00:00"}]).collect()[0]
    assert row.search_keywords == [] and row.click_category_ids == []


def test_invalid_rows_are_quarantined_with_reason(spark):
    rows = [
        {"session_id": "a", "user_id": 1, "action_time": "2020-02-30 00:00:00"},
        {"session_id": "a", "user_id": 1, "action_time": "2025-03-01 25:00:00"},
        {"session_id": "a", "user_id": 1, "action_time": "2025-03-01T10:00:00"},
        {"session_id": "a", "user_id": 1, "action_time": "2025-03-01 10:00"},
        {"session_id": "a", "user_id": 1, "action_time": "N/A"},
        {"session_id": "a", "user_id": 1, "action_time": ""},
        {"session_id": None, "user_id": 1, "action_time": "2025-03-01 10:00:00"},
        {"session_id": "a", "user_id": None, "action_time": "2025-03-01 10:00:00"},
        {"session_id": "a", "user_id": 1, "action_time": "2025-03-01 10:00:00", "date": "2025/03/01"},
    ]
    raw = b.actions(spark, rows)
    valid = act.normalize_actions(raw).collect()
    bad = act.quarantined_actions(raw).collect()
    assert len(valid) == 1 and valid[0].date is None
    assert len(valid) + len(bad) == len(rows)
    assert {r.reason for r in bad} == {"invalid action_time", "missing session_id", "missing user_id"}


def test_id_lists_are_trimmed_and_keep_order_and_repeats(spark):
    rows = [
        {"session_id": "a", "user_id": 1, "action_time": "2025-03-01 10:00:00", "order_category_ids": ",3, 7,3,"},
        {"session_id": "a", "user_id": 1, "action_time": "2025-03-01 10:00:01", "order_category_ids": "n/a"},
        {"session_id": "a", "user_id": 1, "action_time": "2025-03-01 10:00:02", "order_category_ids": ""},
        {"session_id": "a", "user_id": 1, "action_time": "2025-03-01 10:00:03", "order_category_ids": "1.5,x,2"},
    ]
    got = [r.order_category_ids for r in act.normalize_actions(b.actions(spark, rows)).orderBy("action_time").collect()]
    assert got == [[3, 7, 3], [], [], [2]]


def test_date_range_cuts_sessions_crossing_midnight(spark):
    rows = [
        {"session_id": "s", "user_id": 1, "action_time": "2025-03-20 23:59:50"},
        {"session_id": "s", "user_id": 1, "action_time": "2025-03-21 00:00:30"},
        {"session_id": "n", "user_id": 1, "action_time": "2025-03-20 10:00:00", "date": None},
    ]
    typed = act.normalize_actions(b.actions(spark, rows))
    kept = act.actions_in_date_range(typed, "2025-03-10", "2025-03-20")
    row = ses.session_rollup(kept).collect()
    assert [(r.session_id, r.step_length, r.visit_length) for r in row] == [("s", 1, 0)]
    # A null filing date passes only when both bounds are open.
    assert act.actions_in_date_range(typed, None, None).count() == 3
    assert act.actions_in_date_range(typed, None, "2025-03-30").count() == 2


def test_task_parameters_decode_lenient_json(spark):
    t = b.tasks(
        spark,
        [
            {"task_id": 1, "task_param": "{'startDate':['2025-03-01'], categoryIds:['3,7,3,x'], 'sex':['male','female'], 'cities':['a,,b ']}"},
            {"task_id": 2, "task_param": "{'sex':[], 'startAge':['5'], 'keywords':['']}"},
            {"task_id": 3, "task_param": "{'startDate':['2025-03-01'"},
            {"task_id": 4, "task_param": None},
            {"task_id": 5, "task_param": "{}"},
            {"task_id": 6, "task_param": "{'endDate':['2025/03/01'], 'endAge':['3o']}"},
        ],
    )
    rows = {r.task_id: r for r in coh.task_parameters(t).collect()}
    assert rows[1].valid and rows[1].start_date == dt.date(2025, 3, 1)
    assert rows[1].category_ids == [3, 7] and rows[1].sex == "male" and rows[1].cities == ["a", "b "]
    assert rows[2].valid and rows[2].sex is None and rows[2].start_age == 5 and rows[2].keywords is None
    assert not rows[3].valid and rows[3].start_date is None
    assert not rows[4].valid
    assert rows[5].valid and rows[5].start_date is None
    assert rows[6].end_date is None and rows[6].end_age is None


def test_task_parameters_reject_what_is_no_object_of_string_arrays(spark):
    wrong = ["{'a':['20']} trailing", "{'a':[20]}", "{'a':[['20']]}", "{'a':'x'}", "{'a':null}", "{'a':[null]}", "['a']", "", "{'a':['x']},{}"]
    right = ["{'a':['20']}\n", "{}", "{'a':[]}", "{'keywords':[',']}"]
    t = b.tasks(spark, [{"task_id": k, "task_param": x} for k, x in enumerate([*wrong, *right])])
    rows = {r.task_id: r for r in coh.task_parameters(t).collect()}
    assert [rows[k].valid for k in range(len(rows))] == [False] * len(wrong) + [True] * len(right)
    assert rows[len(rows) - 1].keywords == []


def test_times_dates_and_numbers_end_with_their_text(spark):
    from clicklens.functions import parsing

    df = spark.createDataFrame([("2025-03-15 10:00:00\n", "2025-03-15\n", "12\n", "1,2\n")], "t string, d string, n string, l string")
    row = df.select(parsing.strict_timestamp("t"), parsing.strict_date("d"), parsing.strict_long("n"), parsing.id_list("l")).first()
    assert list(row) == [None, None, None, [1]]


def test_half_up_ratios_on_exact_quotients(spark):
    from clicklens.functions.parsing import half_up_ratio

    df = spark.createDataFrame([(3, 40), (29, 200), (1, 8), (0, 0), (1, 3), (2, 3)], "c long, n long")
    got = [r.r for r in df.select(half_up_ratio(F.col("c"), F.col("n")).alias("r")).collect()]
    assert got == [0.08, 0.15, 0.13, None, 0.33, 0.67]


def _lengths(spark, visits, steps):
    return spark.createDataFrame(list(zip(visits, steps)), "visit_length long, step_length long")


def test_recency_and_calendar_keys(spark):
    acts = act.normalize_actions(
        b.actions(
            spark,
            [
                {"session_id": "a", "user_id": 1, "action_time": "2025-03-15 00:00:00", "date": "2025-03-16"},
                {"session_id": "b", "user_id": 1, "action_time": "2025-03-14 23:59:50"},
            ],
        )
    )
    rec = {r.session_id: r for r in ses.session_recency(ses.session_rollup(acts), "2025-03-15 00:00:00").collect()}
    assert (rec["a"].is_before, rec["a"].is_after, rec["a"].gap_seconds) == (False, False, 0)
    assert (rec["b"].is_before, rec["b"].gap_seconds) == (True, -10)
    keys = {r.session_id: r for r in act.calendar_keys(acts).collect()}
    assert keys["b"].date_key == "20250314" and keys["b"].date_hour == "2025-03-14_23"
    assert keys["b"].time_of_day == "23:59:50" and keys["b"].date_key_day == dt.date(2025, 3, 14)
    recent = {r.session_id: r.slice for r in act.recent_actions(acts, "2025-03-16").collect()}
    assert recent == {"a": "today"}


def test_scale_settings_size_partitions_from_input():
    from clicklens.config import scale_settings

    small = scale_settings(10 << 20)
    assert small["spark.sql.shuffle.partitions"] == "1"
    big = scale_settings(100 << 40)
    assert big["spark.sql.shuffle.partitions"] == "409600"
    mid = scale_settings(1 << 40)
    assert mid["spark.sql.shuffle.partitions"] == "4096"
    assert mid["spark.sql.files.maxPartitionBytes"] == str(256 << 20) + "b"
