"""Task reports against a brute-force version: profiles within each task's
date range come from DuckDB, the cohort tests from a plain Python loop over
the decoded criteria."""

from __future__ import annotations

import duckdb
import pytest
from compare import normalize

from clicklens.operators.cohort import cohort_rejections
from clicklens.plans.inputs import ShopData
from clicklens.plans.duckdb_statements import VALID_ACTIONS
from clicklens.plans.reports import task_cohort, task_cohort_actions, task_profiles, task_session_report
from clicklens.schemas import REJECTION_REASONS, STEP_BUCKETS, VISIT_BUCKETS


def _profiles_in_range(data_dir, start, end):
    """Profiles from the valid actions filed within [start, end] (open when
    None), computed by DuckDB."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("user_visit_action", "user_info"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cond = ["TRUE"]
    if start is not None:
        cond.append(f"date >= DATE '{start}'")
    if end is not None:
        cond.append(f"date <= DATE '{end}'")
    sql = f"""
    WITH {VALID_ACTIONS},
    s AS (
      SELECT session_id, min(user_id) AS user_id,
             list_sort(list_distinct(list(search_keyword))) AS kws,
             list_sort(list_distinct(list(click_category_id))) AS cats,
             date_diff('second', min(action_time), max(action_time)) AS visit_length,
             count(*) AS step_length
      FROM valid_actions WHERE {' AND '.join(cond)} GROUP BY session_id
    )
    SELECT s.session_id, s.kws, s.cats, s.visit_length, s.step_length, u.age, u.professional, u.city, u.sex
    FROM s JOIN user_info u ON s.user_id = u.user_id
    """
    return con.execute(sql).fetchall()


def _reason(p, c):
    sid, kws, cats, _, _, age, prof, city, sex = p
    if c.start_age is not None and c.end_age is not None and not (age is not None and c.start_age <= age <= c.end_age):
        return "age"
    if c.professionals and prof not in c.professionals:
        return "professional"
    if c.cities and city not in c.cities:
        return "city"
    if c.sex and sex != c.sex:
        return "sex"
    if c.keywords and not set(kws) & set(c.keywords):
        return "keyword"
    if c.category_ids and not set(cats) & set(c.category_ids):
        return "category"
    return "passed"


def _ratio(n, total):
    return None if total == 0 else ((200 * n + total) // (2 * total)) / 100


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_every_task_report_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    data = ShopData(spark, data_dir)
    ids = [r.task_id for r in data.task_parameters().where("valid").collect()]
    assert ids
    for tid in ids:
        crit = data.require_criteria(tid)
        profiles = _profiles_in_range(data_dir, crit.start_date, crit.end_date)
        reasons = [_reason(p, crit) for p in profiles]
        expected = {r: reasons.count(r) for r in REJECTION_REASONS}
        got = {r.reason: r.session_count for r in cohort_rejections(task_profiles(data, crit), crit).collect()}
        assert got == expected, tid
        passed = [p for p, r in zip(profiles, reasons) if r == "passed"]
        assert {r.session_id for r in task_cohort(data, crit).collect()} == {p[0] for p in passed}
        report = task_session_report(data, crit).collect()[0].asDict()
        assert report["session_count"] == len(passed)
        for label, lo, hi in VISIT_BUCKETS:
            n = sum(1 for p in passed if p[3] >= lo and (hi is None or p[3] <= hi))
            assert report[f"visit_length_{label}_ratio"] == _ratio(n, len(passed))
        for label, lo, hi in STEP_BUCKETS:
            n = sum(1 for p in passed if p[4] >= lo and (hi is None or p[4] <= hi))
            assert report[f"step_length_{label}_ratio"] == _ratio(n, len(passed))


def test_cohort_actions_are_all_actions_of_the_cohorts_sessions(spark, small_dir):
    data, found = ShopData(spark, small_dir), 0
    actions = data.actions().collect()
    for row in data.task_parameters().where("valid").collect()[:6]:
        crit = data.require_criteria(row.task_id)
        sessions = {r.session_id for r in task_cohort(data, crit).collect()}
        low, high = crit.start_date, crit.end_date
        filed = [a for a in actions if (low is None or a.date and a.date >= low) and (high is None or a.date and a.date <= high)]
        wanted = [a for a in filed if a.session_id in sessions]
        assert normalize(task_cohort_actions(data, crit).collect()) == normalize(wanted)
        found += len(wanted)
    assert found
