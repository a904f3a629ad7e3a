"""Task-level report plans: a task's cohort, its session report, its sample,
its category ranking and its page conversion, and the report of every task at
once. These are lazy DataFrames; :mod:`clicklens.plans.jobs` stores them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.config import materialize
from clicklens.functions.buckets import in_bucket
from clicklens.operators.categories import category_action_counts, top_categories, top_categories_by_task
from clicklens.operators.cohort import (
    TaskCriteria,
    cohort_actions,
    criteria_checks,
    session_cohort,
    task_parameters,
)
from clicklens.operators.date_ranges import in_part, makes_part, ranges_of_parts, session_parts
from clicklens.operators.pages import page_conversion, page_conversion_by_task
from clicklens.operators.sampling import sample_with_lists
from clicklens.operators.sessions import merge_session_partials, session_day_partials
from clicklens.operators.shoppers import category_top_sessions
from clicklens.operators.stats import ratios_from_counters, session_stat_ratios
from clicklens.plans.inputs import ShopData
from clicklens.schemas import PROFILE_COLUMNS, STEP_BUCKETS, VISIT_BUCKETS


def task_profiles(data: ShopData, crit: TaskCriteria) -> DataFrame:
    """Profiles built only from the valid actions within the task's dates."""
    return data.profiles(crit.start_date, crit.end_date)


def empty_cohort(data: ShopData) -> DataFrame:
    return data.profiles().where(F.lit(False)).select(F.lit(None).cast("bigint").alias("task_id"), *PROFILE_COLUMNS)


def task_cohort(data: ShopData, crit: TaskCriteria | None) -> DataFrame:
    if crit is None:
        return empty_cohort(data)
    return session_cohort(task_profiles(data, crit), crit)


def task_cohort_actions(data: ShopData, crit: TaskCriteria | None) -> DataFrame:
    if crit is None:
        return data.actions().where(F.lit(False))
    return cohort_actions(data.actions(crit.start_date, crit.end_date), task_cohort(data, crit))


def task_session_report(data: ShopData, crit: TaskCriteria) -> DataFrame:
    return session_stat_ratios(task_cohort(data, crit).drop("task_id"), crit.task_id)


def task_sample(data: ShopData, crit: TaskCriteria, budget: int, seed: int) -> DataFrame:
    """Stratified sample of the profiles in the task's dates (the other cohort
    criteria are not applied)."""
    return sample_with_lists(task_profiles(data, crit), data.actions(crit.start_date, crit.end_date), budget, seed)


def task_top_categories(data: ShopData, crit: TaskCriteria, k: int = 10) -> DataFrame:
    ranked = top_categories(category_action_counts(task_cohort_actions(data, crit)), k)
    return ranked.select(F.lit(crit.task_id).cast("bigint").alias("task_id"), "*")


def task_page_conversion(data: ShopData, crit: TaskCriteria) -> DataFrame:
    conv = page_conversion(data.actions(crit.start_date, crit.end_date), crit.target_page_flow)
    return conv.select(F.lit(crit.task_id).cast("bigint").alias("task_id"), "*")


def all_task_page_conversion(data: ShopData) -> tuple[DataFrame, DataFrame]:
    """(rates, rejected): the page conversion of every page task along its own
    flow and dates, and the tasks without a usable flow with the reason."""
    params = task_parameters(data.tasks().where(F.col("task_type") == "page"))
    reason = F.when(~F.col("valid"), "invalid parameters").when(
        F.coalesce(F.size("target_page_flow") < 2, F.lit(True)), "no page flow of two or more pages"
    )
    judged = params.withColumn("reason", reason)
    tasks = judged.where("reason IS NULL").select("task_id", "start_date", "end_date", "target_page_flow")
    return page_conversion_by_task(data.actions(), tasks), judged.where("reason IS NOT NULL").select("task_id", "reason")


def task_category_sessions(data: ShopData, crit: TaskCriteria, k: int = 10) -> DataFrame:
    """The sessions of the cohort that clicked most in each of its top categories."""
    columns = ["session_id", "click_category_id", "click_product_id", "order_category_ids", "pay_category_ids"]
    actions = materialize(task_cohort_actions(data, crit).select(*columns))
    best = category_top_sessions(actions, top_categories(category_action_counts(actions), 10), k)
    return best.select(F.lit(crit.task_id).cast("bigint").alias("task_id"), "*")


def _bucket_index(value, buckets):
    """Index of the bucket holding ``value``, or null when it is in none."""
    expr = None
    for i, (_, lo, hi) in enumerate(buckets):
        cond = in_bucket(value, lo, hi)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def _task_counters(tested: DataFrame) -> DataFrame:
    """Session total and bucket counts per task from rows carrying bucket
    indexes ``_vb``/``_sb``, one for each session of the task's cohort."""
    aggs = [F.count(F.lit(1)).alias("session_count")]
    aggs += [
        F.count_if(F.col(index) == F.lit(i)).alias(f"{measure}_length_{label}_count")
        for index, measure, buckets in (("_vb", "visit", VISIT_BUCKETS), ("_sb", "step", STEP_BUCKETS))
        for i, (label, _, _) in enumerate(buckets)
    ]
    return tested.groupBy("task_id").agg(*aggs)


def _passing(checks) -> Column:
    cond = F.lit(True)
    for _, check in checks:
        cond = cond & check
    return cond


def part_profiles(data: ShopData) -> DataFrame:
    """Session profiles of every part of every session (see :mod:`clicklens.operators.date_ranges`), from one
    pass over the log, with the buckets of duration and depth as ``_vb`` and ``_sb``."""
    session = Window.partitionBy("session_id")
    undated = F.max(F.col("date").isNull()).over(session)
    partials = session_day_partials(data.actions()).withColumn("parts", session_parts(F.collect_set("date").over(session), undated))
    kept = partials.withColumn("part", F.explode("parts")).where(in_part(F.col("date"), F.col("part"))).drop("parts", "date")
    attrs = data.users().select("user_id", "age", "professional", "city", "sex")
    return merge_session_partials(kept, ["part", "session_id"]).join(attrs, "user_id").select(
        "part",
        "session_id",
        "start_time",
        "age",
        "professional",
        "city",
        "sex",
        "search_keywords",
        "click_category_ids",
        _bucket_index(F.col("visit_length"), VISIT_BUCKETS).alias("_vb"),
        _bucket_index(F.col("step_length"), STEP_BUCKETS).alias("_sb"),
    )


def task_cohorts(profiles: DataFrame, params: DataFrame, columns: list[str]) -> DataFrame:
    """(task_id, *columns) for each session in the cohort of each task of ``params`` (valid task parameters).

    ``profiles`` are those of :func:`part_profiles`, written before. They are never shuffled: the tasks come to them.

    * Tasks with keyword or category criteria can only pass sessions that share a keyword (or, without keywords,
      a category) with them, so they meet these alone. Where several are shared, the first one counts.
    * The others meet the sessions of all parts that their date range makes."""
    crit_cols = ["start_age", "end_age", "professionals", "cities", "sex", "keywords", "category_ids"]
    tasks = materialize(params.select("task_id", "start_date", "end_date", *[F.col(c).alias(f"crit_{c}") for c in crit_cols]))
    passing = _passing(criteria_checks("crit_"))
    # The size of a null list is null or -1, depending on a setting.
    by_words = F.coalesce(F.size("crit_keywords") > 0, F.lit(False))
    by_categories = ~by_words & F.coalesce(F.size("crit_category_ids") > 0, F.lit(False))

    ranges = ranges_of_parts(profiles, tasks)
    same_range = F.col("start_date").eqNullSafe(F.col("_start")) & F.col("end_date").eqNullSafe(F.col("_end"))
    plain = tasks.where(~by_words & ~by_categories).withColumnsRenamed({"start_date": "_start", "end_date": "_end"})
    found = profiles.join(ranges, "part").join(plain, same_range).where(passing).select("task_id", *columns)
    in_range = makes_part(F.col("start_date"), F.col("end_date"), F.col("part"))
    for own, wanted, chosen in (("search_keywords", "crit_keywords", by_words), ("click_category_ids", "crit_category_ids", by_categories)):
        sessions = profiles.withColumn("_shared", F.explode(own))
        pairs = sessions.join(tasks.where(chosen).withColumn("_shared", F.explode(wanted)), "_shared").where(in_range & passing)
        first = F.col("_shared") == F.get(F.array_intersect(own, wanted), F.lit(0))
        found = found.unionAll(pairs.where(first).select("task_id", *columns))
    return found


def all_task_session_reports(data: ShopData, task_type: str = "session") -> tuple[DataFrame, DataFrame]:
    """Session reports of every task of a type, in one plan: (reports, rejected)."""
    params = task_parameters(data.tasks().where(F.col("task_type") == F.lit(task_type)))
    rejected = params.where(~F.col("valid")).select("task_id", F.lit("invalid parameters").alias("reason"))
    return session_reports(materialize(part_profiles(data)), params.where("valid")), rejected


def session_reports(profiles: DataFrame, params: DataFrame) -> DataFrame:
    """The session report of each task of ``params`` from the profiles of :func:`part_profiles`."""
    counters = _task_counters(task_cohorts(profiles, params, ["_vb", "_sb"]))
    filled = params.select("task_id").join(counters, "task_id", "left").fillna(0)
    return ratios_from_counters(filled, ["task_id"])


def top_categories_of_tasks(profiles: DataFrame, actions: DataFrame, params: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best categories of the cohort of each task of ``params``, from the profiles of :func:`part_profiles`.

    What a session did in each category is counted once and goes with its profile, so cohorts are added
    up where they are found and never meet the log."""
    numbers = ["click_count", "order_count", "pay_count"]
    counts = category_action_counts(actions, ("session_id", "date"))
    sessions = counts.groupBy("session_id").agg(F.collect_list(F.struct("date", "category_id", *numbers)).alias("counts"))
    # A user with repeated rows has several equal profiles; the session's actions count once.
    profiles = profiles.dropDuplicates(["session_id", "part", "age", "professional", "city", "sex"])
    counted = profiles.join(sessions, "session_id").withColumn("counts", F.filter("counts", lambda c: in_part(c["date"], F.col("part"))))
    found = task_cohorts(materialize(counted), params, ["counts"]).select("task_id", F.inline("counts"))
    return top_categories_by_task(found.groupBy("task_id", "category_id").agg(*[F.sum(n).alias(n) for n in numbers]), k)
