"""End-to-end jobs: each reads the input tables, computes its report and stores
it in an output table under an output root, then returns the stored rows read
back. A rerun replaces the job's earlier rows (per task where the output is
per task) and never appends a second copy."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklens.config import materialize, output_root, prepare_session
from clicklens.operators import forecast
from clicklens.operators.actions import normalize_actions, quarantined_actions
from clicklens.operators.durations import SUMMARY_SCHEMA, duration_percentiles, duration_summaries
from clicklens.operators.recommendations import product_recommendations
from clicklens.operators.sampling import (
    sampled_session_actions,
    session_detail_rows,
    session_sample_rows,
)
from clicklens.operators.shoppers import city_top_products, product_funnel
from clicklens.operators.text import word_count
from clicklens.plans.inputs import ShopData, TaskError
from clicklens.plans.reports import (
    all_task_page_conversion,
    all_task_session_reports,
    task_category_sessions,
    task_page_conversion,
    task_sample,
    task_session_report,
    task_top_categories,
)
from clicklens.sinks.clustered import write_clustered
from clicklens.sinks.tables import (
    read_task_rows,
    replace_task_partitions,
    replace_task_rows,
    table_location,
)
from clicklens.sources.tables import read_typed_actions, scan_text
from clicklens.streaming.ad_clicks import click_log, distinct_clicks
from clicklens.streaming.blacklist import province_top_ads

SESSION_AGGREGATE_STAT = "session_aggregate_stat"
SESSION_RANDOM_EXTRACT = "session_random_extract"
SESSION_DETAIL = "session_detail"
TOP_CATEGORY = "top_category"
PAGE_CONVERSION_RATE = "page_conversion_rate"
ACTION_QUARANTINE = "action_quarantine"
REJECTED_TASKS = "rejected_tasks"
TYPED_ACTIONS = "actions"
WORD_COUNTS = "word_count"
TOP_CATEGORY_SESSION = "top_category_session"
REJECTED_PAGE_TASKS = "rejected_page_tasks"
CITY_TOP_PRODUCTS = "city_top_products"
PROVINCE_TOP_ADS = "province_top_ads"
DURATION_SUMMARIES = "duration_summaries"
CLUSTERED_ACTIONS = "clustered_actions"
PRODUCT_FUNNEL = "product_funnel"
PRODUCT_RECOMMENDATIONS = "product_recommendations"
PURCHASE_FORECAST = "purchase_forecast"
PURCHASE_MODEL = "purchase_model"


def _root(spark: SparkSession, out_root: str | None) -> str:
    return out_root.rstrip("/") if out_root else output_root(spark)


def _store_task(df: DataFrame, root: str, table: str, task_id: int) -> DataFrame:
    schema = df.schema
    replace_task_rows(df, root, table, task_id)
    return read_task_rows(df.sparkSession, root, table, T.StructType([f for f in schema.fields]), task_id)


def quarantine_for_task(data: ShopData, root: str, crit) -> None:
    """Invalid rows among those the task's job read, stored per task. Jobs
    that read the typed table rely on the ingest job's quarantine instead."""
    if data.typed_actions:
        return
    bad = data.quarantine(crit.start_date, crit.end_date)
    replace_task_rows(bad, root, ACTION_QUARANTINE, crit.task_id)


def action_log_ingest_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Validate and type the raw log; write valid actions partitioned by filing
    day and invalid rows (raw values plus reason) to a quarantine table.

    Both outputs are overwritten as a whole, so a rerun leaves one copy. The
    ``rebalance`` hint lets adaptive execution size the write tasks: a large
    day is split over several tasks and small ones are merged, instead of one
    task (and one file) per day or one file per day per input split."""
    data = ShopData(spark, data_dir)
    root = _root(spark, out_root)
    raw = data.raw_actions()
    typed = normalize_actions(raw)
    typed.hint("rebalance", "date").write.mode("overwrite").partitionBy("date").parquet(
        table_location(root, TYPED_ACTIONS)
    )
    quarantined_actions(raw).write.mode("overwrite").parquet(table_location(root, ACTION_QUARANTINE + "_all"))
    return read_typed_actions(spark, table_location(root, TYPED_ACTIONS))


def session_aggregate_job(
    spark: SparkSession, data_dir: str, task_id: int, out_root: str | None = None, typed_actions: str | None = None
) -> DataFrame:
    """Session report of one task, stored in ``session_aggregate_stat``."""
    data = ShopData(spark, data_dir, typed_actions)
    crit = data.require_criteria(task_id)
    root = _root(spark, out_root)
    quarantine_for_task(data, root, crit)
    return _store_task(task_session_report(data, crit), root, SESSION_AGGREGATE_STAT, crit.task_id)


def session_stats_all_tasks(
    spark: SparkSession, data_dir: str, out_root: str | None = None, typed_actions: str | None = None
) -> DataFrame:
    """Session reports of every session-type task in one run; tasks with
    invalid parameters are listed in ``rejected_tasks``."""
    data = ShopData(spark, data_dir, typed_actions)
    root = _root(spark, out_root)
    reports, rejected = all_task_session_reports(data)
    rejected.write.mode("overwrite").parquet(table_location(root, REJECTED_TASKS))
    reports = materialize(reports)
    replace_task_partitions(reports, root, SESSION_AGGREGATE_STAT)
    schema = T.StructType([f for f in reports.schema.fields])
    stored = read_task_rows(spark, root, SESSION_AGGREGATE_STAT, schema)
    ids = reports.select("task_id")
    return stored.join(ids, "task_id", "left_semi")


def session_random_extract_job(
    spark: SparkSession,
    data_dir: str,
    task_id: int,
    budget: int = 100,
    seed: int = 42,
    out_root: str | None = None,
    typed_actions: str | None = None,
) -> DataFrame:
    """Stratified sample of a task's date range, stored with the sampled
    sessions' actions.

    The sample is written first and read back for the detail join, so the
    roll-up behind it runs once and the join reads a small stored table."""
    data = ShopData(spark, data_dir, typed_actions)
    crit = data.require_criteria(task_id)
    root = _root(spark, out_root)
    sample_rows = session_sample_rows(task_sample(data, crit, budget, seed), crit.task_id)
    stored = _store_task(sample_rows, root, SESSION_RANDOM_EXTRACT, crit.task_id)
    sampled = sampled_session_actions(data.actions(crit.start_date, crit.end_date), stored)
    _store_task(session_detail_rows(sampled, crit.task_id), root, SESSION_DETAIL, crit.task_id)
    return stored


def top_category_job(
    spark: SparkSession, data_dir: str, task_id: int, out_root: str | None = None, typed_actions: str | None = None
) -> DataFrame:
    """Top ten categories of a task's cohort, stored in ``top_category``."""
    data = ShopData(spark, data_dir, typed_actions)
    crit = data.require_criteria(task_id)
    root = _root(spark, out_root)
    return _store_task(task_top_categories(data, crit, 10), root, TOP_CATEGORY, crit.task_id)


def page_conversion_job(
    spark: SparkSession, data_dir: str, task_id: int, out_root: str | None = None, typed_actions: str | None = None
) -> DataFrame:
    """One-step conversion along a task's target page flow over its dates,
    stored in ``page_conversion_rate``."""
    data = ShopData(spark, data_dir, typed_actions)
    crit = data.require_criteria(task_id)
    if not crit.target_page_flow or len(crit.target_page_flow) < 2:
        raise TaskError(f"task {task_id} has no target page flow of two or more pages")
    root = _root(spark, out_root)
    return _store_task(task_page_conversion(data, crit), root, PAGE_CONVERSION_RATE, crit.task_id)


def session_funnel_by_task(
    spark: SparkSession, data_dir: str, out_root: str | None = None, typed_actions: str | None = None
) -> DataFrame:
    """Page conversion of every page task in one run, stored in
    ``page_conversion_rate``; tasks without a usable flow are listed in
    ``rejected_page_tasks``."""
    root = _root(spark, out_root)
    rates, rejected = all_task_page_conversion(ShopData(spark, data_dir, typed_actions))
    rejected.write.mode("overwrite").parquet(table_location(root, REJECTED_PAGE_TASKS))
    rates = materialize(rates)
    replace_task_partitions(rates, root, PAGE_CONVERSION_RATE)
    stored = read_task_rows(spark, root, PAGE_CONVERSION_RATE, rates.schema)
    return stored.join(rates.select("task_id").distinct(), "task_id", "left_semi")


def top_category_sessions_job(
    spark: SparkSession, data_dir: str, task_id: int, out_root: str | None = None, typed_actions: str | None = None
) -> DataFrame:
    """The sessions that clicked most in each top category of a task's cohort,
    stored in ``top_category_session``."""
    data = ShopData(spark, data_dir, typed_actions)
    crit = data.require_criteria(task_id)
    root = _root(spark, out_root)
    return _store_task(task_category_sessions(data, crit), root, TOP_CATEGORY_SESSION, crit.task_id)


def _store_whole(df: DataFrame, root: str, table: str) -> DataFrame:
    path = table_location(root, table)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def city_top_products_job(
    spark: SparkSession, data_dir: str, out_root: str | None = None, typed_actions: str | None = None
) -> DataFrame:
    """The most clicked products of each request city, stored in ``city_top_products``."""
    data = ShopData(spark, data_dir, typed_actions)
    best = city_top_products(data.actions(), data.table("product_info"))
    return _store_whole(best, _root(spark, out_root), CITY_TOP_PRODUCTS)


def product_funnel_job(
    spark: SparkSession, data_dir: str, out_root: str | None = None, typed_actions: str | None = None
) -> DataFrame:
    """How many users clicked, then ordered, then paid for each product, stored in ``product_funnel``."""
    data = ShopData(spark, data_dir, typed_actions)
    return _store_whole(product_funnel(data.actions(), data.table("product_info")), _root(spark, out_root), PRODUCT_FUNNEL)


def product_recommendations_job(
    spark: SparkSession, data_dir: str, out_root: str | None = None, typed_actions: str | None = None
) -> DataFrame:
    """Ten products to recommend to each buyer, stored in ``product_recommendations``."""
    data = ShopData(spark, data_dir, typed_actions)
    best = product_recommendations(data.actions(), data.table("product_info"))
    return _store_whole(best, _root(spark, out_root), PRODUCT_RECOMMENDATIONS)


def purchase_forecast_job(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.datetime,
    days: int = 7,
    out_root: str | None = None,
    typed_actions: str | None = None,
) -> DataFrame:
    """How likely each user known at ``as_of`` pays within ``days`` days, beside
    who did according to the log. The forecast uses earlier actions only. It is stored
    in ``purchase_forecast`` and its model in ``purchase_model``, from where
    ``LogisticRegressionModel.load`` reads it for :func:`clicklens.operators.forecast.forecast`."""
    columns = ["user_id", "session_id", "action_time", "pay_category_ids"]
    actions = materialize(ShopData(spark, data_dir, typed_actions).actions().select(*columns))
    root = _root(spark, out_root)
    model = forecast.learn(actions, as_of, days)
    model.write().overwrite().save(table_location(root, PURCHASE_MODEL))
    users = forecast.with_payers(forecast.forecast(model, actions, as_of), actions, as_of, days)
    return _store_whole(users, root, PURCHASE_FORECAST)


def province_top_ads_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The most clicked ads per day and province without the clicks of
    blacklisted users, stored in ``province_top_ads``."""
    prepare_session(spark)
    best = province_top_ads(distinct_clicks(click_log(spark, data_dir)))
    return _store_whole(best, _root(spark, out_root), PROVINCE_TOP_ADS)


def rolling_session_report(spark: SparkSession, data_dir: str, days: int = 7, out_root: str | None = None) -> DataFrame:
    """Percentiles of session duration over the `days` days that end with each day that has
    sessions. The summaries are stored in ``duration_summaries``; :func:`duration_percentiles` answers
    any other range from them without the log."""
    path = table_location(_root(spark, out_root), DURATION_SUMMARIES)
    duration_summaries(ShopData(spark, data_dir).profiles()).write.mode("overwrite").parquet(path)
    stored = spark.read.schema(SUMMARY_SCHEMA).parquet(path)
    ends = stored.select("day").distinct()
    ranges = ends.select("day", F.date_sub("day", int(days) - 1).alias("first_day"), F.col("day").alias("last_day"))
    return duration_percentiles(stored, ranges)


def clustered_action_log(spark: SparkSession, data_dir: str, out_root: str | None = None, files: int = 100) -> DataFrame:
    """The typed log stored so that one session or user lies in few files (see
    :mod:`clicklens.sinks.clustered`), read back."""
    path = table_location(_root(spark, out_root), CLUSTERED_ACTIONS)
    return write_clustered(ShopData(spark, data_dir).actions(), path, files)


def word_count_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Word counts over document lines, stored in (and read back from) the
    ``word_count`` folder, replacing earlier output."""
    root = _root(spark, out_root)
    counts = word_count(scan_text(spark, data_dir), "line")
    path = table_location(root, WORD_COUNTS)
    counts.write.mode("overwrite").parquet(path)
    return spark.read.schema("word string, count bigint").parquet(path)
