"""Named queries over a data folder.

Each function takes ``(spark, data_dir)``, where ``data_dir`` holds one
``<table>.parquet`` per input table, applies the query's default parameters
and returns a DataFrame. Jobs that store output write under the output root
(see :mod:`clicklens.config`) and return the stored rows read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.config import materialize, output_root, prepare_session, source_tag
from clicklens.operators import actions as act
from clicklens.operators import cohort as coh
from clicklens.operators import attribution, keywords, products, shoppers
from clicklens.operators import sessions as ses
from clicklens.operators.packed import packed_session_lines
from clicklens.operators.text import word_count as count_words
from clicklens.plans import jobs
from clicklens.plans.inputs import ShopData
from clicklens.plans.reports import task_cohort, task_cohort_actions, task_profiles
from clicklens.sinks.tables import (
    export_csv_lines,
    read_csv_lines,
    read_task_rows,
    replace_task_rows,
    write_text_lines,
)
from clicklens.sources import packed as packed_source
from clicklens.sources import tables as src
from clicklens.streaming import ad_clicks, blacklist, conversions
from clicklens.streaming import visits as visit_stream

# Default parameters of the named queries.
DATE_RANGE = (dt.date(2025, 3, 10), dt.date(2025, 3, 20))
AS_OF = dt.date(2025, 3, 16)
FORECAST_FROM = dt.datetime(2025, 3, 24, tzinfo=dt.timezone.utc)
CUTOFF = dt.datetime(2025, 3, 15, 0, 0, 0, tzinfo=dt.timezone.utc)
AGE_RANGE = (20, 40)
PROFESSIONALS = ["engineer", "nurse"]
CITIES = ["Kelmora", "Marrow Bay", "São Tevo"]
KEYWORDS = ["yoga mat", "茶具套装"]
CATEGORY_IDS = [1, 2, 3]
SEX = "female"
PAGE_FLOW = [1, 2, 3, 4]
SAMPLE_BUDGET = 1000
SAMPLE_SEED = 42
DETAIL_TASK_ID = 1
LOOKUP_TASK_ID = 1


def _data(spark: SparkSession, data_dir: str) -> ShopData:
    return ShopData(spark, data_dir)


def _run_root(spark: SparkSession, data_dir: str, name: str) -> str:
    """Output folder of a query run, kept apart per input folder."""
    return f"{output_root(spark)}/{name}/{source_tag(data_dir)}"


# Scans ----------------------------------------------------------------------


def scan_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return src.scan_actions(spark, data_dir)


def scan_users(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return src.scan_users(spark, data_dir)


def scan_products(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return src.scan_products(spark, data_dir)


def scan_text(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return src.scan_text(spark, data_dir)


def task_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.task_lookup(_data(spark, data_dir).tasks(), LOOKUP_TASK_ID)


# Actions --------------------------------------------------------------------


def normalize_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid actions; the invalid rows are stored in the quarantine table."""
    data = _data(spark, data_dir)
    root = _run_root(spark, data_dir, "normalize_actions")
    data.quarantine().write.mode("overwrite").parquet(f"{root}/quarantine")
    return data.actions()


def actions_in_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data(spark, data_dir).actions(*DATE_RANGE)


def actions_by_session(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.actions_by_session(_data(spark, data_dir).actions())


def pay_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.pay_actions(_data(spark, data_dir).actions())


def calendar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.calendar_keys(_data(spark, data_dir).actions())


def recent_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    data = _data(spark, data_dir)
    return act.recent_actions(data.actions(AS_OF - dt.timedelta(days=1), AS_OF), AS_OF)


# Sessions and profiles ------------------------------------------------------


def session_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data(spark, data_dir).sessions()


def session_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data(spark, data_dir).profiles()


def session_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    return ses.session_recency(_data(spark, data_dir).sessions(), CUTOFF)


_FILTER_COLUMNS = ["session_id", "user_id", "age", "professional", "city", "sex", "start_time", "visit_length", "step_length"]


def filter_age_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return coh.filter_age_range(_data(spark, data_dir).profiles(), *AGE_RANGE).select(*_FILTER_COLUMNS)


def filter_in_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return coh.filter_in_list(_data(spark, data_dir).profiles(), PROFESSIONALS, CITIES).select(*_FILTER_COLUMNS)


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    return coh.filter_equals(_data(spark, data_dir).profiles(), SEX).select(*_FILTER_COLUMNS)


def filter_any_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return coh.filter_any_overlap(_data(spark, data_dir).profiles(), KEYWORDS, CATEGORY_IDS).select(
        "session_id", "user_id", "search_keywords", "click_category_ids", "start_time", "visit_length", "step_length"
    )


# Tasks and cohorts ----------------------------------------------------------


def task_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data(spark, data_dir).task_parameters()


def session_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    data = _data(spark, data_dir)
    return task_cohort(data, data.criteria())


def cohort_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    data = _data(spark, data_dir)
    return task_cohort_actions(data, data.criteria())


def cohort_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    data = _data(spark, data_dir)
    crit = data.criteria()
    if crit is None:
        return coh.reason_counts(data.profiles().where(F.lit(False)), F.lit("passed"), None)
    return coh.cohort_rejections(task_profiles(data, crit), crit)


# Session reports ------------------------------------------------------------


# Sampling -------------------------------------------------------------------


# Categories -----------------------------------------------------------------


# Pages, text, products --------------------------------------------------------


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return count_words(src.read_table(spark, data_dir, "documents"))


def product_status(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return products.product_status(src.read_table(spark, data_dir, "product_info"))


# Shoppers ---------------------------------------------------------------------


def search_keyword_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return shoppers.search_keyword_report(_data(spark, data_dir).actions())


def keyword_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return keywords.keyword_corrections(shoppers.keyword_searches(_data(spark, data_dir).actions()))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return shoppers.products_bought_together(_data(spark, data_dir).actions())


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return shoppers.user_retention(_data(spark, data_dir).actions())


# Session dumps --------------------------------------------------------------


def read_packed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return packed_source.read_packed_sessions(spark, data_dir)


def write_packed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the profiles as a packed text folder and returns the lines read
    back, keyed by the session id at the head of each line."""
    lines = packed_session_lines(_data(spark, data_dir).profiles())
    path = f"{_run_root(spark, data_dir, 'packed_sessions')}/lines"
    write_text_lines(lines, path)
    back = spark.read.text(path)
    head = F.substring_index(F.substring(F.col("value"), 2, 1 << 30), ",", 1)
    return back.select(head.alias("session_id"), "value")


def _dump_sessions_and_task(spark: SparkSession, data_dir: str):
    data = _data(spark, data_dir)
    return packed_source.read_packed_sessions(spark, data_dir), data.criteria()


def dump_cohort_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    dump, crit = _dump_sessions_and_task(spark, data_dir)
    if crit is None:
        return coh.reason_counts(dump.where(F.lit(False)), F.lit("passed"), None)
    return coh.cohort_rejections(dump, crit)


# Exports and sinks ----------------------------------------------------------


def export_text(spark: SparkSession, data_dir: str) -> DataFrame:
    users = _data(spark, data_dir).users()
    path = f"{_run_root(spark, data_dir, 'export_text')}/user_info"
    export_csv_lines(users, path, header=True)
    return read_csv_lines(spark, path, users.columns)


# Jobs -----------------------------------------------------------------------


def action_log_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.action_log_ingest_job(spark, data_dir, _run_root(spark, data_dir, "ingest"))


def clustered_action_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.clustered_action_log(spark, data_dir, _run_root(spark, data_dir, "clustered"))


def _first_task(data: ShopData, need_flow: bool = False, task_type: str | None = None) -> int:
    tasks = data.tasks() if task_type is None else data.tasks().where(F.col("task_type") == task_type)
    params = coh.task_parameters(tasks).where("valid")
    if need_flow:
        params = params.where(F.size("target_page_flow") >= 2)
    row = params.agg(F.min("task_id").alias("t")).collect()[0]
    if row["t"] is None:
        raise jobs.TaskError("no task with usable parameters")
    return int(row["t"])


def session_aggregate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    data = _data(spark, data_dir)
    return jobs.session_aggregate_job(spark, data_dir, _first_task(data), _run_root(spark, data_dir, "jobs"))


def session_stats_all_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.session_stats_all_tasks(spark, data_dir, _run_root(spark, data_dir, "all_tasks"))


def session_random_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    data = _data(spark, data_dir)
    return jobs.session_random_extract_job(spark, data_dir, _first_task(data), out_root=_run_root(spark, data_dir, "jobs"))


def top_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    data = _data(spark, data_dir)
    return jobs.top_category_job(spark, data_dir, _first_task(data), _run_root(spark, data_dir, "jobs"))


def page_conversion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    data = _data(spark, data_dir)
    return jobs.page_conversion_job(spark, data_dir, _first_task(data, need_flow=True), _run_root(spark, data_dir, "jobs"))


def session_funnel_by_task(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.session_funnel_by_task(spark, data_dir, _run_root(spark, data_dir, "all_tasks"))


def top_category_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    task = _first_task(_data(spark, data_dir), task_type="category")
    return jobs.top_category_sessions_job(spark, data_dir, task, _run_root(spark, data_dir, "jobs"))


def city_top_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.city_top_products_job(spark, data_dir, _run_root(spark, data_dir, "jobs"))


def product_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.product_funnel_job(spark, data_dir, _run_root(spark, data_dir, "jobs"))


def product_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.product_recommendations_job(spark, data_dir, _run_root(spark, data_dir, "jobs"))


def purchase_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.purchase_forecast_job(spark, data_dir, FORECAST_FROM, out_root=_run_root(spark, data_dir, "jobs"))


def province_top_ads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.province_top_ads_job(spark, data_dir, _run_root(spark, data_dir, "jobs"))


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return jobs.word_count_job(spark, data_dir, _run_root(spark, data_dir, "jobs"))


# Ad clicks --------------------------------------------------------------------


def _stream_root(spark: SparkSession, data_dir: str, name: str) -> str:
    """Folder of a stream's tables and checkpoint, its own for each input folder
    and version of the stored layout."""
    return f"{output_root(spark)}/{name}/v{ad_clicks.LAYOUT_VERSION}/{source_tag(data_dir)}"


def ad_click_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = ad_clicks.read_click_stream(spark, data_dir)
    return ad_clicks.run_click_parsing(spark, messages, _stream_root(spark, data_dir, "ad_click_stream"))


def ad_click_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = ad_clicks.read_click_stream(spark, data_dir)
    return ad_clicks.run_click_counts(spark, messages, _stream_root(spark, data_dir, "ad_click_stats"))


def ad_click_realtime_job(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = ad_clicks.read_click_stream(spark, data_dir)
    return ad_clicks.run_click_counts(spark, messages, _stream_root(spark, data_dir, "ad_click_realtime_job"))


def ad_click_sliding_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = ad_clicks.read_click_stream(spark, data_dir)
    root = _stream_root(spark, data_dir, "ad_click_sliding_stats")
    return ad_clicks.run_click_counts(spark, messages, root, sliding=True)


def ad_click_stats_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return ad_clicks.hourly_click_counts(ad_clicks.distinct_clicks(ad_clicks.click_log(spark, data_dir)))


def ad_unique_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return ad_clicks.unique_users_per_ad(ad_clicks.distinct_clicks(ad_clicks.click_log(spark, data_dir)))


def ad_click_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = ad_clicks.read_click_stream(spark, data_dir)
    return blacklist.run_blacklist(spark, messages, _stream_root(spark, data_dir, "ad_click_blacklist"))


def click_volume_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return ad_clicks.click_cube(ad_clicks.distinct_clicks(ad_clicks.click_log(spark, data_dir)))


def last_ad_before_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    payments = act.pay_actions(_data(spark, data_dir).actions())
    return attribution.last_ad_before_purchase(payments, ad_clicks.parse_clicks(ad_clicks.click_log(spark, data_dir)))


def orders_after_ad_click(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = ad_clicks.read_click_stream(spark, data_dir)
    payments = conversions.read_payment_stream(spark, data_dir)
    return conversions.run_conversions(spark, messages, payments, _stream_root(spark, data_dir, "orders_after_ad_click"))


# Visits -----------------------------------------------------------------------


def visits_by_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    log = visit_stream.read_action_stream(spark, f"{data_dir.rstrip('/')}/user_visit_action.parque[t]")
    return visit_stream.run_visits(spark, log, _run_root(spark, data_dir, "visits_by_gap"))


def rolling_session_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.rolling_session_report(spark, data_dir, out_root=_run_root(spark, data_dir, "jobs"))
