"""Declared schemas of the input tables and the session buckets.

Inputs are always read with these schemas; nothing is inferred, so a renamed
or retyped column fails loudly instead of silently changing a report.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The raw action log, one row per logged user action, as the site files it.
ACTION_LOG = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("action_time", T.StringType()),
        T.StructField("search_keyword", T.StringType()),
        T.StructField("click_category_id", T.LongType()),
        T.StructField("click_product_id", T.LongType()),
        T.StructField("order_category_ids", T.StringType()),
        T.StructField("order_product_ids", T.StringType()),
        T.StructField("pay_category_ids", T.StringType()),
        T.StructField("pay_product_ids", T.StringType()),
        T.StructField("city_id", T.LongType()),
    ]
)

USERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("professional", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("sex", T.StringType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("extend_info", T.StringType()),
    ]
)

TASKS = T.StructType(
    [
        T.StructField("task_id", T.LongType()),
        T.StructField("task_name", T.StringType()),
        T.StructField("create_time", T.StringType()),
        T.StructField("start_time", T.StringType()),
        T.StructField("finish_time", T.StringType()),
        T.StructField("task_type", T.StringType()),
        T.StructField("task_status", T.StringType()),
        T.StructField("task_param", T.StringType()),
    ]
)

AD_CLICK_LOG = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("topic", T.StringType()),
        T.StructField("ingest_time", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

SESSION_DUMP = T.StructType([T.StructField("value", T.StringType())])

DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "user_visit_action": ACTION_LOG,
    "user_info": USERS,
    "product_info": PRODUCTS,
    "analysis_task": TASKS,
    "ad_click_log": AD_CLICK_LOG,
    "session_dump": SESSION_DUMP,
    "documents": DOCUMENTS,
}

# Column order of a typed ("valid") action.
ACTION_COLUMNS = [
    "date",
    "user_id",
    "session_id",
    "page_id",
    "action_time",
    "search_keyword",
    "click_category_id",
    "click_product_id",
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
    "city_id",
]

# The typed action table (valid actions), as the ingest job stores it.
TYPED_ACTIONS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("action_time", T.TimestampType()),
        T.StructField("search_keyword", T.StringType()),
        T.StructField("click_category_id", T.LongType()),
        T.StructField("click_product_id", T.LongType()),
        T.StructField("order_category_ids", T.ArrayType(T.LongType())),
        T.StructField("order_product_ids", T.ArrayType(T.LongType())),
        T.StructField("pay_category_ids", T.ArrayType(T.LongType())),
        T.StructField("pay_product_ids", T.ArrayType(T.LongType())),
        T.StructField("city_id", T.LongType()),
    ]
)

ID_LIST_COLUMNS = [
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
]

SESSION_COLUMNS = [
    "session_id",
    "user_id",
    "search_keywords",
    "click_category_ids",
    "start_time",
    "visit_length",
    "step_length",
]

USER_ATTRIBUTES = ["age", "professional", "city", "sex"]

PROFILE_COLUMNS = SESSION_COLUMNS + USER_ATTRIBUTES

# Session duration buckets: label, lowest and highest visit length in seconds
# (inclusive; None means open). A zero-second session is in none of them.
VISIT_BUCKETS = [
    ("1s_3s", 1, 3),
    ("4s_6s", 4, 6),
    ("7s_9s", 7, 9),
    ("10s_30s", 10, 30),
    ("30s_60s", 31, 60),
    ("1m_3m", 61, 180),
    ("3m_10m", 181, 600),
    ("10m_30m", 601, 1800),
    ("30m", 1801, None),
]

# Session depth buckets: label, lowest and highest number of actions.
STEP_BUCKETS = [
    ("1_3", 1, 3),
    ("4_6", 4, 6),
    ("7_9", 7, 9),
    ("10_30", 10, 30),
    ("30_60", 31, 60),
    ("60", 61, None),
]

# Cohort criteria in the order a session is tested against them.
REJECTION_REASONS = ["age", "professional", "city", "sex", "keyword", "category", "passed"]
