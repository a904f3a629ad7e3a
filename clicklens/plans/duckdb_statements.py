"""DuckDB statements that state exactly what some named queries return.

Each ``sql/<query>.sql`` file holds the final query of one named query, with
its default parameters, over the input tables registered as views under their
table names. It may use the shared definitions below (valid actions,
sessions, profiles); :func:`statements` prepends them, so every returned
statement is self-contained. The tests run these statements next to the Spark
queries and compare the results.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _id_list(col: str) -> str:
    pieces = f"list_transform(string_split({col}, ','), lambda p: trim(p))"
    ints = f"list_filter({pieces}, lambda p: regexp_full_match(p, '[+-]?[0-9]+'))"
    typed = f"list_filter(list_transform({ints}, lambda p: TRY_CAST(p AS BIGINT)), lambda v: v IS NOT NULL)"
    return f"CASE WHEN {col} IS NULL THEN NULL ELSE {typed} END"


# Valid actions: strict time and date parsing, id lists as BIGINT[].
VALID_ACTIONS = f"""
valid_actions AS (
  SELECT
    CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(date AS DATE) END AS date,
    user_id,
    session_id,
    page_id,
    TRY_STRPTIME(action_time, '%Y-%m-%d %H:%M:%S') AS action_time,
    NULLIF(search_keyword, '') AS search_keyword,
    click_category_id,
    click_product_id,
    {_id_list('order_category_ids')} AS order_category_ids,
    {_id_list('order_product_ids')} AS order_product_ids,
    {_id_list('pay_category_ids')} AS pay_category_ids,
    {_id_list('pay_product_ids')} AS pay_product_ids,
    city_id
  FROM user_visit_action
  WHERE session_id IS NOT NULL
    AND user_id IS NOT NULL
    AND regexp_full_match(action_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
    AND TRY_STRPTIME(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
)"""

# Sessions over all valid actions.
SESSIONS = """
sessions AS (
  SELECT
    session_id,
    min(user_id) AS user_id,
    list_sort(list_distinct(list(search_keyword))) AS search_keywords,
    list_sort(list_distinct(list(click_category_id))) AS click_category_ids,
    min(action_time) AS start_time,
    date_diff('second', min(action_time), max(action_time)) AS visit_length,
    count(*) AS step_length
  FROM valid_actions
  GROUP BY session_id
)"""

# Profiles: sessions of known users with their attributes.
PROFILES = """
profiles AS (
  SELECT s.*, u.age, u.professional, u.city, u.sex
  FROM sessions s JOIN user_info u ON s.user_id = u.user_id
)"""

# Strata and quotas of the stratified sample (budget 1000).
QUOTAS = """
strata AS (
  SELECT CAST(start_time AS DATE) AS day, CAST(hour(start_time) AS INTEGER) AS hour, count(*) AS hour_count
  FROM profiles GROUP BY 1, 2
),
strata_days AS (
  SELECT day, hour, hour_count,
         sum(hour_count) OVER (PARTITION BY day) AS day_count,
         (SELECT count(DISTINCT day) FROM strata) AS n_days
  FROM strata
),
quotas AS (
  SELECT day, hour, hour_count, CAST(day_count AS BIGINT) AS day_count,
         CAST(least(hour_count, floor((hour_count::DOUBLE / day_count::DOUBLE) * (1000 // n_days)::DOUBLE)) AS BIGINT) AS quota
  FROM strata_days
),
sample AS (
  SELECT p.session_id, q.day, q.hour, p.start_time, p.search_keywords, p.click_category_ids
  FROM (
    SELECT p.*, CAST(start_time AS DATE) AS day, CAST(hour(start_time) AS INTEGER) AS hour,
           row_number() OVER (PARTITION BY CAST(start_time AS DATE), hour(start_time)
                              ORDER BY md5('42:' || session_id), session_id) AS rn
    FROM profiles p
  ) p JOIN quotas q ON p.day = q.day AND p.hour = q.hour
  WHERE p.rn <= q.quota
)"""

FRAGMENTS = [VALID_ACTIONS, SESSIONS, PROFILES, QUOTAS]


def statement(body: str) -> str:
    """A query body with the shared definitions in front of it."""
    body = body.strip().rstrip(";")
    return "WITH " + ",".join(FRAGMENTS) + "\nSELECT * FROM (\n" + body + "\n) AS result"


def statements() -> dict[str, str]:
    """Query name -> self-contained DuckDB SQL text."""
    return {p.stem: statement(p.read_text(encoding="utf-8")) for p in sorted(SQL_DIR.glob("*.sql"))}
