"""Task criteria and cohort selection.

A task's ``task_param`` is lenient JSON: an object from keys to arrays of
strings, with single quotes and unquoted keys allowed. Only element 0 of each
array counts, and list criteria comma-join their values inside it.

Two forms of the cohort test exist:

* :class:`TaskCriteria` holds one task's decoded criteria as Python values.
  Its predicates are literals, so Catalyst folds away inactive criteria and
  pushes age, profession, city and sex filters below the user join into the
  user-table scan.
* :func:`criteria_checks` builds the same tests from criteria *columns*, for
  plans that evaluate many tasks at once by joining tasks to sessions.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.functions.parsing import strict_date, strict_int
from clicklens.schemas import REJECTION_REASONS

_JSON_OPTIONS = {"allowSingleQuotes": "true", "allowUnquotedFieldNames": "true"}
_INTEGER_SHAPE = r"^[+-]?[0-9]+\z"


def _first(params: Column, key: str) -> Column:
    """Element 0 of the array under ``key``; absent, ``[]`` and ``['']`` give null."""
    return F.nullif(F.get(F.try_element_at(params, F.lit(key)), 0), F.lit(""))


def _text_criterion(first: Column) -> Column:
    return F.array_distinct(F.filter(F.split(first, ","), lambda p: p != F.lit("")))


def _id_criterion(first: Column) -> Column:
    pieces = F.filter(F.split(first, ","), lambda p: p.rlike(_INTEGER_SHAPE))
    return F.array_distinct(F.filter(F.transform(pieces, lambda p: p.try_cast("bigint")), lambda v: v.isNotNull()))


def _decoded(text: Column, values: str) -> Column:
    """The task's JSON objects. In brackets, since the reader would otherwise
    stop after the first object and not see what follows."""
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<map<string,array<{values}>>>", _JSON_OPTIONS)


def task_parameters(tasks: DataFrame) -> DataFrame:
    """One row per task with its criteria decoded into typed columns.

    ``valid`` is false when ``task_param`` is null or not a single object of
    arrays of strings; then every criterion is null. A list criterion without
    usable pieces is an empty list, which selects nothing out."""
    typed = F.get(_decoded(F.col("task_param"), "variant"), 0)
    elements = F.flatten(F.map_values(typed))
    strings = F.forall(elements, lambda e: F.schema_of_variant(e) == "STRING")
    objects = _decoded(F.col("task_param"), "string")
    staged = tasks.select("task_id", F.when((F.size(objects) == 1) & strings, F.get(objects, 0)).alias("_p"))
    p = F.col("_p")
    return staged.select(
        "task_id",
        p.isNotNull().alias("valid"),
        strict_date(_first(p, "startDate")).alias("start_date"),
        strict_date(_first(p, "endDate")).alias("end_date"),
        strict_int(_first(p, "startAge")).alias("start_age"),
        strict_int(_first(p, "endAge")).alias("end_age"),
        _text_criterion(_first(p, "professionals")).alias("professionals"),
        _text_criterion(_first(p, "cities")).alias("cities"),
        _first(p, "sex").alias("sex"),
        _text_criterion(_first(p, "keywords")).alias("keywords"),
        _id_criterion(_first(p, "categoryIds")).alias("category_ids"),
        _id_criterion(_first(p, "targetPageFlow")).alias("target_page_flow"),
    )


@dataclass(frozen=True)
class TaskCriteria:
    """One task's decoded criteria. ``None`` (or an empty tuple) is inactive."""

    task_id: int
    valid: bool = True
    start_date: dt.date | None = None
    end_date: dt.date | None = None
    start_age: int | None = None
    end_age: int | None = None
    professionals: tuple[str, ...] | None = None
    cities: tuple[str, ...] | None = None
    sex: str | None = None
    keywords: tuple[str, ...] | None = None
    category_ids: tuple[int, ...] | None = None
    target_page_flow: tuple[int, ...] | None = None

    @classmethod
    def from_row(cls, row) -> TaskCriteria:
        d = row.asDict()

        def tup(v):
            return tuple(v) if v else None

        return cls(
            task_id=int(d["task_id"]),
            valid=bool(d["valid"]),
            start_date=d["start_date"],
            end_date=d["end_date"],
            start_age=d["start_age"],
            end_age=d["end_age"],
            professionals=tup(d["professionals"]),
            cities=tup(d["cities"]),
            sex=d["sex"] if d["sex"] else None,
            keywords=tup(d["keywords"]),
            category_ids=tup(d["category_ids"]),
            target_page_flow=tup(d["target_page_flow"]),
        )


def load_criteria(tasks: DataFrame, task_id: int) -> TaskCriteria | None:
    """Decoded criteria of one task, or None when the id is unknown.

    Fetches the single task row (``task_id`` is unique), so the criteria can
    be planned as literals."""
    rows = task_parameters(tasks.where(F.col("task_id") == F.lit(int(task_id)))).limit(2).collect()
    if not rows:
        return None
    if len(rows) > 1:
        raise ValueError(f"task id {task_id} is not unique")
    return TaskCriteria.from_row(rows[0])


# Row-level tests of one criterion. Each is a plain predicate that is null
# when the attribute is null, so in a filter a null attribute fails an active
# criterion, and equality and IN tests on user attributes reach the Parquet
# scan of the user table as pushed filters. Matching is exact (case, spaces,
# Unicode form).


def age_check(start_age, end_age) -> Column | None:
    if start_age is None or end_age is None:
        return None
    return F.col("age").between(F.lit(int(start_age)), F.lit(int(end_age)))


def in_list_check(column: str, values) -> Column | None:
    if not values:
        return None
    return F.col(column).isin(list(values))


def equals_check(column: str, value) -> Column | None:
    if value is None or value == "":
        return None
    return F.col(column) == F.lit(value)


def overlap_check(column: str, values, element_type: str) -> Column | None:
    if not values:
        return None
    wanted = F.array(*[F.lit(v) for v in values]).cast(f"array<{element_type}>")
    return F.arrays_overlap(F.col(column), wanted)


def literal_checks(c: TaskCriteria) -> list[tuple[str, Column | None]]:
    """(reason, pass test) pairs in cohort order; None marks an inactive one."""
    return [
        ("age", age_check(c.start_age, c.end_age)),
        ("professional", in_list_check("professional", c.professionals)),
        ("city", in_list_check("city", c.cities)),
        ("sex", equals_check("sex", c.sex)),
        ("keyword", overlap_check("search_keywords", c.keywords, "string")),
        ("category", overlap_check("click_category_ids", c.category_ids, "bigint")),
    ]


def criteria_checks(prefix: str = "crit_") -> list[tuple[str, Column]]:
    """The cohort tests with criteria taken from columns (``<prefix>start_age``
    and so on), for plans that test many tasks in one pass. An inactive
    criterion passes."""
    def col(name):
        return F.col(f"{prefix}{name}")

    age_active = col("start_age").isNotNull() & col("end_age").isNotNull()
    age = ~age_active | F.coalesce(F.col("age").between(col("start_age"), col("end_age")), F.lit(False))

    def in_list(attr, crit):
        return (F.coalesce(F.size(col(crit)), F.lit(0)) <= 0) | F.coalesce(F.array_contains(col(crit), F.col(attr)), F.lit(False))

    def overlap(lst, crit):
        return (F.coalesce(F.size(col(crit)), F.lit(0)) <= 0) | F.coalesce(F.arrays_overlap(F.col(lst), col(crit)), F.lit(False))

    sex = col("sex").isNull() | F.coalesce(F.col("sex") == col("sex"), F.lit(False))
    return [
        ("age", age),
        ("professional", in_list("professional", "professionals")),
        ("city", in_list("city", "cities")),
        ("sex", sex),
        ("keyword", overlap("search_keywords", "keywords")),
        ("category", overlap("click_category_ids", "category_ids")),
    ]


def _all(checks) -> Column:
    cond = F.lit(True)
    for _, check in checks:
        if check is not None:
            cond = cond & check
    return cond


def filter_age_range(profiles: DataFrame, start_age=None, end_age=None) -> DataFrame:
    check = age_check(start_age, end_age)
    return profiles if check is None else profiles.where(check)


def filter_in_list(profiles: DataFrame, professionals=None, cities=None) -> DataFrame:
    return profiles.where(_all([("p", in_list_check("professional", professionals)), ("c", in_list_check("city", cities))]))


def filter_equals(profiles: DataFrame, sex=None) -> DataFrame:
    check = equals_check("sex", sex)
    return profiles if check is None else profiles.where(check)


def filter_any_overlap(profiles: DataFrame, keywords=None, category_ids=None) -> DataFrame:
    return profiles.where(
        _all(
            [
                ("k", overlap_check("search_keywords", keywords, "string")),
                ("c", overlap_check("click_category_ids", category_ids, "bigint")),
            ]
        )
    )


def session_cohort(profiles: DataFrame, criteria: TaskCriteria) -> DataFrame:
    """Profiles that pass every active criterion, tagged with the task id.

    ``profiles`` must already be restricted to the task's date range."""
    return profiles.where(_all(literal_checks(criteria))).select(
        F.lit(criteria.task_id).cast("bigint").alias("task_id"), "*"
    )


def rejection_reason(checks) -> Column:
    """First failed criterion in cohort order, else 'passed'."""
    reason = None
    for name, check in checks:
        if check is None:
            continue
        failed = ~F.coalesce(check, F.lit(False))
        reason = F.when(failed, F.lit(name)) if reason is None else reason.when(failed, F.lit(name))
    return F.lit("passed") if reason is None else reason.otherwise(F.lit("passed"))


def reason_counts(df: DataFrame, reason: Column, task_id: int) -> DataFrame:
    """Always seven rows (one per reason, zeros kept), from one aggregate."""
    counts = df.select(reason.alias("_r")).agg(
        *[F.count_if(F.col("_r") == F.lit(r)).alias(r) for r in REJECTION_REASONS]
    )
    rows = F.array(*[F.struct(F.lit(r).alias("reason"), F.col(r).alias("session_count")) for r in REJECTION_REASONS])
    return counts.select(F.inline(rows)).select(
        F.lit(task_id).cast("bigint").alias("task_id"), "reason", F.col("session_count").cast("bigint")
    )


def cohort_rejections(profiles: DataFrame, criteria: TaskCriteria) -> DataFrame:
    """Profiles counted by the first criterion they fail, and those passing."""
    return reason_counts(profiles, rejection_reason(literal_checks(criteria)), criteria.task_id)


def cohort_actions(actions: DataFrame, cohort: DataFrame) -> DataFrame:
    """Actions of the cohort's sessions; a semi join keeps only action columns
    and never repeats an action."""
    return actions.join(cohort.select("session_id"), "session_id", "left_semi").select(*actions.columns)
