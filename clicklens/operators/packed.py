"""Writer of packed session records, the dump format the session-dump reader
(``clicklens.sources.packed``) accepts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.parsing import format_time
from clicklens.sources.packed import PACKED_FIELDS


def _field_texts() -> dict:
    def as_text(c):
        return F.coalesce(c.cast("string"), F.lit(""))

    def as_list(c):
        return F.coalesce(F.array_join(F.transform(c, lambda v: v.cast("string")), ","), F.lit(""))

    return {
        "sessionid": as_text(F.col("session_id")),
        "searchKeywords": as_list(F.col("search_keywords")),
        "clickCategoryIds": as_list(F.col("click_category_ids")),
        "visitLength": as_text(F.col("visit_length")),
        "stepLength": as_text(F.col("step_length")),
        "startTime": as_text(format_time("start_time")),
        "age": as_text(F.col("age")),
        "professional": as_text(F.col("professional")),
        "city": as_text(F.col("city")),
        "sex": as_text(F.col("sex")),
    }


def packed_session_lines(profiles: DataFrame, overrides: dict[str, str] | None = None) -> DataFrame:
    """One ``(<id>,sessionid=..|searchKeywords=..|...)`` line per session.

    ``overrides`` replaces a field's value text for every line; unknown field
    names are ignored. A null value is written as empty text."""
    texts = _field_texts()
    for name, value in (overrides or {}).items():
        if name in texts:
            texts[name] = F.lit(str(value))
    parts = []
    for i, name in enumerate(PACKED_FIELDS):
        parts.append(F.lit(("" if i == 0 else "|") + name + "="))
        parts.append(texts[name])
    record = F.concat(*parts)
    value = F.concat(F.lit("("), F.coalesce(F.col("session_id"), F.lit("")), F.lit(","), record, F.lit(")"))
    return profiles.select("session_id", value.alias("value"))
