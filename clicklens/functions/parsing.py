"""Strict parsing and formatting expressions.

Every parser here returns null instead of failing, and accepts only the exact
text layout it names: a lenient parser would roll 30 February over into March
or read ``05/03/2025`` as a date, which silently moves actions between days.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_LAYOUT = "yyyy-MM-dd HH:mm:ss"
_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_INTEGER_SHAPE = r"^[+-]?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_timestamp(c) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` read as a UTC time, else null.

    The layout is checked first; the cast then rejects impossible values (30
    February, hour 25). The zone is fixed by the text ("Z" suffix) rather than
    the session, so the same log line always names the same instant. A cast
    is several times cheaper per row than a pattern-driven parser."""
    c = _col(c)
    return F.when(c.rlike(_TIME_SHAPE), F.concat(c, F.lit("Z")).try_cast("timestamp"))


def strict_date(c) -> Column:
    """``yyyy-MM-dd`` read as a date, else null."""
    c = _col(c)
    return F.when(c.rlike(_DATE_SHAPE), c.try_cast("date"))


def strict_long(c) -> Column:
    """Decimal integer text as a 64-bit integer, else null (no fractions,
    exponents or inner spaces)."""
    c = _col(c)
    return F.when(c.rlike(_INTEGER_SHAPE), c.try_cast("bigint"))


def strict_int(c) -> Column:
    c = _col(c)
    return F.when(c.rlike(_INTEGER_SHAPE), c.try_cast("int"))


def id_list(c, trim: bool = True) -> Column:
    """Comma list text as ``array<bigint>``.

    Null stays null. Pieces are (optionally) trimmed of spaces; empty and
    non-integer pieces are dropped; order and repeats are kept."""
    c = _col(c)
    pieces = F.split(c, ",")
    if trim:
        pieces = F.transform(pieces, lambda p: F.trim(p))
    ints = F.filter(pieces, lambda p: p.rlike(_INTEGER_SHAPE))
    ids = F.filter(F.transform(ints, lambda p: p.try_cast("bigint")), lambda v: v.isNotNull())
    return F.when(c.isNotNull(), ids)


def text_list(c) -> Column:
    """Comma list text as ``array<string>`` with empty pieces dropped and no
    trimming; null stays null."""
    c = _col(c)
    return F.when(c.isNotNull(), F.filter(F.split(c, ","), lambda p: p != F.lit("")))


def join_list(c) -> Column:
    """An array written as comma-joined text; null or empty gives null."""
    c = _col(c)
    joined = F.array_join(F.transform(c, lambda v: v.cast("string")), ",")
    return F.when(F.size(c) > 0, joined)


def format_time(c) -> Column:
    """A timestamp written as ``yyyy-MM-dd HH:mm:ss`` (session zone, UTC in
    every plan of this package)."""
    return F.date_format(_col(c), TIME_LAYOUT)


def epoch_day(c) -> Column:
    """UTC calendar day of a timestamp, independent of the session zone."""
    secs = F.unix_seconds(_col(c))
    return F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int"))


def epoch_hour(c) -> Column:
    """UTC hour (0-23) of a timestamp, independent of the session zone."""
    secs = F.unix_seconds(_col(c))
    return (F.pmod(secs, F.lit(86400)) / F.lit(3600)).cast("int")


def half_up_ratio(count, total) -> Column:
    """``count / total`` rounded half-up to two decimals on the exact quotient.

    Computed in integer arithmetic, ``floor((200 c + n) / 2n) / 100``, so
    3/40 gives 0.08 and 29/200 gives 0.15 where binary doubles would round
    down. Null when ``total`` is 0 or null."""
    c = _col(count).cast("bigint")
    n = F.nullif(_col(total).cast("bigint"), F.lit(0))
    num = F.lit(200) * c + n
    den = F.lit(2) * n
    hundredths = (num - F.pmod(num, den)) / den
    return (hundredths / F.lit(100.0)).cast("double")


def sample_hash(seed: int, key) -> Column:
    """Lowercase hex MD5 of ``'<seed>:<key>'``: a repeatable, partition-
    independent draw order for sampling."""
    return F.md5(F.concat(F.lit(f"{int(seed)}:"), _col(key)))
