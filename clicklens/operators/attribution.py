"""Which ad click led to a payment: as-of joins by user and time.

Clicks and payments of a user are merged into one order of time, in which each row
looks back for the last one of the other kind. No pairs are built, so the work grows with the
number of rows even for a user who has a large share of them. Such a user's rows are also cut
into slices of time. A small table carries what each slice inherits from the slices before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.config import materialize

SLICE_SECONDS = 3600


def with_last_before(events: DataFrame, slice_length: int) -> DataFrame:
    """Adds `last` to events (user_id, at, mark, ...): the greatest non-null `mark` among
    the user's rows with a smaller `at`, a whole number. Marks are in the order of `at`.

    One task orders the rows of one user in one slice of `slice_length`. `events` is read twice."""
    slice_ = (F.col("at") - F.pmod("at", F.lit(int(slice_length)))).alias("slice")
    marks = events.groupBy("user_id", slice_).agg(F.max("mark").alias("mark"))
    earlier = Window.partitionBy("user_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    inherited = marks.select("user_id", "slice", F.max("mark").over(earlier).alias("mark")).where("mark IS NOT NULL")
    # What a slice inherits stands in it as one more row, just before its first moment.
    inherited = inherited.withColumns({"at": F.col("slice") - 1, "inherited": F.lit(True)})
    rows = events.select("*", slice_, F.lit(False).alias("inherited")).unionByName(inherited, allowMissingColumns=True)
    before = Window.partitionBy("user_id", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("last", F.max("mark").over(before)).where("NOT inherited").drop("slice", "inherited")


def last_ad_before_purchase(payments: DataFrame, clicks: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Every payment with the ad that its user clicked last before it, however long ago: the latest
    click that is earlier than the payment, and of several at that moment the lowest ad_id.
    Payments without an earlier click have no ad."""
    payment = F.struct("session_id", "action_time")
    clicked = clicks.select(
        "user_id", F.unix_micros("event_time").alias("at"),
        F.struct("event_time", (-F.col("ad_id")).alias("ad")).alias("mark"), F.lit(None).cast("struct<session_id:string,action_time:timestamp>").alias("payment"),
    )
    paid = payments.select("user_id", F.unix_micros("action_time").alias("at"), F.lit(None).cast(clicked.schema["mark"].dataType).alias("mark"), payment.alias("payment"))
    events = with_last_before(materialize(clicked.unionByName(paid)), slice_seconds * 1_000_000)
    return events.where("payment IS NOT NULL").select(
        "user_id", "payment.session_id", "payment.action_time", (-F.col("last.ad")).alias("ad_id"), F.col("last.event_time").alias("click_time")
    )


def first_payment_after(clicks: DataFrame, payments: DataFrame, within: Column, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """`clicks` with `pay_time`, the time of the user's first payment after event_time and at most `within` (an
    interval) later; null where there is none. It looks back in reversed time."""
    clicked = clicks.select("user_id", (-F.unix_micros("event_time")).alias("at"), F.lit(None).cast("bigint").alias("mark"), F.struct(*clicks.columns).alias("click"))
    back = -F.unix_micros("action_time")
    paid = payments.select("user_id", back.alias("at"), back.alias("mark"))
    events = with_last_before(clicked.unionByName(paid, allowMissingColumns=True), slice_seconds * 1_000_000)
    pay_time = F.timestamp_micros(-F.col("last"))
    in_time = F.when(pay_time <= F.col("click.event_time") + within, pay_time)
    return events.where("click IS NOT NULL").select("click.*", in_time.alias("pay_time"))
