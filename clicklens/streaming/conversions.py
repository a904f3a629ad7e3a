"""Ad clicks that a payment of the same user follows within a day, kept current on two streams.

Clicks and payments arrive as one stream. Each micro-batch meets what earlier ones left
open, stores the clicks that found their first payment, and hands on only what can still match:

* a click without payment, until payments are more than a day past it. Payments come in order, so the first one
  that follows a click is the earliest;
* a payment, until clicks are more than a day past it. Clicks come in the order in which the queue received them; one that
  is more than a day older than others received before it is late and may miss its payment.

What is open lies in two folders that take turns. A batch that is replayed after a failure finds the
state that it started from, writes the same rows again and so changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.config import materialize, prepare_session
from clicklens.operators.actions import normalize_actions, pay_actions
from clicklens.operators.attribution import first_payment_after
from clicklens.schemas import ACTION_LOG
from clicklens.streaming.ad_clicks import parse_clicks, stored_table

_CLICK = "kafka_partition int, msg_offset bigint, user_id bigint, ad_id bigint, event_time timestamp"
_OPEN = f"{_CLICK}, ingest_time timestamp, action_time timestamp"
_CLOCK = "clicked_until bigint, paid_until bigint"
_DAY = 24 * 3600 * 1_000_000
_MATCH = "kafka_partition int, msg_offset bigint, user_id bigint, ad_id bigint, click_time timestamp, pay_time timestamp"


def read_payment_stream(spark: SparkSession, data_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """The payments of the action log of a data folder (one file, or a folder that receives files in the order of
    their times), read as a stream."""
    reader = spark.readStream.schema(ACTION_LOG)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return pay_actions(normalize_actions(reader.parquet(f"{data_dir.rstrip('/')}/user_visit_action.parque[t]")))


def _extend(batch: DataFrame, batch_id: int, root: str) -> None:
    spark, day = batch.sparkSession, F.expr("INTERVAL 24 HOURS")
    before, after = (f"{root}/{{}}/turn={k % 2}" for k in (batch_id + 1, batch_id))
    earlier = stored_table(spark, before.format("open"), _OPEN) if batch_id else spark.createDataFrame([], _OPEN)
    clock = stored_table(spark, before.format("clock"), _CLOCK) if batch_id else spark.createDataFrame([], _CLOCK)
    rows = materialize(batch.unionByName(earlier))
    clicks = rows.where("event_time IS NOT NULL").dropDuplicates(["kafka_partition", "msg_offset"]).drop("action_time")
    payments = rows.where("action_time IS NOT NULL").select("user_id", "action_time").distinct()
    met = materialize(first_payment_after(clicks, payments, day))
    found = met.where("pay_time IS NOT NULL").withColumnRenamed("event_time", "click_time")
    found.select("kafka_partition", "msg_offset", "user_id", "ad_id", "click_time", "pay_time").write.mode("overwrite").parquet(f"{root}/matches/batch={batch_id}")
    # Only clicks received strictly before others make these late. Times are in microseconds.
    clicked, paid = F.unix_micros("event_time"), F.unix_micros("action_time")
    newest = rows.agg(F.max("ingest_time").alias("newest"))
    received_before = rows.join(F.broadcast(newest), F.col("ingest_time") < F.col("newest"), "left")
    seen = received_before.agg(F.max(F.when(F.col("newest").isNotNull(), clicked)).alias("clicked_until"), F.max(paid).alias("paid_until"))
    seen = materialize(clock.unionByName(seen).agg(*(F.max(c).alias(c) for c in seen.columns)))
    clicked_until, paid_until = (F.lit(t) for t in seen.first())
    still_open = met.where(F.col("pay_time").isNull() & F.coalesce(clicked + _DAY >= paid_until, F.lit(True)))
    ahead = payments.where(F.coalesce(paid + _DAY > clicked_until, F.lit(True)))
    left = still_open.drop("pay_time").unionByName(ahead, allowMissingColumns=True)
    left.write.mode("overwrite").parquet(after.format("open"))
    seen.write.mode("overwrite").parquet(after.format("clock"))


def run_conversions(spark: SparkSession, messages: DataFrame, payments: DataFrame, root: str) -> DataFrame:
    """Process everything available on both streams (queue messages and payments) and return all clicks
    that a payment followed: click_time and pay_time, the first such payment. A further call resumes from the checkpoint."""
    prepare_session(spark)
    clicks = parse_clicks(messages).select("kafka_partition", "msg_offset", "user_id", "ad_id", "event_time", "ingest_time")
    both = clicks.unionByName(payments.select("user_id", "action_time"), allowMissingColumns=True)
    writer = both.writeStream.foreachBatch(lambda batch, batch_id: _extend(batch, batch_id, root))
    writer.option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    # A click that was delivered again can be found again, with a payment that came later.
    every = stored_table(spark, f"{root}/matches", _MATCH)
    return every.groupBy("kafka_partition", "msg_offset", "user_id", "ad_id", "click_time").agg(F.min("pay_time").alias("pay_time"))
