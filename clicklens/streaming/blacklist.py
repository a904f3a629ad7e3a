"""Users who click one ad more often on one day than a person would.

The blacklist is kept beside the stored clicks of the stream. Each micro-batch adds its clicks per
user, ad and day to a table partitioned by day, looks up the totals of the days it
touches, and lists the users that are over the limit for the first time. Counts only
rise, so a listed user stays listed, in whatever order the messages come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.config import materialize, prepare_session
from clicklens.functions.ranking import best_of_each
from clicklens.streaming.ad_clicks import start_clicks, stored_table

DAILY_LIMIT = 2
_DAILY = "user_id bigint, ad_id bigint, clicks bigint, day date, batch bigint"


def _daily_clicks(clicks: DataFrame) -> DataFrame:
    return clicks.groupBy("user_id", "ad_id", F.to_date("event_time").alias("day")).agg(F.count("*").alias("clicks"))


def _over_limit(daily: DataFrame, limit: int) -> DataFrame:
    totals = daily.groupBy("user_id", "ad_id", "day").agg(F.sum("clicks").alias("clicks"))
    return totals.where(F.col("clicks") > limit).select("user_id").distinct()


def frequent_clickers(clicks: DataFrame, limit: int = DAILY_LIMIT) -> DataFrame:
    """The users (user_id) who clicked one ad more than ``limit`` times on one
    UTC day, from distinct typed clicks."""
    return _over_limit(_daily_clicks(clicks), limit)


def run_blacklist(spark: SparkSession, messages: DataFrame, root: str, limit: int = DAILY_LIMIT) -> DataFrame:
    """Process everything available and return the users listed so far. A
    further call resumes from the checkpoint. Each limit needs a ``root`` of its own."""
    prepare_session(spark)

    def extend(clicks: DataFrame, batch_id: int, root: str) -> None:
        own = _daily_clicks(clicks).withColumn("batch", F.lit(batch_id))
        writer = own.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("day", "batch").parquet(f"{root}/daily_clicks")
        daily = stored_table(clicks.sparkSession, f"{root}/daily_clicks", _DAILY).where(F.col("batch") <= batch_id)
        touched = [r.day for r in daily.where(F.col("batch") == batch_id).select("day").distinct().collect()]
        listed = stored_table(clicks.sparkSession, f"{root}/blacklist", "user_id bigint, batch bigint")
        new = _over_limit(daily.where(F.col("day").isin(touched)), limit)
        new = new.join(listed.where(F.col("batch") < batch_id), "user_id", "left_anti")
        new.write.mode("overwrite").parquet(f"{root}/blacklist/batch={batch_id}")

    start_clicks(messages, root, follow_up=extend).awaitTermination()
    return stored_table(spark, f"{root}/blacklist", "user_id bigint")


def province_top_ads(clicks: DataFrame, limit: int = DAILY_LIMIT, k: int = 10) -> DataFrame:
    """The ``k`` most clicked ads per UTC day and province, without any click of
    a user who is over the limit on some day."""
    clicks = materialize(clicks.select("user_id", "province", "ad_id", "event_time"))
    counts = (
        clicks.join(frequent_clickers(clicks, limit), "user_id", "left_anti")
        .groupBy(F.to_date("event_time").alias("day"), "province", "ad_id")
        .agg(F.count("*").alias("clicks"))
    )
    best = best_of_each(counts, ["day", "province"], [F.desc("clicks"), F.asc("ad_id")], k)
    return best.select("day", "province", "rank", "ad_id", "clicks")
