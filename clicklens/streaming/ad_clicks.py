"""Ad-click stream: parsing, de-duplication and windowed click counts.

Messages arrive from a queue as ``<epoch ms> <province> <city> <user_id>
<ad_id>``. A message's identity is its (queue partition, offset); redelivered
copies are identical rows and are dropped. Malformed messages, among them those
with a time that no timestamp can hold, are set aside with their raw text.

Each micro-batch writes its typed clicks, its malformed messages and its counts
to partitions of its own. A batch that is replayed after a failure replaces
exactly these, and restarts resume from the checkpoint, so no click is lost or
counted twice. No watermark decides about a message: however late
it comes, it is counted. Copies are recognised by a look at the stored clicks of the same
offset range. Counts of all batches are added up when the result table is read.

Every function that parses takes any DataFrame with the queue columns
(``value, kafka_partition, msg_offset, ingest_time``), batch or streaming, so
a Kafka source and a file source plug in the same way.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clicklens.config import materialize, prepare_session
from clicklens.schemas import AD_CLICK_LOG
from clicklens.sources.tables import read_table

_MESSAGE_SHAPE = r"^[+-]?[0-9]+ [^ \t]+ [^ \t]+ [+-]?[0-9]+ [+-]?[0-9]+\z"
#: Epoch milliseconds of the years 1 to 9999, which timestamps can hold.
TIME_RANGE = (-62_135_596_800_000, 253_402_300_799_999)
WINDOW = "1 hour"
SLIDE = "10 minutes"
#: Offsets of one queue partition whose clicks are stored together.
OFFSET_RANGE = 1_000_000
#: Version of the stored layout; a change starts new folders.
LAYOUT_VERSION = 3
CLICK_SCHEMA = (
    "kafka_partition int, msg_offset bigint, ingest_time timestamp, event_time timestamp, "
    "province string, city string, user_id bigint, ad_id bigint"
)
COUNT_SCHEMA = "window_start timestamp, window_end timestamp, province string, city string, ad_id bigint, clicks bigint"


def _fields() -> list[Column]:
    parts = F.split(F.col("value"), " ")
    return [
        F.get(parts, 0).try_cast("bigint").alias("_ms"),
        F.get(parts, 1).alias("province"),
        F.get(parts, 2).alias("city"),
        F.get(parts, 3).try_cast("bigint").alias("user_id"),
        F.get(parts, 4).try_cast("bigint").alias("ad_id"),
    ]


def _well_formed() -> Column:
    return (
        F.col("value").isNotNull()
        & F.col("value").rlike(_MESSAGE_SHAPE)
        & F.col("_ms").between(*TIME_RANGE)
        & F.col("user_id").isNotNull()
        & F.col("ad_id").isNotNull()
    )


def _staged(messages: DataFrame) -> DataFrame:
    return messages.select("kafka_partition", "msg_offset", "ingest_time", "value", *_fields())


def parse_clicks(messages: DataFrame) -> DataFrame:
    """Typed clicks of the well-formed messages (copies not yet removed)."""
    return (
        _staged(messages)
        .where(_well_formed())
        .select(
            "kafka_partition",
            "msg_offset",
            "ingest_time",
            F.timestamp_millis(F.col("_ms")).alias("event_time"),
            "province",
            "city",
            "user_id",
            "ad_id",
        )
    )


def malformed_messages(messages: DataFrame) -> DataFrame:
    """Messages that do not parse, with their raw text."""
    return _staged(messages).where(~F.coalesce(_well_formed(), F.lit(False))).select(
        "kafka_partition", "msg_offset", "ingest_time", "value"
    )


def distinct_clicks(messages: DataFrame) -> DataFrame:
    """Typed clicks, one per (partition, offset), for batch input."""
    return parse_clicks(messages).dropDuplicates(["kafka_partition", "msg_offset"])


def _window_counts(clicks: DataFrame, window: Column) -> DataFrame:
    return (
        clicks.groupBy(window.alias("w"), "province", "city", "ad_id")
        .agg(F.count(F.lit(1)).alias("clicks"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "province",
            "city",
            "ad_id",
            "clicks",
        )
    )


def hourly_click_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per one-hour tumbling event-time window, province, city and ad."""
    return _window_counts(clicks, F.window("event_time", WINDOW))


def sliding_click_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per one-hour window starting every ten minutes."""
    return _window_counts(clicks, F.window("event_time", WINDOW, SLIDE))


def unique_users_per_ad(clicks: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per hour window and ad: exact clicks and a HyperLogLog++ estimate of
    distinct users (fixed-size sketches merged across tasks).

    A relative standard deviation of 2% keeps 95% of estimates within about
    4% while each group's sketch stays at 4,096 registers; small groups are
    counted almost exactly by the sketch's linear-counting range."""
    return (
        clicks.groupBy(F.window("event_time", WINDOW).alias("w"), "ad_id")
        .agg(F.count(F.lit(1)).alias("clicks"), F.approx_count_distinct("user_id", rsd).alias("users"))
        .select(
            F.col("w.start").alias("window_start"),
            "ad_id",
            F.col("clicks").cast("bigint"),
            F.col("users").cast("bigint"),
        )
    )


#: Counts that one task of the cube multiplies, about.
CUBE_ROWS = 50_000


def click_cube(clicks: DataFrame) -> DataFrame:
    """Clicks and distinct users for every combination of day, province, city and
    ad, with all subtotals; null stands for all values of a column.

    Clicks are first counted per combination and user, so that the sixteen
    groupings multiply these counts and not the clicks. Each count becomes sixteen
    rows in the memory of its task, so a task gets a bounded number of them."""
    keys = ["day", "province", "city", "ad_id"]
    counts = clicks.groupBy(F.to_date("event_time").alias("day"), *keys[1:], "user_id").agg(F.count("*").alias("clicks"))
    counts = materialize(counts)
    dealt = counts.repartition(1 + counts.count() // CUBE_ROWS, *keys, "user_id")
    cube = dealt.cube(*keys).agg(F.sum("clicks").alias("clicks"), F.count_distinct("user_id").alias("users"))
    # The grand total of an empty log is a row without clicks.
    return cube.where("clicks > 0")


# Streaming ------------------------------------------------------------------


def read_click_stream(spark: SparkSession, data_dir: str, files_per_trigger: int = 64) -> DataFrame:
    """The ``ad_click_log`` table of a data folder read as a stream, at most
    ``files_per_trigger`` files in a batch.

    The table can be one file or a folder that receives part files. The file source
    takes a lone file only by a pattern, hence the bracket."""
    return read_click_folder(spark, f"{data_dir.rstrip('/')}/ad_click_log.parque[t]", files_per_trigger)


def read_click_folder(spark: SparkSession, path: str, files_per_trigger: int = 64) -> DataFrame:
    """A folder that receives Parquet files of queue messages, read as a
    stream (each new file is picked up once)."""
    return spark.readStream.schema(AD_CLICK_LOG).option("maxFilesPerTrigger", files_per_trigger).parquet(path)


def stored_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table of the stream as it stands, with the columns of ``schema``; without rows before its first write."""
    try:
        found = spark.read.schema(schema).parquet(path)
        return found.select([c for c in found.columns if c in T.StructType.fromDDL(schema).names])
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def _store_clicks(batch: DataFrame, batch_id: int, root: str) -> None:
    """Write the batch's clicks but for copies of earlier ones. Only offset
    ranges that occur in the batch are searched for these."""
    spark = batch.sparkSession
    part = F.concat_ws("-", "kafka_partition", F.floor(F.col("msg_offset") / OFFSET_RANGE)).alias("range")
    clicks = distinct_clicks(batch).select("*", part)
    ranges = [r.range for r in batch.select(part).distinct().collect()]
    earlier = stored_table(spark, f"{root}/clicks", f"{CLICK_SCHEMA}, range string, batch bigint")
    earlier = earlier.where(F.col("range").isin(ranges) & (F.col("batch") < batch_id))
    new = clicks.join(earlier, ["kafka_partition", "msg_offset"], "left_anti").withColumn("batch", F.lit(batch_id))
    (
        new.hint("rebalance", "range")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("range", "batch")
        .parquet(f"{root}/clicks")
    )


def _batch_writer(
    root: str,
    counts: Callable[[DataFrame], DataFrame] | None,
    follow_up: Callable[[DataFrame, int, str], None] | None = None,
) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        _store_clicks(batch, batch_id, root)
        malformed_messages(batch).write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch_id}")
        stored = stored_table(batch.sparkSession, f"{root}/clicks", f"{CLICK_SCHEMA}, range string, batch bigint")
        own = stored.where(F.col("batch") == batch_id)
        if counts is not None:
            counts(own).write.mode("overwrite").parquet(f"{root}/counts/batch={batch_id}")
        if follow_up is not None:
            follow_up(own, batch_id, root)

    return write


def start_clicks(
    messages: DataFrame,
    root: str,
    counts: Callable[[DataFrame], DataFrame] | None = None,
    available_now: bool = True,
    follow_up: Callable[[DataFrame, int, str], None] | None = None,
) -> StreamingQuery:
    """Start the stream that keeps the tables under ``root`` current: clicks,
    quarantine and, with a function such as :func:`hourly_click_counts`, counts. The
    checkpoint lies beside them, since it is only right for these tables.
    ``follow_up(clicks, batch_id, root)`` can keep further tables; it gets the batch's new clicks
    and must give the same result when a batch is replayed.
    With ``available_now`` it processes what is available and stops."""
    writer = messages.writeStream.foreachBatch(_batch_writer(root, counts, follow_up)).option("checkpointLocation", f"{root}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_clicks(spark: SparkSession, root: str) -> DataFrame:
    """All typed clicks stored so far."""
    return stored_table(spark, f"{root}/clicks", CLICK_SCHEMA)


def quarantined_messages(spark: SparkSession, root: str) -> DataFrame:
    """All malformed messages so far."""
    return stored_table(spark, f"{root}/quarantine", "kafka_partition int, msg_offset bigint, ingest_time timestamp, value string")


def current_counts(spark: SparkSession, root: str) -> DataFrame:
    """The result table as it stands: the counts of all batches added up."""
    batches = stored_table(spark, f"{root}/counts", COUNT_SCHEMA)
    return batches.groupBy("window_start", "window_end", "province", "city", "ad_id").agg(F.sum("clicks").alias("clicks"))


def run_click_counts(spark: SparkSession, messages: DataFrame, root: str, sliding: bool = False) -> DataFrame:
    """Process everything available and return the current result table. Safe to call again: it resumes from the checkpoint
    and counts only new messages."""
    prepare_session(spark)
    start_clicks(messages, root, sliding_click_counts if sliding else hourly_click_counts).awaitTermination()
    return current_counts(spark, root)


def run_click_parsing(spark: SparkSession, messages: DataFrame, root: str) -> DataFrame:
    """Process everything available and return the typed, de-duplicated clicks stored so far."""
    prepare_session(spark)
    start_clicks(messages, root).awaitTermination()
    return current_clicks(spark, root)


def click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``ad_click_log`` table of a data folder as a batch."""
    return read_table(spark, data_dir, "ad_click_log")
