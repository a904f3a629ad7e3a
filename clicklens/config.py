"""Session settings and the shared folders jobs write to.

All time arithmetic in this package is UTC. Jobs call :func:`prepare_session`
before they build a plan so that day and hour keys, time formatting and the
parsing of log timestamps do not depend on the JVM's zone.

Output tables live under :func:`output_root`: the ``clicklens.output.dir``
setting when present, else Spark's warehouse folder. Lineage cuts and stream
checkpoints live under :func:`checkpoint_root`, which reads
``spark.checkpoint.dir`` from the session; only a local session may leave it out.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "clicklens.output.dir"

# Settings that make the plans behave the same on any cluster: UTC for all
# date and hour keys, and adaptive execution so that joins against tables
# whose size is only known at run time are broadcast when they turn out small
# and split when one key is hot.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def scale_settings(input_bytes: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Partition sizing for an input of ``input_bytes`` (the action log's
    stored size).

    Adaptive execution only merges shuffle partitions, never splits them, so
    the initial count must be large enough that each partition of the
    largest shuffle (the log keyed by session) fits comfortably in a task:
    about one partition per ``partition_bytes`` of input, which AQE then
    coalesces where a shuffle turns out smaller. File splits get the same
    target size."""
    partitions = max(1, -(-int(input_bytes) // int(partition_bytes)))
    size = f"{int(partition_bytes)}b"
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.files.maxPartitionBytes": size,
    }


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings every plan in this package relies on."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def _strip(path: str) -> str:
    return path.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder that holds the output tables of the jobs."""
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return _strip(root)


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for lineage cuts and stream checkpoints:
    ``spark.checkpoint.dir`` as the cluster names it. A local session that
    names none gets a folder under the output root; on a cluster that would be
    one machine's disk, so there the setting is required."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        root = f"{output_root(spark)}/_checkpoints"
    return _strip(root)


def materialize(df: DataFrame) -> DataFrame:
    """Write a frame that several branches or rounds read, and read it back.

    This cuts the frame's lineage: Spark would otherwise run its plan once per
    branch. The Parquet files lie under :func:`checkpoint_root`, so they
    outlive any executor; Spark removes them when the session's JVM ends."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/cut-{uuid.uuid4().hex}"
    df.write.parquet(path)
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(jvm_path)
    return spark.read.schema(df.schema).parquet(path)


def source_tag(path: str) -> str:
    """Short stable tag of an input location, used to keep the state of runs
    over different inputs apart (stream checkpoints, result tables)."""
    return hashlib.sha1(_strip(path).encode("utf-8")).hexdigest()[:12]
