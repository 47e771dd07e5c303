"""Default Spark settings for the jobs, and ``SparkSession`` helpers."""

import math
from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Late messages are never dropped, so streaming state is unbounded and is kept on disk in RocksDB.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Spark sizes tasks by compressed bytes. A row takes 10 to 20 bytes compressed but about 200 in a
# sort or aggregation, so with the defaults each task would hold millions of rows in memory.
TASK_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
}

# With a fixed shuffle partition count, task size grows with the table. Instead, shuffles start
# with one partition per this many bytes of Parquet (about 500,000 rows).
_BYTES_PER_PARTITION = 8 * 2**20
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_TUNED_PARTITIONS_KEY = "spark.tallyhouse.fittedPartitions"

PARQUET_CODEC_KEY = "spark.sql.parquet.compression.codec"

# For jobs that write a large table more than once.
COMPRESSION_SETTINGS = {PARQUET_CODEC_KEY: "zstd"}

SETTINGS = {
    **STREAM_SETTINGS,
    **TASK_SIZE_SETTINGS,
    # Child-to-parent joins rely on adaptive execution to split partitions skewed by hot keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2000 shuffle partitions Spark averages block sizes, which would hide that skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Parquet decodes to several times its size, so avoid broadcasting based on file size alone.
    "spark.sql.sources.fileCompressionFactor": "3",
    # Recording the Python call site of every column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``SETTINGS``, overridden by ``settings``.

    Cluster size, memory and the number of shuffle partitions are left to ``spark-submit``.
    """
    builder = SparkSession.builder.appName("tallyhouse")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the ``settings`` that are not already set on the session, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the ``settings`` that are not already set on the session."""
    applied_keys = set_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    master = spark.conf.get("spark.master")
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before any coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def tune_shuffle_partitions(spark: SparkSession, table_bytes: int) -> None:
    """Scale the session's initial shuffle partition count to a Parquet table of this size.

    The count never decreases, since adaptive execution coalesces the partitions of smaller
    shuffles. A user-configured initial count is left unchanged.
    """
    initial = spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
    if initial not in (None, spark.conf.get(_TUNED_PARTITIONS_KEY, None)):
        return
    required = math.ceil(table_bytes / _BYTES_PER_PARTITION)
    if initial or required > get_shuffle_partitions(spark):
        num_partitions = max(required, int(initial or 0), get_shuffle_partitions(spark))
        for key in (_TUNED_PARTITIONS_KEY, _INITIAL_PARTITIONS_KEY):
            spark.conf.set(key, num_partitions)


def run_concurrently(
    spark: SparkSession, action: Callable[[str], Result], table_names: Collection[str]
) -> list[Result]:
    """Run ``action`` in one thread per table, so small tables do not leave the cluster idle."""
    with ThreadPoolExecutor(max(len(table_names), 1)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), name
            )
            for name in table_names
        ]
        return [future.result() for future in futures]
