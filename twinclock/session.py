"""Spark session configuration, task sizing and concurrent job submission."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from dataclasses import dataclass
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings do not affect results; they only make jobs cheaper and their output easier to read.
RECOMMENDED_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting when every partition of one side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Unlike the INT96 default, this encoding has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterations and micro-batches repeat their plans, so generated code is worth caching. Disabling
    # per-session class loaders also lets them share the cached code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Most emptiness checks find no rows, and would otherwise launch a job for every few files.
    "spark.sql.limit.initialNumPartitions": "64",
    # Adaptive execution regenerates the explain string after every stage.
    "spark.sql.ui.explainMode": "simple",
}

MAX_TASK_BYTES_KEY = "spark.twinclock.maxTaskBytes"
DEFAULT_MAX_TASK_BYTES = 8 << 20
# Approximate size of a tick in a compressed shuffle, regardless of its source file's compression.
ESTIMATED_ROW_BYTES = 32

_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@dataclass
class _ConfOverrides:
    """Config keys that a session left unset, with a reference count of the contexts overriding them."""

    names: list[str]
    users: int = 0
    input_bytes: int = -1


_conf_overrides: dict[SparkSession, _ConfOverrides] = {}
_conf_overrides_lock = Lock()


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("twinclock")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SPARK_CONF, **(options or {})}
    ).getOrCreate()


def get_max_task_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_TASK_BYTES_KEY, str(DEFAULT_MAX_TASK_BYTES)))


def _build_task_size_conf(spark: SparkSession, input_bytes: int) -> dict[str, int]:
    task_bytes = get_max_task_bytes(spark)
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), input_bytes // task_bytes
    )
    return {
        _ADVISORY_PARTITION_SIZE_KEY: task_bytes,
        _MAX_PARTITION_BYTES_KEY: 2 * task_bytes,
        _INITIAL_PARTITION_NUM_KEY: num_partitions,
    }


@contextmanager
def bounded_tasks(spark: SparkSession, input_bytes: int = 0) -> Iterator[None]:
    """Temporarily limit partition sizes, so that more input produces more tasks, not larger ones.

    Spark sizes tasks by compressed bytes, and ticks compress about tenfold. Its defaults would put
    millions of rows into a task that sorts them several times. Config keys already set on the
    session are left unchanged. The others are unset when the last overlapping context exits.

    Args:
        input_bytes: the total size of the input files, if known.
    """
    with _conf_overrides_lock:
        if spark not in _conf_overrides:
            conf_keys = (
                _ADVISORY_PARTITION_SIZE_KEY,
                _MAX_PARTITION_BYTES_KEY,
                _INITIAL_PARTITION_NUM_KEY,
            )
            _conf_overrides[spark] = _ConfOverrides(
                [key for key in conf_keys if spark.conf.get(key, None) is None]
            )
        overrides = _conf_overrides[spark]
        overrides.users += 1
    try:
        with _conf_overrides_lock:
            if input_bytes > overrides.input_bytes:
                overrides.input_bytes, task_conf = input_bytes, _build_task_size_conf(
                    spark, input_bytes
                )
                for name in overrides.names:
                    spark.conf.set(name, task_conf[name])
        yield
    finally:
        with _conf_overrides_lock:
            overrides.users -= 1
            if not overrides.users:
                for name in _conf_overrides.pop(spark).names:
                    spark.conf.unset(name)


def run_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Apply ``action`` to independent items in a thread pool, so their Spark jobs run concurrently.

    Waits for every call to finish, then raises the first error in item order, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
