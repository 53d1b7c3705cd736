"""SparkSession setup and helpers for partitioning, caching and running concurrent actions."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Library-specific config keys: the broadcast size threshold, the maximum rows per task for a
# single key, and the maximum size of a CSV file that is read whole by one task.
BROADCAST_BYTES = "spark.outlay.broadcastBytes"
SLICE_ROWS = "spark.outlay.sliceRows"
WHOLE_FILE_BYTES = "spark.outlay.wholeFileBytes"
_DEFAULTS = {BROADCAST_BYTES: 64 << 20, SLICE_ROWS: 100_000, WHOLE_FILE_BYTES: 32 << 20}

_SPARK_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    # Recording the Python call site of each column expression costs several calls to the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The JVM does not JIT-compile methods larger than this.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def get_session(
    app_name: str = "outlay", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `spark-submit` options and `settings` override the defaults."""
    builder = SparkSession.builder.appName(app_name)
    if "PYSPARK_GATEWAY_PORT" in os.environ:
        SparkContext._ensure_initialized()
        launch_conf = dict(SparkConf().getAll())
    else:
        # This process launches the JVM, and the default 1 GB heap is too small for all cores.
        launch_conf = {"spark.driver.memory": "4g"}
    return builder.config(
        map=_SPARK_DEFAULTS | launch_conf | (settings or {})
    ).getOrCreate()


def get_setting(spark: SparkSession, name: str) -> int:
    """Return a library-specific config value, or its default if unset."""
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(spark: SparkSession, num_rows: int) -> int:
    """Return the partition count for a shuffle that needs a fixed number of partitions.

    Uses one partition per core, or more for large inputs, capped at `spark.sql.shuffle.partitions`.
    """
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        num_rows // get_setting(spark, SLICE_ROWS),
    )
    return min(num_partitions, get_shuffle_partitions(spark))


def spread(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition an under-partitioned scan across all cores before expensive per-row work.

    Large tables already have enough partitions and are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() <= parallelism:
        return df.repartition(parallelism, *keys)
    return df


def id_range_bucket(id_column: str) -> Column:
    """Return a partition key for `spread` that clusters rows, and so output files, by ID range."""
    return F.shiftright(id_column, 13)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently so that short stages can use otherwise idle cores.

    Results are returned in input order. Exceptions are raised only after all actions finish.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist `frame` for the duration of the block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: dict[str, object]
) -> Iterator[None]:
    """Temporarily override runtime settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
