"""Spark session configuration and helpers for tuning parallelism."""

import math
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import xxhash64

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Datasets with the same plan shape share generated code; the default codegen cache is too small for a full run.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Label and weight tables grow with the number of areas, so let AQE choose join strategies from runtime sizes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # A cell takes about four bytes in Parquet, so even a small file is worth splitting across several tasks.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.files.maxPartitionBytes": "32m",
}

# With one open writer per output partition, a task doesn't need to buffer and sort its rows before writing.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}

_CUBE_PARTITION_SETTINGS = {
    # A table partitioned by cube has a few large files and many tiny ones. With the default 4 MB open cost, the
    # tiny files would occupy most tasks, and the large files would be packed into the first one.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.files.maxPartitionBytes": "16m",
    **_CONCURRENT_WRITER_SETTINGS,
}

# At or above this input size per core, Spark already creates a task for every core.
_BYTES_PER_CORE = 4 * 2**20

# This many cells take about 100 MB in a sort or a hash table, but only 2 MB in Parquet and 15 MB in a shuffle.
_CELLS_PER_TASK = 500_000

# Observed metrics arrive just after the action, via a listener event that an overloaded driver may drop.
_OBSERVATION_TIMEOUT_SECONDS = 10


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The jobs run on any session; ``SETTINGS`` only improve performance.

    Values passed in ``settings`` or to ``spark-submit`` override these defaults.
    """
    builder = SparkSession.builder.appName("sectorstats").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_defaults(spark, SETTINGS)
    return spark


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the settings that are not already set on the session and return their keys."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set, restoring the session configuration on exit."""
    applied_keys = set_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def cube_partition_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a ``default_settings`` context for reading and writing tables partitioned by cube."""
    return default_settings(spark, _CUBE_PARTITION_SETTINGS)


def concurrent_writer_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a ``default_settings`` context for writing a table with few partitions."""
    return default_settings(spark, _CONCURRENT_WRITER_SETTINGS)


def get_max_open_files(spark: SparkSession) -> int:
    """Return the concurrent writer limit. A task that writes fewer partitions than this preserves its row order."""
    return int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int = 8
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Every action runs even if another one fails; the first failure is raised after all have finished.
    """
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. It mostly reflects compressed source file sizes."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def get_observed_count(observation: Observation) -> int | None:
    """Return the count observed by a completed action, or None if Spark reports no metrics.

    Metrics are missing when the optimizer prunes the observed plan node. ``Observation.get`` would raise in that case.
    """
    future = observation._jo.future()
    deadline = time.monotonic() + _OBSERVATION_TIMEOUT_SECONDS
    while not future.isCompleted():
        if time.monotonic() > deadline:
            return None
        time.sleep(0.002)
    row = observation._jo.getRow()
    return row.getLong(0) if row.size() else None


def repartition_across_cores(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small DataFrame across all cores by a unique key, ahead of expensive per-row work.

    Based on size alone, it would get only one or two tasks. A large DataFrame has enough and is returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if estimate_size_bytes(df) >= n_cores * _BYTES_PER_CORE:
        return df
    # Hash the key, otherwise Spark would optimize away the repartition for rows that were just grouped by it.
    return df.repartition(n_cores, xxhash64(key))


def estimate_num_partitions(spark: SparkSession, n_cells: int) -> int:
    """Return a partition count that bounds the cells per task and is a multiple of the core count."""
    n_cores = spark.sparkContext.defaultParallelism
    return n_cores * max(1, math.ceil(n_cells / (n_cores * _CELLS_PER_TASK)))


def repartition_by_cell_count(
    df: DataFrame, keys: Sequence[str], n_cells: int | None = None
) -> DataFrame:
    """Repartition by ``keys`` into bounded partitions, for aggregations that include these keys and merge few rows.

    By default, Spark would partially aggregate each whole input split and then size the tasks by compressed bytes.
    After this shuffle, such aggregations and windows need no further shuffle. The keys must not be skewed.
    ``n_cells`` is the in-memory size of the data, measured in cells; if omitted, the rows are counted.
    """
    return df.repartition(
        estimate_num_partitions(
            df.sparkSession, df.count() if n_cells is None else n_cells
        ),
        *keys,
    )
