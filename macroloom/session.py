"""Spark session setup for the CLI, and helpers for config overrides and concurrent jobs."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from macroloom.storage import bind_current_scope

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Monthly rows are small but compute-heavy, so even small shuffles benefit from parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A single job or micro-batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Use the standard Parquet timestamp type, which other readers recognize as UTC.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A JSON object with duplicate keys is still valid JSON.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # The streams accept arbitrarily late data, so their state must be able to exceed the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maps (session, config key) to its active `setting` overrides, newest first, then the original.
_CONF_VALUES: dict[tuple[SparkSession, str], list[str]] = {}
_CONF_VALUES_LOCK = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName("macroloom").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    sc = spark.sparkContext
    partitions_key = "spark.sql.shuffle.partitions"
    if sc.master.startswith("local") and not sc.getConf().contains(partitions_key):
        # In local mode, opening the default 200 state stores would dominate a stream's run time.
        spark.conf.set(partitions_key, sc.defaultParallelism)
    return spark


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of a `with` block.

    If blocks overlap across threads, the last one to exit restores the original value.
    """
    with _CONF_VALUES_LOCK:
        previous_value = spark.conf.get(key)
        spark.conf.set(key, value)
        values = _CONF_VALUES.setdefault((spark, key), [previous_value])
        values.insert(0, value)
    try:
        yield
    finally:
        with _CONF_VALUES_LOCK:
            values.remove(value)
            if len(values) == 1:
                del _CONF_VALUES[spark, key]
            spark.conf.set(key, values[0])


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in submission order.

    All jobs finish before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        # Each job needs its own copy of the local properties, where Spark stores its execution ID.
        futures = [
            pool.submit(inheritable_thread_target(spark)(bind_current_scope(job)))
            for job in jobs
        ]
    return [future.result() for future in futures]
