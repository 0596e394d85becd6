"""Helpers for configuring a SparkSession and running Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from statistics import median_low
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

T = TypeVar("T")

# These only affect performance and housekeeping: results are the same in any session.
_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # AQE detects skew by compressed size, so a hot key with near-identical rows looks small.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # The JVM does not JIT-compile longer methods, which wide projections can generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Iterative jobs repeat the same stages, which can then reuse cached generated code.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `options` override the library's default configuration."""
    builder = SparkSession.builder.appName("formline").config(
        map={**_DEFAULT_SPARK_CONF, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, options: Mapping[str, str]) -> SparkSession:
    """Return a new session with the configuration of `spark` plus `options`, leaving `spark` unchanged."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        try:
            session.conf.set(key, value)
        except AnalysisException as error:
            # `getOrCreate` on an existing session also records static configs, which have no effect.
            if not error.getCondition().startswith("CANNOT_MODIFY"):
                raise
    for key, value in options.items():
        session.conf.set(key, value)
    return session


def set_conf_if_unset(spark: SparkSession, key: str, value: str) -> bool:
    """Set a config that does not affect results. Return False and skip it if it is already set."""
    if is_unset := spark.conf.get(key, None) is None:
        spark.conf.set(key, value)
    return is_unset


def configure_wide_row_codegen(spark: SparkSession) -> None:
    """Keep generated methods for wide rows within the JIT limit, even in externally built sessions."""
    key = "spark.sql.codegen.hugeMethodLimit"
    set_conf_if_unset(spark, key, _DEFAULT_SPARK_CONF[key])


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_storage_memory(spark: SparkSession) -> int:
    """Estimate the total storage memory of the executors, in bytes.

    Spark lists the driver among the executors, but it only caches data in local mode.
    """
    executors = spark._jsc.sc().statusTracker().getExecutorInfos()
    sizes = [executor.totalOnHeapStorageMemory() for executor in executors]
    return median_low(sizes or [0]) * max(1, len(sizes) - 1)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 16
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    Each action inherits the caller's job group, so cancelling that group stops them all.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
