"""SparkSession utilities. Jobs use the caller's session; only entry points create one."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

ARROW_BATCH_BYTES = 2 << 20

_ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PREVIOUS_BATCH_BYTES: dict[SparkSession, list[str]] = {}
_BATCH_BYTES_LOCK = threading.Lock()

_MAX_CONCURRENT_STEPS = 8
_DEFAULT_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even when doing so introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Reports compress about 20x, so even small files are worth splitting across cores.
    "spark.sql.files.openCostInBytes": str(128 << 10),
    # Unlike the default INT96, this type has statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down building large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load runs the same plans for each commit; a larger codegen cache avoids recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with this library's defaults. ``master`` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("tracelake").config(
        map=_DEFAULT_CONFIG | dict(config or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Return a new session with the SQL config of ``spark`` plus ``overrides``; ``spark`` is unchanged."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    changed_conf = {
        key: v for key, v in spark.conf.getAll.items() if inherited_conf.get(key) != v
    }
    for key, value in (changed_conf | dict(overrides)).items():
        new_session.conf.set(key, value)
    return new_session


@contextmanager
def small_arrow_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches sent to Python to about :data:`ARROW_BATCH_BYTES`.

    Concurrent uses may overlap; the last one to exit restores the session's original setting.
    """
    with _BATCH_BYTES_LOCK:
        previous_values = _PREVIOUS_BATCH_BYTES.setdefault(spark, [])
        previous_values.append(spark.conf.get(_ARROW_BATCH_CONFIG_KEY))
        spark.conf.set(_ARROW_BATCH_CONFIG_KEY, str(ARROW_BATCH_BYTES))
    try:
        yield
    finally:
        with _BATCH_BYTES_LOCK:
            spark.conf.set(_ARROW_BATCH_CONFIG_KEY, previous_values.pop())
            if not previous_values:
                del _PREVIOUS_BATCH_BYTES[spark]


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks needed to fully utilize the cluster."""
    cores = spark.sparkContext.defaultParallelism
    if spark.sparkContext.master.startswith("local"):
        return cores
    # Executors may still be registering, or be allocated dynamically only once tasks are pending.
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps in a thread pool, so that each can use cores the others leave idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
