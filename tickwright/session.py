"""Helpers for SparkSession creation, temporary config overrides and concurrent actions."""

import threading
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 4

_settings_lock = threading.Lock()
_holders: Counter = Counter()
_previous_settings: dict = {}


def build_session(
    name: str = "tickwright", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master, memory and `spark.checkpoint.dir` come from the cluster config."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # A streaming job uses more generated classes than the default codegen cache holds.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Recording the Python call site of every column expression makes building a plan several times slower.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return (
        SparkSession.builder.appName(name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config, restoring the original value when the last thread exits the context."""
    key = (spark, name)
    with _settings_lock:
        if not _holders[key]:
            _previous_settings[key] = spark.conf.get(name)
            spark.conf.set(name, value)
        _holders[key] += 1
    try:
        yield
    finally:
        with _settings_lock:
            _holders[key] -= 1
            if not _holders[key]:
                del _holders[key]
                spark.conf.set(name, _previous_settings.pop(key))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results. All finish before any error is raised."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count to use for work whose cost is not reflected in its input size."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
