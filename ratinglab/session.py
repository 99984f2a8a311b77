"""Helpers to create and configure a Spark session and run independent jobs concurrently."""

import sys
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from math import ceil
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

# These settings only affect performance, never results.
RECOMMENDED_SETTINGS = {
    # Ratings compress to about six bytes per row, so even a small file is worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    # Iterative model fitting reruns the same few stages, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column operation costs more than the operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The default Arrow batch of 10,000 rows suits numeric data but is too large for documents.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

ROWS_PER_TASK = 1_000_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``.

    If ``master`` is omitted, ``spark-submit`` determines the cluster.
    """
    builder = SparkSession.builder.appName("ratinglab")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the shuffle partition count, increased if tasks would exceed ``ROWS_PER_TASK``."""
    return max(get_shuffle_partitions(spark), ceil(n_rows / ROWS_PER_TASK))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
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


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    This lets jobs too small to saturate the cluster share it instead of running sequentially.
    """
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so they ship with the tasks that call them.

    Executors then need NumPy and Arrow, but do not need this package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
