"""Utilities for creating a SparkSession, managing its config, and running concurrent jobs."""

import os
import re
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial
from threading import Lock
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item", bound=Hashable)
Outcome = TypeVar("Outcome")

CONCURRENT_JOBS = 12

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One batch run generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_settings_lock = Lock()


def open_session(app_name: str = "tillsight") -> SparkSession:
    """Get or create the CLI session. Master, memory and partitions come from ``spark-submit``."""
    # Only applies when Python launches the JVM, where driver memory would default to 1 GB.
    os.environ.setdefault("SPARK_DRIVER_MEMORY", "4g")
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, a proxy for the session's scale."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in a thread pool so that their Spark jobs share the cluster.

    Results are returned in input order. The threads inherit the caller's job group, so cancelling
    it also cancels their jobs, and its context variables, so they write to the same run log.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        wrapped_steps = map(inheritable_thread_target(spark), steps)
        futures = [pool.submit(copy_context().run, step) for step in wrapped_steps]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Outcome], items: Iterable[Item]
) -> dict[Item, Outcome]:
    """Apply ``func`` to each item concurrently and return the results keyed by item."""
    steps = {item: partial(func, item) for item in items}
    return dict(zip(steps, run_concurrently(spark, *steps.values()), strict=True))


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not set on the session."""
    with _settings_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
