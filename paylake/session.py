"""Helpers for creating and configuring Spark sessions and running actions concurrently."""

from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_SETTINGS = {
    # Joins rely on adaptive query execution (AQE) to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing an expression's Python call site costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loops and streams rerun the same plans, and the default codegen cache holds only 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. Every job also runs on a default session."""
    builder = SparkSession.builder.appName("paylake").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result], at_once: int | None = None
) -> list[Result]:
    """Run independent Spark actions concurrently so straggler tasks do not leave cores idle.

    Waits for all actions, then returns their results or raises the first failure. Each running
    action holds its plan and broadcasts in memory; use ``at_once`` to limit concurrency.
    """
    with ThreadPoolExecutor(at_once or max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession,
    items: Collection[Item],
    action: Callable[[Item], Result],
    at_once: int | None = None,
) -> dict[Item, Result]:
    """Apply ``action`` to each item via :func:`run_concurrently`; return results keyed by item."""
    actions = [partial(action, item) for item in items]
    return dict(zip(items, run_concurrently(spark, *actions, at_once=at_once)))
