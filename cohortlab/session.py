"""SparkSession helpers for the CLI and local development."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Maps (session, config key) to the original value and the list of active overrides.
_OVERRIDES: dict[tuple[SparkSession, str], tuple[str | None, list[str]]] = {}
_OVERRIDE_LOCK = Lock()


def build_session(
    name: str, local_cores: int | None = None, local_memory: str = "8g"
) -> SparkSession:
    """Get or create the application's SparkSession.

    If ``local_cores`` is set, Spark runs in local mode. Otherwise the master and
    resources are configured by ``spark-submit``.
    """
    builder = (
        SparkSession.builder.appName(name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        # Recording a Python call site for every expression quadruples planning time for wide tables.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
    if local_cores:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.driver.memory", local_memory)
            .config("spark.sql.shuffle.partitions", local_cores)
            # Allow files of a few megabytes to be split into multiple input partitions.
            .config("spark.sql.files.openCostInBytes", 256 * 1024)
        )
    return builder.getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session's SQL configuration, restoring it on exit.

    Overrides are visible to all threads using the session, so only use settings that do not affect results.
    Contexts in different threads may overlap in any order; the original value is restored when the last one exits.
    """
    with ExitStack() as stack:
        for name, value in values.items():
            stack.enter_context(_override_conf(spark, name, value))
        yield


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    with _OVERRIDE_LOCK:
        original_value, active_overrides = _OVERRIDES.get((spark, name)) or (
            spark.conf.get(name, None),
            [],
        )
        spark.conf.set(name, value)
        active_overrides.append(value)
        _OVERRIDES[spark, name] = original_value, active_overrides
    try:
        yield
    finally:
        with _OVERRIDE_LOCK:
            active_overrides.remove(value)
            if not active_overrides:
                del _OVERRIDES[spark, name]
            if (
                restored_value := (
                    active_overrides[-1] if active_overrides else original_value
                )
            ) is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, restored_value)


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 6,
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool so that their Spark jobs run concurrently.

    Iterative fits and small reports leave most cores idle between stages, so running
    several at once improves utilization. Results preserve the order of ``items``.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
