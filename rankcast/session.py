"""Spark session setup and concurrent job execution."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8


def start_session(
    app_name: str = "rankcast", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Master, memory and partition counts are left to spark-submit."""
    defaults = {"spark.ui.enabled": "false", "spark.sql.session.timeZone": "UTC"}
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[T]:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
