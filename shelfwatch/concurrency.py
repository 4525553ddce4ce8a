"""Run independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_concurrently(spark: SparkSession, tasks: Iterable[Callable[[], T]]) -> list[T]:
    """Run tasks in threads and return their results. Errors are raised after all tasks finish."""
    tasks = [inheritable_thread_target(spark)(task) for task in tasks]
    pool = ThreadPoolExecutor(max(len(tasks), 1))
    futures = [pool.submit(task) for task in tasks]
    pool.shutdown(wait=False)
    if errors := [error for future in futures if (error := future.exception())]:
        raise ExceptionGroup(
            f"{len(errors)} of {len(tasks)} failed: {errors[0]}", errors
        )
    return [future.result() for future in futures]
