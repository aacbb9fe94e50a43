"""Concurrent submission of independent Spark jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8

Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession, action: Callable[[str], Result], names: Iterable[str]
) -> dict[str, Result]:
    """Run ``action`` for each name concurrently, so straggler tasks do not leave the cluster idle.

    The jobs inherit the caller's job group and tags. All jobs finish before any error is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action), name)
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}
