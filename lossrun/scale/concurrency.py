"""Submit independent Spark jobs concurrently so that stragglers do not leave the cluster idle."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

K = TypeVar("K")
T = TypeVar("T")


def run_concurrently(
    spark: SparkSession, jobs: Mapping[K, Callable[[], T]]
) -> dict[K, T]:
    """Run jobs concurrently and return results by name. Failures are raised after all finish."""
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
    return {name: future.result() for name, future in futures.items()}
