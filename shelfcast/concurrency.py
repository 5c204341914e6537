"""Concurrent submission of independent Spark jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

CONCURRENCY_CONF_KEY = "spark.shelfcast.concurrentJobs"
_DEFAULT_CONCURRENCY = "6"


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run the jobs in a thread pool and return their results in submission order.

    Boosting runs many short sequential stages, so a single fit leaves most executors idle.
    Each fit caches its own data, so lower ``spark.shelfcast.concurrentJobs`` if memory is tight.
    Each thread inherits the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(
        int(spark.conf.get(CONCURRENCY_CONF_KEY, _DEFAULT_CONCURRENCY))
    ) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
