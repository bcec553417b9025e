"""Run independent Spark actions concurrently, so that small tables do not wait on each other."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENT_ACTIONS = 10


def run_concurrently(
    spark: SparkSession, names: Iterable[str], action: Callable[[str], object]
) -> None:
    """Run ``action(name)`` for each name in a thread pool, wait for all, and raise the first error.

    Each call inherits the caller's job group, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), name)
            for name in names
        ]
    for future in futures:
        future.result()
