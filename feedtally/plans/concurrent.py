"""Run independent Spark jobs concurrently so that one job's short stages do not leave the cluster idle."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, jobs: Sequence[Callable[[], None]]) -> None:
    """Run the jobs concurrently, wait for all to finish, and raise the first failure in submission order.

    Jobs inherit the caller's job group, so stopping a streaming query cancels them.
    """
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    for future in futures:
        future.result()
