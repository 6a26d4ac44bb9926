"""Concurrent writes to multiple sinks."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_parallel_writes(spark: SparkSession, *write_fns: Callable[[], object]) -> None:
    """Run independent writes concurrently so that straggler tasks do not leave the cluster idle.

    Wait for all writes to finish, then raise the first failure in argument order, if any.
    """
    with ThreadPoolExecutor(max_workers=len(write_fns)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fn)) for fn in write_fns
        ]
    for future in futures:
        future.result()
