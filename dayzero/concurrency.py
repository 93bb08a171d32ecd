"""Utilities for running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8


def run_concurrently(
    spark: SparkSession, func: Callable, items: Iterable
) -> list[Future]:
    """Apply `func` to each item in a thread pool and wait for all calls, even if some fail.

    This overlaps the small final stages of one job with the scans of another, so the cluster does
    not sit idle. Jobs inherit the caller's run scope and job group, so cancelling the group also
    cancels them.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        return [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]


def map_concurrently(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Return the results of `run_concurrently` in input order, or raise the first exception."""
    return [future.result() for future in run_concurrently(spark, func, items)]
