"""Run independent steps of a job concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run ``steps`` in threads to improve cluster utilization, and return their results in order.

    Waits for all steps to finish before returning or raising the first error in step order.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
