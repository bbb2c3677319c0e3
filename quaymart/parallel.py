"""Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run all actions to completion, then return the results in order or raise the first failure."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def parallel_map(
    spark: SparkSession, items: Iterable[Item], action: Callable[[Item], Result]
) -> list[Result]:
    """Apply `action` to all items concurrently."""
    return run_concurrently(spark, *(partial(action, item) for item in items))
