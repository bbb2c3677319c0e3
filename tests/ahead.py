"""Run parametrised test checks concurrently. On small lakes, single-threaded query planning dominates runtime."""

from collections.abc import Callable, Hashable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENT_CHECKS = 5


def run_checks_concurrently(
    spark: SparkSession,
    request: pytest.FixtureRequest,
    param_name: str,
    check: Callable[[Hashable], None],
) -> dict[Hashable, Future]:
    """Run `check` on each distinct value of `param_name` among the selected tests that use the requesting fixture.

    Return futures keyed by parameter value. Each test calls `result()` on its future to re-raise any failure.
    """
    selected_tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    param_values = dict.fromkeys(
        test.callspec.params[param_name] for test in selected_tests
    )
    with ThreadPoolExecutor(_MAX_CONCURRENT_CHECKS) as pool:
        return {
            value: pool.submit(inheritable_thread_target(spark)(check), value)
            for value in param_values
        }
