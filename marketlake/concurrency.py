"""Submit independent Spark jobs concurrently so that small jobs do not leave executors idle."""

import logging
from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

MAX_CONCURRENT_JOBS = 8

Name = TypeVar("Name", bound=Hashable)
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession, job: Callable[[Name], Result], names: Iterable[Name]
) -> dict[Name, Result]:
    """Call ``job`` concurrently for each name and return the results keyed by name.

    Waits for all calls to finish before raising the first exception, in input order.
    """
    return {
        name: future.result()
        for name, future in _submit_and_wait(spark, job, names).items()
    }


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run the jobs concurrently and return their results in input order."""
    return list(
        map_concurrently(spark, lambda index: jobs[index](), range(len(jobs))).values()
    )


def try_map_concurrently(
    spark: SparkSession, job: Callable[[Name], Result], names: Iterable[Name]
) -> tuple[dict[Name, Result], dict[Name, str]]:
    """Call ``job`` concurrently for each name, logging failures instead of raising them.

    Returns the results and the error messages, both keyed by name.
    """
    results, errors = {}, {}
    for name, future in _submit_and_wait(spark, job, names).items():
        if error := future.exception():
            errors[name] = describe_error(error)
            log.warning("%s failed and is skipped: %s", name, errors[name])
        else:
            results[name] = future.result()
    return results, errors


def describe_error(error: BaseException) -> str:
    """Return the exception type and message on one line, without the JVM stack trace."""
    message = str(getattr(error, "java_exception", error)).strip().partition("\n")[0]
    return f"{type(error).__name__}: {message}"


def _submit_and_wait(
    spark: SparkSession, job: Callable, names: Iterable[Name]
) -> dict[Name, Future]:
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        return {
            name: pool.submit(inheritable_thread_target(spark)(job), name)
            for name in names
        }
