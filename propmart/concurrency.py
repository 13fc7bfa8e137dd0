"""Submit independent Spark jobs concurrently so that small jobs don't leave cores idle."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Name = TypeVar("Name")
Result = TypeVar("Result")


@contextmanager
def job_pool(spark: SparkSession, size: int) -> Iterator[Callable[..., Future]]:
    """Yield ``submit(function, *args)``; jobs inherit the caller's job tags and scratch scope."""

    def submit(function: Callable, *args) -> Future:
        return pool.submit(
            copy_context().run, inheritable_thread_target(spark)(function), *args
        )

    with ThreadPoolExecutor(max(size, 1)) as pool:
        yield submit


def run_concurrently(
    spark: SparkSession, jobs: Mapping[Name, Callable[[], Result]]
) -> dict[Name, Result]:
    """Run all ``jobs`` concurrently and return their results keyed by name."""
    with job_pool(spark, len(jobs)) as submit:
        futures = {name: submit(job) for name, job in jobs.items()}
        return {name: future.result() for name, future in futures.items()}
