"""Run independent Spark jobs concurrently so that straggler tasks do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Job = Callable[[], object]


def run_all_collecting_errors(
    spark: SparkSession, jobs: Mapping[str, Job]
) -> dict[str, BaseException]:
    """Run all jobs concurrently to completion and return any exceptions, keyed by job name."""
    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
    return {
        name: future.exception()
        for name, future in futures.items()
        if future.exception() is not None
    }


def run_all(spark: SparkSession, *jobs: Job) -> None:
    """Run all jobs concurrently to completion, then raise the first error in argument order, if any."""
    errors = run_all_collecting_errors(
        spark, {str(index): job for index, job in enumerate(jobs)}
    )
    if errors:
        raise next(iter(errors.values()))
