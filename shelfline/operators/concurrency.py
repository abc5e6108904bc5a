"""Submit independent Spark jobs concurrently, so that one job's straggler tasks do not leave the cluster idle."""

from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_JOBS = 16


def run_in_parallel[T](spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run the jobs concurrently and return their results. All jobs finish before the first failure is raised."""
    with ThreadPoolExecutor(MAX_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def run_for_each[K, T](
    spark: SparkSession, names: Collection[K], job: Callable[[K], T]
) -> dict[K, T]:
    """Run ``job`` for each name using :func:`run_in_parallel` and return the results keyed by name."""
    return dict(
        zip(
            names,
            run_in_parallel(spark, *(partial(job, name) for name in names)),
            strict=True,
        )
    )
