"""Concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor, as_completed
from contextvars import copy_context
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, steps: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run all steps concurrently, so small jobs can use the cores that a large one leaves idle.

    Returns results in input order. The first failure cancels the other steps' Spark jobs and is
    re-raised once those steps have exited.
    """
    sc = spark.sparkContext
    job_tag = f"smelthouse-{uuid4().hex}"

    def run_tagged(step: Callable[[], Result]) -> Result:
        sc.addJobTag(job_tag)
        return step()

    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(run_tagged), step
            )
            for step in steps
        ]
        try:
            for future in as_completed(futures):
                future.result()
        except BaseException:
            sc.cancelJobsWithTag(job_tag)
            raise
    return [future.result() for future in futures]
