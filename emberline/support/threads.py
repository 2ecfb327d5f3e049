"""Run independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def with_job_context(
    spark: SparkSession, action: Callable[..., Any]
) -> Callable[..., Any]:
    """Wrap `action` so it inherits the calling thread's job group and tags when run on another thread."""
    return inheritable_thread_target(spark)(action)


def run_concurrently(spark: SparkSession, actions: Iterable[Callable[[], Any]]) -> list:
    """Run the actions concurrently to use otherwise idle cores, and return their results in order."""
    actions = list(actions)
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [pool.submit(with_job_context(spark, action)) for action in actions]
        return [future.result() for future in futures]
