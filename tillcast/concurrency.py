"""Helpers for running independent Spark jobs concurrently and balancing compute-heavy work across partitions."""

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_JOBS = 6

# Use one task per core as long as the rows per task stay within these bounds.
_MIN_ROWS_PER_TASK = 5_000
_MAX_ROWS_PER_TASK = 2_000_000


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run the steps concurrently and return their results in order, letting small stages use otherwise idle cores.

    Steps inherit the caller's job group and context. Exceptions are raised only after all steps have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def repartition_by_store(df: DataFrame, row_count: int) -> DataFrame:
    """Repartition by ``store_id`` for work that is compute-heavy relative to data size. Assumes no store is very large.

    Unlike partitions that Spark sizes at run time, these do not depend on the input layout.
    For large inputs the partition count scales with the row count, so each task can sort its partition in memory.
    """
    spark = df.sparkSession
    partitions_by_cores = min(
        math.ceil(row_count / _MIN_ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    partitions_by_size = math.ceil(row_count / _MAX_ROWS_PER_TASK)
    return df.repartition(max(1, partitions_by_cores, partitions_by_size), "store_id")
