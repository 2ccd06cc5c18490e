"""Shared job utilities for DataFrame materialization, caching, metrics and results."""

import logging
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from feedmill.storage import remove_scratch, get_scratch_folder, make_unique_name

log = logging.getLogger("feedmill")

# Exceptions Spark raises when query planning fails or a task exhausts its retries.
JOB_EXCEPTIONS = (PySparkException, Py4JJavaError)

_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


class DataError(Exception):
    """Raised when data violates a rule that the job is configured to enforce."""


@dataclass(frozen=True)
class JobResult:
    """A job's main output, read back from storage, and its metrics."""

    rows: DataFrame
    report: dict[str, Any]


def finish_job(job_name: str, rows: DataFrame, /, **report: Any) -> JobResult:
    """Log a job's metrics and return them with its output."""
    log.info("%s finished: %s", job_name, report)
    return JobResult(rows, report)


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that the next action on ``rows`` computes without an extra scan."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return rows.observe(observation, *metric_columns), observation


def pinned(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to shared scratch storage so the result survives executor loss.

    Reading it back from Parquet gives Spark accurate size statistics. A checkpoint would inherit
    an estimate, and in iterative joins the estimates grow until planning is slower than execution.
    """
    spark = rows.sparkSession
    path = f"{get_scratch_folder(spark)}/{make_unique_name('pinned')}"
    rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _MATERIALIZED_PATHS[materialized_df] = path
    return materialized_df


def release(*tables: DataFrame) -> None:
    """Delete materialized tables that will not be read again. Other DataFrames are ignored."""
    for table in tables:
        if path := _MATERIALIZED_PATHS.pop(table, None):
            remove_scratch(table.sparkSession, path)


def cleanup_shuffle_files(spark: SparkSession) -> None:
    """Trigger JVM GC to clean up finished jobs' shuffle files before another large shuffle.

    Spark deletes them when their plans are garbage-collected, which can otherwise take 30 minutes.
    """
    spark._jvm.System.gc()


def pinned_with(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and return the result with metrics computed in the same pass."""
    observed_df, observation = observe_metrics(rows, **metrics)
    return pinned(observed_df), observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
