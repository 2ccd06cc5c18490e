"""Job that aggregates crawl runs into the daily metrics table."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from feedmill.functions.times import timestamp_ntz_literal
from feedmill.operators.columns import all_not_null
from feedmill.plans.metrics.scores import summarize_runs
from feedmill.plans.metrics.table import (
    BY_LOAD_ID,
    MEASURES,
    upsert_loads,
    read_metrics,
)
from feedmill.running import JobResult, finish_job, log, pinned_with, run_concurrently
from feedmill.sinks.lake import Lake


def upsert_run_metrics(
    summaries: DataFrame,
    lake: Lake,
    now: datetime | None = None,
    precedence: Sequence[str] = BY_LOAD_ID,
) -> int:
    """Upsert each run's measures by run date and return the number of dates changed.

    By default, the highest attempt number takes precedence. Runs without an average rating
    are skipped.
    """
    loads = summaries.select(
        col("attempt").cast("bigint").alias("load_id"),
        timestamp_ntz_literal(now).alias("loaded_at"),
        col("run_date").alias("metric_date"),
        *MEASURES,
    )
    return upsert_loads(loads, lake, precedence)


def update_daily_metrics(
    files: DataFrame,
    lake: Lake,
    run_dates: Sequence[date] | None = None,
    now: datetime | None = None,
) -> JobResult:
    """Upsert average ratings for ``run_dates`` (default: all dates) into the metrics table.

    Runs without an average rating are written to ``quarantine/crawl_runs`` with the reason.
    """
    if run_dates is not None:
        files = files.filter(col("run_date").isin(list(run_dates)))
    summaries, stats = pinned_with(summarize_runs(files), runs=count("*"))
    upserted_count, skipped_count = run_concurrently(
        lake.spark,
        lambda: upsert_run_metrics(summaries, lake, now),
        lambda: lake.quarantine(
            "crawl_runs", summaries.filter(all_not_null("error_label"))
        ),
    )
    if not stats["runs"]:
        log.warning("There are no place files for these dates.")
    if skipped_count:
        log.warning(
            "%d of %d crawl runs gave no mean rating.", skipped_count, stats["runs"]
        )
    return finish_job(
        "update_daily_metrics",
        read_metrics(lake),
        runs=stats["runs"],
        runs_without_metric=skipped_count,
        dates_stored=upserted_count,
    )
