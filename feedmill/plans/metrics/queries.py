"""Metric jobs and reports over a directory of input tables. Jobs write to a scratch lake."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from feedmill.functions.times import timestamp_ntz_literal
from feedmill.plans.metrics import jobs, scores, table
from feedmill.sinks.lake import Lake
from feedmill.sources.inputs import read_input


def _build_metrics_lake(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.scratch(spark)
    table.upsert_loads(read_input(spark, data_dir, "metric_loads"), lake)
    return lake


def place_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place file's parse status, place count and non-numeric score count."""
    return scores.get_file_statuses(read_input(spark, data_dir, "place_files"))


def run_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the place counts and average rating for each crawl run."""
    return scores.summarize_runs(read_input(spark, data_dir, "place_files"))


def daily_metric_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the metrics table from all crawl runs and return the measures for each date."""
    files = read_input(spark, data_dir, "place_files")
    metrics = jobs.update_daily_metrics(files, Lake.scratch(spark)).rows
    return metrics.select("metric_date", *table.MEASURES)


def metrics_upsert(
    spark: SparkSession,
    data_dir: str,
    second_batch_from: datetime = datetime(2025, 1, 1),
) -> DataFrame:
    """Upsert the metric loads in two batches and return the resulting metrics table."""
    lake = Lake.scratch(spark)
    loads = read_input(spark, data_dir, "metric_loads")
    is_first_batch = col("loaded_at") < timestamp_ntz_literal(second_batch_from)
    table.upsert_loads(loads.filter(is_first_batch), lake)
    table.upsert_loads(loads.filter(~is_first_batch), lake)
    return table.read_metrics(lake)


def latest_metrics(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Upsert the metric loads and return the rows for the ``count`` most recent dates."""
    return table.get_most_recent_metrics(
        table.read_metrics(_build_metrics_lake(spark, data_dir)), count
    )


def key_lookup(spark: SparkSession, data_dir: str, on: date | None = None) -> DataFrame:
    """Upsert the metric loads and return the row for date ``on`` (default: the latest date)."""
    lake = _build_metrics_lake(spark, data_dir)
    on = on or table.read_metrics(lake).agg(F.max("metric_date")).first()[0]
    return table.read_metrics(lake, on)


def daily_metric_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily average rating over the full date range, flagging dates to backfill."""
    return table.compute_calendar_trend(
        table.get_latest_loads(read_input(spark, data_dir, "metric_loads"))
    )
