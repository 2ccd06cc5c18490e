"""Run the streaming jobs over a directory of input tables until all available data is processed."""

from pyspark.sql import DataFrame, SparkSession

from feedmill.plans.metrics.table import MEASURES
from feedmill.sinks.lake import Lake
from feedmill.sources.inputs import read_input, stream_input
from feedmill.streaming import arrivals, tables


def _stage_files_to_lake(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.scratch(spark)
    arrivals.stage_arriving_files(stream_input(spark, data_dir, "place_files"), lake)
    return lake


def reviews_arrival_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage reviews from a stream of place files and return all staged reviews."""
    return arrivals.read_staged_reviews(_stage_files_to_lake(spark, data_dir))


def stream_archive_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive a stream of place files and return the ledger of file statuses."""
    return arrivals.read_file_ledger(_stage_files_to_lake(spark, data_dir))


def stream_daily_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily metrics table incrementally from a stream of place files."""
    files_df = stream_input(spark, data_dir, "place_files")
    metrics_df = tables.maintain_daily_metrics(files_df, Lake.scratch(spark))
    return metrics_df.select("metric_date", *MEASURES)


def stream_hourly_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating metric per hour of crawl time over deduplicated records."""
    records_df = stream_input(spark, data_dir, "places_raw")
    return tables.maintain_hourly_ratings(records_df, Lake.scratch(spark))


def stream_places_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of crawl records and return the latest row for each place."""
    records_df = stream_input(spark, data_dir, "places_raw")
    return tables.maintain_current_places(records_df, Lake.scratch(spark))


def stream_indicator_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each economic observation from a stream of WDI responses."""
    responses_df = stream_input(spark, data_dir, "wdi_responses")
    return tables.maintain_latest_observations(responses_df, Lake.scratch(spark))


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate a stream of orders into daily units and revenue per product."""
    raw_orders = stream_input(spark, data_dir, "raw_orders")
    raw_products = read_input(spark, data_dir, "raw_products")
    return tables.maintain_daily_sales(raw_orders, raw_products, Lake.scratch(spark))
