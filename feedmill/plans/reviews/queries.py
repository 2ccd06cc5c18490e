"""Run the batch review jobs over a directory of input tables, writing to a scratch lake."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedmill.functions.times import timestamp_ntz_literal
from feedmill.plans.reviews import history, jobs, staged
from feedmill.plans.reviews.flatten import with_reviews
from feedmill.sinks.lake import Lake
from feedmill.sources.inputs import read_input


def reviews_batch_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the reviews of all crawl records as CSV and read the files back."""
    records = read_input(spark, data_dir, "places_raw")
    return jobs.stage_crawl_reviews(records, Lake.scratch(spark)).rows


def explode_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the reviews of all crawled JSON files in one batch and read the files back."""
    files = with_reviews(read_input(spark, data_dir, "place_files"))
    return jobs.stage_crawl_reviews(files, Lake.scratch(spark)).rows


def staged_reviews_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged review files to the reviews table and read it back."""
    files = read_input(spark, data_dir, "staged_files")
    return jobs.load_staged_reviews(files, Lake.scratch(spark)).rows


def staged_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the rating column's type in each staged file to catch schema drift early."""
    return staged.infer_rating_types(read_input(spark, data_dir, "staged_files"))


def review_history_job(
    spark: SparkSession,
    data_dir: str,
    second_delivery_from: datetime = datetime(2025, 3, 16),
) -> DataFrame:
    """Merge the crawl records into the review history in two batches and read it back."""
    lake = Lake.scratch(spark)
    records = read_input(spark, data_dir, "places_raw")
    is_first_batch = col("scraped_at") < timestamp_ntz_literal(second_delivery_from)
    history.merge_reviews(records.filter(is_first_batch), lake)
    return history.merge_reviews(records.filter(~is_first_batch), lake).rows
