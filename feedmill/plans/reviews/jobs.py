"""Batch jobs that stage reviews as CSV and load staged files into the reviews table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, substring

from feedmill.functions.times import to_naive_utc
from feedmill.operators.joins import balanced_lookup
from feedmill.plans.reviews.flatten import STAGING_ZONE, flatten_reviews
from feedmill.plans.reviews.staged import parse_records
from feedmill.running import JobResult, cached, finish_job, log
from feedmill.sinks.files import export_csv
from feedmill.sinks.lake import Lake
from feedmill.sinks.versioned import VersionedTable, partition_by_hash

# Name prefix for staged review exports; the run timestamp is appended to it.
EXPORT_PREFIX = f"{STAGING_ZONE}transformed_reviews_"


def stage_crawl_reviews(
    records: DataFrame, lake: Lake, run_time: datetime | None = None
) -> JobResult:
    """Write all reviews from a crawl to a staging CSV directory named after the run time."""
    output_path = lake.path(f"{EXPORT_PREFIX}{to_naive_utc(run_time):%Y%m%d_%H%M%S}")
    staged_reviews, review_count = export_csv(
        flatten_reviews(records), output_path, byte_order_mark=True
    )
    if not review_count:
        log.warning("The crawl has no reviews; %s holds only the header.", output_path)
    return finish_job(
        "stage_crawl_reviews",
        staged_reviews,
        reviews=review_count,
        location=output_path,
    )


def _ensure_reviews_table(lake: Lake) -> VersionedTable:
    schema = "file_id bigint, author_name string, rating bigint"
    return lake.versioned("reviews", schema).ensure()


def _exclude_loaded_files(df: DataFrame, table: VersionedTable) -> DataFrame:
    """Drop rows from files that have already been loaded.

    Each append records a receipt per file, so this check does not need to scan the reviews.
    """
    return balanced_lookup(
        df, table.receipts("file_id bigint"), ["file_id"], "left_anti"
    )


def load_flattened_reviews(reviews: DataFrame, lake: Lake) -> JobResult:
    """Append typed reviews, such as the upload stream's output, skipping already loaded files."""
    table = _ensure_reviews_table(lake)
    with cached(_exclude_loaded_files(reviews, table)) as new_reviews:
        appended_count = table.append(
            new_reviews, receipts=new_reviews.select("file_id").distinct()
        )
    return finish_job("load_flattened_reviews", table.read(), appended=appended_count)


def load_staged_reviews(
    files: DataFrame, lake: Lake, prefix: str = EXPORT_PREFIX, suffix: str = ".csv"
) -> JobResult:
    """Append staged files whose names match ``prefix`` and ``suffix`` to the reviews table.

    Previously loaded files are skipped, so reruns are idempotent. Records that don't consist of
    an author and an integer or empty rating go to the ``rejected_reviews`` table.
    """
    table = _ensure_reviews_table(lake)
    rejects_table = lake.versioned(
        "rejected_reviews",
        "file_id bigint, object_name string, record string, problem string",
        keys=["file_id", "object_name"],
        # The date follows the name prefix, so a load's rejects touch only a few monthly partitions.
        partitioning=partition_by_hash(
            substring("object_name", 1, len(EXPORT_PREFIX) + len("yyyyMM"))
        ),
    )
    object_name = col("object_name")
    new_files = _exclude_loaded_files(
        files.filter(object_name.startswith(prefix) & object_name.endswith(suffix)),
        table,
    )
    is_valid = col("rejection").isNull()
    with cached(parse_records(new_files)) as records:
        # The append must run last because it marks the files as loaded.
        rejected_count = rejects_table.upsert(
            records.filter(~is_valid).select("file_id", "rejection.*")
        )
        appended_count = table.append(
            records.filter(is_valid), receipts=new_files.select("file_id")
        )
    return finish_job(
        "load_staged_reviews",
        table.read(),
        appended=appended_count,
        rejected=rejected_count,
    )
