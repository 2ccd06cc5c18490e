"""Maintain a review history table, deduplicated across repeated crawls of each place."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    col,
    posexplode,
    sort_array,
)

from feedmill.operators.columns import all_not_null, union_by_name
from feedmill.operators.joins import lookup_join
from feedmill.running import JobResult, finish_job, pinned, release
from feedmill.sinks.lake import Lake

_KEY_COLUMNS = ("place_id", "author_name", "rating", "copy_no")
_SCHEMA = (
    "place_id string, author_name string, rating bigint, copy_no int,"
    " first_seen timestamp_ntz, last_seen timestamp_ntz"
)


def extract_review_observations(records: DataFrame) -> DataFrame:
    """Explode crawl records into reviews, numbering duplicates within a record as ``copy_no``.

    Reviews have no ID. Two with the same author and stars in one record count as distinct reviews.
    If they reappear in a later record, they are treated as the same two reviews.
    """
    sorted_reviews = sort_array(array_compact("reviews"))
    prior_duplicate_count = col("place") + 1 - array_position("ordered", col("review"))
    return (
        records.filter(all_not_null("place_id"))
        .select("place_id", "scraped_at", sorted_reviews.alias("ordered"))
        .select("*", posexplode("ordered").alias("place", "review"))
        .select(
            "place_id",
            col("review.name").alias("author_name"),
            col("review.stars").alias("rating"),
            (prior_duplicate_count + 1).cast("int").alias("copy_no"),
            col("scraped_at").alias("first_seen"),
            col("scraped_at").alias("last_seen"),
        )
    )


def merge_reviews(records: DataFrame, lake: Lake) -> JobResult:
    """Upsert the reviews from a batch of crawl records into ``review_history``.

    Batches can be any size and arrive in any order. The merge is idempotent because a review's
    ``first_seen`` to ``last_seen`` range can only widen.
    """
    table = lake.versioned("review_history", _SCHEMA, _KEY_COLUMNS).ensure()
    incoming_reviews = pinned(_merge_seen_ranges(extract_review_observations(records)))
    existing_reviews = table.read_around(incoming_reviews)
    matched_reviews = lookup_join(
        existing_reviews, incoming_reviews, _KEY_COLUMNS, "left_semi"
    )
    changed_count = table.upsert(
        _merge_seen_ranges(union_by_name([incoming_reviews, matched_reviews])).subtract(
            matched_reviews
        )
    )
    release(incoming_reviews)
    return finish_job("merge_reviews", table.read(), reviews_changed=changed_count)


def _merge_seen_ranges(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy(*_KEY_COLUMNS).agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )
