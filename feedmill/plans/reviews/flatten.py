"""Extract reviews from places and route uploaded place files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    explode,
    flatten,
    format_string,
    lit,
    replace,
    substring_index,
    transform,
    when,
)

from feedmill.functions.times import format_file_timestamp
from feedmill.functions.variants import json_whole_number
from feedmill.operators.columns import (
    all_not_null,
    build_struct,
    with_columns_computed_once,
)
from feedmill.sources.json_arrays import decode_arrays

# Storage zone prefixes for raw uploads, flattened reviews and processed uploads.
RAW_ZONE = "raw/"
STAGING_ZONE = "staging/"
PROCESSED_ZONE = "processed/"

# The subset of the crawled place schema that holds the reviews.
_PLACE_REVIEWS_SCHEMA = "struct<reviews: array<struct<name: string, stars: variant>>>"


def flatten_reviews(df: DataFrame, *keep_columns: str) -> DataFrame:
    """One row (keep, author_name, rating) per non-null element of ``reviews``; repeats stay."""
    reviews = df.select(*keep_columns, explode("reviews").alias("review")).filter(
        all_not_null("review")
    )
    return reviews.select(
        *keep_columns,
        col("review.name").alias("author_name"),
        col("review.stars").alias("rating"),
    )


def with_reviews(files: DataFrame, body: Column | str = "body") -> DataFrame:
    """Parse each file's JSON array, adding ``body_status`` and the ``reviews`` of all its places."""
    reviews = transform(
        array_compact(flatten(array_compact("items.reviews"))),
        lambda review: build_struct(
            name=review["name"], stars=json_whole_number(review["stars"])
        ),
    )
    return with_columns_computed_once(
        decode_arrays(files, body, _PLACE_REVIEWS_SCHEMA), reviews=reviews
    ).drop("items")


def staging_name(object_name: Column, uploaded_at: Column) -> Column:
    """Build an upload's staging file name. Using the upload time keeps it stable across replays."""
    base_name = replace(substring_index(object_name, "/", -1), lit(".json"))
    return format_string(
        f"{STAGING_ZONE}transformed_%s_%s.csv",
        base_name,
        format_file_timestamp(uploaded_at),
    )


def route_files(files: DataFrame) -> DataFrame:
    """Add each upload's ``reviews``, ``review_count``, ``status`` and destination names.

    The status is 'ignored' for files outside the raw zone, which are not parsed, 'failed' for
    unreadable files and 'no_reviews' for files without reviews. These files are not moved. All
    others are 'archived': their ``final_name`` is in the processed zone and their reviews go to
    ``staging_name``.
    """
    object_name = col("object_name")
    is_in_raw_zone = object_name.startswith(RAW_ZONE)
    review_count = coalesce(array_size("reviews"), lit(0)).cast("bigint")
    status = (
        when(~is_in_raw_zone, "ignored")
        .when(col("body_status") != "ok", "failed")
        .when(review_count == 0, "no_reviews")
        .otherwise("archived")
    )
    archived_name = replace(object_name, lit(RAW_ZONE), lit(PROCESSED_ZONE))
    routed_files = with_reviews(files, when(is_in_raw_zone, col("body"))).withColumns(
        {
            "status": status,
            "review_count": review_count,
            "final_name": when(review_count > 0, archived_name).otherwise(object_name),
            "staging_name": when(
                review_count > 0, staging_name(object_name, col("uploaded_at"))
            ),
        }
    )
    return routed_files.drop("body_status")
