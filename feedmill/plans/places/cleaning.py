"""From the crawler's JSON files or typed records to the eight columns of a cleaned place."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    posexplode_outer,
    struct,
    try_variant_get,
    when,
)

from feedmill.functions.numbers import finite_or_null
from feedmill.functions.text import list_text
from feedmill.functions.variants import json_number, json_string_or_null
from feedmill.operators.columns import (
    has_column,
    all_not_null,
    build_struct,
    select_existing,
)
from feedmill.operators.latest import get_latest_records
from feedmill.sinks.versioned import REJECTION_COLUMN
from feedmill.sources.json_arrays import decode_arrays

# The columns of a cleaned place, in the order in which they are published.
PLACE_COLUMNS = (
    "place_id",
    "name",
    "rating",
    "user_ratings_total",
    "latitude",
    "longitude",
    "address",
    "types",
)
# The fields of a crawl record that they are made from, besides the id.
RECORD_FIELDS = (
    "title",
    "total_score",
    "reviews_count",
    "address",
    "location",
    "categories",
)

# The fields of a place as the crawler's JSON names them.
_PLACE_SCHEMA = (
    "struct<placeId: string, title: string, totalScore: variant, reviewsCount: variant,"
    " address: string, location: variant, categories: variant>"
)


def decode_places(files: DataFrame) -> DataFrame:
    """One row per array element of each file, with ``body_status`` and ``place`` for its body.

    ``place`` has the fields of a typed crawl record. It is null for an element that is no object,
    and in the single row of a file without elements. ``position`` is its place in the array.
    """
    elements = decode_arrays(files, "body", _PLACE_SCHEMA).select(
        *files.drop("body").columns,
        "body_status",
        posexplode_outer("items").alias("position", "place"),
    )
    place = col("place")
    single_category = json_string_or_null(place["categories"])
    typed = build_struct(
        place_id=place["placeId"],
        title=place["title"],
        total_score=json_number(place["totalScore"]),
        reviews_count=json_number(place["reviewsCount"], "bigint"),
        address=place["address"],
        location=build_struct(
            lat=json_number(try_variant_get(place["location"], "$.lat", "variant")),
            lng=json_number(try_variant_get(place["location"], "$.lng", "variant")),
        ),
        categories=coalesce(
            try_variant_get(place["categories"], "$", "array<string>"),
            when(single_category.isNotNull(), array(single_category)),
        ),
    )
    return elements.withColumn("place", when(place.isNotNull(), typed))


def clean_places(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One cleaned place per crawl record, followed by the ``keep`` columns.

    A column whose source the records lack is left out. Text is never trimmed or case-folded.
    """
    sourced = [
        ("title", "name", col("title")),
        ("total_score", "rating", finite_or_null(col("total_score"))),
        ("reviews_count", "user_ratings_total", coalesce("reviews_count", lit(0))),
        ("location", "latitude", finite_or_null(col("location.lat"))),
        ("location", "longitude", finite_or_null(col("location.lng"))),
        ("categories", "types", list_text(col("categories"))),
    ]
    derived = {
        name: value for source, name, value in sourced if has_column(records, source)
    }
    return select_existing(records.withColumns(derived), [*PLACE_COLUMNS, *keep])


def extract_places(files: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The cleaned places of all readable files, followed by the ``keep`` columns of their file."""
    return clean_places(
        decode_places(files).filter(all_not_null("place")).select("place.*", *keep),
        keep,
    )


def extract_places_with_rejections(
    files: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """The ``crawled_places``, and for each unreadable file a row with a ``rejection`` naming it."""
    is_unreadable = col("body_status") != "ok"
    rejection = when(is_unreadable, struct("file_id", "object_name", "body_status"))
    decoded = decode_places(files).filter(all_not_null("place") | is_unreadable)
    records = decoded.select("place.*", *keep, rejection.alias(REJECTION_COLUMN))
    return clean_places(records, [*keep, REJECTION_COLUMN])


def current_records(
    records: DataFrame, columns: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Each place once, with ``columns`` from its latest sighting. Rows without an id are ignored.

    Ask only for the columns that are needed: the others are then not even read.
    """
    identified = records.filter(all_not_null("place_id"))
    return get_latest_records(
        identified, ["place_id"], ["scraped_at", "record_id"], columns, **aggregates
    )
