"""Reading staged review files: CSV with the header ``author_name,rating``, one file per row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    explode_outer,
    get,
    lit,
    struct,
    when,
)

from feedmill.functions.csv_text import split_csv_records, field_value, split_raw_fields
from feedmill.functions.numbers import is_decimal_number, is_long_integer, whole_number
from feedmill.operators.columns import all_not_null, with_columns_computed_once

# Ordered from narrowest to widest.
_RATING_TYPES = ("bigint", "double", "string")


def _explode_records(files: DataFrame) -> DataFrame:
    """Return one row per CSV record. A file with no records yields one with a null ``record``."""
    records = files.select(
        "file_id",
        "object_name",
        explode_outer(split_csv_records(col("body"))).alias("record"),
    )
    is_ragged = array_size("fields") != 2
    return with_columns_computed_once(
        records, fields=split_raw_fields(col("record"))
    ).withColumns(
        {
            "is_ragged": is_ragged,
            "author_name": when(~is_ragged, field_value(get("fields", 0))),
            "rating_text": when(~is_ragged, field_value(get("fields", 1))),
        }
    )


def parse_records(files: DataFrame) -> DataFrame:
    """Every record as (file_id, author_name, rating, rejection).

    ``rejection`` is null for a sound record, and otherwise holds its file's name, its text and
    the problem: 'field_count' or 'rating'.
    """
    rating_text = col("rating_text")
    records = (
        _explode_records(files)
        .filter(all_not_null("record"))
        .withColumn("rating", whole_number(rating_text))
    )
    rejection_reason = when(col("is_ragged"), "field_count").when(
        rating_text.isNotNull() & col("rating").isNull(), "rating"
    )
    rejection_details = struct(
        "object_name", "record", rejection_reason.alias("problem")
    )
    rejection = when(rejection_reason.isNotNull(), rejection_details).alias("rejection")
    return records.select("file_id", "author_name", "rating", rejection)


def infer_rating_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each file's ratings and count total and ragged records."""
    rating_text = col("rating_text")
    type_index = (
        when(is_long_integer(rating_text), 0)
        .when(is_decimal_number(rating_text), 1)
        .when(rating_text.isNotNull(), 2)
    )
    return (
        _explode_records(files)
        .groupBy("file_id")
        .agg(
            count("record").alias("record_count"),
            count_if("is_ragged").alias("ragged_records"),
            get(lit(list(_RATING_TYPES)), F.max(type_index)).alias("rating_type"),
        )
    )
