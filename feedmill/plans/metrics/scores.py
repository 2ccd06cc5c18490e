"""Score counts and averages for crawled place files.

A crawl run is the set of files that share a ``run_date`` and ``attempt``, forming one snapshot.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    lit,
    when,
)

from feedmill.functions.numbers import exact_mean, exact_sums
from feedmill.functions.variants import is_number, is_present, is_truthy, json_number
from feedmill.sources.json_arrays import decode_arrays

RUN_KEY = ("run_date", "attempt")

# Error labels for runs with no places and runs with no numeric scores.
NO_PLACES_REASON = "No data received"
NO_SCORES_REASON = "No valid ratings found"
# Error label for runs whose scores overflow the exact mean calculation.
SCORE_OVERFLOW_REASON = "Ratings too large to average"


def _decode_scores(files: DataFrame) -> DataFrame:
    return decode_arrays(files, "body", "struct<totalScore: variant>")


def get_file_statuses(files: DataFrame) -> DataFrame:
    """Return each file's parse status, place count and non-numeric score count.

    The status is 'missing', 'malformed', 'not_array', 'empty' (no places) or 'ok'.
    """

    def size_or_zero(items: Column) -> Column:
        return coalesce(array_size(items), lit(0)).cast("bigint")

    non_numeric = F.filter(
        "items.totalScore", lambda score: is_present(score) & ~is_number(score)
    )
    file_stats = _decode_scores(files).select(
        "file_id",
        col("body_status").alias("status"),
        size_or_zero(array_compact("items")).alias("place_count"),
        size_or_zero(non_numeric).alias("mistyped_scores"),
    )
    is_empty = (col("status") == "ok") & (col("place_count") == 0)
    return file_stats.withColumn(
        "status", when(is_empty, "empty").otherwise(col("status"))
    )


def summarize_runs(files: DataFrame) -> DataFrame:
    """Aggregate a batch or streaming DataFrame of files into one row per crawl run.

    Each measure filters scores differently. ``truthy_scores`` excludes null, zero, false and empty
    scores. ``places_with_rating`` counts non-null scores of any type. ``average_rating`` is the
    mean of the scores that are JSON numbers, rounded half to even to two decimal places. If it is
    null, ``places_with_rating`` is 0 and ``error_label`` gives the reason.
    """
    places = _decode_scores(files).select(
        *RUN_KEY, explode_outer("items").alias("place")
    )
    score = col("place.totalScore")
    totals = places.groupBy(*RUN_KEY).agg(
        count("place").alias("total_places"),
        count_if(is_truthy(score)).alias("truthy_scores"),
        count_if(is_present(score)).alias("present"),
        count_if(is_number(score)).alias("numbers"),
        exact_sums(lambda decimal_type: json_number(score, decimal_type)).alias("sums"),
    )
    has_mean = col("average_rating").isNotNull()
    error_label = (
        when(col("total_places") == 0, NO_PLACES_REASON)
        .when(col("numbers") == 0, NO_SCORES_REASON)
        .when(~has_mean, SCORE_OVERFLOW_REASON)
    )
    return totals.withColumn(
        "average_rating", exact_mean(col("sums"), col("numbers"))
    ).select(
        *RUN_KEY,
        "total_places",
        "truthy_scores",
        when(has_mean, col("present")).otherwise(0).alias("places_with_rating"),
        "average_rating",
        error_label.alias("error_label"),
    )
