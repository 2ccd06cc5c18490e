"""Jobs that publish places: the CSV export, the places table and the validated feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, exists, explode, size, when

from feedmill.functions.geo import is_valid_coordinate
from feedmill.functions.text import is_blank
from feedmill.operators.columns import with_columns_computed_once
from feedmill.plans.places.cleaning import clean_places, extract_places_with_rejections
from feedmill.plans.places.ranking import get_ordered_ranking, with_ranks
from feedmill.running import JobResult, finish_job, run_concurrently
from feedmill.sinks.files import export_csv, write_parquet
from feedmill.sinks.lake import Lake

PLACES_TABLE = "places"


def export_places(places: DataFrame, lake: Lake) -> JobResult:
    """Overwrite ``exports/places`` with the cleaned places as spreadsheet-compatible CSV."""
    exported_df, count = export_csv(
        places, lake.path("exports", "places"), byte_order_mark=True
    )
    return finish_job("export_places", exported_df, places=count)


def publish_place_files(files: DataFrame, lake: Lake) -> JobResult:
    """Clean places from crawled JSON files, publish them as CSV and as a table, and rank them.

    Files that are not JSON arrays are skipped and recorded in ``quarantine/place_files``.
    """
    stats = {}

    def quarantine_files(rejected_df: DataFrame) -> None:
        stats["unreadable_files"] = lake.quarantine("place_files", rejected_df)

    count = lake.replace_table(
        PLACES_TABLE, extract_places_with_rejections(files), vet=quarantine_files
    )
    places = lake.table(PLACES_TABLE)
    ranked_df, _ = run_concurrently(
        lake.spark, lambda: with_ranks(places), lambda: export_places(places, lake)
    )
    return finish_job("publish_place_files", ranked_df, places=count, **stats)


def publish_place_records(records: DataFrame, lake: Lake) -> JobResult:
    """Overwrite the places table with cleaned crawl records and return the sorted ranking."""
    count = lake.replace_table(PLACES_TABLE, clean_places(records))
    ranked_df = get_ordered_ranking(lake.table(PLACES_TABLE))
    return finish_job("publish_place_records", ranked_df, places=count)


def broken_rules() -> Column:
    """Return an array column naming the rules a crawl record violates. Null measures are valid."""
    lat = col("location.lat")
    lng = col("location.lng")
    rules = {
        "place_id": is_blank(col("place_id")),
        "name": is_blank(col("title")),
        "rating": ~col("total_score").between(0, 5),
        "review_count": col("reviews_count") < 0,
        "coordinates": (lat.isNotNull() | lng.isNotNull())
        & ~is_valid_coordinate(lat, lng),
        "stars": exists("reviews.stars", lambda stars: ~stars.between(1, 5)),
    }
    return array_compact(
        array(*[when(violated, name) for name, violated in rules.items()])
    )


def validate_place_records(records: DataFrame, lake: Lake) -> JobResult:
    """Split distinct crawl records into ``validated/places`` and ``quarantine/places``.

    The result has one row per quarantined record and violated rule.
    """
    checked_df = with_columns_computed_once(records, broken_rules=broken_rules())
    is_valid = size("broken_rules") == 0
    valid_df = checked_df.filter(is_valid).drop("broken_rules").distinct()
    valid_count, invalid_count = run_concurrently(
        lake.spark,
        lambda: write_parquet(valid_df, lake.path("validated", "places")),
        lambda: lake.quarantine("places", checked_df.filter(~is_valid).distinct()),
    )
    violations = lake.quarantined("places").select(
        "record_id", explode("broken_rules").alias("rule_name"), "place_id"
    )
    return finish_job(
        "validate_place_records",
        violations,
        passed=valid_count,
        quarantined=invalid_count,
    )
