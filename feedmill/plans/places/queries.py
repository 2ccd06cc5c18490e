"""Place jobs and reports over a directory of input tables. Jobs write to a scratch lake."""

from pyspark.sql import DataFrame, SparkSession

from feedmill.plans.places import jobs, ranking, reports, snapshots
from feedmill.plans.places.cleaning import clean_places, extract_places
from feedmill.plans.places.duplicates import (
    deduplicate_listings,
    find_duplicate_clusters,
)
from feedmill.running import pinned
from feedmill.sinks.lake import Lake
from feedmill.sources.inputs import read_input


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "places_raw")


def json_array_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every crawled place with its source ``file_id`` for lineage tracking."""
    return extract_places(read_input(spark, data_dir, "place_files"), keep=["file_id"])


def places_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish places from all crawled files and rank them within each category string."""
    files = read_input(spark, data_dir, "place_files")
    return jobs.publish_place_files(files, Lake.scratch(spark)).rows


def places_rank_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the crawl records to the places table and return the sorted ranking."""
    return jobs.publish_place_records(
        _read_records(spark, data_dir), Lake.scratch(spark)
    ).rows


def places_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned places as spreadsheet-compatible CSV and read the files back."""
    return jobs.export_places(
        clean_places(_read_records(spark, data_dir)), Lake.scratch(spark)
    ).rows


def places_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid crawl records and return their rule violations."""
    return jobs.validate_place_records(
        _read_records(spark, data_dir), Lake.scratch(spark)
    ).rows


def snapshot_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the places added, removed or changed in each daily snapshot."""
    files = read_input(spark, data_dir, "place_files")
    return snapshots.publish_changes(files, Lake.scratch(spark)).rows


def sql_table_query(
    spark: SparkSession, data_dir: str, min_rating: float = 4.5
) -> DataFrame:
    """Write the places table and query total and well-rated counts per category string in SQL."""
    lake = Lake.scratch(spark)
    lake.replace_table(jobs.PLACES_TABLE, clean_places(_read_records(spark, data_dir)))
    return lake.sql(
        "SELECT types, count(*) AS places, count_if(rating >= :min_rating) AS well_rated"
        " FROM places GROUP BY types",
        min_rating=min_rating,
    )


def ranking_preview(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the first ``count`` rows of the sorted ranking."""
    return ranking.get_ranking_head(clean_places(_read_records(spark, data_dir)), count)


def rank_matching_category(
    spark: SparkSession, data_dir: str, word: str = "restaurant"
) -> DataFrame:
    """Rank places whose category string contains ``word``."""
    return ranking.rank_places(clean_places(_read_records(spark, data_dir)), word)


def top_places_per_category(
    spark: SparkSession, data_dir: str, ranks: int = 5
) -> DataFrame:
    """Return the top-ranked places per category string, using each place's latest record."""
    return ranking.get_top_current_places(_read_records(spark, data_dir), ranks)


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, median and maximum rating for each crawl date."""
    return reports.compute_daily_rating_distribution(_read_records(spark, data_dir))


def category_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return place counts and average ratings for each individual category."""
    return reports.compute_category_ratings(_read_records(spark, data_dir))


def place_review_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each place's reported rating with the star ratings of its crawled reviews."""
    return reports.audit_reviews(_read_records(spark, data_dir))


def place_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change history of each place's rating and review count."""
    return reports.build_rating_history(_read_records(spark, data_dir))


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate rating percentiles per category string."""
    return reports.estimate_rating_quantiles(_read_records(spark, data_dir))


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of review authors, per category and overall."""
    return reports.estimate_authors_by_category(_read_records(spark, data_dir))


def bias_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return place ratings adjusted for reviewer bias and small sample sizes."""
    return reports.compute_adjusted_ratings(_read_records(spark, data_dir))


def duplicate_place_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clusters of place IDs that refer to the same business."""
    return find_duplicate_clusters(_read_records(spark, data_dir))


def business_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate listings to one per business and rank them within each category string."""
    records = _read_records(spark, data_dir)
    return ranking.with_ranks(
        pinned(deduplicate_listings(records, find_duplicate_clusters(records)))
    )
