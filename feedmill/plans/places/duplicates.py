"""Detect and deduplicate businesses listed under multiple place IDs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, lower

from feedmill.functions.geo import is_valid_coordinate
from feedmill.functions.text import remove_whitespace
from feedmill.operators.latest import get_latest_records
from feedmill.operators.proximity import cluster_by_proximity
from feedmill.plans.places.cleaning import (
    PLACE_COLUMNS,
    RECORD_FIELDS,
    clean_places,
    current_records,
)
from feedmill.running import pinned


def find_duplicate_clusters(
    records: DataFrame, max_distance_m: float = 100.0
) -> DataFrame:
    """Return each place with its duplicate cluster's ID (the lowest place ID) and size.

    Two places match if their latest titles are equal, ignoring case and whitespace, and they are
    within ``max_distance_m`` metres of each other. Matches are transitive. A place without a title
    or valid coordinates forms a singleton cluster.
    """
    listings = pinned(
        current_records(records, ["title", "location"]).select(
            col("place_id").alias("id"),
            remove_whitespace(lower("title")).alias("kind"),
            col("location.lat").alias("latitude"),
            col("location.lng").alias("longitude"),
        )
    )
    has_title = coalesce("kind", lit("")) != ""
    is_matchable = has_title & is_valid_coordinate(col("latitude"), col("longitude"))
    singletons = listings.filter(~is_matchable).select("id", "id", lit(1))
    clusters = cluster_by_proximity(
        listings.filter(is_matchable), max_distance_m
    ).union(singletons)
    return clusters.withColumnRenamed("id", "place_id")


def deduplicate_listings(records: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return one cleaned place per cluster, with the cluster size in ``listings``.

    This ensures each business is counted once. Rated listings take precedence over unrated ones,
    with ties broken by highest review count and then highest place ID.
    """
    current_places = clean_places(current_records(records, RECORD_FIELDS))
    members = current_places.join(clusters, "place_id")
    precedence = [col("rating").isNotNull(), "user_ratings_total", "place_id"]
    deduped_df = get_latest_records(
        members, ["cluster_id"], precedence, PLACE_COLUMNS, listings=count("*")
    )
    return deduped_df.drop("cluster_id")
