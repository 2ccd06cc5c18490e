"""Summary reports over the crawler's typed records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_remove,
    array_size,
    avg,
    coalesce,
    col,
    explode,
    hll_sketch_estimate,
    hour,
    inline,
    lit,
    max_by,
    size,
    try_divide,
    unix_date,
    when,
)

from feedmill.operators.columns import all_not_null, create_literal_df, union_by_name
from feedmill.operators.least_squares import fit_two_way_effects
from feedmill.operators.ranking import summarize_distribution
from feedmill.operators.series import build_validity_periods
from feedmill.operators.sketches import distinct_sketch, estimate_quantiles
from feedmill.plans.places.cleaning import clean_places, current_records

_STAR_VALUES = range(1, 6)


def _distinct_categories() -> Column:
    return array_distinct(array_compact("categories"))


def compute_daily_rating_distribution(records: DataFrame) -> DataFrame:
    """Compute row counts and the exact minimum, median and maximum rating per crawl date."""
    places = clean_places(records, keep=["scraped_at"])
    dated_places = places.withColumn("crawl_date", col("scraped_at").cast("date"))
    return summarize_distribution(dated_places, ["crawl_date"], "rating").toDF(
        "crawl_date",
        "total_places",
        "rated_places",
        "min_rating",
        "median_rating",
        "max_rating",
    )


def estimate_rating_quantiles(records: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th rating percentiles for each category string."""
    quantiles = estimate_quantiles(clean_places(records), ["types"], "rating")
    return quantiles.withColumnRenamed("value_count", "rated_places")


def compute_category_ratings(records: DataFrame) -> DataFrame:
    """Compute current place counts and unweighted and review-weighted mean ratings per category."""
    latest_records = current_records(
        records, ["total_score", "reviews_count", "categories"]
    )
    place_categories = clean_places(latest_records, keep=["categories"]).withColumn(
        "category", explode(_distinct_categories())
    )
    rating = col("rating")
    review_count = col("user_ratings_total")
    weight = when(rating.isNotNull() & (review_count > 0), review_count.cast("double"))
    return place_categories.groupBy("category").agg(
        F.count("*").alias("places"),
        F.count(rating).alias("rated_places"),
        avg(rating).alias("mean_rating"),
        (F.sum(rating * weight) / F.sum(weight)).alias("weighted_rating"),
    )


def estimate_authors_by_category(records: DataFrame) -> DataFrame:
    """Count reviews with a non-null author and estimate distinct authors per category.

    The row with a null category is the grand total across all places.
    """
    categories_with_total = array_append(
        coalesce(_distinct_categories(), array()), lit(None).cast("string")
    )
    review_authors = (
        records.select(
            categories_with_total.alias("categories"),
            col("reviews.name").alias("authors"),
        )
        .select("categories", explode("authors").alias("author"))
        .filter(all_not_null("author"))
        .select(explode("categories").alias("category"), "author")
    )
    grand_total_placeholder = create_literal_df(
        records.sparkSession, "category string", [(None,)]
    )
    by_category = union_by_name([review_authors, grand_total_placeholder]).groupBy(
        "category"
    )
    return by_category.agg(
        F.count("author").alias("review_count"),
        hll_sketch_estimate(distinct_sketch(col("author"))).alias("authors"),
    )


def audit_reviews(records: DataFrame) -> DataFrame:
    """Compare each place's reported rating with the review stars in its latest crawl record."""
    stars = coalesce(array_compact("reviews.stars"), array())
    star_counts = {
        f"stars_{n}": size(stars) - size(array_remove(stars, n)) for n in _STAR_VALUES
    }
    counts = {
        "review_count": coalesce(array_size(array_compact("reviews")), lit(0)),
        **star_counts,
    }
    # Count reviews before selecting the latest record to avoid shuffling the review arrays.
    observations = clean_places(
        records, keep=["record_id", "scraped_at", "reviews"]
    ).withColumns({name: count.cast("bigint") for name, count in counts.items()})
    valid_review_count = sum(map(col, star_counts))
    total_stars = sum(n * col(name) for n, name in zip(_STAR_VALUES, star_counts))
    return current_records(observations, ["rating", *counts]).withColumns(
        {
            "other_reviews": col("review_count") - valid_review_count,
            "mean_stars": try_divide(total_stars, valid_review_count),
        }
    )


def build_rating_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each place's rating and review count."""
    tracked_columns = ["rating", "user_ratings_total"]
    observations = (
        clean_places(
            records.filter(all_not_null("place_id")), keep=["record_id", "scraped_at"]
        )
        .groupBy("place_id", "scraped_at")
        .agg(*[max_by(name, "record_id").alias(name) for name in tracked_columns])
    )
    epoch_hour = unix_date(col("scraped_at").cast("date")) * 24 + hour("scraped_at")
    return build_validity_periods(
        observations, ["place_id"], "scraped_at", tracked_columns, bucket=epoch_hour
    )


def compute_adjusted_ratings(records: DataFrame, penalty: float = 5.0) -> DataFrame:
    """Compute place ratings from current reviews, adjusted for author bias.

    ``penalty`` is the regularization strength. It acts like that many extra average reviews for
    every place and author, shrinking estimates based on few reviews toward the overall mean.
    """
    reviews = (
        current_records(records, ["reviews"])
        .select("place_id", inline("reviews"))
        .filter(col("name").isNotNull() & col("stars").isin(*_STAR_VALUES))
    )
    fitted = fit_two_way_effects(
        reviews, "stars", unit="place_id", factor="name", penalty=penalty
    )
    return fitted.groupBy("place_id").agg(
        F.count("*").alias("review_count"),
        avg("stars").alias("mean_stars"),
        F.max(col("overall_mean") + col("unit_effect")).alias("adjusted_rating"),
    )
