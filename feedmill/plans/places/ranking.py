"""Rank rated places by rating, then review count, within each category string.

Ranks are partitioned by the exact ``types`` string, so 'A, B', 'B, A' and 'a, b' are three
separate groups. Null forms its own group.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, dense_rank, desc

from feedmill.functions.text import contains_word
from feedmill.operators.columns import all_not_null
from feedmill.operators.joins import balanced_lookup
from feedmill.operators.ranking import add_dense_rank, get_top_n_rows, build_rank_table
from feedmill.plans.places.cleaning import clean_places, current_records
from feedmill.running import pinned

_PARTITION_COLUMNS = ["types"]
_ORDER_COLUMNS = ["rating", "user_ratings_total"]
_RANK_COLUMN = "rank_in_type"
_OUTPUT_COLUMNS = ["name", *_ORDER_COLUMNS, *_PARTITION_COLUMNS]


def with_ranks(places: DataFrame) -> DataFrame:
    """Add ``rank_in_type`` to every cleaned place. Unrated places get a null rank."""
    ranks = build_rank_table(
        places.filter(all_not_null("rating")),
        _PARTITION_COLUMNS,
        _ORDER_COLUMNS,
        _RANK_COLUMN,
    )
    return balanced_lookup(places, ranks, [*_PARTITION_COLUMNS, *_ORDER_COLUMNS])


def _rank_rated(places: DataFrame, keyword: str | None) -> DataFrame:
    rated_places = places.filter(all_not_null("rating"))
    if keyword is not None:
        rated_places = rated_places.filter(contains_word(col("types"), keyword))
    return add_dense_rank(
        rated_places, _PARTITION_COLUMNS, _ORDER_COLUMNS, _RANK_COLUMN
    )


def rank_places(places: DataFrame, keyword: str | None = None) -> DataFrame:
    """Rank rated places, optionally filtering to category strings that contain ``keyword``.

    The filter keeps or drops whole groups, so applying it first does not affect the ranks.
    """
    return _rank_rated(places, keyword).select(*_OUTPUT_COLUMNS, _RANK_COLUMN)


def get_ordered_ranking(
    stored_places: DataFrame, keyword: str | None = None
) -> DataFrame:
    """Rank a stored table like ``rank_places``, sorted by category string (nulls first) and rank.

    Ties are broken by file row index, so the sort can split a large tied group across tasks.
    """
    indexed_places = stored_places.withColumn("_position", col("_metadata.row_index"))
    return (
        _rank_rated(indexed_places, keyword)
        .orderBy(*_PARTITION_COLUMNS, _RANK_COLUMN, "_position")
        .select(*_OUTPUT_COLUMNS, _RANK_COLUMN)
    )


def get_ranking_head(places: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` rows by category string, rank and name, numbered as ``row_no``.

    Any place that outranks a selected row is also selected, so only these rows need ranking.
    """
    rank_order = [desc(name) for name in _ORDER_COLUMNS]
    rated_places = places.select(*_OUTPUT_COLUMNS).filter(all_not_null("rating"))
    top_rows = get_top_n_rows(
        rated_places, [col("types"), *rank_order, col("name")], limit, "row_no"
    )
    rank = dense_rank().over(
        Window.partitionBy(*_PARTITION_COLUMNS).orderBy(*rank_order)
    )
    return top_rows.withColumn(_RANK_COLUMN, rank.cast("bigint")).orderBy("row_no")


def get_top_current_places(records: DataFrame, max_rank: int = 5) -> DataFrame:
    """Return places ranked up to ``max_rank`` per category string, using their latest records."""
    latest_records = current_records(
        records, ["title", "total_score", "reviews_count", "categories"]
    )
    rated_places = pinned(clean_places(latest_records).filter(all_not_null("rating")))
    return add_dense_rank(
        rated_places, _PARTITION_COLUMNS, _ORDER_COLUMNS, _RANK_COLUMN, max_rank
    )
