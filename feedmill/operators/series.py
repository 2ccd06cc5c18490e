"""Change and gap detection for time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lag,
    lead,
    max_by,
    struct,
    when,
)


def build_validity_periods(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tracked_cols: Sequence[str],
    bucket: Column,
) -> DataFrame:
    """Merge a key's consecutive rows with equal ``tracked_cols`` into (valid_from, valid_to) periods.

    Rows must be unique per key and ``time_col``. The last period's ``valid_to`` is null.

    ``bucket`` is a non-null truncation of the time, such as its hour. Periods are first built
    within each bucket. Only a bucket's first and last periods can cross its boundaries, so only
    those are shuffled to a single task, regardless of how many rows a key has.
    """
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(time_col)
    state = col("_state")
    prev_state = col("_previous")
    bucket_periods_df = (
        df.select(
            *keys,
            time_col,
            bucket.alias("_bucket"),
            struct(*tracked_cols).alias("_state"),
        )
        .withColumn("_previous", lag(state).over(bucket_window))
        .filter(~state.eqNullSafe(prev_state))
        .withColumn("_end", lead(time_col).over(bucket_window))
    )

    is_interior = prev_state.isNotNull() & col("_end").isNotNull()
    merge_window = Window.partitionBy(*keys, "_lane").orderBy(time_col)
    is_continuation = prev_state.isNull() & state.eqNullSafe(
        lag(state).over(merge_window)
    )
    return (
        bucket_periods_df.withColumn("_lane", when(is_interior, col("_bucket")))
        .withColumns(
            {
                "_starts": ~is_continuation,
                "_end": coalesce("_end", lead(time_col).over(merge_window)),
            }
        )
        .withColumn("_period", count_if("_starts").over(merge_window))
        .groupBy(*keys, "_lane", "_period", "_state")
        .agg(
            F.min(time_col).alias("valid_from"),
            max_by("_end", time_col).alias("valid_to"),
        )
        .select(*keys, "valid_from", "valid_to", "_state.*")
    )


def find_period_gaps(df: DataFrame, keys: Sequence[str], period_col: str) -> DataFrame:
    """Return the ranges of integer periods missing between each key's first and last period.

    Rows are deduplicated first, so each window partition has at most one row per calendar period.
    """
    next_period = lead(period_col).over(Window.partitionBy(*keys).orderBy(period_col))
    periods_df = (
        df.select(*keys, period_col).distinct().withColumn("_next", next_period)
    )
    return periods_df.filter(col("_next") - 1 > col(period_col)).select(
        *keys,
        (col(period_col) + 1).alias("first_missing"),
        (col("_next") - 1).alias("last_missing"),
        (col("_next") - 1 - col(period_col)).alias("missing_periods"),
    )


def previous_period_value(
    value_col: str, keys: Sequence[str], period_col: str
) -> Column:
    """Return a key's value in the immediately preceding period, or null if that period is missing.

    Assumes one row per key and period.
    """
    window = Window.partitionBy(*keys).orderBy(period_col)
    return when(
        lag(period_col).over(window) + 1 == col(period_col), lag(value_col).over(window)
    )
