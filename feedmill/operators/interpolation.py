"""Interpolation of missing values in ordered series."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from feedmill.operators.columns import column, build_struct
from feedmill.operators.joins import balanced_lookup, pinned_for_lookup
from feedmill.running import pinned


def interpolate_linear(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    value_cols: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Linearly interpolate nulls within each group by row position, not by sort key value.

    Leading and trailing nulls take the nearest non-null value, and an all-null series stays null.
    No rows are added or dropped.

    The rows are range-partitioned into equal slices, so a long series is spread across tasks. By
    default Spark chooses the partition count. Each segment of a series is interpolated
    independently, using only its own rows and the nearest non-null points outside it.
    """
    if not value_cols:
        return df
    repartition_args = [
        *([num_partitions] if num_partitions else []),
        *group_cols,
        *order_cols,
    ]
    value_aliases = [f"value_{n}" for n in range(len(value_cols))]
    # Range boundaries are sampled, so materialize to give both consumers the same partitions.
    # Columns use positional aliases from here on to avoid collisions with temporary columns.
    other_aliases = {
        name: f"other_{n}"
        for n, name in enumerate(df.columns)
        if name not in value_cols
    }
    aliases = {**other_aliases, **dict(zip(value_cols, value_aliases))}
    partitioned_df = pinned(
        df.repartitionByRange(*repartition_args)
        .sortWithinPartitions(*group_cols, *order_cols)
        .select(
            *[column(name).alias(alias) for name, alias in aliases.items()],
            spark_partition_id().alias("_slice"),
            monotonically_increasing_id().alias("_at"),
        )
    )
    series_keys = [aliases[name] for name in group_cols]
    segment_keys = [*series_keys, "_slice"]
    preceding, following = preceding_and_following_windows(
        Window.partitionBy(*segment_keys), "_at"
    )

    neighbour_cols, filled_cols = {}, {}
    for n, name in enumerate(value_aliases):
        value = col(name)
        known_point = when(value.isNotNull(), build_struct(at=col("_at"), value=value))
        before, after = f"_before_{n}", f"_after_{n}"
        neighbour_cols[before] = coalesce(
            last(known_point, True).over(preceding), before
        )
        neighbour_cols[after] = coalesce(last(known_point, True).over(following), after)
        filled_cols[name] = coalesce(
            value, _interpolate_between(col(before), col(after), col("_at"))
        )

    boundary_points = pinned_for_lookup(
        _find_slice_boundary_points(partitioned_df, series_keys, value_aliases)
    )
    return (
        balanced_lookup(partitioned_df, boundary_points, segment_keys)
        .withColumns(neighbour_cols)
        .withColumns(filled_cols)
        .select(*[col(aliases[name]).alias(name) for name in df.columns])
    )


def preceding_and_following_windows(
    window: WindowSpec, order_col: str
) -> tuple[WindowSpec, WindowSpec]:
    """Return windows over the preceding and following rows, each ending with the nearest row.

    The second sorts descending because Spark rescans a frame that ends at the partition's end.
    """
    return (
        window.orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1),
        window.orderBy(desc(order_col)).rowsBetween(Window.unboundedPreceding, -1),
    )


def _interpolate_between(before: Column, after: Column, position: Column) -> Column:
    slope = (after["value"] - before["value"]) / (after["at"] - before["at"])
    interpolated = slope * (position - before["at"]) + before["value"]
    return coalesce(interpolated, before["value"], after["value"])


def _find_slice_boundary_points(
    partitioned_df: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Find the nearest non-null points outside each segment of a multi-partition series."""

    def endpoint_agg(name: str, position_agg: Callable, value_agg: Callable) -> Column:
        position = when(column(name).isNotNull(), col("_at"))
        return build_struct(
            at=position_agg(position), value=value_agg(column(name), position)
        )

    def shift_point(point: Column, offset: Column) -> Column:
        shifted = build_struct(at=point["at"] + offset, value=point["value"])
        return when(point["at"].isNotNull(), shifted)

    segments = partitioned_df.groupBy(*group_cols, "_slice").agg(
        count("*").alias("_rows"),
        F.min("_at").alias("_start"),
        *[
            endpoint_agg(name, F.min, min_by).alias(f"_first_{n}")
            for n, name in enumerate(value_cols)
        ],
        *[
            endpoint_agg(name, F.max, max_by).alias(f"_last_{n}")
            for n, name in enumerate(value_cols)
        ],
    )
    series_window = Window.partitionBy(*group_cols)
    preceding, following = preceding_and_following_windows(series_window, "_slice")
    # _shift converts a position within a partition to a position within the whole series.
    split_series_df = segments.withColumns(
        {
            "_pieces": count("*").over(series_window),
            "_shift": coalesce(F.sum("_rows").over(preceding), lit(0)) - col("_start"),
        }
    ).filter(col("_pieces") > 1)

    def find_nearest_point(point_col: str, window: WindowSpec) -> Column:
        offset = col("_shift")
        return shift_point(
            last(shift_point(col(point_col), offset), True).over(window), -offset
        )

    return split_series_df.select(
        *group_cols,
        "_slice",
        *[
            find_nearest_point(f"_last_{n}", preceding).alias(f"_before_{n}")
            for n in range(len(value_cols))
        ],
        *[
            find_nearest_point(f"_first_{n}", following).alias(f"_after_{n}")
            for n in range(len(value_cols))
        ],
    )
