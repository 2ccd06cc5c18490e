"""Approximate aggregations that merge fixed-size sketches instead of shuffling rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    count,
    hll_sketch_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from feedmill.operators.columns import all_not_null, build_struct

# 2 ** 14 registers give a standard error of 0.8%; small sets are counted almost exactly.
_DISTINCT_PRECISION = 14
# A quantile's relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000
# Number of tasks that merge the per-partition frequency sketches before the final merge.
_MERGE_TASKS = 256


def estimate_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Sequence[int] = (10, 50, 90),
) -> DataFrame:
    """Return the exact ``value_count`` and approximate percentiles, such as ``p10``, per group.

    Groups with only null values are omitted. Every estimate is a value that occurs in the group.
    """
    quantiles = [pct / 100 for pct in percentiles]
    summary_df = (
        df.filter(all_not_null(value_col))
        .groupBy(*group_cols)
        .agg(
            count("*").alias("value_count"),
            percentile_approx(value_col, quantiles, _QUANTILE_ACCURACY).alias(
                "_estimates"
            ),
        )
    )
    estimates = [
        col("_estimates")[i].alias(f"p{pct}") for i, pct in enumerate(percentiles)
    ]
    return summary_df.select(*group_cols, "value_count", *estimates)


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values into an HLL sketch for ``hll_union_agg`` or ``hll_sketch_estimate``.

    Values are hashed first, because the sketch would otherwise ignore empty strings.
    """
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _DISTINCT_PRECISION)


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Find each column's values that occur in at least a ``min_support`` fraction of rows.

    Returns (column_name, key_value, estimated_rows, total_rows) from a single scan. The frequency
    error is under ``min_support / 4``, so no value rarer than ``min_support / 2`` is reported.
    """
    max_items_tracked = lit(int(20 / min_support))
    # Every reported value has a frequency above min_support / 2; null needs one extra slot.
    top_k = lit(int(2 / min_support) + 1)

    def build_sketch_aggs(func_name: str) -> list[Column]:
        return [
            call_function(func_name, col(name), max_items_tracked).alias(name)
            for name in columns
        ]

    partial_df = (
        df.withColumn("_task", spark_partition_id() % _MERGE_TASKS)
        .groupBy("_task")
        .agg(
            count("*").alias("total_rows"),
            *build_sketch_aggs("approx_top_k_accumulate"),
        )
    )
    # Spark can't merge zero sketches, so group by a constant, which yields no rows on empty input.
    merged_df = partial_df.groupBy(lit("all")).agg(
        F.sum("total_rows").alias("total_rows"),
        *build_sketch_aggs("approx_top_k_combine"),
    )

    def estimate_top_k(name: str) -> Column:
        return transform(
            call_function("approx_top_k_estimate", col(name), top_k),
            lambda entry: build_struct(
                column_name=lit(name),
                key_value=entry["item"].cast("string"),
                estimated_rows=entry["count"],
            ),
        )

    estimates_df = merged_df.select(
        inline(concat(*map(estimate_top_k, columns))), "total_rows"
    )
    is_frequent = col("estimated_rows") >= 0.75 * min_support * col("total_rows")
    return estimates_df.filter(col("key_value").isNotNull() & is_frequent)
