"""Data profiling counts, each computed in a single pass."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
)

from feedmill.operators.columns import column, build_struct


def profile_columns(
    df: DataFrame,
    display_names: Mapping[str, str] | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Return one row per column, with ``column_name``, ``row_count`` and ``null_count``.

    ``display_names`` overrides the reported column names. ``distinct`` adds the exact
    ``distinct_count`` of non-null values, which requires shuffling those values.
    """

    def build_column_stats(name: str):
        values = column(name)
        return build_struct(
            column_name=lit((display_names or {}).get(name, name)),
            row_count=count("*"),
            null_count=count_if(values.isNull()),
            **({"distinct_count": count_distinct(values)} if distinct else {}),
        )

    stats_df = df.agg(array(*map(build_column_stats, df.columns)).alias("columns"))
    return stats_df.select(inline("columns"))


def profile_nulls(
    df: DataFrame, display_names: Mapping[str, str] | None = None
) -> DataFrame:
    """Return ``profile_columns`` plus a total null count row, whose ``column_name`` is null."""
    return (
        profile_columns(df, display_names)
        .rollup("column_name")
        .agg(
            F.max("row_count").alias("row_count"),
            F.sum("null_count").alias("null_count"),
        )
    )


def count_labels(df: DataFrame, label_col: str) -> DataFrame:
    """Count rows per value of a low-cardinality column, ranked by descending frequency."""
    counts = df.groupBy(label_col).agg(count("*").alias("row_count"))
    row_number = F.row_number().over(Window.orderBy(desc("row_count"), label_col))
    return counts.withColumn("row_no", row_number).orderBy("row_no")
