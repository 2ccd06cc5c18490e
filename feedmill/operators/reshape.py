"""Pivot and unpivot observations between long and wide formats."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    from_json,
    inline,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    min_by,
    struct,
    when,
)

from feedmill.operators.columns import all_not_null, quoted
from feedmill.running import DataError


def collect_pivot_values(df: DataFrame, pivot_col: str) -> list[str]:
    """Collect the sorted, distinct, non-null values of the pivot column.

    Like Spark's built-in pivot, this fails if there are more than ``spark.sql.pivotMaxValues``.
    """
    limit = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    rows = (
        df.select(pivot_col)
        .filter(all_not_null(pivot_col))
        .distinct()
        .orderBy(pivot_col)
        .take(limit + 1)
    )
    if len(rows) > limit:
        raise DataError(
            f"{pivot_col} has over {limit} values; raise spark.sql.pivotMaxValues."
        )
    return [row[0] for row in rows]


def column_names(labels: Iterable[str], taken: Iterable[str]) -> dict[str, str]:
    """Map labels to column names, appending '_' until each is non-empty and unique ignoring case."""
    used_names = {"", *(name.lower() for name in taken)}
    names = {}
    for label in labels:
        name = label
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        names[label] = name
    return names


def pivot_first(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    value: Column,
    order_col: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Pivot to one row per key in a single shuffle, keeping the first value for each label.

    ``columns`` maps labels to output column names. ``order_col`` determines which value is first,
    since distributed rows have no inherent order. A label that never occurs yields a null column.
    """
    agg_exprs = [
        min_by(value, when(col(pivot_col) == label, col(order_col))).alias(name)
        for label, name in columns.items()
    ]
    return (
        df.groupBy(*keys).agg(*agg_exprs) if agg_exprs else df.select(*keys).distinct()
    )


def pivot_first_to_array(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    value_col: str,
    order_col: str,
    labels: Sequence[str],
) -> DataFrame:
    """Pivot like ``pivot_first``, but into a ``cells`` array with one number or null per label.

    The query plan does not grow with the number of labels, and labels never become column names.
    """
    first_values_df = df.groupBy(*keys, pivot_col).agg(
        min_by(value_col, order_col).alias(value_col)
    )
    value_map = map_from_entries(collect_list(struct(pivot_col, value_col))).alias(
        "found"
    )
    label_map = from_json(lit(json.dumps(dict.fromkeys(labels))), "map<string, double>")
    # The merged map starts with the requested labels, in the order given.
    merged_values = map_values(
        map_zip_with(label_map, "found", lambda _, placeholder, value: value)
    )
    cells = F.slice(merged_values, 1, len(labels)).alias("cells")
    return first_values_df.groupBy(*keys).agg(value_map).select(*keys, cells)


def unpivot_numbers(
    wide_df: DataFrame,
    keys: Sequence[str],
    columns: Mapping[str, str],
    label_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot numeric columns, keeping nulls. ``columns`` maps labels to input column names."""
    labels = from_json(lit(json.dumps(list(columns))), "array<string>")
    values = array(*map(quoted, columns.values())).cast("array<double>")
    return wide_df.select(
        *keys, inline(arrays_zip(labels, values)).alias(label_col, value_col)
    )
