"""Deduplication to the latest record per key. Older rows are dropped before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, struct


def get_latest_records(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str | Column],
    columns: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Return the ``columns`` of each key's latest record by ``order_cols``, including nulls.

    Rows that tie on ``order_cols`` must agree in ``columns``. Extra ``aggregates`` are computed
    over all of a key's rows. This is a plain aggregation, so it also works on a stream.
    """
    latest = max_by(struct(*columns), struct(*order_cols)).alias("_last")
    extra_aggs = [value.alias(name) for name, value in aggregates.items()]
    return (
        rows.groupBy(*keys)
        .agg(latest, *extra_aggs)
        .select(*keys, "_last.*", *aggregates)
    )
