"""Ranks, running totals and medians that never sort a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    floor,
    lit,
    log1p,
    monotonically_increasing_id,
    row_number,
    signum,
    spark_partition_id,
    when,
    xxhash64,
)

from feedmill.operators.joins import balanced_lookup, lookup_join, pinned_for_lookup
from feedmill.running import pinned

_BUCKETS_PER_LOG_UNIT = 1024


def _log_bucket(value: Column) -> Column:
    """A coarse value in the same order as a number; a band is about 0.1% wide at any magnitude."""
    return signum(value) * floor(
        log1p(F.abs(value.cast("double"))) * _BUCKETS_PER_LOG_UNIT
    )


def running_total(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    weight: Column,
    descending: bool = False,
) -> DataFrame:
    """Add ``running_total``, the weight of a group's rows up to this one, and ``group_total``.

    A group is cut into bands of the first ``order`` column, which must be a number. Each band is
    summed by its own task, and only the bands' totals meet to give each band its start.
    """
    direction = desc if descending else asc
    banded = rows.withColumn("_band", _log_bucket(col(order[0])))
    whole_group = Window.partitionBy(*group)
    earlier_bands = whole_group.orderBy(direction("_band")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    starts = (
        banded.groupBy(*group, "_band")
        .agg(F.sum(weight).alias("_weight"))
        .select(
            *group,
            "_band",
            coalesce(F.sum("_weight").over(earlier_bands), lit(0)).alias("_start"),
            F.sum("_weight").over(whole_group).alias("group_total"),
        )
    )
    band_so_far = (
        Window.partitionBy(*group, "_band")
        .orderBy(*map(direction, order))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    summed = banded.withColumn("_in_band", F.sum(weight).over(band_so_far))
    return (
        lookup_join(summed, starts, [*group, "_band"])
        .withColumn("running_total", col("_start") + col("_in_band"))
        .drop("_band", "_start", "_in_band")
    )


def add_row_numbers(
    rows: DataFrame, group: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``row_number`` within each group, from 1, and ``group_rows``. For a few groups only.

    The sorted rows are cut into slices of equal size, so rows that tie on any of the ``order``
    columns are still shared between tasks. Only the slices' sizes meet.
    """
    by_range = [*group, *order, xxhash64(*rows.columns)]
    sliced = pinned(
        rows.repartitionByRange(*by_range)
        .sortWithinPartitions(*by_range)
        .withColumns(
            {"_slice": spark_partition_id(), "_at": monotonically_increasing_id()}
        )
    )
    whole_group = Window.partitionBy(*group)
    size = col("_rows")
    before = F.sum(size).over(whole_group.orderBy("_slice")) - size
    shifts = (
        sliced.groupBy(*group, "_slice")
        .agg(F.count("*").alias("_rows"), F.min("_at").alias("_first"))
        .withColumns(
            {
                "_shift": before + 1 - col("_first"),
                "group_rows": F.sum(size).over(whole_group),
            }
        )
    )
    numbered = balanced_lookup(sliced, pinned_for_lookup(shifts), [*group, "_slice"])
    number = (col("_at") + col("_shift")).alias("row_number")
    return numbered.select(*rows.columns, number, "group_rows")


def build_rank_table(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    name: str,
    best: int | None = None,
) -> DataFrame:
    """Each different ``order`` value of a group with its dense rank, the greatest first.

    With ``best``, only that many ranks are kept, and every task drops the rest before the shuffle.
    The table is pinned, ready for a ``balanced_lookup``.
    """
    values = rows.select(*group, *order).distinct()
    if best is None:
        counted = running_total(values, group, order, lit(1), descending=True)
        ranked = counted.withColumnRenamed("running_total", name)
    else:
        position = row_number().over(
            Window.partitionBy(*group).orderBy(*map(desc, order))
        )
        ranked = values.withColumn(name, position).filter(col(name) <= best)
    return pinned_for_lookup(ranked.select(*group, *order, col(name).cast("bigint")))


def add_dense_rank(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    name: str,
    best: int | None = None,
) -> DataFrame:
    """Add each row's rank within its group, the greatest first; ties share a rank, without gaps.

    Only the different values are ranked. The rows then look their rank up, so neither a huge
    group nor a huge tie is ever held by one task. ``rows`` is read twice.
    """
    ranks = build_rank_table(rows, group, order, name, best)
    return balanced_lookup(
        rows, ranks, [*group, *order], "left" if best is None else "inner"
    )


def get_top_n_rows(
    rows: DataFrame, order: Sequence[Column], count: int, name: str
) -> DataFrame:
    """The first ``count`` rows overall, numbered from 1 in a leading column."""
    leading = rows.orderBy(*order).limit(count)
    return leading.select(row_number().over(Window.orderBy(*order)).alias(name), "*")


def summarize_distribution(
    rows: DataFrame, group: Sequence[str], value: str
) -> DataFrame:
    """Per group: ``row_count``, ``value_count`` and the exact ``min``, ``median`` and ``max``.

    The median comes from the running total of each value's frequency, where Spark's own would
    gather all of a group's values in one buffer.
    """
    frequencies = rows.groupBy(*group, value).agg(F.count("*").alias("_rows"))
    weight = when(col(value).isNotNull(), col("_rows")).otherwise(0)
    counted = running_total(frequencies, group, [value], weight)
    up_to = col("running_total")
    total = col("group_total")
    lower_middle = F.min(when(2 * up_to >= total, col(value)))
    upper_middle = F.min(when(2 * up_to > total, col(value)))
    return counted.groupBy(*group).agg(
        F.sum("_rows").alias("row_count"),
        F.sum(weight).alias("value_count"),
        F.min(value).alias("min"),
        (lower_middle / 2 + upper_middle / 2).alias("median"),
        F.max(value).alias("max"),
    )
