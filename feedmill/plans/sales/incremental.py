"""Incrementally update the sales fact table with orders loaded since the last merge."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    every,
    lit,
    shiftright,
    substring,
    substring_index,
    when,
    xxhash64,
)

from feedmill.functions.times import timestamp_ntz_literal
from feedmill.operators.joins import balanced_lookup, pinned_for_lookup
from feedmill.plans.sales import models
from feedmill.running import (
    JobResult,
    finish_job,
    pinned,
    pinned_with,
    release,
    run_concurrently,
)
from feedmill.sinks.lake import Lake
from feedmill.sinks.versioned import (
    VersionedTable,
    partition_by_days,
    partition_by_hash,
)
from feedmill.sources.inputs import SCHEMAS

# Orders for unknown products are also stored, with ``is_sale`` set to false. This lets a
# correction soft-delete an earlier sale from the fact table.
_ORDER_LINES_SCHEMA = (
    "order_id bigint, customer_sk string, product_id string, order_date date, quantity int,"
    " total_amount bigint, loaded_at timestamp_ntz, is_sale boolean"
)
# Blocks of 2 ** 20 consecutive IDs share a partition, so a day's orders touch few partitions.
_ID_BLOCK_BITS = 20


def _get_order_lines_table(lake: Lake) -> VersionedTable:
    partitioning = partition_by_hash(shiftright("order_id", _ID_BLOCK_BITS))
    return lake.versioned(
        "order_lines", _ORDER_LINES_SCHEMA, ["order_id"], partitioning
    )


def _get_merged_hours_table(lake: Lake) -> VersionedTable:
    """Return the checkpoint table: each load hour's row count and checksum at its last merge."""
    schema = "load_hour string, row_count bigint, checksum bigint"
    yearly_partitioning = partition_by_hash(substring("load_hour", 1, 4))
    return lake.versioned("merged_hours", schema, ["load_hour"], yearly_partitioning)


def _load_hour() -> Column:
    return coalesce(substring_index(col("loaded_at").cast("string"), ":", 1), lit(""))


def unmerged_orders(lake: Lake) -> VersionedTable:
    """Return the quarantine table for orders that are malformed or have no ID."""
    quarterly_partitioning = partition_by_days("loaded_at", 91)
    return lake.versioned(
        "unmerged_orders", SCHEMAS["raw_orders"], ["loaded_at"], quarterly_partitioning
    )


def read_current_fact(lake: Lake) -> DataFrame:
    """Read the sales fact table as of the last merge."""
    return (
        _get_order_lines_table(lake)
        .read()
        .filter("is_sale")
        .drop("loaded_at", "is_sale")
    )


def merge_new_orders(
    raw_orders: DataFrame,
    raw_products: DataFrame,
    lake: Lake,
    before: datetime | None = None,
) -> JobResult:
    """Merge new rows from the full raw orders table, optionally only those loaded ``before`` a time.

    An order's most recently loaded rows replace all of its existing rows. Only load hours that
    differ from the checkpoint table are processed, so late-arriving rows are still merged or
    quarantined even if newer rows have already been merged.
    """
    order_lines_table = _get_order_lines_table(lake).ensure()
    checkpoint_table = _get_merged_hours_table(lake).ensure()
    if before:
        raw_orders = raw_orders.filter(col("loaded_at") < timestamp_ntz_literal(before))
    raw_orders = raw_orders.withColumn("load_hour", _load_hour())
    changed_hours, min_loaded_at, has_null_loaded_at = _find_changed_hours(
        raw_orders, checkpoint_table.read()
    )
    # One row per hour is small enough to broadcast. The load time filter enables file skipping.
    is_recent = col("loaded_at").isNull() | (
        col("loaded_at") >= timestamp_ntz_literal(min_loaded_at)
    )
    incoming_orders = raw_orders.filter(is_recent).join(
        broadcast(changed_hours), "load_hour", "left_semi"
    )
    # An existing row supersedes an incoming one only if it is newer or the latter has no load time.
    may_supersede = lit(has_null_loaded_at) | (
        col("loaded_at") > timestamp_ntz_literal(min_loaded_at)
    )

    is_mergeable = ~col("is_rejected") & col("order_id").isNotNull()
    flagged_orders = models.flag_rejected_orders(incoming_orders).withColumn(
        "is_mergeable", is_mergeable
    )
    # Sort unmergeable rows first in each file so the quarantine scan can skip the remaining pages.
    flagged_orders = pinned(
        flagged_orders.drop("load_hour", "is_rejected").sortWithinPartitions(
            "is_mergeable"
        )
    )
    mergeable_orders = flagged_orders.filter("is_mergeable").drop("is_mergeable")
    quarantined_count, merged_count = run_concurrently(
        lake.spark,
        lambda: unmerged_orders(lake).upsert(
            flagged_orders.filter(~col("is_mergeable"))
        ),
        lambda: _upsert_orders(
            mergeable_orders, raw_products, order_lines_table, may_supersede
        ),
    )
    # Write the checkpoints last so that an interrupted merge is retried on the next run.
    checkpoint_table.upsert(changed_hours)
    release(changed_hours, flagged_orders)
    return finish_job(
        "merge_new_orders",
        read_current_fact(lake),
        merged=merged_count,
        quarantined=quarantined_count,
    )


def _find_changed_hours(
    raw_orders: DataFrame, checkpoints: DataFrame
) -> tuple[DataFrame, datetime | None, bool]:
    """Find load hours that are new or differ from their checkpoints.

    Return those hours, their earliest load time, and whether any of their rows has no load time.
    """
    hourly_stats = raw_orders.groupBy("load_hour").agg(
        count("*").alias("row_count"),
        bit_xor(xxhash64("order_id", "loaded_at")).alias("checksum"),
        F.min("loaded_at").alias("first"),
    )
    changed_hours = hourly_stats.join(checkpoints, checkpoints.columns, "left_anti")
    null_hour_count = count_if(col("first").isNull())
    changed_hours, metrics = pinned_with(
        changed_hours, earliest=F.min("first"), untimed=null_hour_count
    )
    return changed_hours, metrics["earliest"], metrics["untimed"] > 0


def _upsert_orders(
    raw_orders: DataFrame,
    raw_products: DataFrame,
    order_lines_table: VersionedTable,
    may_supersede: Column,
) -> int:
    """Upsert the latest rows for each order, unless the table already has newer ones.

    All input orders must be valid. They are compared with existing rows matching ``may_supersede``.
    """
    existing_lines = order_lines_table.read_around(raw_orders).filter(may_supersede)
    load_times = raw_orders.select("order_id", "loaded_at").union(
        existing_lines.select("order_id", "loaded_at")
    )
    corrected_orders = pinned_for_lookup(_find_corrected_orders(load_times))
    is_latest = col("corrected_at").isNull() | (col("loaded_at") == col("corrected_at"))
    latest_orders = balanced_lookup(raw_orders, corrected_orders, ["order_id"]).filter(
        is_latest
    )
    staged_orders = models.stage_orders(
        latest_orders.drop("corrected_at").distinct(), "loaded_at"
    )
    priced_orders = models.with_prices(staged_orders, raw_products, "left").fillna(
        {"is_sale": False}
    )
    merged_count = order_lines_table.upsert(
        priced_orders.select(*models.fact_columns(), "loaded_at", "is_sale")
    )
    release(corrected_orders)
    return merged_count


def _find_corrected_orders(load_times: DataFrame) -> DataFrame:
    """Return orders with more than one distinct load time, with the latest as ``corrected_at``."""
    load_time_ranges = load_times.groupBy("order_id").agg(
        F.max("loaded_at").alias("corrected_at"),
        when(every(col("loaded_at").isNotNull()), F.min("loaded_at")).alias("first"),
    )
    return load_time_ranges.filter(~col("first").eqNullSafe(col("corrected_at"))).drop(
        "first"
    )
