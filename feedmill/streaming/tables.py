"""Streaming jobs that incrementally maintain keyed tables.

Each job is an aggregation whose updated rows are upserted, so batch cost scales with the affected
partitions rather than the table size. Rows are partially aggregated before the shuffle, and results
are independent of arrival order. Each job returns its table once the stream terminates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_sort,
    col,
    collect_set,
    count,
    lit,
    shiftright,
    size,
    struct,
    try_divide,
    window,
)

from feedmill.functions.numbers import finite_or_null
from feedmill.operators.columns import conform_to_schema, all_not_null
from feedmill.operators.latest import get_latest_records
from feedmill.plans.indicators.responses import (
    FLAT_WDI_RECORD_SCHEMA,
    decode_wdi,
    extract_wdi_observations,
)
from feedmill.plans.metrics.jobs import upsert_run_metrics
from feedmill.plans.metrics.scores import summarize_runs
from feedmill.plans.metrics.table import get_metrics_table, read_metrics
from feedmill.plans.places.cleaning import clean_places, current_records
from feedmill.plans.sales.models import rejected_orders, stage_orders
from feedmill.plans.sales.reports import TOTAL_COLUMNS, with_sales_totals
from feedmill.running import cached
from feedmill.sinks.lake import Lake
from feedmill.sinks.versioned import (
    CombineFunction,
    Partitioning,
    partition_by_days,
    partition_by_hash,
)
from feedmill.streaming.runner import on_changes, run_streams

# Group seen record IDs into blocks of 2 ** 10 consecutive IDs to bound the size of a state entry.
_BLOCK_BITS = 10


def maintain_daily_metrics(
    files: DataFrame, lake: Lake, every: str | None = None
) -> DataFrame:
    """Update the daily metrics table as files from crawl runs and reruns arrive."""
    get_metrics_table(lake).ensure()
    writer = on_changes(
        summarize_runs(files), lambda runs_df: upsert_run_metrics(runs_df, lake)
    )
    run_streams(lake, {"daily_metrics": writer}, every)
    return read_metrics(lake)


def maintain_current_places(
    records: DataFrame, lake: Lake, every: str | None = None
) -> DataFrame:
    """Maintain ``current_places``: the latest record per place, with first and last seen times."""
    keys = ["place_id"]
    timestamp_aggs = {
        "first_seen": F.min("first_seen"),
        "last_seen": F.max("last_seen"),
    }
    timestamped_df = records.withColumns(
        dict.fromkeys(timestamp_aggs, col("scraped_at"))
    )
    updates_df = clean_places(timestamped_df, keep=[*timestamp_aggs, "record_id"])
    value_columns = updates_df.drop(*keys, *timestamp_aggs).columns

    def merge_places(places_df: DataFrame) -> DataFrame:
        return current_records(
            places_df.withColumn("scraped_at", col("last_seen")),
            value_columns,
            **timestamp_aggs,
        )

    result_df = _upsert_stream(
        updates_df,
        lake,
        "current_places",
        keys,
        partition_by_hash(*keys),
        every,
        merge_places,
    )
    return result_df.drop("record_id")


def maintain_latest_observations(
    responses: DataFrame, lake: Lake, every: str | None = None
) -> DataFrame:
    """Keep ``latest_observations``: the most recently fetched value of every economic figure."""
    keys = ["country_code", "year", "indicator_name"]
    tiebreak_columns = ["response_id", "record_no"]
    value_columns = ["value", "fetched_at", *tiebreak_columns]
    decoded_df = decode_wdi(responses, FLAT_WDI_RECORD_SCHEMA)
    observations_df = extract_wdi_observations(decoded_df, "fetched_at").filter(
        all_not_null(*keys)
    )
    order_by = ["fetched_at", "response_id", -col("record_no")]

    def deduplicate(df: DataFrame) -> DataFrame:
        return get_latest_records(df, keys, order_by, value_columns)

    updates_df = observations_df.select(*keys, *value_columns)
    partitioning = partition_by_hash("country_code")
    result_df = _upsert_stream(
        updates_df, lake, "latest_observations", keys, partitioning, every, deduplicate
    )
    return result_df.drop(*tiebreak_columns)


def maintain_hourly_ratings(
    records: DataFrame, lake: Lake, every: str | None = None
) -> DataFrame:
    """Maintain ``hourly_ratings``, counting each record once even if it is duplicated or late.

    The state is a set of records per hour and ID block. Unlike ``dropDuplicates``, a set
    deduplicates before the shuffle, and needs one state entry per block instead of per record.
    """
    blocks_table = lake.versioned(
        "hourly_rating_blocks",
        "hour_start timestamp_ntz, block bigint, records int, rated int, rating_sum double",
        ["hour_start", "block"],
        partition_by_days("hour_start"),
    )
    hourly_table = lake.versioned(
        "hourly_ratings",
        "hour_start timestamp_ntz, total_places bigint, places_with_rating bigint,"
        " average_rating double",
        ["hour_start"],
        partition_by_days("hour_start", 365),
    )
    record_struct = struct(
        "record_id", finite_or_null(col("total_score")).alias("rating")
    )
    record_sets_df = records.groupBy(
        window("scraped_at", "1 hour"),
        shiftright("record_id", _BLOCK_BITS).alias("block"),
    ).agg(collect_set(record_struct).alias("seen"))
    ratings = array_sort(array_compact("seen.rating"))
    block_totals_df = record_sets_df.select(
        col("window.start").alias("hour_start"),
        "block",
        size("seen").alias("records"),
        size(ratings).alias("rated"),
        aggregate(ratings, lit(0.0), lambda acc, x: acc + x).alias("rating_sum"),
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        if blocks_table.upsert(batch_df):
            grouped_by_hour = blocks_table.last_write().groupBy("hour_start")
            hourly_table.upsert(
                grouped_by_hour.agg(
                    F.sum("records").alias("total_places"),
                    F.sum("rated").alias("places_with_rating"),
                    try_divide(F.sum("rating_sum"), F.sum("rated")).alias(
                        "average_rating"
                    ),
                )
            )

    run_streams(
        lake, {"hourly_ratings": on_changes(block_totals_df, upsert_batch)}, every
    )
    return hourly_table.ensure().read()


def maintain_daily_sales(
    raw_orders: DataFrame, raw_products: DataFrame, lake: Lake, every: str | None = None
) -> DataFrame:
    """Maintain ``daily_sales`` per order date and product, priced from a static product table.

    Orders are aggregated before the price join, so even a hot product key has one row per day.
    Malformed orders are appended to ``quarantine/arriving_orders``.
    """
    keys = ["order_date", "product_id"]
    table = lake.versioned(
        "daily_sales",
        "order_date date, product_id string, sale_count bigint, units bigint, revenue bigint",
        keys,
        partition_by_days("order_date", 28),
    )
    order_totals_df = (
        stage_orders(raw_orders)
        .filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(count("*").alias("orders"), F.sum("quantity").alias("quantity"))
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        with cached(batch_df):
            # A join may skip one side, but Spark only commits state once the batch is fully read.
            if batch_df.count():
                table.upsert(
                    with_sales_totals(batch_df, raw_products, col("orders")).fillna(
                        0, TOTAL_COLUMNS
                    )
                )

    quarantine_writer = rejected_orders(raw_orders).writeStream.format("parquet")
    writers = {
        "daily_sales": on_changes(order_totals_df, upsert_batch),
        "rejected_orders": quarantine_writer.option(
            "path", lake.path("quarantine", "arriving_orders")
        ),
    }
    run_streams(lake, writers, every)
    return table.ensure().read()


def _upsert_stream(
    updates_df: DataFrame,
    lake: Lake,
    name: str,
    keys: list[str],
    partitioning: Partitioning,
    every: str | None,
    combine: CombineFunction,
) -> DataFrame:
    """Merge each batch into the table by key; a state store would only duplicate the table's rows.

    ``combine`` must give the same result when rows are duplicated, since a batch may be replayed.
    """
    table = lake.versioned(
        name, updates_df.schema.toNullable().toDDL(), keys, partitioning
    )
    # Tables previously maintained with a state store lack the tiebreak columns, and Spark can't
    # resume their checkpoints without that state. Add the columns and reprocess the input.
    if table.exists() and table.stored_schema().names != updates_df.columns:
        table.replace(
            conform_to_schema(table.read(), table.schema, optional=updates_df.columns)
        )
    writer = on_changes(updates_df, lambda batch_df: table.upsert(batch_df, combine))
    run_streams(lake, {f"{name}_merges": writer}, every)
    return table.ensure().read()
