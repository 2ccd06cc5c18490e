"""The daily metrics table: one row per date, with immutable ``id`` and ``created_at``."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    explode,
    last,
    sequence,
    struct,
    unix_date,
)

from feedmill.functions.numbers import finite_or_null
from feedmill.operators.latest import get_latest_records
from feedmill.operators.ranking import get_top_n_rows
from feedmill.sinks.lake import Lake
from feedmill.sinks.versioned import VersionedTable, partition_by_days

MEASURES = ("average_rating", "total_places", "places_with_rating")

# Precedence between loads for the same date: latest timestamp first, or highest load ID first.
BY_UPDATED_AT = ("updated_at", "load_id")
BY_LOAD_ID = ("load_id", "updated_at")

# ``load_id`` tracks each row's source load so that a stale load can't overwrite it.
_SCHEMA = (
    "id bigint, metric_date date, average_rating double, total_places bigint,"
    " places_with_rating bigint, created_at timestamp_ntz, updated_at timestamp_ntz, load_id bigint"
)


def get_metrics_table(lake: Lake) -> VersionedTable:
    """Return the lake's versioned ``daily_metrics`` table."""
    return lake.versioned(
        "daily_metrics", _SCHEMA, ["metric_date"], partition_by_days("metric_date", 365)
    )


def get_latest_loads(
    loads: DataFrame, precedence: Sequence[str] = BY_UPDATED_AT
) -> DataFrame:
    """Return the latest load for each date according to ``precedence``.

    ``created_at`` is the date's earliest ``loaded_at``. Loads without a finite average rating are
    ignored, and a null ``metric_date`` defaults to the load date.
    """
    valid_df = loads.filter(
        finite_or_null(col("average_rating")).isNotNull()
    ).withColumns(
        {
            "metric_date": coalesce("metric_date", col("loaded_at").cast("date")),
            "updated_at": col("loaded_at"),
        }
    )
    return get_latest_records(
        valid_df,
        ["metric_date"],
        precedence,
        [*MEASURES, *precedence],
        created_at=F.min("loaded_at"),
    )


def upsert_loads(
    loads: DataFrame, lake: Lake, precedence: Sequence[str] = BY_UPDATED_AT
) -> int:
    """Upsert loads by ``metric_date`` and return the number of rows changed.

    An update overwrites all three measures, even with nulls. A row's ``id`` is its date ordinal,
    which needs no counter and is deterministic across replays.
    """
    table = get_metrics_table(lake).ensure()
    incoming_df = get_latest_loads(loads, precedence).alias("new")
    joined_df = incoming_df.join(table.read().alias("old"), "metric_date", "left")
    new_version, old_version = (
        struct(*[f"{side}.{name}" for name in precedence]) for side in ("new", "old")
    )
    date_ordinal = unix_date("metric_date") + date(1970, 1, 1).toordinal()
    changes_df = joined_df.filter(
        col("old.id").isNull() | (new_version > old_version)
    ).select(
        coalesce("old.id", date_ordinal).alias("id"),
        "metric_date",
        coalesce("old.created_at", "new.created_at").alias("created_at"),
        *[f"new.{name}" for name in (*MEASURES, *precedence)],
    )
    return table.upsert(changes_df)


def read_metrics(lake: Lake, on: date | None = None) -> DataFrame:
    """Read the metrics table, optionally filtered to a single date."""
    metrics = get_metrics_table(lake).read().drop("load_id")
    return metrics.filter(col("metric_date") == on) if on else metrics


def get_most_recent_metrics(metrics: DataFrame, count: int = 10) -> DataFrame:
    """Return the ``count`` most recent rows, numbered newest first in ``recency``."""
    measures_df = metrics.select("metric_date", *MEASURES)
    return get_top_n_rows(measures_df, [desc("metric_date")], count, "recency")


def compute_calendar_trend(metrics: DataFrame) -> DataFrame:
    """Return one row per day from the first to the last metric date, flagging missing dates.

    Each row includes the previous non-null rating and a trailing 7-day average. The windows are
    unpartitioned, which is safe because the table has only one row per day.
    """
    calendar = metrics.agg(
        sequence(F.min("metric_date"), F.max("metric_date")).alias("dates")
    )
    date_spine = calendar.select(explode("dates").alias("metric_date"))
    window = Window.orderBy("metric_date")
    rating = col("average_rating")
    previous_rating = last(rating, True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return date_spine.join(metrics, "metric_date", "left").select(
        "metric_date",
        rating,
        rating.isNull().alias("is_missing"),
        previous_rating.alias("previous_rating"),
        avg(rating).over(window.rowsBetween(-6, 0)).alias("mean_7_days"),
    )
