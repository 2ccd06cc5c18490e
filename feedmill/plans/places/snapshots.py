"""Change detection between consecutive daily full snapshots of places."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    inline,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from feedmill.operators.columns import all_not_null, build_struct, union_by_name
from feedmill.plans.places.cleaning import PLACE_COLUMNS, extract_places_with_rejections
from feedmill.running import (
    JobResult,
    finish_job,
    log,
    pinned,
    release,
    run_concurrently,
)
from feedmill.sinks.lake import Lake
from feedmill.sinks.versioned import REJECTION_COLUMN, partition_by_days

_RUN_KEY = ["run_date", "attempt"]
# Places are deduplicated within a snapshot by keeping the last row in this sort order.
_RECENCY_COLUMNS = ["uploaded_at", "file_id", "position"]
_COMPARED_COLUMNS = sorted(set(PLACE_COLUMNS) - {"place_id"})


def publish_changes(files: DataFrame, lake: Lake) -> JobResult:
    """Overwrite ``place_changes``, partitioned by date, with added, removed and changed places.

    Each date's snapshot is its highest attempt with at least one rating. Dates without one are
    skipped and reported, and unreadable files are listed in ``quarantine/snapshot_files``.
    """
    places = pinned(
        extract_places_with_rejections(files, keep=[*_RUN_KEY, *_RECENCY_COLUMNS])
    )
    latest_rated_attempt = F.max(when(all_not_null("rating"), col("attempt"))).alias(
        "attempt"
    )
    run_dates = pinned(
        union_by_name([places, files.select("run_date")])
        .groupBy("run_date")
        .agg(latest_rated_attempt)
    )
    skipped_dates = sorted(
        row.run_date for row in run_dates.filter(~all_not_null("attempt")).collect()
    )
    if skipped_dates:
        log.warning("%d dates have no snapshot with a rating.", len(skipped_dates))

    table = lake.versioned(
        "place_changes", None, ["run_date", "place_id"], partition_by_days("run_date")
    )
    unreadable_files = places.filter(all_not_null(REJECTION_COLUMN)).select(
        f"{REJECTION_COLUMN}.*"
    )
    change_count, unreadable_count = run_concurrently(
        lake.spark,
        lambda: table.replace(
            _diff_snapshots(places, run_dates.filter(all_not_null("attempt")))
        ),
        lambda: lake.quarantine("snapshot_files", unreadable_files),
    )
    release(places, run_dates)
    return finish_job(
        "publish_changes",
        table.read(),
        changes=change_count,
        unreadable_files=unreadable_count,
        skipped_dates=skipped_dates,
    )


def _diff_snapshots(places: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Diff consecutive snapshots with a single shuffle of the places.

    Each place is emitted twice: as the new version on its own date and the old version on the next.
    """
    # An unpartitioned window is safe here because there is only one row per date.
    date_window = Window.orderBy("run_date")
    snapshot_dates = snapshots.withColumns(
        {
            "earlier": lag("run_date").over(date_window),
            "later": lead("run_date").over(date_window),
        }
    )
    diff_sides = array(
        build_struct(
            on=col("run_date"), previous_date=col("earlier"), is_new=lit(True)
        ),
        build_struct(on=col("later"), previous_date=col("run_date"), is_new=lit(False)),
    )

    def get_latest_values(condition: Column) -> Column:
        return max_by(
            struct(*_COMPARED_COLUMNS), when(condition, struct(*_RECENCY_COLUMNS))
        )

    old, new = col("old"), col("new")
    changed_columns = [
        when(~old[name].eqNullSafe(new[name]), name) for name in _COMPARED_COLUMNS
    ]
    change_kind = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        places.filter(all_not_null("place_id"))
        .join(broadcast(snapshot_dates), _RUN_KEY)
        .select("*", inline(diff_sides))
        .filter(all_not_null("on"))
        .groupBy(col("on").alias("run_date"), "place_id", "previous_date")
        .agg(
            get_latest_values(~col("is_new")).alias("old"),
            get_latest_values(col("is_new")).alias("new"),
        )
        .filter(~old.eqNullSafe(new))
        .select(
            "run_date",
            "place_id",
            "previous_date",
            change_kind.alias("change_kind"),
            when(change_kind == "changed", concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
            old["rating"].alias("old_rating"),
            new["rating"].alias("new_rating"),
        )
    )
