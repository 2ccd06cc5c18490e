"""Stage reviews from place files as they arrive, and archive the files.

Each batch writes its own partition of three outputs, and overwrites it on replay:

- ``staging/reviews``: CSV with a header, each review tagged with its file ID and staging name;
- ``processed/files``: the content of each archived file under its final name;
- ``ledger/files``: the processing status of every file.

A commit marker is then written under ``ledger/batches``; readers only see committed batches.
Uploads are never moved or deleted. The ledger records which ones a retention policy may expire.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedmill import storage
from feedmill.operators.columns import conform_to_schema, create_literal_df
from feedmill.plans.metrics.jobs import upsert_run_metrics
from feedmill.plans.metrics.scores import summarize_runs
from feedmill.plans.metrics.table import BY_UPDATED_AT, get_metrics_table
from feedmill.plans.reviews.flatten import RAW_ZONE, flatten_reviews, route_files
from feedmill.running import (
    JobResult,
    cached,
    finish_job,
    log,
    release,
    run_concurrently,
)
from feedmill.sinks.files import write_csv, write_parquet
from feedmill.sinks.lake import Lake
from feedmill.sources.csv import read_csv
from feedmill.sources.inputs import to_uploads_table
from feedmill.sources.landed import read_new_uploads
from feedmill.streaming.runner import run_streams

_STAGING = "staging/reviews"
_ARCHIVE = "processed/files"
_LEDGER = "ledger/files"
_COMMIT_MARKER_DIR = "ledger/batches"
_SCHEMAS = {
    _STAGING: "file_id bigint, staging_name string, author_name string, rating bigint",
    _ARCHIVE: "file_id bigint, final_name string, body string",
    _LEDGER: (
        "file_id bigint, object_name string, status string, review_count bigint, final_name string"
    ),
}


def stage_arriving_files(
    files: DataFrame,
    lake: Lake,
    every: str | None = None,
    folder_per_file: bool = False,
) -> None:
    """Process a stream of uploaded place files. Malformed files are recorded and skipped.

    ``folder_per_file`` partitions the output by staging name. This suits a few large uploads;
    many small uploads produce just as many small files.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not storage.exists(lake.spark, _get_commit_marker_path(lake, batch_id)):
            _stage_batch(batch_df, batch_id, lake, folder_per_file)

    run_streams(
        lake, {"arriving_files": files.writeStream.foreachBatch(process_batch)}, every
    )


def process_upload_folder(
    root: str, lake: Lake, folder_per_file: bool = False
) -> JobResult:
    """Stage reviews and update the daily metric for raw files not yet in the ledger.

    Uploads are identified by path and modification time, so a reused name counts as a new upload
    and an unchanged file does not. A date's new uploads are treated as a full snapshot: a rerun
    overwrites that date's metric. Wait for a crawl to finish landing before running this job.
    """
    new_files_df, upload_count = read_new_uploads(
        lake.spark, root, read_file_ledger(lake)
    )
    get_metrics_table(lake).ensure()
    status_counts, dates_stored = {}, 0
    if upload_count:
        committed_batches = storage.list_child_names(
            lake.spark, lake.path(_COMMIT_MARKER_DIR)
        )
        uploads_df = to_uploads_table(new_files_df, "place_files")
        raw_files_df = uploads_df.filter(col("object_name").startswith(RAW_ZONE))
        dates_stored = upsert_run_metrics(
            summarize_runs(raw_files_df), lake, precedence=BY_UPDATED_AT
        )
        # Stage last, because the commit marker marks the uploads as processed.
        status_counts = _stage_batch(
            uploads_df,
            int(committed_batches[-1]) + 1 if committed_batches else 0,
            lake,
            folder_per_file,
        )
    release(new_files_df)
    return finish_job(
        "process_upload_folder",
        read_file_ledger(lake),
        uploads=upload_count,
        **status_counts,
        dates_stored=dates_stored,
    )


def watch_upload_folder(
    root: str, lake: Lake, every: str, folder_per_file: bool = False
) -> None:
    """Run ``process_upload_folder`` at an interval such as '1 minute' until it is stopped."""
    trigger_df = (
        lake.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    writer = trigger_df.writeStream.foreachBatch(
        lambda *_: process_upload_folder(root, lake, folder_per_file)
    )
    run_streams(lake, {"upload_folder": writer}, every)


def _get_commit_marker_path(lake: Lake, batch_id: int) -> str:
    return lake.path(_COMMIT_MARKER_DIR, f"{batch_id:010d}")


def _stage_batch(
    files: DataFrame, batch_id: int, lake: Lake, folder_per_file: bool
) -> dict:
    """Write one batch's outputs and commit marker, and return the file count per status."""
    staging_path, archive_path, ledger_path = (
        lake.path(name, f"batch={batch_id}") for name in _SCHEMAS
    )
    with cached(route_files(files)) as routed_df:
        status_counts = dict(routed_df.groupBy("status").count().collect())
        archived_df = routed_df.filter(col("status") == "archived")
        reviews_df = flatten_reviews(archived_df, "file_id", "staging_name")
        partition_columns = ["staging_name", "file_id"] if folder_per_file else []
        run_concurrently(
            files.sparkSession,
            lambda: write_parquet(
                conform_to_schema(routed_df, _SCHEMAS[_LEDGER]), ledger_path
            ),
            lambda: write_csv(reviews_df, staging_path, folder_per=partition_columns),
            lambda: write_parquet(
                conform_to_schema(archived_df, _SCHEMAS[_ARCHIVE]), archive_path
            ),
        )
    storage.create_marker(lake.spark, _get_commit_marker_path(lake, batch_id))
    log_fn = log.warning if "failed" in status_counts else log.info
    log_fn("Files of batch %d by status: %s", batch_id, status_counts)
    return status_counts


def read_staged_reviews(lake: Lake) -> DataFrame:
    """Read all staged reviews."""
    return _read_output(lake, _STAGING)


def read_archived_files(lake: Lake) -> DataFrame:
    """Read the content and final name of every archived file."""
    return _read_output(lake, _ARCHIVE)


def read_file_ledger(lake: Lake) -> DataFrame:
    """Read one row per ingested file, with its status, review count and final name."""
    return _read_output(lake, _LEDGER)


def _read_output(lake: Lake, name: str) -> DataFrame:
    spark = lake.spark
    path = lake.path(name)
    schema = _SCHEMAS[name]
    committed_batches = storage.list_child_names(spark, lake.path(_COMMIT_MARKER_DIR))
    if not committed_batches or not storage.exists(spark, path):
        return create_literal_df(spark, schema)
    if name == _STAGING:
        df = read_csv(spark, path, f"{schema}, batch bigint", keep_empty_text=True)
    else:
        df = spark.read.schema(f"{schema}, batch bigint").parquet(path)
    return conform_to_schema(
        df.filter(col("batch") <= int(committed_batches[-1])), schema
    )
