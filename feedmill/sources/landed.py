"""Read a folder of uploads as one row per file, in the schema that the file jobs expect."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    length,
    lit,
    make_valid_utf8,
    replace,
    substr,
    substring_index,
    timestamp_millis,
    unix_millis,
    when,
    xxhash64,
)

from feedmill import storage
from feedmill.functions.text import is_blank, strip_byte_order_mark
from feedmill.functions.times import to_utc_ntz
from feedmill.operators.columns import create_literal_df
from feedmill.operators.joins import balanced_lookup
from feedmill.running import pinned, pinned_with, release
from feedmill.sources.folders import Folder

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def _file_id() -> Column:
    """Hash the path and modification time, so a re-upload to the same path gets a new ID."""
    return xxhash64("path", "modificationTime").alias("file_id")


def _to_landed_files(files_df: DataFrame, root: str) -> DataFrame:
    prefix = lit(storage.qualify_path(files_df.sparkSession, root).rstrip("/") + "/")
    path = col("path")
    return files_df.select(
        _file_id(),
        when(path.startswith(prefix), substr(path, length(prefix) + 1))
        .otherwise(substring_index(path, "/", -1))
        .alias("object_name"),
        to_utc_ntz(col("modificationTime")).alias("uploaded_at"),
        strip_byte_order_mark(make_valid_utf8(col("content").cast("string"))).alias(
            "body"
        ),
    )


def read_landed_files(
    spark: SparkSession, root: str, missing_ok: bool = False
) -> DataFrame:
    """Read every file under ``root`` as (file_id, object_name, uploaded_at, body).

    ``object_name`` is the path relative to the root. With ``missing_ok``, a missing root returns
    an empty DataFrame instead of raising.
    """
    if missing_ok and not storage.exists(spark, root):
        return _to_landed_files(create_literal_df(spark, _BINARY_FILE_SCHEMA), root)
    return _to_landed_files(
        spark.read.load(root, "binaryFile", recursiveFileLookup=True), root
    )


def read_json_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read JSON Lines into the landed file schema, wrapping each line in a single-element array.

    Unlike a JSON array, a JSON Lines file of any size can be split across tasks, and a malformed
    line does not affect the others.
    """
    lines_df = spark.read.text(location)
    line = strip_byte_order_mark(col("value"))
    modified_at = col("_metadata.file_modification_time")
    return lines_df.filter(~is_blank(line)).select(
        xxhash64("_metadata.file_path", modified_at).alias("file_id"),
        col("_metadata.file_name").alias("object_name"),
        to_utc_ntz(modified_at).alias("uploaded_at"),
        concat(lit("["), line, lit("]")).alias("body"),
    )


def read_new_uploads(
    spark: SparkSession, root: str, processed_df: DataFrame
) -> tuple[DataFrame, int]:
    """Materialize and count the files under ``root`` whose ``file_id`` is not in ``processed_df``.

    Empty files are included. A file stream tracks only paths, so it would miss re-uploads to a
    known path. Instead, tasks list the folder and open only the new files. Locations that Arrow
    can't open fall back to Spark's reader, which returns the same rows but holds the full listing
    on the driver.
    """
    processed_df = processed_df.select("file_id")
    folder = Folder.open(spark, root)
    if folder is None:
        return _scan_new_uploads(spark, root, processed_df)
    with folder.listed() as files_df:
        unprocessed_df = files_df.select("*", _file_id()).join(
            processed_df.hint("merge"), "file_id", "left_anti"
        )
        with folder.contents(unprocessed_df) as uploads_df:
            new_uploads_df, metrics = pinned_with(
                _to_landed_files(uploads_df, root), uploads=count("*")
            )
    return new_uploads_df, metrics["uploads"]


def _scan_new_uploads(
    spark: SparkSession, root: str, processed_df: DataFrame
) -> tuple[DataFrame, int]:
    """Read new uploads with Spark's reader, without opening files older than the oldest new one."""
    files_df = spark.read.load(root, "binaryFile", recursiveFileLookup=True)
    listing_df = pinned(
        files_df.select(_file_id(), "modificationTime", "_metadata.file_path")
    )
    unprocessed_df = listing_df.join(processed_df, "file_id", "left_anti")
    (min_mtime_ms,) = unprocessed_df.agg(unix_millis(F.min("modificationTime"))).first()
    recent_df = files_df.filter(
        col("modificationTime") >= timestamp_millis(lit(min_mtime_ms))
    )
    uploads_df = _to_landed_files(
        recent_df.unionByName(_find_empty_files(files_df, listing_df)), root
    )
    release(listing_df)
    new_uploads_df = balanced_lookup(uploads_df, processed_df, ["file_id"], "left_anti")
    new_uploads_df, metrics = pinned_with(new_uploads_df, uploads=count("*"))
    return new_uploads_df, metrics["uploads"]


def _find_empty_files(files_df: DataFrame, scanned_df: DataFrame) -> DataFrame:
    """Find zero-byte files, which Spark lists but skips when scanning."""
    spark = files_df.sparkSession
    uris_df = spark.createDataFrame(
        pa.table({"file_path": pa.array(files_df.inputFiles(), pa.string())})
    )
    # The listing and the scan format an empty URI authority differently.
    normalized_uri = replace(col("file_path"), lit(":///"), lit(":/")).alias("uri")
    # Safe to collect: this is a subset of the listing that Spark already holds on the driver.
    skipped_files = (
        uris_df.select(normalized_uri)
        .subtract(scanned_df.select(normalized_uri))
        .collect()
    )
    statuses = [storage.get_file_status(spark, row.uri) for row in skipped_files]
    status_array = pa.array(
        statuses, pa.struct({"path": pa.string(), "millis": pa.int64()})
    )
    return spark.createDataFrame(pa.Table.from_struct_array(status_array)).select(
        "path",
        timestamp_millis("millis").alias("modificationTime"),
        lit(0).alias("length"),
        lit(b"").alias("content"),
    )
