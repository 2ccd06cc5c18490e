"""Schemas and readers for the raw input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_extract

from feedmill import storage
from feedmill.functions.numbers import decimal_number
from feedmill.functions.times import iso_date
from feedmill.operators.columns import conform_to_schema
from feedmill.sources import landed
from feedmill.sources.csv import read_csv_by_header, with_file_order

SCHEMAS = {
    # Crawler uploads, each a JSON array of places. The files for one run date and attempt form
    # a full snapshot. A higher attempt number indicates a rerun.
    "place_files": (
        "file_id bigint, object_name string, run_date date, attempt int,"
        " uploaded_at timestamp_ntz, body string"
    ),
    # One row per delivered place observation. Rows with the same record ID are duplicates.
    "places_raw": (
        "record_id bigint, scraped_at timestamp_ntz, place_id string, title string,"
        " total_score double, reviews_count bigint, address string,"
        " location struct<lat: double, lng: double>, categories array<string>,"
        " reviews array<struct<name: string, stars: bigint>>"
    ),
    # Review CSV files pending in a staging folder.
    "staged_files": "file_id bigint, object_name string, uploaded_at timestamp_ntz, body string",
    # Requests to load a daily rating metric. A null date defaults to the date of the request.
    "metric_loads": (
        "load_id bigint, loaded_at timestamp_ntz, metric_date date, average_rating double,"
        " total_places bigint, places_with_rating bigint"
    ),
    # Raw responses from the two indicator APIs, numbered in arrival order.
    "hdi_responses": "response_id bigint, fetched_at timestamp_ntz, status_code int, body string",
    "wdi_responses": (
        "response_id bigint, request_id bigint, fetched_at timestamp_ntz,"
        " indicator_name string, status_code int, body string"
    ),
    # Long-format observations from the two feeds. A unique line number preserves file order.
    "hdi_raw": (
        "line_no bigint, country_iso_code string, country string, year string,"
        " indicator_code string, value string"
    ),
    "wdi_raw": (
        "line_no bigint, country_code string, country_name string, year string,"
        " indicator_code string, indicator_name string, value double"
    ),
    # The country codes to keep from the economic feed.
    "tracked_countries": "country_code string",
    # Sales exports. A correction repeats an order ID with a later load time. IDs are not unique.
    "raw_orders": (
        "order_id bigint, customer_id bigint, product_id string, order_date string,"
        " quantity string, loaded_at timestamp_ntz"
    ),
    "raw_customers": "customer_id bigint, customer_name string, city string",
    "raw_products": "product_id string, product_name string, price int",
}

# Plain CSV exports have no load timestamps.
OPTIONAL_IN_CSV = ("loaded_at",)
# Tables with one row per uploaded file.
_FILE_TABLES = ("place_files", "staged_files")
# Tables with one row per observation, where row order is significant.
_FEED_TABLES = ("hdi_raw", "wdi_raw")

_FILE_STREAM_OPTIONS = {
    # Cap the micro-batch size so that a failure during a backlog reprocesses only one batch.
    "maxBytesPerTrigger": 2**40,
    # Spark would otherwise skip a file that arrives with a modification time over a week old.
    "maxFileAge": "36500d",
}


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, which may be a single file or a folder."""
    return read_location(spark, f"{data_dir}/{table}.parquet", table)


def stream_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` as a file stream, oldest file first."""
    return stream_location(spark, f"{data_dir}/{table}.parquet", table)


def read_location(
    spark: SparkSession, location: str, table: str, missing_ok: bool = False
) -> DataFrame:
    """Read an input table from Parquet if the location ends in ``.parquet``, else from raw files.

    File tables are read from the uploads themselves, and other tables from CSV with a header.
    Places can also be read as JSON Lines from a location ending in ``.jsonl``. With
    ``missing_ok``, a missing upload location returns an empty DataFrame instead of raising.
    """
    if _is_parquet(location):
        return spark.read.schema(SCHEMAS[table]).parquet(location)
    if table == "place_files" and location.rstrip("/").endswith(".jsonl"):
        return to_uploads_table(landed.read_json_lines(spark, location), table)
    if table in _FILE_TABLES:
        return to_uploads_table(
            landed.read_landed_files(spark, location, missing_ok), table
        )
    if table in _FEED_TABLES:
        return _read_feed_csv(spark, location, table)
    df = read_csv_by_header(spark, location, SCHEMAS[table], keep_empty_text=True)
    return conform_to_schema(df, SCHEMAS[table], OPTIONAL_IN_CSV)


def stream_location(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read a Parquet table as a file stream."""
    if not storage.exists(spark, location):
        raise FileNotFoundError(f"There is nothing to stream at {location}.")
    # File streams require a folder or glob. The braces form a glob that also matches a single file.
    parent, slash, name = location.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(SCHEMAS[table]).options(**_FILE_STREAM_OPTIONS)
    return reader.parquet(f"{parent}{slash}{{{name}}}")


def add_line_numbers(observations_df: DataFrame) -> DataFrame:
    """Add ``line_no``, a sort key that orders decoded records by response, then by position."""
    line_offset = col("response_id").cast("decimal(19,0)") * 2**31
    return observations_df.withColumn(
        "line_no", line_offset + col("record_no").cast("int")
    )


def _is_parquet(location: str) -> bool:
    return location.rstrip("/").endswith(".parquet")


def _read_feed_csv(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read a long-format feed, adding ``line_no`` if missing. Invalid WDI numbers become null."""
    raw_schema = SCHEMAS[table].replace("value double", "value string")
    df = read_csv_by_header(spark, location, raw_schema, keep_empty_text=True)
    if "line_no" not in df.columns:
        has_record_no = "record_no" in df.columns
        df = add_line_numbers(df) if has_record_no else with_file_order(df, "line_no")
    return (
        df.withColumn("value", decimal_number(col("value")))
        if table == "wdi_raw"
        else df
    )


def to_uploads_table(files_df: DataFrame, table: str) -> DataFrame:
    """Conform landed files to an uploads table schema, with ``attempt`` set to 1.

    The run date comes from a date-named folder in the path, falling back to the upload date.
    """
    date_folder = regexp_extract("object_name", r"(?:^|/)(\d{4}-\d\d-\d\d)/", 1)
    run_date = coalesce(iso_date(date_folder), col("uploaded_at").cast("date"))
    return conform_to_schema(
        files_df.withColumns({"run_date": run_date, "attempt": lit(1)}), SCHEMAS[table]
    )
