"""Readers for spreadsheet-style CSV files, with a header row and quotes escaped by doubling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, struct
from pyspark.sql.types import StructType

CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads an unquoted empty field as its nullValue. Setting that to a sentinel that never
# occurs in the data preserves quoted empty fields as empty strings.
_SENTINEL_TEXT = "\uffff\x00\uffff"


def read_csv(
    spark: SparkSession,
    location: str,
    schema: StructType | str | None = None,
    *,
    infer_types: bool = False,
    keep_empty_text: bool = False,
    null_words: Sequence[str] = (),
) -> DataFrame:
    """Read a CSV file, folder or glob pattern. Quoted fields may span lines.

    Without a schema, columns are named from the header and read as strings, unless ``infer_types``
    enables schema inference, which takes a second pass. Empty fields are null, but
    ``keep_empty_text`` preserves quoted ones as ''. Values such as 'NA' are null only if listed in
    ``null_words``. A value that doesn't match its type raises an error instead of becoming null.
    """
    df = spark.read.options(**CSV_DIALECT).csv(
        location,
        schema=schema,
        inferSchema=infer_types,
        multiLine=True,
        mode="FAILFAST",
        nullValue=_SENTINEL_TEXT if keep_empty_text else "",
    )
    return df.replace(list(null_words), None) if null_words else df


def read_csv_by_header(
    spark: SparkSession, location: str, schema: str, **options
) -> DataFrame:
    """Read external CSV files, applying the schema's names and types to matching columns.

    Matching ignores column order, case and underscores, so ``countryIsoCode`` matches
    ``country_iso_code``. Other columns remain strings. All files must have the same header.
    """

    def normalize_name(name: str) -> str:
        return name.replace("_", "").lower()

    declared_fields = {
        normalize_name(field.name): field for field in StructType.fromDDL(schema)
    }
    header_schema = read_csv(spark, location).schema
    fields = [
        declared_fields.get(normalize_name(field.name), field)
        for field in header_schema
    ]
    return read_csv(spark, location, StructType(fields), **options)


def with_file_order(df: DataFrame, column_name: str) -> DataFrame:
    """Add a sort key that orders rows by file path, then by line.

    ``df`` must come directly from ``read_csv``. Each file is read sequentially by a single task,
    so the monotonically increasing IDs follow line order.
    """
    position = monotonically_increasing_id().alias("position")
    return df.withColumn(column_name, struct("_metadata.file_path", position))
