"""Writers for directories of CSV or Parquet part files. Each returns the number of rows written."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from feedmill.functions.text import BYTE_ORDER_MARK
from feedmill.running import observe_metrics
from feedmill.sources.csv import CSV_DIALECT, read_csv

# Limit file size because multiline CSV is not splittable: a single task reads each file.
_CSV_ROWS_PER_FILE = 2_000_000


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> int:
    """Write a directory of Parquet files and return the row count."""
    df, observation = observe_metrics(df, rows=count("*"))
    df.write.parquet(path, mode=mode)
    return observation.get["rows"]


def write_csv(
    df: DataFrame,
    path: str,
    *,
    byte_order_mark: bool = False,
    folder_per: Sequence[str] = (),
) -> int:
    """Overwrite ``path`` with UTF-8 CSV files with headers; empty input writes a header-only file.

    Nulls are written as empty fields and empty strings as a pair of quotes. ``byte_order_mark``
    prefixes every file with a BOM so spreadsheets detect UTF-8. ``folder_per`` lists the partition
    columns, which are stored in subdirectory names instead of in the files.
    """
    if byte_order_mark:
        first_column = next(name for name in df.columns if name not in folder_per)
        df = df.withColumnRenamed(first_column, BYTE_ORDER_MARK + first_column)
    df, observation = observe_metrics(df, rows=count("*"))
    writer = df.write.partitionBy(*folder_per).options(
        **CSV_DIALECT,
        maxRecordsPerFile=_CSV_ROWS_PER_FILE,
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    )
    writer.csv(path, mode="overwrite")
    return observation.get["rows"]


def export_csv(
    df: DataFrame,
    path: str,
    *,
    byte_order_mark: bool = False,
    keep_empty_text: bool = False,
) -> tuple[DataFrame, int]:
    """Overwrite a CSV directory; return the rows read back with the same schema and their count."""
    row_count = write_csv(df, path, byte_order_mark=byte_order_mark)
    exported_df = read_csv(
        df.sparkSession, path, df.schema, keep_empty_text=keep_empty_text
    )
    return exported_df, row_count
