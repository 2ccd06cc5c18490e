"""Test helpers for building input tables and comparing results."""

import math
from datetime import date, datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedmill.sources.inputs import SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}

# Defaults for non-nullable columns that a test omits. IDs are assigned sequentially.
_REQUIRED_COLUMN_DEFAULTS = {
    "object_name": "raw/places.json",
    "run_date": date(2025, 3, 1),
    "attempt": 1,
    "status_code": 200,
    "request_id": 1,
    "indicator_name": "GDP_Per_Capita",
    **dict.fromkeys(
        ["uploaded_at", "scraped_at", "loaded_at", "fetched_at"], datetime(2025, 3, 1)
    ),
}
_ID_COLUMNS = ("file_id", "record_id", "load_id", "response_id", "line_no")


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from a Spark DDL schema and tuples or dicts. Dicts may omit columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows=()) -> DataFrame:
    """Create a DataFrame from a DDL schema and rows."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def fill_required_columns(rows, first_id: int = 1) -> list[dict]:
    """Return the rows with missing IDs and other required columns filled in."""
    indexed_rows = zip(count(first_id), rows)
    return [
        {**_REQUIRED_COLUMN_DEFAULTS, **dict.fromkeys(_ID_COLUMNS, row_id), **row}
        for row_id, row in indexed_rows
    ]


def make_input_df(spark: SparkSession, table: str, rows=()) -> DataFrame:
    """Create an input table DataFrame from dicts containing only the columns a test needs."""
    return make_df(spark, SCHEMAS[table], fill_required_columns(rows))


def append_input_file(data_dir: Path, table: str, rows: list[dict]) -> None:
    """Append a Parquet part file to an input table. Rows must include all required columns."""
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(SCHEMAS[table], rows), part_path)


def write_inputs(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables to a directory. Omitted tables are written empty."""
    for table in SCHEMAS:
        append_input_file(data_dir, table, fill_required_columns(tables.get(table, [])))
    return str(data_dir)


def read_input_rows(data_dir: str, table: str) -> list[dict]:
    """Read an input table as dicts, for computing expected results in plain Python."""
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def _sort_key(row: tuple) -> str:
    floats = [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]
    return repr(([value for value in row if not isinstance(value, float)], floats))


def assert_rows_equal(result, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, counting duplicates and comparing floats with a tolerance."""
    actual = collect_rows(result) if isinstance(result, DataFrame) else result
    actual = sorted(actual, key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        for left, right in zip(actual_row, expected_row, strict=True):
            if isinstance(left, float) and isinstance(right, float):
                is_equal = math.isclose(
                    left, right, rel_tol=tolerance, abs_tol=tolerance
                )
            else:
                is_equal = left == right
            assert is_equal, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def run_sql(statement: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run SQL against the input tables in a directory using in-process DuckDB."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection.sql(statement)


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that a DataFrame's column names, types and rows match a DuckDB query result."""
    expected = run_sql(statement, data_dir)
    spark_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    expected_dtypes = list(zip(expected.columns, spark_types))
    assert (
        result.dtypes == expected_dtypes
    ), f"got {result.dtypes}, expected {expected_dtypes}"
    assert_rows_equal(result, expected.fetchall())
