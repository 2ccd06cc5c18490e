"""Helpers for selecting, adding and aligning columns."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType

from feedmill.running import DataError


def quoted(name: str) -> str:
    """Quote an identifier so that Spark treats its dots, spaces and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name. Use this for names that come from the data."""
    return col(quoted(name))


def build_struct(**fields: Column) -> Column:
    """Build a struct column with the given field names."""
    return struct(*[value.alias(name) for name, value in fields.items()])


def has_column(df: DataFrame, name: str) -> bool:
    """Return whether a column exists. The check is case-insensitive, as in Spark."""
    return name.lower() in (col_name.lower() for col_name in df.columns)


def select_existing(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the listed columns in order, skipping any that don't exist."""
    return df.select(*[column(name) for name in names if has_column(df, name)])


def conform_to_schema(
    df: DataFrame, schema: str, optional: Sequence[str] = ()
) -> DataFrame:
    """Select and cast columns by name to match a schema. Only ``optional`` ones may be missing."""
    target_schema = StructType.fromDDL(schema)
    missing = [name for name in target_schema.names if not has_column(df, name)]
    if missing_required := [name for name in missing if name not in optional]:
        raise DataError(
            f"The columns {missing_required} are missing; there are only {df.columns}."
        )
    return df.withColumns(dict.fromkeys(missing, lit(None))).to(target_schema)


def all_not_null(*names: str) -> Column:
    """Build a not-null predicate on all named columns. Unlike ``dropna``, it is pushed down."""
    return reduce(and_, [column(name).isNotNull() for name in names])


def with_columns_computed_once(df: DataFrame, /, **columns: Column) -> DataFrame:
    """Add new columns that are evaluated exactly once per row.

    Spark inlines an ordinary column's expression into every filter that references it, which
    repeats expensive work such as parsing. Generator output is never inlined.
    """
    return df.select("*", inline(array(build_struct(**columns))))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small or empty DataFrame from literals. Reading it starts no Python worker."""
    row_array = array(*[struct(*map(lit, row)) for row in rows])
    typed_array = row_array.cast(ArrayType(StructType.fromDDL(schema)))
    return spark.range(1, numPartitions=1).select(inline(typed_array))
