"""Helpers for reading a corpus and building row keys that tolerate null or duplicate ids."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, struct, xxhash64

from feedmill.operators.columns import column, build_struct


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def whole_text(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def row_key() -> Column:
    """Build a non-null join key, shared only by rows with the same id and text."""
    return build_struct(
        doc_id=col("doc_id").cast("bigint"), version=xxhash64(whole_text())
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Project documents to (key, text)."""
    return docs.select(row_key().alias("key"), whole_text().alias("text"))


def pack_row_struct(docs: DataFrame, /, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns``."""
    aliased_columns = [expr.alias(name) for name, expr in columns.items()]
    return docs.select(
        struct(*map(column, docs.columns)).alias("row"), *aliased_columns
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` assigns a row to ``fold``. Null ids match no fold."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)
