"""Distributed listing and reading of many small files, so no single process holds them all."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    substring_index,
    timestamp_millis,
    zeroifnull,
)

from feedmill import storage
from feedmill.operators.columns import union_by_name
from feedmill.running import pinned_with, release

_FOLDERS_PER_TASK = 64
_BYTES_PER_TASK = 2**26
# Estimated cost of opening a file, expressed in bytes read.
_BYTES_PER_OPEN = 2**13
_MAX_BYTES_PER_BATCH = 2**23


@dataclass(frozen=True)
class Folder:
    """A folder with a qualified ``location`` for Spark and a ``base`` path for Arrow."""

    spark: SparkSession
    location: str
    file_system: FileSystem
    base: str

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Folder | None":
        """Open the folder at ``root``. Return None if there is none or Arrow cannot access it."""
        location = storage.qualify_path(spark, root)
        try:
            file_system, base = FileSystem.from_uri(quote(location, safe=":/@"))
            if file_system.get_file_info(base).type != FileType.Directory:
                return None
        except (pa.ArrowException, OSError, ImportError, ValueError):
            return None
        return cls(spark, location.rstrip("/"), file_system, base.rstrip("/"))

    @contextmanager
    def listed(self) -> Iterator[DataFrame]:
        """Recursively list all files, even empty ones, as (name, path, modificationTime, length).

        Each level's subfolders are distributed across tasks. Names that Spark treats as hidden
        are skipped.
        """
        folders_df = self.spark.range(1).select(lit("").alias("name"))
        folder_count = 1
        level_dfs = []
        try:
            while folder_count:
                partitioned_df = self._dealt(
                    folders_df, folder_count, folder_count // _FOLDERS_PER_TASK
                )
                level_df, metrics = pinned_with(
                    self._children(partitioned_df), folders=count_if("is_folder")
                )
                level_dfs.append(level_df)
                folders_df, folder_count = (
                    level_df.filter("is_folder"),
                    metrics["folders"],
                )
            yield union_by_name(level_dfs).filter("NOT is_folder").select(
                "name", *self._identity(), "length"
            )
        finally:
            release(*level_dfs)

    @contextmanager
    def contents(self, files_df: DataFrame) -> Iterator[DataFrame]:
        """Read only the given files from ``listed``, as (path, modificationTime, content)."""
        file_system, base = self.file_system, self.base

        def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            row_type = pa.struct(
                {"name": pa.string(), "nanos": pa.int64(), "content": pa.binary()}
            )
            rows, batch_bytes = [], 0
            for name in (
                name for batch in batches for name in batch["name"].to_pylist()
            ):
                # The file may have been replaced since it was listed.
                mtime_ns = file_system.get_file_info(base + name).mtime_ns
                with file_system.open_input_file(base + name) as file:
                    rows.append((name, mtime_ns, content := file.read()))
                batch_bytes += len(content) + _BYTES_PER_OPEN
                if batch_bytes >= _MAX_BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                    rows, batch_bytes = [], 0
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

        read_cost = zeroifnull(F.sum(col("length") + _BYTES_PER_OPEN))
        requested_df, metrics = pinned_with(
            files_df.select("name", "length"), files=count("*"), cost=read_cost
        )
        try:
            partitioned_df = self._dealt(
                requested_df, metrics["files"], metrics["cost"] // _BYTES_PER_TASK
            )
            contents_df = partitioned_df.mapInArrow(
                read_files, "name string, nanos bigint, content binary"
            )
            yield contents_df.select(*self._identity(), "content")
        finally:
            release(requested_df)

    def _children(self, folders_df: DataFrame) -> DataFrame:
        file_system, base = self.file_system, self.base

        def list_children(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for folder in (
                name for batch in batches for name in batch["name"].to_pylist()
            ):
                selector = FileSelector(f"{base}{folder}/", allow_not_found=True)
                entries = file_system.get_file_info(selector)
                is_folder = [f.type == FileType.Directory for f in entries]
                yield pa.record_batch(
                    {
                        "name": pa.array(
                            [f"{folder}/{f.base_name}" for f in entries], pa.string()
                        ),
                        "is_folder": pa.array(is_folder, pa.bool_()),
                        "nanos": pa.array([f.mtime_ns for f in entries], pa.int64()),
                        "length": pa.array([f.size for f in entries], pa.int64()),
                    }
                )

        schema = "name string, is_folder boolean, nanos bigint, length bigint"
        is_hidden = substring_index("name", "/", -1).rlike(
            r"\A\.|\A_[^=]*\z|\._COPYING_\z"
        )
        is_file_or_folder = col("is_folder") | col("length").isNotNull()
        return folders_df.mapInArrow(list_children, schema).filter(
            is_file_or_folder & ~is_hidden
        )

    def _dealt(
        self, entries_df: DataFrame, entry_count: int, num_partitions: int
    ) -> DataFrame:
        """Repartition entry names, using at least one partition per core given enough entries."""
        num_partitions = max(
            num_partitions,
            min(entry_count, self.spark.sparkContext.defaultParallelism),
            1,
        )
        return entries_df.select("name").repartition(num_partitions)

    def _identity(self) -> list[Column]:
        """Build path and modification time columns that exactly match Spark's file reader."""
        return [
            concat(lit(self.location), "name").alias("path"),
            timestamp_millis(expr("nanos DIV 1000000")).alias("modificationTime"),
        ]
