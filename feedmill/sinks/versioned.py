"""A versioned Parquet table with atomic replace, append and upsert operations."""

import json
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    floor,
    pmod,
    unix_date,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from feedmill import storage
from feedmill.operators.columns import conform_to_schema, create_literal_df
from feedmill.operators.joins import balanced_lookup
from feedmill.running import observe_metrics, pinned_with, release
from feedmill.session import get_shuffle_partitions
from feedmill.sinks.files import write_parquet

# Column holding the reason a row is rejected. Null for valid rows.
REJECTION_COLUMN = "rejection"

_VERSION_PATTERN = re.compile(r"\d{8}-(snapshot|changes)")
_LISTING, _MARKER = "_CONTENTS", "_COMMITTED"
_PARTITION_COLUMN = "_part"

# Takes the table's bucket count and returns an expression mapping a row's keys to a partition ID.
Partitioning = Callable[[int], Column]
# Reduces rows to one per key. Preserves the schema so it can be reapplied to its own output.
CombineFunction = Callable[[DataFrame], DataFrame]


def partition_by_hash(*columns: str | Column) -> Partitioning:
    """Hash-partition rows. The bucket count is the shuffle partition count at table creation."""
    return lambda num_buckets: pmod(xxhash64(*columns), num_buckets)


def partition_by_days(time_column: str, days: int = 1) -> Partitioning:
    """Partition rows into date ranges of ``days`` days."""
    return lambda _: zeroifnull(floor(unix_date(col(time_column).cast("date")) / days))


@dataclass(frozen=True)
class VersionedTable:
    """A table stored as a folder of numbered versions. Supports one writer at a time.

    Each write creates a subfolder with a manifest of the table's current data folders, then
    commits by creating a marker file. An interrupted write therefore leaves the previous version
    readable, a write may read the table it replaces, and reads are plain scans. A table with
    ``keys`` is partitioned, by key hash by default, and an upsert reads and rewrites only the
    affected partitions.
    """

    spark: SparkSession
    location: str
    schema: str | None = None
    keys: Sequence[str] = ()
    partitioning: Partitioning | None = None

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._newest_write() is not None

    def live_folders(self) -> list[str]:
        """List the data folders of the current version."""
        return [
            f"{self.location}/{folder}" for folder in self._contents()["parts"].values()
        ]

    def stored_schema(self) -> StructType:
        """Return the schema of the current version."""
        return StructType.fromJson(self._contents()["schema"])

    def superseded_folders(self) -> list[str]:
        """List unreferenced folders from earlier versions, which a retention policy may delete."""
        manifest, unused = self._contents(), []
        referenced = {*manifest["parts"].values(), *manifest["receipts"]}
        versions = self._writes()
        referenced_versions = {folder.partition("/")[0] for folder in referenced}
        for version in versions[: versions.index(self._newest_write())]:
            if version not in referenced_versions:
                unused.append(version)
            else:
                names = storage.list_child_names(
                    self.spark, f"{self.location}/{version}"
                )
                unused += sorted(
                    {f"{version}/{n}" for n in names if n.startswith(_PARTITION_COLUMN)}
                    - referenced
                )
        return [f"{self.location}/{folder}" for folder in unused]

    def ensure(self) -> "VersionedTable":
        """Create an empty table with the declared schema if it does not exist."""
        if not self.exists():
            self._commit(
                self._next_write("snapshot"),
                self._empty(StructType.fromDDL(self.schema)),
            )
        return self

    def read(self) -> DataFrame:
        """Read the current version. Later writes do not affect the returned DataFrame."""
        manifest = self._contents()
        return self._scan(manifest["parts"].values(), manifest)

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that the keys in ``df`` map to."""
        manifest = self._contents()
        partitions = (
            df.select(self._part(manifest)).distinct().collect()
            if manifest["parts"]
            else []
        )
        return self._scan(
            _get_partition_folders(
                manifest, [partition_id for (partition_id,) in partitions]
            ),
            manifest,
        )

    def last_write(self) -> DataFrame:
        """Read all rows in the partitions written by the latest commit."""
        manifest = self._contents()
        version = self._newest_write()
        return self._scan(
            [f for f in manifest["parts"].values() if f.startswith(version)], manifest
        )

    def receipts(self, schema: str) -> DataFrame:
        """Read the receipts (provenance records) of all appends."""
        return self._scan_as(self._contents()["receipts"], StructType.fromDDL(schema))

    def replace(
        self, df: DataFrame, validate: Callable[[DataFrame], object] | None = None
    ) -> int:
        """Overwrite the table with ``df`` and return the new row count.

        With ``validate``, the same write separates out rows with a non-null ``rejection``. The
        callback receives their rejection details before the commit and can abort it by raising.
        """
        version = self._next_write("snapshot")
        if self.keys:
            df = self._conformed(df)
            return self._write_partitions(df, version, self._empty(df.schema))
        if validate:
            data_folder = f"{version}/{_PARTITION_COLUMN}=true"
            is_valid = col(REJECTION_COLUMN).isNull()
            observed_df, observation = observe_metrics(df, rows=count_if(is_valid))
            observed_df.withColumn(_PARTITION_COLUMN, is_valid).write.parquet(
                self._path(version), partitionBy=_PARTITION_COLUMN
            )
            for partition_value in ("true", "false"):
                storage.make_folder(
                    self.spark,
                    self._path(f"{version}/{_PARTITION_COLUMN}={partition_value}"),
                )
            validate(
                self._scan_as(
                    [f"{version}/{_PARTITION_COLUMN}=false"], df.schema
                ).select(f"{REJECTION_COLUMN}.*")
            )
            df = df.drop(REJECTION_COLUMN)
            row_count = observation.get["rows"]
        else:
            df = self._conformed(df)
            data_folder = version
            row_count = write_parquet(df, self._path(version), "errorifexists")
        self._commit(
            version, self._empty(df.schema) | {"parts": {version: data_folder}}
        )
        return row_count

    def append(self, df: DataFrame, receipts: DataFrame | None = None) -> int:
        """Append ``df`` to an existing table without keys and return the number of rows added.

        ``receipts`` record the provenance of the rows and are committed atomically with them.
        """
        if self.keys:
            raise ValueError(
                f"The table at {self.location} has keys; merge rows into it."
            )
        manifest = self._contents()
        version = self._next_write("changes")
        row_count = write_parquet(
            self._conformed(df), self._path(f"{version}/rows"), "errorifexists"
        )
        if row_count:
            manifest["parts"][version] = f"{version}/rows"
        if receipts is not None and write_parquet(
            receipts, self._path(f"{version}/receipts")
        ):
            manifest["receipts"].append(f"{version}/receipts")
        self._commit(version, manifest)
        return row_count

    def upsert(self, df: DataFrame, combine: CombineFunction | None = None) -> int:
        """Upsert ``df``, replacing all rows with matching keys, and return the incoming row count.

        With ``combine``, the incoming and existing rows for each key are instead reduced to a
        single row, which is counted once.
        """
        if not self.keys:
            raise ValueError(f"The table at {self.location} has no keys to merge by.")
        if combine:
            df = combine(df)
        df = self._conformed(df)
        version = self._next_write("changes")
        manifest = self._contents() if self.exists() else self._empty(df.schema)
        if not manifest["parts"]:
            return self._write_partitions(df, version, manifest)

        affected_partitions = collect_set(self._part(manifest))
        incoming_df, metrics = pinned_with(
            df, rows=count("*"), touched=affected_partitions
        )
        if metrics["rows"]:
            existing_df = self._scan(
                _get_partition_folders(manifest, metrics["touched"]), manifest
            )
            keys_df = incoming_df.select(*self.keys)
            changed_df = incoming_df
            unchanged_df = balanced_lookup(existing_df, keys_df, self.keys, "left_anti")
            if combine:
                matched_df = balanced_lookup(
                    existing_df, keys_df, self.keys, "left_semi"
                )
                changed_df = combine(matched_df.unionByName(incoming_df))
            self._write_partitions(
                unchanged_df.unionByName(changed_df), version, manifest
            )
        release(incoming_df)
        return metrics["rows"]

    def _write_partitions(self, df: DataFrame, version: str, manifest: dict) -> int:
        """Commit a version that fully replaces the partitions present in ``df``."""
        partitioned_df = df.withColumn(_PARTITION_COLUMN, self._part(manifest)).hint(
            "rebalance", _PARTITION_COLUMN
        )
        partitioned_df, observation = observe_metrics(partitioned_df, rows=count("*"))
        partitioned_df.write.parquet(self._path(version), partitionBy=_PARTITION_COLUMN)
        names = storage.list_child_names(self.spark, self._path(version))
        partitions = {
            name: f"{version}/{name}"
            for name in names
            if name.startswith(_PARTITION_COLUMN)
        }
        self._commit(version, manifest | {"parts": manifest["parts"] | partitions})
        return observation.get["rows"]

    def _part(self, manifest: dict) -> Column:
        return (self.partitioning or partition_by_hash(*self.keys))(manifest["buckets"])

    def _conformed(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(df, self.schema) if self.schema else df

    def _empty(self, schema: StructType) -> dict:
        manifest = {
            "schema": schema.toNullable().jsonValue(),
            "parts": {},
            "receipts": [],
        }
        return manifest | {"buckets": get_shuffle_partitions(self.spark)}

    def _contents(self) -> dict:
        if not (version := self._newest_write()):
            raise FileNotFoundError(f"There is no table at {self.location}.")
        return json.loads(
            storage.read_text(self.spark, self._path(f"{version}/{_LISTING}"))
        )

    def _commit(self, version: str, manifest: dict) -> None:
        storage.write_text(
            self.spark, self._path(f"{version}/{_LISTING}"), json.dumps(manifest)
        )
        storage.create_marker(self.spark, self._path(f"{version}/{_MARKER}"))

    def _scan(self, folders: Iterable[str], manifest: dict) -> DataFrame:
        return self._scan_as(folders, StructType.fromJson(manifest["schema"]))

    def _scan_as(self, folders: Iterable[str], schema: StructType) -> DataFrame:
        if paths := [self._path(folder) for folder in folders]:
            return self.spark.read.load(paths, "parquet", schema)
        return create_literal_df(self.spark, schema.toDDL())

    def _path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def _writes(self) -> list[str]:
        return list(
            filter(
                _VERSION_PATTERN.fullmatch,
                storage.list_child_names(self.spark, self.location),
            )
        )

    def _newest_write(self) -> str | None:
        for version in reversed(self._writes()):
            if storage.exists(self.spark, self._path(f"{version}/{_MARKER}")):
                return version
        return None

    def _next_write(self, kind: str) -> str:
        version_numbers = [int(version.partition("-")[0]) for version in self._writes()]
        return f"{max(version_numbers, default=0) + 1:08d}-{kind}"


def _get_partition_folders(manifest: dict, partition_ids: Iterable[int]) -> list[str]:
    return list(
        filter(
            None,
            (
                manifest["parts"].get(f"{_PARTITION_COLUMN}={partition_id}")
                for partition_id in partition_ids
            ),
        )
    )
