"""Output storage for jobs: a root folder and a catalog database for named tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedmill import storage
from feedmill.operators.columns import quoted
from feedmill.sinks.files import write_parquet
from feedmill.sinks.versioned import Partitioning, VersionedTable

# Marks catalog entries that a lake may drop. They are external tables, so their files are kept.
_SNAPSHOT_DESCRIPTION_PREFIX = "Lake snapshot at"


@dataclass(frozen=True)
class Lake:
    """A data lake on any file system that Spark supports. Give each lake its own database."""

    spark: SparkSession
    root: str
    database: str = "default"

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake for temporary outputs in the shared scratch folder."""
        name = storage.make_unique_name("feedmill")
        return cls(spark, f"{storage.get_scratch_folder(spark)}/{name}", name)

    def path(self, *parts: str) -> str:
        """Build a path under the lake root."""
        return "/".join([self.root.rstrip("/"), *parts])

    def quarantine(self, name: str, df: DataFrame) -> int:
        """Quarantine rows for inspection, overwriting the previous run's, and return the count."""
        return write_parquet(df, self.path("quarantine", name))

    def quarantined(self, name: str) -> DataFrame:
        """Read the rows quarantined under ``name``."""
        return self.spark.read.parquet(self.path("quarantine", name))

    def versioned(
        self,
        name: str,
        schema: str | None = None,
        keys: Sequence[str] = (),
        partitioning: Partitioning | None = None,
    ) -> VersionedTable:
        """Return the underlying ``VersionedTable``, for appends or upserts."""
        return VersionedTable(
            self.spark, self.path("tables", name), schema, keys, partitioning
        )

    def table_names(self) -> list[str]:
        """List the names of the tables in the lake."""
        folders = storage.list_child_names(self.spark, self.path("tables"))
        return [name for name in folders if self.versioned(name).exists()]

    def catalog_name(self, name: str) -> str:
        """Return a table's qualified catalog name, quoted for SQL."""
        return f"{quoted(self.database)}.{quoted(name)}"

    def table(self, name: str) -> DataFrame:
        """Read a table through the catalog if its entry is up to date, otherwise from its files."""
        versioned_table = self.versioned(name)
        folders = versioned_table.live_folders()
        if len(folders) == 1 and self._catalog_description(name) == self._description(
            folders[0]
        ):
            return self.spark.table(self.catalog_name(name))
        return versioned_table.read()

    def replace_table(
        self, name: str, df: DataFrame, vet: Callable[[DataFrame], object] | None = None
    ) -> int:
        """Replace a table's schema and data, register it in the catalog and return its row count.

        ``df`` may be derived from the table itself. ``vet`` is the validation callback passed to
        ``VersionedTable.replace``.
        """
        description = self._catalog_description(name)
        if description is not None and not description.startswith(
            _SNAPSHOT_DESCRIPTION_PREFIX
        ):
            raise ValueError(
                f"{self.catalog_name(name)} is taken by a table that no lake made."
            )
        versioned_table = self.versioned(name)
        row_count = versioned_table.replace(df, vet)
        self._register(
            name, versioned_table.live_folders()[0], versioned_table.stored_schema()
        )
        return row_count

    def sql(self, statement: str, **parameters: object) -> DataFrame:
        """Run Spark SQL against the current version of the lake's tables, including keyed ones.

        Each table is registered as a temporary view under its unqualified name. Use ``:name`` for
        named parameters.
        """
        for name in self.table_names():
            self.table(name).createOrReplaceTempView(quoted(name))
        return self.spark.sql(statement, parameters)

    def _description(self, snapshot_path: str) -> str:
        return f"{_SNAPSHOT_DESCRIPTION_PREFIX} {storage.qualify_path(self.spark, snapshot_path)}"

    def _catalog_description(self, name: str) -> str | None:
        """Return a table's catalog description, or None if the table is not registered."""
        if not self.spark.catalog.tableExists(self.catalog_name(name)):
            return None
        return self.spark.catalog.getTable(self.catalog_name(name)).description or ""

    def _register(self, name: str, snapshot_path: str, schema: StructType) -> None:
        """Register a snapshot as an external table without modifying any data files."""
        spark, table = self.spark, self.catalog_name(name)
        if not spark.catalog.databaseExists(quoted(self.database)):
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)} LOCATION :folder",
                {"folder": storage.qualify_path(spark, self.path("tables"))},
            )
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        location = storage.qualify_path(spark, snapshot_path)
        spark.catalog.createTable(
            table, location, "parquet", schema, self._description(snapshot_path)
        )
