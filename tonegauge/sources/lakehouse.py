"""The bronze, silver and gold layers under one root folder."""

import threading
import uuid
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tonegauge.errors import TonegaugeError
from tonegauge.sources import files
from tonegauge.sources.tables import parquet_scan, write_table

BRONZE = "bronze.comments"
SILVER = "silver.comments"
GOLD = "gold.comment_features"

# Lakehouses in one session share these table names, so serialize catalog updates across threads.
_CATALOG_LOCK = threading.Lock()
_PUBLISHED = "_PUBLISHED"


class StagedTable(NamedTuple):
    """A fully written version of ``namespace.table``, ready to publish."""

    name: str
    version: int
    rows: DataFrame


def scan_published_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest published version at ``path``, falling back to a plain Parquet read."""
    published_versions = files.list_partition_numbers(
        spark, path, "version", _PUBLISHED
    )
    return parquet_scan(
        spark,
        f"{path}/version={published_versions[-1]}" if published_versions else path,
    )


@dataclass(frozen=True)
class Lakehouse:
    """A lakehouse that stores bronze as plain Parquet, and silver and gold as catalog tables.

    By default each replacement is written to a new ``version=N`` folder under ``root`` and takes
    effect only when it is published, so readers see an atomic switch and a failed write changes
    nothing. If ``catalog`` is set, that catalog stores the tables; it must be configured in the
    session and support ``REPLACE TABLE``. Concurrent writers are not supported.
    """

    spark: SparkSession
    root: str
    catalog: str | None = None

    def path(self, name: str) -> str:
        """Return the storage path of ``namespace.table``."""
        return f"{self.root}/{name.replace('.', '/')}"

    def bronze_write(self, df: DataFrame) -> DataFrame:
        """Replace the previous bronze load and return the stored table."""
        return self.files_replace(BRONZE, df)

    def bronze_scan(self) -> DataFrame:
        """Read the latest bronze load."""
        return self.files_scan(BRONZE)

    def files_replace(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace a path-based table (no catalog entry) and return the stored table."""
        staged = self.stage(name, df)
        self._mark_published(staged)
        return staged.rows

    def files_scan(self, name: str) -> DataFrame:
        """Read the latest published version of a table under ``root``."""
        if (version := self.current_version(name)) is None:
            raise TonegaugeError(f"{name} has not been built in {self.root}")
        return parquet_scan(self.spark, self._folder(name, version))

    def table_replace(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace ``namespace.table`` and return the stored table."""
        if self.catalog:
            self._create_namespace(name)
            df.writeTo(self._qualified(name)).createOrReplace()
            return self.table_scan(name)
        staged = self.stage(name, df)
        self.publish(staged)
        return staged.rows

    def stage(self, name: str, df: DataFrame) -> StagedTable:
        """Write the next version of a table, which is invisible to readers until published."""
        version = (
            max(
                files.list_partition_numbers(self.spark, self.path(name), "version"),
                default=0,
            )
            + 1
        )
        return StagedTable(name, version, write_table(df, self._folder(name, version)))

    def publish(self, staged: StagedTable) -> None:
        """Switch readers over to a staged version."""
        if self.catalog:
            self.table_replace(staged.name, staged.rows)
            return
        with _CATALOG_LOCK:
            self._point_at(staged.name, staged.version, staged.rows.schema)
        self._mark_published(staged)

    def current_version(self, name: str) -> int | None:
        """Return the latest published version number of a table, or None if there is none."""
        return max(
            files.list_partition_numbers(
                self.spark, self.path(name), "version", _PUBLISHED
            ),
            default=None,
        )

    def superseded_folders(self, name: str) -> list[str]:
        """List older version folders for a retention job to remove; this class never deletes them."""
        current = self.current_version(name) or 0
        versions = files.list_partition_numbers(self.spark, self.path(name), "version")
        return [
            self._folder(name, version) for version in versions if version < current
        ]

    def table_scan(self, name: str) -> DataFrame:
        """Read the current version of a table, even if another application wrote it."""
        return (
            self.spark.table(self._qualified(name))
            if self.catalog
            else self.files_scan(name)
        )

    def layer_sql(self, statement: str) -> DataFrame:
        """Run SQL against this lakehouse's ``silver.comments`` and ``gold.comment_features``."""
        with _CATALOG_LOCK:
            if self.catalog:
                return self._sql_in_catalog(statement)
            for name in (SILVER, GOLD):
                if (version := self.current_version(name)) is not None:
                    self._point_at(name, version, self.table_scan(name).schema)
            return self.spark.sql(statement)

    def validation_report(self, suite: str, report_df: DataFrame) -> DataFrame:
        """Append a validation report to the suite's history and return the stored report."""
        timestamped_df = report_df.withColumn("validated_at", F.current_timestamp())
        location = f"{self.path(f'quality.{suite}')}/validation_id=v{uuid.uuid4().hex}"
        return write_table(timestamped_df, location).select(*report_df.columns)

    def validation_history(self, suite: str) -> DataFrame:
        """Read all reports of a suite, identified by ``validation_id`` and ``validated_at``."""
        return parquet_scan(self.spark, self.path(f"quality.{suite}"))

    def _sql_in_catalog(self, statement: str) -> DataFrame:
        spark_catalog = self.spark.catalog
        previous_catalog = spark_catalog.currentCatalog()
        previous_namespace = spark_catalog.currentDatabase()
        spark_catalog.setCurrentCatalog(self.catalog)
        try:
            return self.spark.sql(statement)
        finally:
            spark_catalog.setCurrentCatalog(previous_catalog)
            if previous_namespace:
                spark_catalog.setCurrentDatabase(previous_namespace)

    def _point_at(self, name: str, version: int, schema: StructType) -> None:
        """Point the session catalog table at a version. Atomic unless the schema changed."""
        location = files.qualify_path(self.spark, self._folder(name, version))
        if self._is_registered(name):
            if self.spark.table(name).schema.simpleString() == schema.simpleString():
                self.spark.sql(
                    f"ALTER TABLE {name} SET LOCATION :location", {"location": location}
                )
                return
            self.spark.sql(f"DROP TABLE {name}")
        self._create_namespace(name)
        self.spark.catalog.createTable(name, location, "parquet", schema)

    def _mark_published(self, staged: StagedTable) -> None:
        files.make_dir(
            self.spark, f"{self._folder(staged.name, staged.version)}/{_PUBLISHED}"
        )

    def _folder(self, name: str, version: int) -> str:
        return f"{self.path(name)}/version={version}"

    def _is_registered(self, name: str) -> bool:
        """Return whether the external table exists. Reject managed tables, which own their files."""
        if not self.spark.catalog.tableExists(name):
            return False
        if self.spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise TonegaugeError(
                f"{name} exists and is no external table; drop or rename it first"
            )
        return True

    def _create_namespace(self, name: str) -> None:
        namespace = name.rpartition(".")[0]
        statement = f"CREATE NAMESPACE IF NOT EXISTS {self._qualified(namespace)}"
        if self.catalog:
            self.spark.sql(statement)
        else:
            self.spark.sql(
                f"{statement} LOCATION :folder", {"folder": self._location(namespace)}
            )

    def _location(self, name: str) -> str:
        return files.qualify_path(self.spark, self.path(name))

    def _qualified(self, name: str) -> str:
        return f"{self.catalog}.{name}" if self.catalog else name
