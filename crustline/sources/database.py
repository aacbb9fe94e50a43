"""Storage and catalog registration for job output tables."""

import re
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from crustline.sources import files, scratch, versions
from crustline.sources.concurrency import map_concurrently
from crustline.sources.incremental import LAYOUT_FILE, KeyedTable


class DatabaseNameConflictError(ValueError):
    """Raised when the catalog already has a database with this name at a different location."""


class Database:
    """A folder with one Parquet table per subfolder, using the layout described in `versions`.

    ``location`` defaults to a scratch folder, for runs that only need the returned DataFrames.
    ``name`` is the catalog database in which `publish` registers tables; by default it is derived
    from the folder name. Columns prefixed with an underscore are internal metadata of the job that
    wrote them, and are hidden from both `read` and the catalog.
    """

    def __init__(
        self, spark: SparkSession, location: str | None = None, name: str = ""
    ):
        self.spark = spark
        self.location = files.qualify_path(
            spark, str(location or scratch.create_scratch_folder(spark, "tables"))
        )
        if re.search(r"[*?\[\]{}\\]", self.location):
            raise ValueError(f"Spark would read {self.location} back as a pattern")
        folder_name = self.location.rsplit("/", 1)[-1]
        self.catalog_name = name or "crustline_" + re.sub(
            r"[^a-z0-9]", "_", folder_name.lower()
        )
        if not re.fullmatch(r"\w+", self.catalog_name, re.ASCII):
            raise ValueError(
                f"{name!r} is not a name of letters, digits and underscores"
            )

    def path(self, table: str) -> str:
        """Return the path of the table's folder."""
        return f"{self.location}/{table}"

    def current_folders(self) -> dict[str, str]:
        """Map each table to the folder of its current version, readable by any Parquet reader."""
        return versions.find_current_versions(self.spark, self.location)

    def superseded_folders(self) -> list[str]:
        """List the old version and batch folders that are no longer part of any table.

        They are safe to delete once active readers and incremental consumers of upserted tables
        have caught up.
        """
        layout_paths = files.glob_paths(self.spark, self.path(f"*/{LAYOUT_FILE}"))
        keyed_tables = [
            KeyedTable.open(self.spark, path.rsplit("/", 1)[0]) for path in layout_paths
        ]
        batch_folders = [
            folder for table in keyed_tables for folder in table.superseded()
        ]
        return sorted([*versions.superseded(self.spark, self.location), *batch_folders])

    def read(self, table: str) -> DataFrame:
        """Read the latest committed version of a table."""
        folder = versions.find_current_versions(self.spark, self.location, table).get(
            table
        )
        if folder is None:
            raise FileNotFoundError(f"{self.path(table)} is missing or incomplete")
        return drop_metadata_columns(self.spark.read.parquet(folder))

    def read_all(self, *tables: str) -> dict[str, DataFrame]:
        """Read several tables, fetching their schemas concurrently."""
        return map_concurrently(self.spark, self.read, tables)

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as the table's new version and return a scan of the written data."""
        return self._scan(versions.add(df, self.path(table), partition_by), like=df)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace several independent tables concurrently."""
        return map_concurrently(
            self.spark, lambda name: self.replace(name, tables[name]), tables
        )

    def publish(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write all tables with `replace_all`, then register them in the catalog for SQL users."""
        self.check_name()
        stored_tables = self.replace_all(tables)
        self.list_in_catalog(stored_tables)
        return stored_tables

    def check_name(self) -> None:
        """Raise `DatabaseNameConflictError` if this name is registered at another location."""
        if self.spark.catalog.databaseExists(self.catalog_name):
            existing_location = unquote(
                self.spark.catalog.getDatabase(self.catalog_name).locationUri
            )
            if files.qualify_path(self.spark, existing_location) != self.location:
                raise DatabaseNameConflictError(
                    f"{self.catalog_name} already lies at {existing_location}; give another name"
                )

    def list_in_catalog(self, stored_tables: Mapping[str, DataFrame]) -> None:
        """Point the catalog at each table's current version, creating any missing entries."""
        self.check_name()
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
            {"name": self.catalog_name, "location": self.location},
        )
        folders = self.current_folders()

        def register_table(table: str) -> None:
            qualified_name = f"{self.catalog_name}.{table}"
            folder = folders[table]
            if self.spark.catalog.tableExists(qualified_name):
                self.spark.sql(
                    "ALTER TABLE IDENTIFIER(?) SET LOCATION ?", [qualified_name, folder]
                )
            else:
                schema = drop_metadata_columns(stored_tables[table]).schema
                self.spark.catalog.createTable(
                    qualified_name, folder, "parquet", schema
                )

        map_concurrently(self.spark, register_table, stored_tables)

    def _scan(self, folder: str, like: DataFrame) -> DataFrame:
        return self.spark.read.schema(like.schema).parquet(folder).select(like.columns)


def drop_metadata_columns(df: DataFrame) -> DataFrame:
    """Drop columns whose names start with an underscore."""
    return df.select([name for name in df.columns if not name.startswith("_")])
