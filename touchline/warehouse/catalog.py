"""Manage a warehouse location and the catalog database that registers its tables and views."""

import hashlib
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.literals import sql_string
from touchline.runtime import unique_run_path
from touchline.sources.files import Folder
from touchline.warehouse.layout import TableSpec
from touchline.warehouse.published import PublishedTable
from touchline.warehouse.table import Table


class MissingTable(LookupError):
    """Raised when a required input table does not exist."""


class Warehouse:
    """The tables and views under ``location``.

    All table data is stored there, so a new session can read it with or without a metastore. The
    database name is derived from the location unless one is provided.
    """

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        self.spark = spark
        self.location = Folder(spark, location).absolute()
        self.database = (
            database
            or "touchline_" + hashlib.sha256(self.location.encode()).hexdigest()[:12]
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {sql_string(self.location)}"
        )
        catalog_location = Folder(
            spark, unquote(spark.catalog.getDatabase(self.database).locationUri)
        ).absolute()
        if catalog_location != self.location:
            raise ValueError(
                f"The database {self.database} belongs to {catalog_location}, not to {self.location}."
            )

    @classmethod
    def scratch(cls, spark: SparkSession, job_name: str) -> "Warehouse":
        """Create an empty warehouse in the session's shared folder."""
        return cls(spark, unique_run_path(spark, job_name))

    def qualified(self, name: str) -> str:
        """Return the database-qualified name of a table or view."""
        return f"{self.database}.{name}"

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the warehouse location."""
        return f"{self.location}/{name}"

    def table(self, spec: TableSpec) -> Table | PublishedTable:
        """Open the table defined by ``spec``, creating it if needed and preserving any existing data."""
        table_class = PublishedTable if spec.published else Table
        table = table_class(
            self.spark, self.qualified(spec.name), self.path(spec.name), spec
        )
        table.open()
        return table

    def existing_table(self, spec: TableSpec) -> Table | PublishedTable:
        """Open an existing table or raise ``MissingTable``, so a wrong path is not mistaken for an empty table."""
        if not Folder(self.spark, self.path(spec.name)).exists():
            raise MissingTable(f"There is no table {spec.name} in {self.location}.")
        return self.table(spec)

    def publish_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a view. It is not materialized, so it always reflects the current source data."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")
        return self.spark.table(self.qualified(name))

    def attach_parquet(self, name: str, path: str) -> None:
        """Register external Parquet files as the view ``name`` without copying or modifying them."""
        escaped_path = Folder(self.spark, path).absolute().replace("`", "``")
        self.publish_view(name, f"SELECT * FROM parquet.`{escaped_path}`")
