"""Parquet input datasets: an export of the raw tables and the polls that have not been loaded yet."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from touchline.sources.feeds import (
    CORRECTION_SCHEMA,
    MATCHES,
    RESPONSE_SCHEMA,
    SCORERS,
    STANDINGS,
    Feed,
)
from touchline.sources.files import Folder
from touchline.warehouse.layout import RAW_TABLES
from touchline.warehouse.table import read_for_copying

RESPONSE_TABLE = "feed_responses"
PAYLOAD_TABLES = {
    MATCHES: "match_payloads",
    STANDINGS: "standing_payloads",
    SCORERS: "scorer_payloads",
}


@dataclass(frozen=True)
class Dataset:
    """Reader for ``<folder>/<table>.parquet`` files or directories. Always uses an explicit schema."""

    spark: SparkSession
    folder: str

    @property
    def matches(self) -> DataFrame:
        """One row per fixture, as first seen."""
        return self.raw(MATCHES)

    @property
    def standings(self) -> DataFrame:
        """The latest standings row for each team and season."""
        return self.raw(STANDINGS)

    @property
    def scorers(self) -> DataFrame:
        """The latest top-scorer row for each player and season."""
        return self.raw(SCORERS)

    @property
    def responses(self) -> DataFrame:
        """Raw API responses, including failures."""
        return self._read(RESPONSE_TABLE, RESPONSE_SCHEMA)

    @property
    def corrections(self) -> DataFrame:
        """Corrected API responses to earlier requests."""
        return self._read("feed_corrections", CORRECTION_SCHEMA)

    def raw(self, feed: Feed) -> DataFrame:
        """Read the exported raw table of ``feed``."""
        return self._read(RAW_TABLES[feed].name, RAW_TABLES[feed].schema)

    def history(self, feed: Feed) -> DataFrame:
        """Read the same rows as :meth:`raw`, with partitions sized for a warehouse import."""
        return read_for_copying(
            self.spark, lambda session: Dataset(session, self.folder).raw(feed)
        )

    def payloads(self, feed: Feed) -> DataFrame:
        """Read the decoded payloads of ``feed``."""
        return self._read(PAYLOAD_TABLES[feed], feed.payload_schema)

    def path(self, table: str) -> str:
        """Return the storage path of ``table``."""
        return f"{self.folder}/{table}.parquet"

    def size(self, table: str) -> int:
        """Return the on-disk size of ``table`` in bytes."""
        return Folder(self.spark, self.path(table)).size()

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))
