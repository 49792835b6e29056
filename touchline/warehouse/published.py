"""Atomic table replacement, so that readers never see a mix of two versions."""

from pyspark.sql import DataFrame, SparkSession

from touchline.sources.files import Folder
from touchline.warehouse.layout import TableSpec
from touchline.warehouse.table import Table

_MARKER = "_published-"


class PublishedTable:
    """A blue-green pair of tables exposed through the view ``name``.

    Each new version is written in full to the standby table, then published by creating a single marker
    file. The other table retains the previous version until the next one is staged.
    """

    def __init__(self, spark: SparkSession, name: str, path: str, spec: TableSpec):
        self.spark = spark
        self.name = name
        self.path = path
        self.spec = spec

    def open(self) -> None:
        """Point the view at the published version, which is initially empty."""
        ddl_command = (
            "ALTER VIEW"
            if self.spark.catalog.tableExists(self.name)
            else "CREATE VIEW IF NOT EXISTS"
        )
        table = self.current()
        self.spark.sql(
            f"{ddl_command} {self.name} AS SELECT {', '.join(table.columns)} FROM {table.name}"
        )

    def current(self) -> Table:
        """Return the table that holds the published version."""
        return self._build(self._publications())

    def standby(self) -> Table:
        """Return the table that holds the previous version, or the next one once it is staged."""
        return self._build(self._publications() + 1)

    def read(self) -> DataFrame:
        """Read the published version."""
        return self.current().read()

    def scan(self) -> DataFrame:
        """Read the published version, including the partition column."""
        return self.current().scan()

    def stage(self, df: DataFrame) -> None:
        """Write ``df`` as the next version without exposing it to readers."""
        self.standby().replace_all(df)

    def publish(self) -> None:
        """Switch readers to the staged version."""
        Folder(self.spark, self.path).create_marker(
            f"{_MARKER}{self._publications() + 1}"
        )
        self.open()

    def replace_all(self, df: DataFrame) -> None:
        """Atomically replace the table's contents with ``df``."""
        self.stage(df)
        self.publish()

    def replace_groups(self, group_keys: DataFrame, df: DataFrame) -> None:
        """Replace the given groups of the published version in place, partition by partition."""
        self.current().replace_groups(group_keys, df)

    def _publications(self) -> int:
        markers = Folder(self.spark, self.path).names_like(f"{_MARKER}*")
        return max((int(name.removeprefix(_MARKER)) for name in markers), default=0)

    def _build(self, version: int) -> Table:
        suffix = "odd" if version % 2 else "even"
        table = Table(
            self.spark, f"{self.name}_{suffix}", f"{self.path}/{suffix}", self.spec
        )
        table.open()
        return table
