"""JDBC source and sink for relational databases.

JDBC converts timestamps through the JVM time zone, which shifts or merges them around DST transitions. They
are transferred as strings instead, and the database casts them to and from its own TIMESTAMP type using
standard SQL. Replacing a table requires a database with transactional DDL (DROP and CREATE).
"""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.runtime import is_local_mode

SETTINGS_PREFIX = "spark.touchline.jdbc."


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``connections`` limits how many tasks connect concurrently."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database | None":
        """The database that ``spark.touchline.jdbc.url`` names, if any. Sibling settings are its properties."""
        settings = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        url = settings.pop("url", None)
        connections = int(settings.pop("connections", cls.connections))
        return cls(url, settings, connections) if url else None

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Return a new in-memory Derby database in the driver JVM. Remote executors cannot access it."""
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {SETTINGS_PREFIX}url to a database that all executors can reach."
            )
        return cls(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


def write_jdbc(df: DataFrame, database: Database, table: str) -> None:
    """Create or replace ``table`` with ``df``. On failure, the existing data is preserved.

    Rows are written to a staging table in parallel, then copied to the target in a single transaction.
    """
    spark = df.sparkSession
    staging_table = f"{table}_{uuid.uuid4().hex[:12]}"
    ts_columns = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
    staging_df = df.withColumns(
        {name: F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ts_columns}
    )
    columns = (
        (
            f'{_text_to_timestamp_sql(name)} AS "{name}"'
            if name in ts_columns
            else f'"{name}"'
        )
        for name in df.columns
    )
    staging_query = f"SELECT {', '.join(columns)} FROM {staging_table}"

    def write_table(source_df: DataFrame, name: str, mode: str) -> None:
        writer = source_df.write.options(
            numPartitions=database.connections, batchsize=10_000
        )
        writer.jdbc(database.url, name, mode=mode, properties=dict(database.properties))

    write_table(staging_df.limit(0), staging_table, "error")
    try:
        write_table(staging_df, staging_table, "append")
        write_table(df.limit(0), table, "ignore")
        with _transaction(spark, database) as execute:
            execute(f"DROP TABLE {table}")
            execute(f"CREATE TABLE {table} AS {staging_query} WITH NO DATA")
            execute(f"INSERT INTO {table} {staging_query}")
    finally:
        with _transaction(spark, database) as execute:
            execute(f"DROP TABLE {staging_table}")


def read_jdbc(
    spark: SparkSession, database: Database, table: str, split_by: str
) -> DataFrame:
    """Read ``table`` in parallel, range-partitioned on the integer column ``split_by``."""
    reader = spark.read.format("jdbc").options(
        url=database.url, fetchsize=10_000, **database.properties
    )
    table_df = reader.load(dbtable=table)
    ts_columns = [
        name for name, dtype in table_df.dtypes if dtype.startswith("timestamp")
    ]
    columns = (
        (
            f'{_timestamp_to_text_sql(name)} AS "{name}"'
            if name in ts_columns
            else f'"{name}"'
        )
        for name in table_df.columns
    )
    lower_bound, upper_bound = table_df.agg(F.min(split_by), F.max(split_by)).first()
    df = reader.load(
        dbtable=f"(SELECT {', '.join(columns)} FROM {table}) exported",
        partitionColumn=split_by,
        lowerBound=lower_bound or 0,
        upperBound=upper_bound or 0,
        numPartitions=database.connections,
    )
    return df.withColumns(
        {name: F.col(name).cast("timestamp_ntz") for name in ts_columns}
    )


def _text_to_timestamp_sql(column: str) -> str:
    return f"""CAST(NULLIF(CAST("{column}" AS VARCHAR(32)), '') AS TIMESTAMP)"""


def _timestamp_to_text_sql(column: str) -> str:
    """Cast date and time separately, since an embedded database applies the JVM time zone to a full timestamp."""
    date_sql = f'CAST(CAST("{column}" AS DATE) AS CHAR(10))'
    time_sql = f'CAST(CAST("{column}" AS TIME) AS CHAR(8))'
    return f"""{date_sql} || ' ' || {time_sql} || SUBSTR(CAST("{column}" AS VARCHAR(32)), 20)"""


@contextmanager
def _transaction(
    spark: SparkSession, database: Database
) -> Iterator[Callable[[str], object]]:
    """Yield a function that executes SQL in a single transaction. Commit on success and roll back on error."""
    properties = spark._jvm.java.util.Properties()
    for key, value in database.properties.items():
        properties.setProperty(key, value)
    connection = spark._jvm.java.sql.DriverManager.getConnection(
        database.url, properties
    )
    connection.setAutoCommit(False)
    try:
        yield connection.createStatement().execute
        connection.commit()
    finally:
        connection.rollback()
        connection.close()
