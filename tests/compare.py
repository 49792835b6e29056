"""Helpers for comparing Spark results with each other and with the reference SQL."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.warehouse.table import Table

TABLES = (
    "raw_matches",
    "raw_standings",
    "raw_scorers",
    "feed_responses",
    "feed_corrections",
    "match_payloads",
    "standing_payloads",
    "scorer_payloads",
)


def run_sql(statement: str, dataset_dir: str) -> pa.Table:
    """Run ``statement`` in DuckDB against the tables in ``dataset_dir``."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(dataset_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def to_multiset(data: DataFrame | pa.Table) -> Counter:
    """Return the rows as a multiset of tuples, with floats rounded to 12 significant digits."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return Counter(
        tuple(
            float(f"{value:.12g}") if isinstance(value, float) else value
            for value in row
        )
        for row in zip(*(column.to_pylist() for column in table.columns))
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"columns {schemas[0]}, expected {schemas[1]}"
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} surplus rows such as {unexpected[:3]}; {len(missing)} missing such as {missing[:3]}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. After an action, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def list_data_files(table: Table, partition: str | None = None) -> set[str]:
    """Return the data files of a table or a single partition. Rewritten files get new names."""
    return {
        path
        for path in table.scan().inputFiles()
        if partition is None or f"/part={partition}/" in path
    }
