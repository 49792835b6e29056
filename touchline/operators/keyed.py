"""Filters and aggregations by key. All aggregations combine rows map-side before the shuffle."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """True if all ``columns`` are non-null. Unlike ``dropna``, this supports predicate pushdown to the file scan."""
    return reduce(and_, (F.col(column).isNotNull() for column in columns), F.lit(True))


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union all ``dfs`` by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row that sorts first by ``order``."""
    return _deduplicate_by_key(rows, keys, order, F.min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row that sorts last by ``order``."""
    return _deduplicate_by_key(rows, keys, order, F.max_by)


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_columns = [column for column in rows.columns if column not in keys]
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(F.struct(*value_columns), F.struct(*order)).alias("_picked")
    )
    return deduplicated.select(*keys, "_picked.*").select(*rows.columns)


def count_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` per key. Null keys are grouped together."""
    return rows.groupBy(*keys).agg(F.count("*").alias("row_count"))


def duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``row_count``."""
    return count_by_key(rows, keys).filter(F.col("row_count") > 1)
