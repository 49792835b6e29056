"""Pure DataFrame transformations for upserting a batch into a target by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


def stored(column: str) -> Column:
    """Reference the existing target row's ``column`` in a merge condition or change set."""
    return F.col(f"stored_{column}")


def differs(columns: Sequence[str]) -> Column:
    """Return a null-safe merge condition that is true if the batch and target rows differ in any of ``columns``."""
    return ~F.struct(*columns).eqNullSafe(
        F.struct(*(stored(column).alias(column) for column in columns))
    )


def find_changes(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], update_condition: Column
) -> DataFrame:
    """Return the rows of ``batch`` that have no match in ``target`` or satisfy ``update_condition``.

    ``batch`` must have one row per key. Each change includes an ``action`` and the :func:`stored` columns of
    the row it replaces. If ``target`` has duplicate rows for a key, an arbitrary one is used for comparison.
    """
    existing = target.dropDuplicates(list(keys)).selectExpr(
        *keys,
        "true AS _found",
        *(f"{column} AS stored_{column}" for column in target.columns),
    )
    action = F.when(F.col("_found").isNull(), INSERTED).when(update_condition, UPDATED)
    joined = batch.join(existing, list(keys), "left").withColumn("action", action)
    return joined.filter(F.col("action").isNotNull()).drop("_found")


def replace_keys(
    target: DataFrame, keys: DataFrame, replacements: DataFrame
) -> DataFrame:
    """Drop the ``target`` rows that match ``keys`` and append ``replacements``. Null keys never match."""
    return (
        target.join(keys, keys.columns, "left_anti")
        .unionByName(replacements)
        .select(*target.columns)
    )
