"""Deduplicate snapshot tables that accumulated duplicate keys from loads without an upsert."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.keyed import union_all
from touchline.operators.skew import prepare_join_side, lookup
from touchline.plans.lock import run_lock
from touchline.quality.suite import SCORERS_GRAIN, STANDINGS_GRAIN
from touchline.runtime import checkpoint, run_concurrently
from touchline.sources.feeds import SCORERS, STANDINGS, Feed
from touchline.warehouse.catalog import Warehouse
from touchline.warehouse.layout import ARCHIVE_TABLES, RAW_TABLES

_GRAIN_CHECKS = {STANDINGS: STANDINGS_GRAIN, SCORERS: SCORERS_GRAIN}


def repair_grain(warehouse: Warehouse) -> DataFrame:
    """Keep the row with the highest id per key, using null-safe key equality, and archive the duplicates.

    Returns every row of the tables and their archives, with its ``action``, the ``kept_id`` of its key,
    and a ``conflicting`` flag that is set if its values differ from the kept row's.
    """
    with run_lock(warehouse):
        return union_all(
            run_concurrently(
                warehouse.spark,
                [partial(_repair, warehouse, feed) for feed in _GRAIN_CHECKS],
            )
        )


def _repair(warehouse: Warehouse, feed: Feed) -> DataFrame:
    table = warehouse.existing_table(RAW_TABLES[feed])
    archive = warehouse.table(ARCHIVE_TABLES[feed])
    df = table.scan().withColumn("key", F.struct(*feed.keys))
    duplicate_keys_df = (
        df.groupBy("key")
        .agg(F.max("id").alias("kept_id"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    duplicates_df = checkpoint(
        lookup(df, duplicate_keys_df, ["key"])
        .filter("id < kept_id")
        .select(*table.columns)
    )
    # Archive before deleting: after a failure in between, a rerun finds the same rows and archives none twice.
    archive.append_unseen(duplicates_df, ["id"])
    table.replace_groups(
        prepare_join_side(duplicates_df.select("id")), duplicates_df.limit(0)
    )
    if not _GRAIN_CHECKS[feed].violations(table.read()).isEmpty():
        raise RuntimeError(
            f"{table.name} still has repeated keys, because their rows share an id."
        )

    values = F.struct(*(field.column for field in feed.fields[1:])).alias("values")
    deduplicated_df, archived_df = (
        source.read().select(
            "id",
            F.struct(*feed.keys).alias("key"),
            values,
            F.lit(action).alias("action"),
        )
        for source, action in ((table, "kept"), (archive, "archived"))
    )
    lookup_df = deduplicated_df.selectExpr(
        "key", "id AS kept_id", "values AS kept_values"
    )
    return lookup(deduplicated_df.union(archived_df), lookup_df, ["key"]).select(
        F.lit(table.spec.name).alias("relation"),
        "id",
        "key.competition",
        "key.season",
        F.col("key")[feed.record_key.column].alias("key_name"),
        "action",
        "kept_id",
        (F.col("values") != F.col("kept_values")).alias("conflicting"),
    )
