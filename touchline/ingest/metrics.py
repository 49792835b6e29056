"""Dry-run load metrics for each payload, computed without loading it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.ingest.records import (
    PAYLOAD_ORDER,
    rejection_reason,
    deduplicate_payloads,
)
from touchline.operators.keyed import all_not_null, first_per_key, count_by_key
from touchline.sources.feeds import MATCHES, Feed, envelope_columns


def find_key_violations(payloads: DataFrame, feed: Feed) -> DataFrame:
    """Find null and duplicate record keys within each payload."""
    key = F.col("record_key")
    payload_keys = payloads.select(
        "payload_id", feed.values(feed.record_key).alias("keys")
    )
    # Filter out valid payloads with a row-level check so they are never exploded or shuffled.
    invalid = deduplicate_payloads(
        payload_keys.filter("size(array_distinct(array_compact(keys))) < size(keys)")
    )
    keys = invalid.select(
        "payload_id", F.explode(F.col("keys").cast("array<string>")).alias("record_key")
    )
    return (
        count_by_key(keys, keys.columns)
        .filter(key.isNull() | (F.col("row_count") > 1))
        .select(
            F.lit(feed.entity).alias("entity"),
            "payload_id",
            key,
            F.when(key.isNull(), "null_key").otherwise("repeated_key").alias("problem"),
            "row_count",
        )
    )


def match_load_metrics(payloads: DataFrame, raw_matches: DataFrame) -> DataFrame:
    """Count the records per match payload that an append-only load in fetch order would insert and skip."""
    return _first_key_occurrences(payloads, raw_matches, MATCHES).select(
        "payload_id",
        "rejected",
        "extracted",
        "inserted",
        F.col("known").alias("skipped"),
    )


def snapshot_load_metrics(
    payloads: DataFrame, raw_df: DataFrame, feed: Feed
) -> DataFrame:
    """Count the keys per snapshot payload that upserts in fetch order would insert and overwrite."""
    outcome = (
        F.when(F.col("extracted") == 0, "empty")
        .when(F.col("rejected"), "rejected")
        .otherwise("loaded")
    )
    return _first_key_occurrences(payloads, raw_df, feed).select(
        F.lit(feed.entity).alias("entity"),
        "payload_id",
        outcome.alias("outcome"),
        "extracted",
        "inserted",
        F.col("known").alias("overwritten"),
    )


def _first_key_occurrences(
    payloads: DataFrame, raw_df: DataFrame, feed: Feed
) -> DataFrame:
    """Count inserts per payload without replaying loads, attributing each new key to its earliest accepted payload."""
    summaries = deduplicate_payloads(
        payloads.select(
            *PAYLOAD_ORDER,
            *envelope_columns(),
            feed.values(feed.record_key).alias("record_keys"),
            rejection_reason(feed).isNotNull().alias("rejected"),
            feed.record_count().alias("extracted"),
        )
    )
    key_occurrences = (
        summaries.filter(~F.col("rejected"))
        .withColumn(feed.record_key.column, F.explode("record_keys"))
        .filter(all_not_null(*feed.keys))
        .select(*feed.keys, *PAYLOAD_ORDER)
    )
    new_keys = first_per_key(key_occurrences, feed.keys, PAYLOAD_ORDER).join(
        raw_df, feed.keys, "left_anti"
    )
    inserted = F.coalesce("row_count", F.lit(0))
    return summaries.join(
        count_by_key(new_keys, ["payload_id"]), "payload_id", "left"
    ).withColumns(
        {
            "inserted": inserted,
            "known": F.when(F.col("rejected"), 0).otherwise(
                F.col("extracted") - inserted
            ),
        }
    )
