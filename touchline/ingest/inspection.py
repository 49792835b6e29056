"""Inspect landed documents without loading them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.ingest.records import deduplicate_payloads
from touchline.runtime import checkpoint, materialize_parquet
from touchline.sources.bodies import decode_responses
from touchline.sources.feeds import (
    FEEDS,
    Feed,
    has_success_status,
    envelope_columns,
    per_feed,
)


def inspect_documents(responses: DataFrame) -> DataFrame:
    """Summarize each successful response: competition, season and record count, or error reason and body."""
    summaries = decode_responses(responses.filter(has_success_status()), *FEEDS).select(
        "payload_id",
        "entity",
        "fetched_at",
        *envelope_columns(),
        per_feed(FEEDS, Feed.record_count).alias("records"),
        "reason",
        "body",
    )
    return checkpoint(deduplicate_payloads(summaries))


def quarantine_malformed(documents: DataFrame, quarantine_path: str) -> DataFrame:
    """Write documents that failed inspection to the new directory ``quarantine_path`` and return them."""
    malformed = documents.filter(F.col("reason").isNotNull())
    return materialize_parquet(
        malformed.select("payload_id", "entity", "fetched_at", "reason", "body"),
        quarantine_path,
    )
