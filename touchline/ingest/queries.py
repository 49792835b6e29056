"""Flattening, validation, load metrics and source monitoring queries over a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.ingest import metrics, monitoring
from touchline.ingest.inspection import inspect_documents, quarantine_malformed
from touchline.ingest.records import flatten
from touchline.operators.keyed import union_all
from touchline.operators.skew import deduplicate_wide_rows
from touchline.runtime import unique_run_path
from touchline.sources.datasets import Dataset
from touchline.sources.feeds import (
    FEEDS,
    FEEDS_BY_ENTITY,
    MATCHES,
    SCORERS,
    STANDINGS,
    Feed,
    has_success_status,
)
from touchline.sources.landing import land_responses, read_landed_responses


def flatten_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested match documents to one row per fixture record, with kickoff in UTC."""
    return _flattened(Dataset(spark, data_dir), MATCHES)


def flatten_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested standings documents to one row per team entry in the overall league table."""
    return _flattened(Dataset(spark, data_dir), STANDINGS)


def flatten_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested top-scorer documents to one row per listed player."""
    return _flattened(Dataset(spark, data_dir), SCORERS)


def failed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List requests that did not return HTTP 200."""
    return monitoring.failed_responses(Dataset(spark, data_dir).responses)


def missed_daily_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days without a successful poll for each competition and feed."""
    return monitoring.missed_daily_polls(Dataset(spark, data_dir).responses)


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the key paths and value types of landed documents to detect schema drift."""
    return monitoring.schema_drift(Dataset(spark, data_dir).responses)


def payload_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine landed documents that violate their feed's schema and list them with the reason."""
    documents = inspect_documents(Dataset(spark, data_dir).responses)
    malformed = quarantine_malformed(
        documents, f"{unique_run_path(spark, 'payload_violations')}/quarantine"
    )
    return malformed.select("payload_id", "entity", "reason")


def scan_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write responses to a landing directory, read them back and summarize each well-formed document."""
    run_dir = unique_run_path(spark, "scan_landed_files")
    has_document = (
        has_success_status()
        & F.col("body").isNotNull()
        & F.col("entity").isin(*FEEDS_BY_ENTITY)
    )
    land_responses(
        Dataset(spark, data_dir).responses.filter(has_document), f"{run_dir}/landing"
    )
    documents = inspect_documents(read_landed_responses(spark, f"{run_dir}/landing"))
    quarantine_malformed(documents, f"{run_dir}/quarantine")
    return documents.filter(F.col("reason").isNull()).select(
        "payload_id", "entity", "competition", "season", "records"
    )


def payload_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate record keys within each document."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        [metrics.find_key_violations(dataset.payloads(feed), feed) for feed in FEEDS]
    )


def match_load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records extracted, inserted and skipped for each match document."""
    dataset = Dataset(spark, data_dir)
    return metrics.match_load_metrics(dataset.payloads(MATCHES), dataset.matches)


def snapshot_load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys inserted and overwritten by the upsert of each standings and scorers document."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        [
            metrics.snapshot_load_metrics(
                dataset.payloads(feed), dataset.raw(feed), feed
            )
            for feed in (STANDINGS, SCORERS)
        ]
    )


def _flattened(dataset: Dataset, feed: Feed) -> DataFrame:
    return flatten(deduplicate_wide_rows(dataset.payloads(feed), "payload_id"), feed)
