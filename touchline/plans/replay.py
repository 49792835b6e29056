"""Reprocess quarantined responses after the source sends corrections or a validation rule changes."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.ingest.loader import Loader, ValidatedPayloads
from touchline.operators.keyed import count_by_key, last_per_key, union_all
from touchline.operators.merge import differs
from touchline.plans.lock import run_lock
from touchline.plans.refresh import for_each_feed
from touchline.runtime import checkpoint
from touchline.sources.bodies import BAD_STATUS, BODY_ERRORS, decode_responses
from touchline.sources.feeds import SUCCESS_STATUSES
from touchline.warehouse.catalog import Warehouse

_QUARANTINE_ENTRY_COLUMNS = ("reason", "status_code", "body")


def replay_quarantine(
    warehouse: Warehouse,
    corrections: DataFrame,
    passing: Collection[int] = SUCCESS_STATUSES,
) -> DataFrame:
    """Revalidate every quarantined response, using the status and body of its latest correction, if any.

    Responses that now pass are loaded with the standard merge rules, as of their original fetch time, and
    then removed from quarantine. The rest remain with their current rejection reason. Returns, per entry,
    the ``correction_id`` used, the ``outcome``, and its row count in the raw table as ``rows_loaded``.
    """
    latest_corrections_df = checkpoint(
        last_per_key(corrections, ["payload_id"], ["corrected_at", "correction_id"])
    )
    with run_lock(warehouse):
        return union_all(
            for_each_feed(
                warehouse,
                lambda loader: _replay(loader, latest_corrections_df, passing),
            )
        )


def _replay(
    loader: Loader, corrections: DataFrame, passing: Collection[int]
) -> DataFrame:
    quarantined_df = loader.quarantine.scan().select(
        "payload_id",
        "fetched_at",
        *(F.col(c).alias(f"stored_{c}") for c in _QUARANTINE_ENTRY_COLUMNS),
    )
    corrected_columns = {
        column: F.expr(f"if(correction_id IS NULL, stored_{column}, {column})")
        for column in _QUARANTINE_ENTRY_COLUMNS[1:]
    }
    corrected_df = checkpoint(
        quarantined_df.join(corrections, "payload_id", "left").withColumns(
            corrected_columns
        )
    )
    responses = corrected_df.withColumn("entity", F.lit(loader.feed.entity))
    validated = ValidatedPayloads.of(
        decode_responses(responses, loader.feed, passing=passing), loader.feed
    )
    loader.commit(loader.plan(validated))

    # Remove entries only after the commit: a rerun after a failure finds them again, and the load is idempotent.
    entries_df = validated.rows.select("payload_id", *_QUARANTINE_ENTRY_COLUMNS).join(
        corrected_df.drop(*_QUARANTINE_ENTRY_COLUMNS), "payload_id"
    )
    changed_df = entries_df.filter(differs(_QUARANTINE_ENTRY_COLUMNS))
    rejected_df = changed_df.filter(F.isnotnull("reason")).select(
        *loader.quarantine.columns
    )
    loader.quarantine.replace_groups(
        changed_df.select("payload_id", "fetched_at"), rejected_df
    )

    reason = F.col("reason")
    outcome = F.when(reason.isNull(), "accepted").when(reason == BAD_STATUS, BAD_STATUS)
    report_df = entries_df.join(
        count_by_key(loader.table.scan(), ["payload_id"]), "payload_id", "left"
    ).select(
        "payload_id",
        F.lit(loader.feed.entity).alias("entity"),
        "correction_id",
        outcome.when(reason.isin(*BODY_ERRORS), "malformed")
        .otherwise("bad_key")
        .alias("outcome"),
        F.coalesce("row_count", F.lit(0)).alias("rows_loaded"),
    )
    return checkpoint(report_df)
