"""Validate payloads and flatten them into records."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.times import is_readable_instant, parse_instant
from touchline.sources.feeds import Feed, envelope_columns, per_feed

PAYLOAD_ORDER = ("fetched_at", "payload_id")
RECORD_ORDER = (*PAYLOAD_ORDER, "record_index")


def deduplicate_payloads(payloads: DataFrame) -> DataFrame:
    """Keep one row per payload ID. Duplicate deliveries are identical, so any row can be kept."""
    return payloads.dropDuplicates(["payload_id"])


def flatten(
    payloads: DataFrame, feed: Feed, only: Collection[str] | None = None
) -> DataFrame:
    """Explode payloads to one row per record with its index, poll, competition and season. Timestamps are in UTC.

    Spark cannot prune nested fields through an explode, so pass the required record columns in ``only``
    to avoid reading the rest. Key columns are always included.
    """
    fields = [
        field
        for field in feed.fields
        if only is None or field.column in {*only, *feed.keys}
    ]
    zipped = F.arrays_zip(*(feed.values(field).alias(field.column) for field in fields))
    records = payloads.select(
        *PAYLOAD_ORDER,
        *envelope_columns(),
        F.posexplode(zipped).alias("record_index", "record"),
    )
    field_exprs = {}
    for field in fields:
        value = F.col(f"record.{field.column}")
        field_exprs[field.column] = parse_instant(value) if field.is_instant else value
    columns = dict.fromkeys([*feed.keys, "competition", "season", *field_exprs])
    return records.withColumns(field_exprs).select(
        "payload_id", "record_index", "fetched_at", *columns
    )


def rejection_reason(feed: Feed) -> Column:
    """Return the reason to reject an entire payload, or null if it is valid.

    A match payload is rejected if a kickoff timestamp cannot be parsed. A snapshot is rejected if its
    records cannot be uniquely identified: a key column is null or a key is duplicated.
    """
    if not feed.snapshot:
        (kickoff,) = (field for field in feed.fields if field.is_instant)
        return F.when(
            F.exists(feed.values(kickoff), lambda text: ~is_readable_instant(text)),
            "bad_date",
        )
    keys = feed.values(feed.record_key)
    has_null_envelope_key = (
        F.col("competition.name").isNull() | F.col("filters.season").isNull()
    )
    has_duplicates = F.array_size(F.array_distinct(keys)) < F.array_size(keys)
    return F.when(has_null_envelope_key | F.exists(keys, F.isnull), "null_key").when(
        has_duplicates, "repeated_key"
    )


def get_accepted_records(
    payloads: DataFrame, feed: Feed, only: Collection[str] | None = None
) -> DataFrame:
    """Return the flattened records of payloads that have no :func:`rejection_reason`."""
    return flatten(payloads.filter(rejection_reason(feed).isNull()), feed, only)


def validate_payloads(payloads: DataFrame, *feeds: Feed) -> DataFrame:
    """Set each payload's rejection ``reason`` (null if valid) and keep the text of rejected payloads in ``body``.

    A reason set during decoding takes precedence. Pre-decoded payloads with no ``reason`` column must
    belong to a single feed and are treated as HTTP 200 responses.
    """
    if "reason" not in payloads.columns:
        (feed,), null_string = feeds, F.lit(None).cast("string")
        payloads = payloads.withColumns(
            {
                "entity": F.lit(feed.entity),
                "status_code": F.lit(200),
                "reason": null_string,
                "body": null_string,
            }
        )

    def serialize_payload(feed: Feed) -> Column:
        return F.to_json(
            F.struct("competition", "filters", feed.entity),
            {"ignoreNullFields": "false"},
        )

    is_newly_rejected = F.isnull("reason") & F.isnotnull("_refusal")
    return payloads.withColumn("_refusal", per_feed(feeds, rejection_reason)).select(
        *(column for column in payloads.columns if column not in ("reason", "body")),
        F.coalesce("reason", "_refusal").alias("reason"),
        F.when(is_newly_rejected, per_feed(feeds, serialize_payload))
        .otherwise(F.col("body"))
        .alias("body"),
    )
