"""Strict parsing and validation of response bodies.

``from_json`` returns null for missing keys, explicit nulls and type mismatches alike. A variant
distinguishes the three, so each body is parsed once into a variant, validated, and then cast to its
feed's declared schema. Only bodies that Spark's parser cannot handle leave the JVM for a Python fallback.
"""

from collections.abc import Collection, Sequence
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.times import is_readable_instant
from touchline.operators.skew import spread
from touchline.runtime import ship_library
from touchline.sources.feeds import (
    ENVELOPE,
    FEEDS_BY_ENTITY,
    SUCCESS_STATUSES,
    Feed,
    Field,
    has_success_status,
    per_feed,
    struct_type,
)
from touchline.sources.large_json import prune_document

BAD_STATUS = "bad_status"

# Body validation errors, most severe first. Only the first applicable error is reported.
BODY_ERRORS = ("bad_json", "missing_key", "no_group", "bad_type", "bad_date")
_BAD_JSON, _MISSING_KEY, _NO_GROUP, _BAD_TYPE, _BAD_DATE = range(len(BODY_ERRORS))


def decode_responses(
    responses: DataFrame, *feeds: Feed, passing: Collection[int] = SUCCESS_STATUSES
) -> DataFrame:
    """Decode the responses of ``feeds`` into payloads in a single pass, one row per response.

    The result has the payload columns, ``entity``, ``status_code``, the rejection ``reason`` and the raw
    ``body``. The last two are null for a valid response with a status in ``passing``. If an object has
    duplicate keys, the last value is used.
    """
    ship_library(responses.sparkSession)
    parsed = F.col("parsed")
    is_valid = F.col("reason").isNull()
    # A variant cannot distinguish an integer season wider than 64 bits from a fractional number.
    season_type = F.schema_of_variant(
        F.try_variant_get(parsed, "$.filters.season", "variant")
    )
    needs_fallback = has_success_status(passing) & (
        parsed.isNull() | season_type.rlike("^(DECIMAL|DOUBLE)")
    )
    error_index = per_feed(feeds, lambda feed: _most_severe_error(parsed, feed))

    def extract_column(key: str, data_type: str) -> Column:
        return F.when(is_valid, F.try_variant_get(parsed, f"$.{key}", data_type)).alias(
            key
        )

    column_types = {
        key: data_type
        for feed in feeds
        for key, data_type in feed.document_parts.items()
    }
    return (
        spread(responses.filter(F.col("entity").isin(*(feed.entity for feed in feeds))))
        .withColumn(
            "sealed",
            F.when(has_success_status(passing), _parse_with_checksum(F.col("body"))),
        )
        .withColumn("parsed", _extract_verified_value(F.col("sealed"), F.col("body")))
        .withColumn(
            "parsed",
            F.coalesce(
                F.try_parse_json(_prune_body(F.when(needs_fallback, F.col("body")))),
                parsed,
            ),
        )
        .withColumn(
            "reason",
            F.when(
                has_success_status(passing),
                F.get(F.lit(list(BODY_ERRORS)), error_index),
            ).otherwise(BAD_STATUS),
        )
        .select(
            "payload_id",
            "fetched_at",
            *(
                extract_column(key, data_type)
                for key, data_type in column_types.items()
            ),
            "entity",
            "status_code",
            "reason",
            F.when(~is_valid, F.col("body")).alias("body"),
        )
    )


def _parse_with_checksum(body: Column) -> Column:
    """Parse ``[body, hash(body)]`` to detect trailing content, which Spark's parser otherwise ignores."""
    return F.try_parse_json(
        F.concat(
            F.lit("["), body, F.lit(","), F.xxhash64(body).cast("string"), F.lit("]")
        )
    )


def _extract_verified_value(wrapped: Column, body: Column) -> Column:
    """Return the parsed body if the second element is its checksum, confirming it held exactly one JSON value."""
    checksum_matches = F.try_variant_get(wrapped, "$[1]", "bigint") == F.xxhash64(body)
    return F.when(checksum_matches, F.try_variant_get(wrapped, "$[0]", "variant"))


def _prune_body(body: Column) -> Column:
    @F.arrow_udf("string")
    def prune_batch(entities: pa.Array, bodies: pa.Array) -> pa.Array:
        pairs = zip(entities.to_pylist(), bodies.to_pylist(), strict=True)
        return pa.array(
            [
                text and prune_document(text, FEEDS_BY_ENTITY[entity])
                for entity, text in pairs
            ],
            pa.string(),
        )

    return prune_batch("entity", F.make_valid_utf8(body))


def _most_severe_error(parsed: Column, feed: Feed) -> Column:
    def extract_path(path: str, data_type: str) -> Column:
        return F.try_variant_get(parsed, path, data_type)

    envelope = extract_path("$", struct_type(ENVELOPE, leaf="variant"))
    records = extract_path(
        f"$.{feed.records_path}", f"array<{struct_type(feed.fields, leaf='variant')}>"
    )
    missing_records_error = F.lit(_MISSING_KEY)
    if feed.grouped:
        group_count = F.array_size(extract_path(f"$.{feed.entity}", "array<variant>"))
        missing_records_error = F.when(group_count == 0, _NO_GROUP).otherwise(
            _MISSING_KEY
        )
    record_errors = F.transform(
        records, lambda record: _most_severe_field_error(record, feed.fields)
    )
    worst_record_error = F.array_min(
        F.coalesce(record_errors, F.array(missing_records_error))
    )
    return F.when(
        envelope.isNotNull(),
        F.least(_most_severe_field_error(envelope, ENVELOPE), worst_record_error),
    ).otherwise(_BAD_JSON)


def _most_severe_field_error(parent: Column, fields: Sequence[Field]) -> Column:
    """Return the most severe error among variant ``fields``. SQL null is a missing key, variant null a JSON null."""
    field_values = [(field, field.of(parent)) for field in fields]
    has_missing_key = reduce(
        or_, (value.isNull() for field, value in field_values if not field.optional)
    )
    has_type_mismatch = reduce(
        or_, (~_has_type(value, field) for field, value in field_values)
    )
    error_index = F.when(has_missing_key, _MISSING_KEY).when(
        has_type_mismatch, _BAD_TYPE
    )
    for field, value in field_values:
        if field.is_instant:
            error_index = error_index.when(
                ~is_readable_instant(value.try_cast("string")), _BAD_DATE
            )
    return error_index


def _has_type(value: Column, field: Field) -> Column:
    """Check whether a variant is a JSON null or matches the field's type. Evaluates to null for a missing value."""
    variant_type = F.schema_of_variant(value)
    if field.type == "string":
        return variant_type.isin(
            "VOID", "STRING", *(["BIGINT"] if field.may_be_integer else [])
        )
    return variant_type == F.when(
        value.try_cast(field.type).isNull(), "VOID"
    ).otherwise("BIGINT")
