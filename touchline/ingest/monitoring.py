"""Source monitoring: failed requests, missed polls and schema drift."""

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.ingest.records import deduplicate_payloads
from touchline.operators.skew import deduplicate_wide_rows, spread
from touchline.runtime import (
    checkpoint,
    transfer_to_session,
    clone_session,
    ship_library,
)
from touchline.sources.feeds import has_success_status
from touchline.sources.large_json import RawInteger, parse_json_object

POLL_KEY = ("competition_code", "entity")

# Arrow batch size limit for Python workers. A body that exceeds it is still sent whole.
BODY_BYTES_PER_BATCH = 1024 * 1024


def failed_responses(responses: DataFrame) -> DataFrame:
    """List requests that did not return HTTP 200, with an operator-facing error message."""
    status_code = F.coalesce(F.col("status_code").cast("string"), F.lit(""))
    message = F.concat(
        F.lit("API Error "), status_code, F.lit(": "), F.coalesce("body", F.lit(""))
    )
    return deduplicate_payloads(responses.filter(~has_success_status())).select(
        "payload_id",
        "entity",
        "competition_code",
        "fetched_at",
        "status_code",
        message.alias("message"),
    )


def missed_daily_polls(responses: DataFrame) -> DataFrame:
    """List the days without a successful poll for each competition and feed, with the staleness in days.

    Every feed that was ever polled is expected on each day from the first response to the last.
    """
    polls = responses.select(
        *POLL_KEY,
        "payload_id",
        F.to_date("fetched_at").alias("poll_date"),
        F.when(has_success_status(), F.col("fetched_at")).alias("success_at"),
    )
    daily_polls = polls.groupBy(*POLL_KEY, "poll_date").agg(
        F.count_distinct("payload_id").alias("attempts"),
        F.max("success_at").alias("success_at"),
    )
    date_range = polls.agg(F.sequence(F.min("poll_date"), F.max("poll_date"))).scalar()
    expected = polls.select(*POLL_KEY).distinct().withColumn("period", date_range)
    # Each window partition has one row per day, regardless of polling frequency.
    running_window = Window.partitionBy(*POLL_KEY).orderBy("poll_date")
    return (
        expected.select(*POLL_KEY, F.explode("period").alias("poll_date"))
        .join(daily_polls, [*POLL_KEY, "poll_date"], "left")
        .withColumn("last_success_at", F.max("success_at").over(running_window))
        .filter(F.col("success_at").isNull())
        .select(
            *POLL_KEY,
            "poll_date",
            F.coalesce("attempts", F.lit(0)).alias("attempts"),
            "last_success_at",
            F.datediff("poll_date", F.to_date("last_success_at")).alias("days_stale"),
        )
    )


def schema_drift(responses: DataFrame) -> DataFrame:
    """Report occurrence counts and first and last seen times for each feed, key path and JSON type.

    Payloads are deduplicated first, so each body is traversed once. Payloads without duplicates skip that shuffle.
    """
    ship_library(responses.sparkSession)
    documents = spread(
        responses.filter(has_success_status() & F.col("body").isNotNull())
    )
    # The Arrow batch size is a session config, so set it on a clone to leave the caller's session unchanged.
    session = clone_session(
        responses.sparkSession,
        {"spark.sql.execution.arrow.maxBytesPerBatch": BODY_BYTES_PER_BATCH},
    )
    profile = (
        transfer_to_session(deduplicate_wide_rows(documents, "payload_id"), session)
        .withColumn("paths", _path_counts(F.col("body")))
        .select("entity", "fetched_at", F.inline("paths"))
        .groupBy("entity", "path", "json_type")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.count("*").alias("payloads"),
            F.min("fetched_at").alias("first_seen_at"),
            F.max("fetched_at").alias("last_seen_at"),
        )
    )
    return transfer_to_session(checkpoint(profile), responses.sparkSession)


def _path_counts(body: Column) -> Column:
    """Count a JSON object's values by path and type. Uses a UDF because built-ins cannot traverse arbitrary depth."""
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        RawInteger: "number",
        float: "number",
        bool: "boolean",
    }

    def count_paths(text: str) -> list[tuple[str, str, int]]:
        counts: Counter = Counter()
        stack = list((parse_json_object(text) or {}).items())
        while stack:
            path, value = stack.pop()
            counts[path, type_names.get(type(value), "null")] += 1
            if isinstance(value, dict):
                stack += [(f"{path}.{key}", child) for key, child in value.items()]
            elif isinstance(value, list):
                stack += [(f"{path}[]", child) for child in value]
        # A JSON escape may decode to a lone surrogate, which cannot be encoded as UTF-8.
        return [
            (path.encode(errors="replace").decode(), kind, count)
            for (path, kind), count in counts.items()
        ]

    entry_type = pa.struct(
        [("path", pa.string()), ("json_type", pa.string()), ("occurrences", pa.int64())]
    )

    @F.arrow_udf("array<struct<path: string, json_type: string, occurrences: bigint>>")
    def count_paths_udf(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [count_paths(text.as_py()) for text in bodies], pa.list_(entry_type)
        )

    return count_paths_udf(body)
