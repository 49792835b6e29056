"""Monitor source health from the response stream with hourly metrics and retry sessions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.ingest.monitoring import POLL_KEY
from touchline.ingest.records import PAYLOAD_ORDER
from touchline.runtime import checkpoint_measuring
from touchline.sources.feeds import has_success_status
from touchline.streaming.runner import CatchUpRun, deduplicate_payloads
from touchline.warehouse.catalog import Warehouse
from touchline.warehouse.layout import TableSpec

RATE_LIMITED = 429
RETRY_GAP = timedelta(minutes=10)

FEED_HEALTH = TableSpec(
    "feed_health",
    "entity string, window_start timestamp_ntz, responses bigint, failed bigint, rate_limited bigint, "
    "timeouts bigint, body_bytes bigint",
    split_by="window_start",
    period="month",
)
_SESSION_SCHEMA = (
    "competition_code string, entity string, started_at timestamp_ntz, ended_at timestamp_ntz, "
    "attempts bigint, failures bigint, succeeded boolean"
)
POLL_SLOTS = TableSpec(
    "poll_slots",
    f"{_SESSION_SCHEMA}, slot timestamp_ntz",
    split_by="slot",
    period="week",
)
RETRY_SESSIONS = TableSpec(
    "retry_sessions", _SESSION_SCHEMA, split_by="ended_at", period="week"
)


def feed_health(
    warehouse: Warehouse, responses: DataFrame, state_partitions: int | None = None
) -> DataFrame:
    """Maintain request, failure, timeout and byte counts per feed in hourly ``fetched_at`` windows."""
    table = warehouse.table(FEED_HEALTH)
    response_sizes = responses.select(
        *PAYLOAD_ORDER, "entity", "status_code", F.octet_length("body").alias("bytes")
    )
    hourly_metrics = (
        deduplicate_payloads(response_sizes)
        .groupBy(
            "entity", F.window("fetched_at", "1 hour")["start"].alias("window_start")
        )
        .agg(
            F.count("*").alias("responses"),
            F.count_if(~has_success_status()).alias("failed"),
            F.count_if(F.col("status_code") == RATE_LIMITED).alias("rate_limited"),
            F.count_if(F.isnull("status_code")).alias("timeouts"),
            F.coalesce(F.sum("bytes"), F.lit(0)).alias("body_bytes"),
        )
    )

    def upsert_metrics(updates: DataFrame) -> None:
        table.replace_groups(updates.select("entity", "window_start"), updates)

    CatchUpRun(warehouse, FEED_HEALTH.name, state_partitions).each_update(
        hourly_metrics, upsert_metrics
    )
    return table.read()


def retry_sessions(
    warehouse: Warehouse, responses: DataFrame, state_partitions: int | None = None
) -> DataFrame:
    """Maintain one row per session of consecutive responses from a feed that are at most ``RETRY_GAP`` apart.

    Responses are pre-aggregated into tumbling windows (slots) of length ``RETRY_GAP``. A slot never spans
    two sessions, so sessions are built from slots, whose count stays small regardless of response volume.
    A late response updates its slot and may merge two sessions. Each batch reads only the weekly
    partitions from the start of the earliest session it can affect.
    """
    slots = warehouse.table(POLL_SLOTS)
    sessions = warehouse.table(RETRY_SESSIONS)
    attempts = responses.select(
        *POLL_KEY, *PAYLOAD_ORDER, has_success_status().alias("succeeded")
    )
    slot_start = F.window("fetched_at", f"{RETRY_GAP.total_seconds():.0f} seconds")[
        "start"
    ]
    slot_metrics = (
        deduplicate_payloads(attempts)
        .groupBy(*POLL_KEY, slot_start.alias("slot"))
        .agg(
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
            F.count("*").alias("attempts"),
            F.count_if(~F.col("succeeded")).alias("failures"),
            F.max_by("succeeded", F.struct(*PAYLOAD_ORDER)).alias("succeeded"),
        )
    )

    def update_sessions(updates: DataFrame) -> None:
        slots.replace_groups(updates.select(*POLL_KEY, "slot"), updates)
        cutoffs, min_date = _earliest_per_feed(updates, F.col("started_at") - RETRY_GAP)
        if min_date is None:
            return
        stale_df = _ending_after(cutoffs, sessions.read_since(min_date)).select(
            *POLL_KEY, "started_at", "ended_at"
        )
        start_times, min_date = _earliest_per_feed(
            stale_df.unionByName(updates.select(*stale_df.columns)), F.col("started_at")
        )
        sessions.replace_groups(
            stale_df,
            _sessionize_slots(_ending_after(start_times, slots.read_since(min_date))),
        )

    CatchUpRun(warehouse, RETRY_SESSIONS.name, state_partitions).each_update(
        slot_metrics, update_sessions
    )
    return sessions.read()


def _earliest_per_feed(
    df: DataFrame, timestamp: Column
) -> tuple[DataFrame, str | None]:
    """Return each feed's minimum ``timestamp`` as ``since``, along with the earliest date across all feeds."""
    min_timestamps = df.groupBy(*POLL_KEY).agg(F.min(timestamp).alias("since"))
    min_timestamps, metrics = checkpoint_measuring(
        min_timestamps, day=F.min(F.to_date("since")).cast("string")
    )
    return min_timestamps, metrics["day"]


def _ending_after(cutoffs: DataFrame, df: DataFrame) -> DataFrame:
    return df.join(cutoffs, list(POLL_KEY)).filter("ended_at >= since")


def _sessionize_slots(slots: DataFrame) -> DataFrame:
    feed_window = Window.partitionBy(*POLL_KEY).orderBy("slot")
    gap = F.col("started_at") - F.lag("ended_at").over(feed_window)
    return (
        slots.withColumn("opens", gap > RETRY_GAP)
        .withColumn("session", F.count_if("opens").over(feed_window))
        .groupBy(*POLL_KEY, "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("attempts").alias("attempts"),
            F.sum("failures").alias("failures"),
            F.max_by("succeeded", "slot").alias("succeeded"),
        )
    )
