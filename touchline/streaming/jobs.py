"""Registry of streaming jobs and their input schemas, keyed by job name."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from touchline.sources.feeds import FEEDS, MATCHES, RESPONSE_SCHEMA, SCORERS, STANDINGS
from touchline.streaming.crosscheck import snapshot_crosscheck
from touchline.streaming.ingest import ingest, ingest_responses
from touchline.streaming.live_form import live_form
from touchline.streaming.live_table import live_table
from touchline.streaming.source_health import feed_health, retry_sessions
from touchline.warehouse.layout import RAW_MATCHES


@dataclass(frozen=True)
class StreamingJob:
    """A job whose ``run`` processes available data, given a warehouse, one stream per schema and any ``options``."""

    run: Callable[..., DataFrame | None]
    schemas: tuple[str, ...]
    options: tuple[str, ...] = ()


_LOADING = ("update_matches",)
_STATEFUL = ("state_partitions",)

STREAMING_JOBS = {
    "responses": StreamingJob(ingest_responses, (RESPONSE_SCHEMA,), _LOADING),
    **{
        feed.entity: StreamingJob(
            partial(ingest, feed=feed), (feed.payload_schema,), _LOADING
        )
        for feed in FEEDS
    },
    "live-table": StreamingJob(live_table, (MATCHES.payload_schema,)),
    "live-form": StreamingJob(live_form, (RAW_MATCHES.schema,)),
    "feed-health": StreamingJob(feed_health, (RESPONSE_SCHEMA,), _STATEFUL),
    "retry-sessions": StreamingJob(retry_sessions, (RESPONSE_SCHEMA,), _STATEFUL),
    "crosscheck": StreamingJob(
        snapshot_crosscheck,
        (STANDINGS.payload_schema, SCORERS.payload_schema),
        _STATEFUL,
    ),
}
