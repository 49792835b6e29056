"""Entry points that replay a dataset folder through a streaming job in a new warehouse and return the final table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from touchline.ingest.loader import Loader
from touchline.runtime import shuffle_partitions
from touchline.sources.datasets import PAYLOAD_TABLES, RESPONSE_TABLE, Dataset
from touchline.sources.feeds import MATCHES, SCORERS, STANDINGS, Feed
from touchline.streaming.crosscheck import snapshot_crosscheck
from touchline.streaming.ingest import ingest
from touchline.streaming.live_form import live_form
from touchline.streaming.live_table import live_table
from touchline.streaming.replay import replay
from touchline.streaming.source_health import feed_health, retry_sessions
from touchline.warehouse.catalog import Warehouse

_INPUT_BYTES_PER_STATE_PARTITION = 1024 * 1024


def stream_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest match documents continuously into the append-only match table."""
    return _ingest_feed(Dataset(spark, folder), MATCHES)


def stream_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert league tables continuously. A late-arriving snapshot never overwrites a newer one."""
    return _ingest_feed(Dataset(spark, folder), STANDINGS).drop("id")


def stream_scorers(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert top-scorer lists continuously, keeping players who have left the list."""
    return _ingest_feed(Dataset(spark, folder), SCORERS).drop("id")


def stream_live_table(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain league tables from match documents, recomputing them when results are corrected."""
    payloads = Dataset(spark, folder).payloads(MATCHES)
    return replay(live_table, Warehouse.scratch(spark, "stream_live_table"), payloads)


def stream_team_form(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each team's points and five-game form from match rows that may arrive out of order."""
    return replay(
        live_form,
        Warehouse.scratch(spark, "stream_team_form"),
        Dataset(spark, folder).matches,
    )


def stream_feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly request, failure, rate-limit and byte counts per feed."""
    dataset = Dataset(spark, folder)
    job = partial(
        feed_health, state_partitions=_state_partitions(dataset, RESPONSE_TABLE)
    )
    return replay(
        job, Warehouse.scratch(spark, "stream_feed_health"), dataset.responses
    )


def stream_retry_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize polls and their retries as responses arrive, flagging sessions that ended in failure."""
    dataset = Dataset(spark, folder)
    job = partial(
        retry_sessions, state_partitions=_state_partitions(dataset, RESPONSE_TABLE)
    )
    return replay(
        job,
        Warehouse.scratch(spark, "stream_retry_sessions"),
        dataset.responses.drop("body"),
    )


def stream_snapshot_crosscheck(spark: SparkSession, folder: str) -> DataFrame:
    """Join the standings and scorers streams, and flag teams whose scorers' goals exceed the team total."""
    dataset = Dataset(spark, folder)
    num_partitions = _state_partitions(
        dataset, PAYLOAD_TABLES[STANDINGS], PAYLOAD_TABLES[SCORERS]
    )
    job = partial(snapshot_crosscheck, state_partitions=num_partitions)
    warehouse = Warehouse.scratch(spark, "stream_snapshot_crosscheck")
    return replay(
        job, warehouse, dataset.payloads(STANDINGS), dataset.payloads(SCORERS)
    )


def _state_partitions(dataset: Dataset, *tables: str) -> int:
    """Derive the state partition count from the input size, which is known in advance for a replay."""
    return min(
        shuffle_partitions(dataset.spark),
        2 + sum(map(dataset.size, tables)) // _INPUT_BYTES_PER_STATE_PARTITION,
    )


def _ingest_feed(dataset: Dataset, feed: Feed) -> DataFrame:
    warehouse = Warehouse.scratch(dataset.spark, f"stream_{feed.entity}")
    Loader(warehouse, feed).import_history(dataset.history(feed))
    return replay(partial(ingest, feed=feed), warehouse, dataset.payloads(feed))
