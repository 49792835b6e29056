"""Streaming ingestion into the raw tables.

Conflicts are resolved by fetch order, not arrival order: a late-arriving older snapshot never overwrites
a newer one, and a late-arriving first version of a match replaces a later version that is already loaded.
"""

from functools import partial

from pyspark.sql import DataFrame

from touchline.ingest.loader import (
    EARLIEST_WINS,
    LATEST_WINS,
    Loader,
    ValidatedPayloads,
)
from touchline.runtime import ship_library, run_concurrently
from touchline.sources.bodies import decode_responses
from touchline.sources.feeds import FEEDS, Feed
from touchline.streaming.runner import CatchUpRun
from touchline.warehouse.catalog import Warehouse


def ingest(
    warehouse: Warehouse, payloads: DataFrame, feed: Feed, update_matches: bool = False
) -> DataFrame:
    """Load a stream of ``feed`` payloads and return the raw table.

    With ``update_matches``, the latest version of a match is kept instead of the earliest.
    """
    loader = _loader(warehouse, feed, update_matches)
    CatchUpRun(warehouse, loader.table.spec.name).each_batch(
        payloads, lambda batch, _: loader.load(batch)
    )
    return loader.table.read()


def ingest_responses(
    warehouse: Warehouse, responses: DataFrame, update_matches: bool = False
) -> None:
    """Decode a stream of responses and load all three feeds, quarantining invalid data."""
    loaders = [_loader(warehouse, feed, update_matches) for feed in FEEDS]
    # Distribute the package up front; from inside a micro-batch, it would reach only this stream's tasks.
    ship_library(warehouse.spark)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        validated = ValidatedPayloads.of(decode_responses(batch, *FEEDS), *FEEDS)
        run_concurrently(
            warehouse.spark,
            [partial(loader.load_screened, validated) for loader in loaders],
        )

    CatchUpRun(warehouse, "responses").each_batch(responses, load_batch)


def _loader(warehouse: Warehouse, feed: Feed, update_matches: bool) -> Loader:
    return Loader(
        warehouse,
        feed,
        LATEST_WINS if feed.snapshot or update_matches else EARLIEST_WINS,
    )
