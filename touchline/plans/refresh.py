"""The daily refresh job and its phases. The three feeds are independent and load concurrently."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.ingest.loader import (
    CORRECTIONS_WIN,
    LoadBatch,
    Loader,
    ValidatedPayloads,
)
from touchline.models.build import MARTS, published_models, rebuild_models
from touchline.operators.keyed import union_all
from touchline.operators.skew import prepare_join_side, lookup
from touchline.plans.lock import run_lock
from touchline.quality.checks import Check
from touchline.quality.suite import quality_report
from touchline.runtime import checkpoint, run_concurrently
from touchline.sources.bodies import decode_responses
from touchline.sources.datasets import Dataset
from touchline.sources.feeds import FEEDS, MATCHES
from touchline.warehouse.catalog import Warehouse

T = TypeVar("T")


def for_each_feed(
    warehouse: Warehouse, job: Callable[[Loader], T], update_matches: bool = False
) -> list[T]:
    """Create any missing raw tables and run ``job`` concurrently with each feed's loader.

    With ``update_matches``, results and corrections replace stored fixtures instead of being skipped.
    """
    merge_rules = {MATCHES: CORRECTIONS_WIN} if update_matches else {}
    loaders = [Loader(warehouse, feed, merge_rules.get(feed)) for feed in FEEDS]
    return run_concurrently(
        warehouse.spark, [partial(job, loader) for loader in loaders]
    )


def import_history(warehouse: Warehouse, dataset: Dataset) -> None:
    """Backfill any empty raw tables from a dataset's historical export."""
    with run_lock(warehouse):
        for_each_feed(
            warehouse,
            lambda loader: loader.import_history(dataset.history(loader.feed)),
        )


def load_payloads(
    warehouse: Warehouse, dataset: Dataset, update_matches: bool = False
) -> list[LoadBatch]:
    """Load a dataset's decoded payloads for all three feeds."""
    with run_lock(warehouse):
        return for_each_feed(
            warehouse,
            lambda loader: loader.load(dataset.payloads(loader.feed)),
            update_matches,
        )


def load_responses(
    warehouse: Warehouse, responses: DataFrame, update_matches: bool = False
) -> list[LoadBatch]:
    """Load all three feeds in a single pass over the landed ``responses``. The caller must hold the run lock."""
    validated = ValidatedPayloads.of(decode_responses(responses, *FEEDS), *FEEDS)
    return for_each_feed(
        warehouse, lambda loader: loader.load_screened(validated), update_matches
    )


def daily_refresh(
    warehouse: Warehouse,
    responses: DataFrame,
    extra_checks: Sequence[Check] = (),
    update_matches: bool = False,
) -> DataFrame:
    """Load ``responses``, rebuild the views and marts, and return the data quality report.

    The marts are published before the checks run, and a failed check does not roll them back.
    """
    with run_lock(warehouse):
        load_responses(warehouse, responses, update_matches)
        return checkpoint(quality_report(rebuild_models(warehouse), extra_checks))


@dataclass(frozen=True)
class RefreshResult:
    """The ``competitions`` recomputed by a refresh, and their data quality ``report``."""

    competitions: DataFrame
    report: DataFrame


def refresh_competitions(
    warehouse: Warehouse,
    responses: DataFrame,
    codes: Collection[str],
    update_matches: bool = False,
) -> RefreshResult:
    """Run the daily job on the responses for the given competition ``codes``, leaving other mart rows unchanged.

    A competition is refreshed if an accepted response references it, even if that response has no records.
    """
    with run_lock(warehouse):
        batches = load_responses(
            warehouse,
            responses.filter(F.col("competition_code").isin(*codes)),
            update_matches,
        )
        names_df = union_all(
            [
                batch.accepted.select(F.col("competition.name").alias("competition"))
                for batch in batches
            ]
        )
        competitions_df = prepare_join_side(names_df.dropna().distinct())
        jobs = [
            partial(
                mart.refresh, warehouse, mart.source.scan(warehouse), competitions_df
            )
            for mart in MARTS
        ]
        run_concurrently(warehouse.spark, jobs)
        models = published_models(warehouse)
        filtered_models = {
            name: lookup(df, competitions_df, ["competition"], "left_semi")
            for name, df in models.items()
        }
        return RefreshResult(
            competitions_df, checkpoint(quality_report(filtered_models))
        )
