"""Incremental loads that update a mart by recomputing only the affected competitions.

The mart is written before the raw table. If a run fails in between, the next one detects the same
changes and repeats both steps. In the reverse order, it would detect none and leave the mart stale.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.ingest.loader import (
    CORRECTIONS_WIN,
    LoadBatch,
    Loader,
    ValidatedPayloads,
)
from touchline.models.build import FORM_MART, STANDINGS_MART, Mart
from touchline.operators.keyed import all_not_null
from touchline.operators.merge import stored
from touchline.operators.skew import prepare_join_side
from touchline.plans.lock import run_lock
from touchline.sources.feeds import MATCHES, STANDINGS
from touchline.warehouse.catalog import Warehouse


def update_league_table(
    warehouse: Warehouse, standing_payloads: DataFrame
) -> DataFrame:
    """Upsert standings snapshots and refresh the competitions they contain.

    Returns the full mart, with ``refreshed`` set on the rows that were recomputed.
    """
    with run_lock(warehouse):
        loader = Loader(warehouse, STANDINGS)
        batch = loader.prepare(ValidatedPayloads.of(standing_payloads, STANDINGS))
        return _refresh_then_commit(
            STANDINGS_MART, loader, batch, batch.records.select("competition")
        )


def update_team_form(warehouse: Warehouse, match_payloads: DataFrame) -> DataFrame:
    """Upsert new and corrected matches and refresh both their current and previous competitions.

    Returns the full mart, with ``refreshed`` set on the rows that were recomputed.
    """
    with run_lock(warehouse):
        loader = Loader(warehouse, MATCHES, CORRECTIONS_WIN)
        batch = loader.prepare(
            ValidatedPayloads.of(match_payloads, MATCHES), remember=["competition"]
        )
        affected_competition = F.explode(
            F.array("competition", stored("competition"))
        ).alias("competition")
        return _refresh_then_commit(
            FORM_MART, loader, batch, batch.changes.rows.select(affected_competition)
        )


def _refresh_then_commit(
    mart: Mart, loader: Loader, batch: LoadBatch, affected_df: DataFrame
) -> DataFrame:
    competitions_df = prepare_join_side(
        affected_df.filter(all_not_null("competition")).distinct()
    )
    mart.refresh(
        loader.warehouse,
        mart.source.apply(loader.table.preview(batch.changes)),
        competitions_df,
    )
    loader.commit(batch)
    mart_df = loader.warehouse.table(mart.spec).read()
    flagged_df = mart_df.join(
        competitions_df.withColumn("refreshed", F.lit(True)), "competition", "left"
    )
    return flagged_df.fillna({"refreshed": False})
