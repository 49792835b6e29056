"""Maintain each team's points and recent form from a stream of match rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.models.form import (
    FORM_GAMES,
    form_points,
    game_order,
    latest_games,
    season_games,
    season_totals,
)
from touchline.models.games import SEASON_KEY, TEAM_SEASON_KEY, is_finished
from touchline.models.staging import STG_MATCHES
from touchline.operators.key_set import KeySet
from touchline.operators.keyed import all_not_null, count_by_key
from touchline.operators.merge import INSERTED, stored
from touchline.operators.skew import total_bytes
from touchline.runtime import checkpoint_measuring
from touchline.streaming.runner import CatchUpRun
from touchline.warehouse.catalog import Warehouse
from touchline.warehouse.layout import TableSpec
from touchline.warehouse.table import Table

LIVE_FORM = TableSpec(
    "live_team_form",
    "competition string, season string, team string, total_played bigint, total_points bigint, "
    "form_points bigint, form_string string",
    split_by="season",
    bucket_by="competition",
    bookkeeping="batch_id bigint, newest array<struct<"
    "undated: boolean, match_date: date, match_id: bigint, away: boolean, result: string>>",
)
COUNTED_MATCHES = TableSpec(
    "live_team_form_matches", "match_id bigint, batch_id bigint"
)
_TOTALS = ("total_played", "total_points")


def live_form(warehouse: Warehouse, matches: DataFrame) -> DataFrame:
    """Aggregate a stream of raw matches by team and season, counting each match when first seen as finished.

    Each row stores the team's totals and its five latest games, which is enough state to order late-arriving
    games. It also stores the ID of the last batch that updated it, which makes batch retries idempotent.
    """
    form_table = warehouse.table(LIVE_FORM)
    counted_table = warehouse.table(COUNTED_MATCHES)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        games = season_games(_claim_new_matches(batch_df, counted_table, batch_id))
        if partitions := form_table.partitions_of(games):
            form_table.replace_partitions(
                partitions,
                _add_batch_games(form_table.scan(partitions), games, batch_id),
            )

    is_eligible = is_finished() & all_not_null(*SEASON_KEY)
    CatchUpRun(warehouse, LIVE_FORM.name).each_batch(
        STG_MATCHES.apply(matches).filter(is_eligible), process_batch
    )
    return form_table.read()


def _claim_new_matches(
    batch_df: DataFrame, counted_table: Table, batch_id: int
) -> DataFrame:
    """Record the batch's match IDs and return its deduplicated matches, excluding any counted by another batch.

    Only IDs are compared. Full rows are shuffled only for potential duplicates.
    """
    id_counts = count_by_key(batch_df, ["match_id"]).withColumn(
        "batch_id", F.lit(batch_id)
    )
    merge_plan = counted_table.plan_merge(
        id_counts, ["match_id"], F.lit(True), remember=["batch_id"]
    )
    if merge_plan.inserted:
        counted_table.append(merge_plan.rows.filter(F.col("action") == INSERTED))
    # A retried batch finds its own ID stored on its matches, so it processes the same matches again.
    in_other_batch = stored("batch_id") != batch_id
    duplicates, metrics = checkpoint_measuring(
        merge_plan.rows.filter(in_other_batch | (F.col("row_count") > 1)),
        count=F.count("*"),
        size=total_bytes(["match_id"]),
    )
    if not metrics["count"]:
        return batch_df
    duplicate_ids = KeySet(duplicates.select("match_id"), **metrics)
    keyed_df = batch_df.filter(all_not_null("match_id"))
    candidates = duplicate_ids.candidates(keyed_df).unionByName(
        batch_df.filter(F.isnull("match_id"))
    )
    deduped_df = candidates.dropDuplicates(["match_id"]).join(
        duplicates.filter(in_other_batch), "match_id", "left_anti"
    )
    return duplicate_ids.others(keyed_df).unionByName(deduped_df)


def _add_batch_games(teams: DataFrame, games: DataFrame, batch_id: int) -> DataFrame:
    """Merge a batch's ``games`` into ``teams``, adding new teams and skipping rows that already include the batch."""
    keys = list(TEAM_SEASON_KEY)
    recent = (
        latest_games(games)
        .groupBy(*keys)
        .agg(F.collect_list(F.struct(*game_order(), "result")).alias("newest"))
    )
    updates = season_totals(games).join(recent, keys)
    updates = updates.select(
        *keys,
        F.struct(*_TOTALS, "newest", F.lit(batch_id).alias("batch_id")).alias(
            "arrived"
        ),
    )
    delta = F.when(
        F.isnull("batch_id") | (F.col("batch_id") < batch_id), F.col("arrived")
    )
    candidate_games = F.coalesce(
        F.concat(delta["newest"], "newest"), delta["newest"], "newest"
    )
    state_columns = {
        total: F.coalesce(delta[total] + F.col(total), delta[total], total)
        for total in _TOTALS
    }
    state_columns["newest"] = F.slice(
        F.sort_array(candidate_games, asc=False), 1, FORM_GAMES
    )
    state_columns["batch_id"] = F.coalesce(delta["batch_id"], "batch_id")
    results = F.reverse(F.col("newest.result"))
    form_columns = {
        "form_points": form_points(F.array_join(results, "")),
        "form_string": F.array_join(results, " "),
    }
    return (
        teams.join(updates, keys, "full")
        .withColumns(state_columns)
        .withColumns(form_columns)
    )
