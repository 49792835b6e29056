"""Maintain league tables incrementally from the stream of match payloads."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.ingest.loader import LATEST_WINS
from touchline.ingest.records import flatten
from touchline.models.games import (
    SEASON_KEY,
    TEAM_SEASON_KEY,
    count_results,
    goal_margin,
    is_result,
    explode_team_games,
)
from touchline.models.standings import LEAGUE_ORDER
from touchline.operators.keyed import all_not_null
from touchline.operators.merge import differs, stored
from touchline.operators.ranking import rank_within
from touchline.operators.skew import prepare_join_side, lookup
from touchline.runtime import checkpoint
from touchline.sources.feeds import MATCHES
from touchline.streaming.runner import CatchUpRun
from touchline.warehouse.catalog import Warehouse
from touchline.warehouse.layout import RAW_MATCHES, TableSpec

LIVE_MATCHES = replace(RAW_MATCHES, name="live_matches")
LIVE_TABLE = TableSpec(
    "live_table",
    "competition string, season string, team string, league_position bigint, played bigint, won bigint, "
    "drawn bigint, lost bigint, goals_for bigint, goals_against bigint, points bigint",
    split_by="season",
    bucket_by="competition",
)
_TABLE_INPUT_COLUMNS = (
    *SEASON_KEY,
    "status",
    "home_team",
    "away_team",
    "home_score",
    "away_score",
)


def live_table(warehouse: Warehouse, payloads: DataFrame) -> DataFrame:
    """Upsert the latest record for each match and update the league tables derived from those records.

    Each batch recomputes the previous and current seasons of inserted or changed matches, so corrected or
    retracted results are fully reversed. A poll with no changes triggers no re-ranking.
    """
    matches_table = warehouse.table(LIVE_MATCHES)
    league_table = warehouse.table(LIVE_TABLE)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest = LATEST_WINS.rows(flatten(batch_df, MATCHES), MATCHES)
        merge_plan = matches_table.plan_merge(
            latest,
            MATCHES.keys,
            LATEST_WINS.replace_when(MATCHES),
            _TABLE_INPUT_COLUMNS,
        )
        if not merge_plan:
            return
        changed_matches = merge_plan.rows.filter(differs(_TABLE_INPUT_COLUMNS))
        season_keys = changed_matches.select(*SEASON_KEY).union(
            changed_matches.select(*map(stored, SEASON_KEY))
        )
        seasons = prepare_join_side(
            season_keys.filter(all_not_null(*SEASON_KEY)).distinct()
        )
        season_matches = lookup(
            matches_table.preview(merge_plan, touched_only=True),
            seasons,
            SEASON_KEY,
            "left_semi",
        )
        # Write the matches last so that a batch retried after an interruption still detects its changes.
        league_table.replace_groups(seasons, table_from_results(season_matches))
        matches_table.apply(merge_plan)

    CatchUpRun(warehouse, LIVE_TABLE.name).each_batch(payloads, process_batch)
    return league_table.read()


def table_from_results(matches: DataFrame) -> DataFrame:
    """Compute the ranked league table for each competition and season using only match results."""
    team_totals = (
        explode_team_games(matches.filter(is_result() & all_not_null(*SEASON_KEY)))
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            F.count("*").alias("played"),
            count_results("W").alias("won"),
            count_results("D").alias("drawn"),
            count_results("L").alias("lost"),
            F.sum("goals_scored").alias("goals_for"),
            F.sum("goals_conceded").alias("goals_against"),
            F.sum(goal_margin()).alias("goal_difference"),
            F.sum("points_earned").alias("points"),
        )
    )
    return rank_within(
        checkpoint(team_totals), SEASON_KEY, league_position=LEAGUE_ORDER
    )
