"""Queries that build the staging views and marts from a dataset folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.models import form, seasons, standings
from touchline.models.games import is_finished, explode_team_games
from touchline.models.staging import STG_MATCHES, STG_SCORERS, STG_STANDINGS
from touchline.sources.datasets import Dataset
from touchline.warehouse import layout
from touchline.warehouse.catalog import Warehouse


def stage_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the ``stg_matches`` view, with kickoff cast to a date and scores left nullable."""
    return STG_MATCHES.publish_for_session(Dataset(spark, folder).matches)


def stage_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the ``stg_standings`` view, with null counters coalesced to zero."""
    return STG_STANDINGS.publish_for_session(Dataset(spark, folder).standings)


def stage_scorers(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the ``stg_scorers`` view, with null goals, assists and penalties coalesced to zero."""
    return STG_SCORERS.publish_for_session(Dataset(spark, folder).scorers)


def current_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """Report each mart's current season per competition and whether the marts agree."""
    dataset = Dataset(spark, folder)
    return seasons.current_seasons(dataset.matches, dataset.standings)


def league_table(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the current league table for each competition."""
    table = standings.league_table(_staged_standings(spark, folder))
    return _materialize_mart(layout.MART_STANDINGS, table).orderBy(
        "competition", "league_position", "team"
    )


def league_table_pooled(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize a single league table across all competitions."""
    table = standings.league_table(_staged_standings(spark, folder), by=seasons.POOLED)
    return _materialize_mart(layout.MART_STANDINGS_POOLED, table).orderBy(
        "league_position", "team"
    )


def team_form(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize each team's current-season totals and last-five form per competition."""
    table = form.team_form(_staged_matches(spark, folder))
    return _materialize_mart(layout.MART_TEAM_FORM, table).orderBy(
        "competition", F.desc("total_points"), "team"
    )


def team_form_pooled(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize team totals and last-five form with league and cup games combined."""
    table = form.team_form(_staged_matches(spark, folder), by=seasons.POOLED)
    return _materialize_mart(layout.MART_TEAM_FORM_POOLED, table).orderBy(
        F.desc("total_points"), "team"
    )


def team_match_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per team for each finished match, with goals, result and points."""
    return explode_team_games(
        _staged_matches(spark, folder).filter(is_finished())
    ).select(
        "match_id",
        "venue",
        "competition",
        "season",
        "match_date",
        "match_day",
        "team",
        "goals_scored",
        "goals_conceded",
        "result",
        "points_earned",
    )


def season_venue_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate games, points and goals per team and season, with home and away splits."""
    return form.season_totals(form.season_games(_staged_matches(spark, folder)))


def last_five_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest five games used to compute each team's current form."""
    return form.latest_games(form.current_games(_staged_matches(spark, folder))).select(
        "competition",
        "team",
        "match_recency",
        "season",
        "match_id",
        "match_date",
        "venue",
        "goals_scored",
        "goals_conceded",
        "result",
    )


def rolling_form(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each team's last-five form and running points after every game of every season."""
    return form.rolling_form(_staged_matches(spark, folder))


def _staged_matches(spark: SparkSession, folder: str) -> DataFrame:
    return STG_MATCHES.apply(Dataset(spark, folder).matches)


def _staged_standings(spark: SparkSession, folder: str) -> DataFrame:
    return STG_STANDINGS.apply(Dataset(spark, folder).standings)


def _materialize_mart(spec: layout.TableSpec, df: DataFrame) -> DataFrame:
    mart = Warehouse.scratch(df.sparkSession, spec.name).table(spec)
    mart.replace_all(df)
    return mart.read()
