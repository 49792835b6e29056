"""Scorer rankings and career statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.models.games import SEASON_KEY, TEAM_SEASON_KEY
from touchline.models.staging import SCORER_COUNTERS, latest_scorers, latest_standings
from touchline.operators.ranking import rank_within
from touchline.operators.skew import lookup
from touchline.runtime import checkpoint


def top_scorers(scorers: DataFrame, standings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each season's ``top_n`` scorers, including ties, with their share of team goals."""
    ranked = rank_within(
        checkpoint(latest_scorers(scorers)), SEASON_KEY, scorer_rank=["goals"]
    )
    team_goals = latest_standings(standings, ["goals_for"])
    return lookup(
        ranked.filter(F.col("scorer_rank") <= top_n),
        team_goals,
        TEAM_SEASON_KEY,
        "left",
    ).select(
        *SEASON_KEY,
        "player_name",
        "scorer_rank",
        "team",
        "goals",
        "assists",
        (F.col("goals").cast("bigint") - F.col("penalties")).alias("non_penalty_goals"),
        F.try_divide("goals", "goals_for").alias("team_goal_share"),
    )


def player_careers(scorers: DataFrame) -> DataFrame:
    """Aggregate each player's statistics across seasons, clubs and competitions, and find their best season."""
    scorer_stats = checkpoint(latest_scorers(scorers))
    sum_exprs = [F.sum(counter).alias(counter) for counter in SCORER_COUNTERS]
    career_totals = (
        scorer_stats.groupBy("player_name", "season")
        .agg(*sum_exprs)
        .groupBy("player_name")
        .agg(
            F.count("*").alias("seasons"),
            F.min("season").alias("first_season"),
            F.max("season").alias("last_season"),
            F.max(F.struct("goals", "season")).alias("best"),
            *sum_exprs,
        )
    )
    distinct_counts = scorer_stats.groupBy("player_name").agg(
        F.count_distinct("competition").alias("competitions"),
        F.count_distinct("team").alias("teams"),
    )
    return career_totals.join(distinct_counts, "player_name").selectExpr(
        "player_name",
        "seasons",
        "competitions",
        "teams",
        *SCORER_COUNTERS,
        "first_season",
        "last_season",
        "best.season AS best_season",
        "best.goals AS best_season_goals",
    )
