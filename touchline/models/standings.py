"""The current league table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.rates import exact_percentage, exact_ratio
from touchline.models.seasons import PER_COMPETITION, latest_started_season
from touchline.models.staging import STANDING_COUNTERS
from touchline.operators.ranking import rank_within

LEAGUE_ORDER = ("points", "goal_difference")


def with_rates(standings: DataFrame) -> DataFrame:
    """Add points per game, win percentage and goals per game. Rates are null for teams with no games played."""
    played = F.col("played")
    return standings.withColumns(
        {
            "points_per_game": exact_ratio(F.col("points"), played),
            "win_percentage": exact_percentage(F.col("won"), played),
            "goals_per_game": exact_ratio(F.col("goals_for"), played),
        }
    )


def league_table(
    standings: DataFrame, by: Sequence[str] = PER_COMPETITION
) -> DataFrame:
    """Rank the current season's staged standings by points, then goal difference, and add rate columns.

    Each ``by`` group has its own current season and ranking. If ``by`` is empty, all competitions are
    ranked together. The source's ``position`` column is ignored.
    """
    season_keys = [*by, "season"]
    ranked = rank_within(
        latest_started_season(standings, by), season_keys, league_position=LEAGUE_ORDER
    )
    counter_columns = [column for column in STANDING_COUNTERS if column != "position"]
    return with_rates(
        ranked.select(*season_keys, "league_position", "team", *counter_columns)
    )
