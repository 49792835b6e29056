"""Point-in-time features for both teams as of each kickoff."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.forecasts.fitting import clamp
from touchline.models.games import (
    KICKOFF_ORDER,
    at_home,
    pivot_by_venue,
    is_finished,
    explode_team_games,
)
from touchline.operators.timeline import LastValue, Timeline, RunningSum

HALF_LIFE_DAYS = 500

# Smoothing prior: each team starts with PRIOR_GAMES pseudo-games, scoring and conceding PRIOR_GOALS in each.
PRIOR_GAMES = 10
PRIOR_GOALS = 1.4

RATES = ("home_attack", "home_defence", "away_attack", "away_defence")

# The origin cancels out of every rate. The cap keeps weights finite for dates centuries away from it.
_WEIGHT_ORIGIN = date(2020, 1, 1)
_MAX_DOUBLINGS = 400


def compute_team_rates(matches: DataFrame) -> DataFrame:
    """Return one row per match with both teams' rates, computed from results strictly before kickoff.

    ``matches`` contains dated results and unplayed fixtures. *Attack* and *defence* are the logarithms of
    goals scored and conceded per game relative to the prior, so 0 for an unseen team. Older games decay
    exponentially: weights double every half-life, which turns the decayed sums into plain running sums.
    """
    match_columns = [*KICKOFF_ORDER, "is_result", "home_score", "away_score"]
    doublings = (
        F.datediff(F.to_date("match_date"), F.lit(_WEIGHT_ORIGIN)) / HALF_LIFE_DAYS
    )
    games = explode_team_games(matches.withColumn("is_result", is_finished())).select(
        "team", "venue", *match_columns
    )
    weight = F.col("weight")
    result_weight = F.when(F.col("is_result"), weight)
    # If a team has two games with the same kickoff time, both use the totals from before the first.
    is_first_at_kickoff = ~F.col("previous_kickoff").eqNullSafe(F.col("match_date"))
    pre_kickoff_totals = F.when(
        is_first_at_kickoff, F.struct("games", "attack", "defence")
    )
    games = (
        Timeline.of(games, ["team"], KICKOFF_ORDER)
        .gathered()
        .with_columns(
            goals_scored=F.when(at_home(), F.col("home_score")).otherwise(
                F.col("away_score")
            ),
            goals_conceded=F.when(at_home(), F.col("away_score")).otherwise(
                F.col("home_score")
            ),
            weight=F.pow(2.0, clamp(doublings, -_MAX_DOUBLINGS, _MAX_DOUBLINGS)),
        )
        .look_back(
            games=RunningSum(result_weight),
            attack=RunningSum(result_weight * F.col("goals_scored")),
            defence=RunningSum(result_weight * F.col("goals_conceded")),
            previous_kickoff=LastValue(F.col("match_date")),
        )
        .look_back(earlier_opening=LastValue(pre_kickoff_totals))
        .rows.withColumn("known", F.coalesce(pre_kickoff_totals, "earlier_opening"))
    )

    def decayed_sum(field: str) -> Column:
        return F.greatest(F.col(f"known.{field}") / weight, F.lit(0.0))

    rates = {
        rate: F.log(
            (decayed_sum(rate) / PRIOR_GOALS + PRIOR_GAMES)
            / (decayed_sum("games") + PRIOR_GAMES)
        )
        for rate in ("attack", "defence")
    }
    return pivot_by_venue(games.withColumns(rates), list(rates), match_columns)
