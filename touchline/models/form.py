"""Season totals and recent form, computed from staged matches or per-team game rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.rates import exact_ratio
from touchline.models.games import (
    POINTS_FOR_DRAW,
    POINTS_FOR_WIN,
    SEASON_KEY,
    TEAM_SEASON_KEY,
    at_home,
    count_results,
    is_finished,
    explode_team_games,
)
from touchline.models.seasons import PER_COMPETITION, latest_finished_season
from touchline.operators.keyed import all_not_null
from touchline.operators.timeline import Timeline, RunningSum, TrailingConcat

FORM_GAMES = 5


def game_order() -> list[Column]:
    """Return chronological sort keys for games: date (nulls last), match id, then home before away."""
    date = F.col("match_date")
    return [
        date.isNull().alias("undated"),
        date,
        F.col("match_id"),
        (~at_home()).alias("away"),
    ]


def form_string(results: Column) -> Column:
    """Format a result string such as ``WDL`` as ``W D L``."""
    return F.regexp_replace(results, r"\B", " ")


def form_points(results: Column) -> Column:
    """Compute the total points for a result string such as ``WDL``."""
    wins = F.length(F.translate(results, "DL", ""))
    draws = F.length(F.translate(results, "WL", ""))
    return (wins * POINTS_FOR_WIN + draws * POINTS_FOR_DRAW).cast("bigint")


def season_games(matches: DataFrame) -> DataFrame:
    """Return all finished games with a non-null competition, season and team."""
    return explode_team_games(
        matches.filter(is_finished() & all_not_null(*SEASON_KEY))
    ).filter(all_not_null("team"))


def current_games(matches: DataFrame, by: Sequence[str] = PER_COMPETITION) -> DataFrame:
    """Return finished games with a non-null team from the current season of each ``by`` group."""
    return explode_team_games(latest_finished_season(matches, by)).filter(
        all_not_null("team")
    )


def season_totals(games: DataFrame, keys: Sequence[str] = TEAM_SEASON_KEY) -> DataFrame:
    """Aggregate games, points and goals per key, with venue splits. Points are null for a venue with no games."""
    points = F.col("points_earned")
    return games.groupBy(*keys).agg(
        F.count("*").alias("total_played"),
        F.sum(points).alias("total_points"),
        F.sum("goals_scored").alias("total_goals_scored"),
        F.sum("goals_conceded").alias("total_goals_conceded"),
        F.count_if(at_home()).alias("home_played"),
        F.sum(F.when(at_home(), points)).alias("home_points"),
        F.count_if(~at_home()).alias("away_played"),
        F.sum(F.when(~at_home(), points)).alias("away_points"),
    )


def latest_games(
    games: DataFrame, keys: Sequence[str] = TEAM_SEASON_KEY, n: int = FORM_GAMES
) -> DataFrame:
    """Return the latest ``n`` games per key, numbered from 1 in ``match_recency``.

    Spark also applies the window limit before the shuffle, so each task emits at most ``n`` games per team.
    """
    recency_window = Window.partitionBy(*keys).orderBy(
        *(key.desc() for key in game_order())
    )
    ranked = games.withColumn("match_recency", F.row_number().over(recency_window))
    return ranked.filter(F.col("match_recency") <= n)


def recent_form(
    games: DataFrame, keys: Sequence[str] = TEAM_SEASON_KEY, n: int = FORM_GAMES
) -> DataFrame:
    """Aggregate points, results and goals over the latest ``n`` games per key. The form string is oldest first."""
    oldest_first = F.sort_array(
        F.collect_list(F.struct("match_recency", "result")), asc=False
    )
    return (
        latest_games(games, keys, n)
        .groupBy(*keys)
        .agg(
            F.sum("points_earned").alias("form_points"),
            count_results("W").alias("form_wins"),
            count_results("D").alias("form_draws"),
            count_results("L").alias("form_losses"),
            F.sum("goals_scored").alias("form_goals_scored"),
            F.sum("goals_conceded").alias("form_goals_conceded"),
            F.array_join(oldest_first["result"], " ").alias("form_string"),
        )
    )


def team_form(
    matches: DataFrame, by: Sequence[str] = PER_COMPETITION, n: int = FORM_GAMES
) -> DataFrame:
    """Compute each team's totals, home and away points and last-``n`` form for the current season.

    The current season is determined per ``by`` group. If ``by`` is empty, league and cup games are combined.
    """
    keys = [*by, "season", "team"]
    games = current_games(matches, by)
    totals = season_totals(games, keys).select(
        *keys,
        "total_points",
        "total_played",
        "total_goals_scored",
        "total_goals_conceded",
        (F.col("total_goals_scored") - F.col("total_goals_conceded")).alias(
            "season_goal_difference"
        ),
        exact_ratio(F.col("total_points"), F.col("total_played")).alias(
            "points_per_game"
        ),
        "home_points",
        "away_points",
    )
    return totals.join(recent_form(games, keys, n), keys)


def rolling_form(matches: DataFrame, n: int = FORM_GAMES) -> DataFrame:
    """Compute each team's game number, running points and last-``n`` form after every game of every season."""
    aggregates = {
        "game_number": RunningSum(F.lit(1)),
        "running_points": RunningSum(F.col("points_earned")),
        "letters": TrailingConcat(F.col("result"), n),
    }
    including_current_row = {
        name: agg.merge(F.col(name), agg.value) for name, agg in aggregates.items()
    }
    games = season_games(matches).select(
        "match_id", "venue", *TEAM_SEASON_KEY, "match_date", "result", "points_earned"
    )
    timeline = Timeline.of(games, TEAM_SEASON_KEY, game_order()).look_back(**aggregates)
    return timeline.rows.withColumns(including_current_row).select(
        "match_id",
        "venue",
        *TEAM_SEASON_KEY,
        F.col("game_number").cast("int"),
        "running_points",
        form_points(F.col("letters")).alias("form_points"),
        form_string(F.col("letters")).alias("form_string"),
    )
