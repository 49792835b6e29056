"""League table analytics: matchday history, head-to-head tie-breaks, position bounds and team turnover."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.models.form import current_games, recent_form
from touchline.models.games import (
    POINTS_FOR_WIN,
    SEASON_KEY,
    TEAM_SEASON_KEY,
    goal_margin,
    is_result,
    is_undecided,
    explode_team_games,
)
from touchline.models.seasons import latest_started_season
from touchline.models.staging import (
    STG_MATCHES,
    STG_STANDINGS,
    latest_scorers,
    latest_standings,
)
from touchline.models.standings import LEAGUE_ORDER, league_table
from touchline.operators.keyed import all_not_null, first_per_key
from touchline.operators.ranking import rank_within
from touchline.operators.skew import apply_by_group_size, prepare_join_side, lookup
from touchline.runtime import checkpoint

_CUMULATIVE_COLUMNS = ("played", "points", "goal_difference")


def table_by_matchday(matches: DataFrame) -> DataFrame:
    """Return the league table after each matchday, including all of the season's teams."""
    results = matches.filter(is_result() & all_not_null(*SEASON_KEY, "matchday"))
    results = results.select(
        *SEASON_KEY, "matchday", "home_team", "away_team", "home_score", "away_score"
    )
    return apply_by_group_size(
        results,
        SEASON_KEY,
        _small_seasons_by_matchday,
        _large_seasons_by_matchday,
        fan_out=2,
    )


def _small_seasons_by_matchday(results: DataFrame) -> DataFrame:
    """Build matchday tables without another shuffle, for seasons that are each in a single partition."""
    calendars = F.collect_set(F.sort_array("rounds.matchday")).over(
        Window.partitionBy(*SEASON_KEY)
    )
    totals = _cumulative_team_totals(
        _aggregate_team_rounds(results).withColumn(
            "matchdays", F.array_distinct(F.flatten(calendars))
        )
    )
    rank_window = Window.partitionBy(*SEASON_KEY, "matchday").orderBy(
        *map(F.desc, LEAGUE_ORDER)
    )
    return totals.withColumn(
        "league_position", F.rank().over(rank_window).cast("bigint")
    )


def _large_seasons_by_matchday(results: DataFrame) -> DataFrame:
    """Build matchday tables for seasons with any number of teams."""
    calendars = results.groupBy(*SEASON_KEY).agg(
        F.collect_set("matchday").alias("matchdays")
    )
    totals = _cumulative_team_totals(
        lookup(
            _aggregate_team_rounds(results), prepare_join_side(calendars), SEASON_KEY
        )
    )
    return rank_within(
        checkpoint(totals), [*SEASON_KEY, "matchday"], league_position=LEAGUE_ORDER
    )


def _aggregate_team_rounds(results: DataFrame) -> DataFrame:
    """Aggregate each team season into a ``rounds`` array with one entry per matchday, regardless of game count."""
    matchday_totals = (
        explode_team_games(results)
        .groupBy(*TEAM_SEASON_KEY, "matchday")
        .agg(
            F.count("*").alias("played"),
            F.sum("points_earned").alias("points"),
            F.sum(goal_margin()).alias("goal_difference"),
        )
    )
    return matchday_totals.groupBy(*TEAM_SEASON_KEY).agg(
        F.collect_list(F.struct("matchday", *_CUMULATIVE_COLUMNS)).alias("rounds")
    )


def _cumulative_team_totals(teams: DataFrame) -> DataFrame:
    """Compute each team's running totals for all ``matchdays``, including those on which it did not play."""
    missing_rounds = F.transform(
        F.array_except("matchdays", "rounds.matchday"),
        lambda matchday: F.struct(
            matchday.alias("matchday"),
            *(F.lit(0).alias(column) for column in _CUMULATIVE_COLUMNS)
        ),
    )
    running_window = (
        Window.partitionBy(*TEAM_SEASON_KEY)
        .orderBy("matchday")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return teams.select(
        *TEAM_SEASON_KEY, F.inline(F.concat("rounds", missing_rounds))
    ).select(
        *SEASON_KEY,
        "matchday",
        "team",
        *(
            F.sum(column).over(running_window).alias(column)
            for column in _CUMULATIVE_COLUMNS
        )
    )


def head_to_head_table(matches: DataFrame) -> DataFrame:
    """Build each season's table from results, with both standard and head-to-head tie-break rankings."""
    games = explode_team_games(matches.filter(is_result() & all_not_null(*SEASON_KEY)))
    totals = games.groupBy(*TEAM_SEASON_KEY).agg(
        F.sum("points_earned").alias("points"),
        F.sum(goal_margin()).alias("goal_difference"),
    )
    totals = checkpoint(totals)
    opponents = totals.selectExpr(*SEASON_KEY, "team AS opponent", "points")
    head_to_head = (
        games.filter(F.col("points_earned") > 0)
        .join(totals, list(TEAM_SEASON_KEY))
        .join(opponents, [*SEASON_KEY, "opponent", "points"], "left_semi")
        .groupBy(*TEAM_SEASON_KEY)
        .agg(F.sum("points_earned").alias("mutual_points"))
    )
    return rank_within(
        checkpoint(
            totals.join(head_to_head, list(TEAM_SEASON_KEY), "left").fillna(
                {"mutual_points": 0}
            )
        ),
        SEASON_KEY,
        league_position=LEAGUE_ORDER,
        head_to_head_position=("points", "mutual_points", "goal_difference"),
    )


def title_race(standings: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute each team's best and worst possible final position, ignoring fixture pairings.

    Teams are counted per points total to avoid pairwise comparisons.
    """
    remaining = (
        matches.filter(is_undecided())
        .select(
            *SEASON_KEY,
            F.explode(F.array_distinct(F.array("home_team", "away_team"))).alias("team")
        )
        .groupBy(*TEAM_SEASON_KEY)
        .agg(F.count("*").alias("remaining"))
    )
    teams = checkpoint(
        latest_standings(latest_started_season(standings), ["points"])
        .join(remaining, list(TEAM_SEASON_KEY), "left")
        .fillna({"remaining": 0})
        .select("competition", "team", "season", "points", "remaining")
        .withColumn("max_points", F.col("points") + F.col("remaining") * POINTS_FOR_WIN)
    )
    points_window = Window.partitionBy("competition").orderBy(F.desc("level"))
    position_bounds = (
        teams.selectExpr(
            "competition",
            "stack(2, bigint(points), 1, 0, max_points, 0, 1) AS (level, has, may)",
        )
        .groupBy("competition", "level")
        .agg(F.sum("has").alias("has"), F.sum("may").alias("may"))
        .withColumns(
            {
                "best_position": F.sum("has").over(points_window) - F.col("has") + 1,
                "worst_position": F.sum("may").over(points_window),
            }
        )
    )
    best_positions = position_bounds.selectExpr(
        "competition", "level AS max_points", "best_position"
    )
    worst_positions = position_bounds.selectExpr(
        "competition", "level AS points", "worst_position"
    )
    return (
        teams.join(best_positions, ["competition", "max_points"])
        .join(worst_positions, ["competition", "points"])
        .select(*teams.columns, "best_position", "worst_position")
    )


def season_movers(standings: DataFrame) -> DataFrame:
    """Label teams as joined, left or stayed between a competition's consecutive seasons, with the points change."""
    season_window = Window.partitionBy("competition").orderBy("season")
    adjacent_seasons = (
        standings.filter(all_not_null(*SEASON_KEY))
        .select(*SEASON_KEY)
        .distinct()
        .withColumns(
            {
                "before": F.lag("season").over(season_window),
                "after": F.lead("season").over(season_window),
            }
        )
    )
    team_seasons = lookup(
        latest_standings(standings, ["points"]), adjacent_seasons, SEASON_KEY
    )
    # Each row contributes to two transitions: from the previous season and to the next one.
    transitions = team_seasons.selectExpr(
        "competition",
        "team",
        "stack(2, season, before, points, NULL, after, season, NULL, points)"
        " AS (season, previous_season, points, previous_points)",
    )
    points = F.max("points")
    previous_points = F.max("previous_points")
    movement = (
        F.when(previous_points.isNull(), "joined")
        .when(points.isNull(), "left")
        .otherwise("stayed")
    )
    return (
        transitions.filter(all_not_null("season", "previous_season"))
        .groupBy(*TEAM_SEASON_KEY, "previous_season")
        .agg(
            movement.alias("movement"),
            points.alias("points"),
            previous_points.alias("previous_points"),
            (points.cast("bigint") - previous_points).alias("points_change"),
        )
    )


def league_overview(
    standings: DataFrame, matches: DataFrame, scorers: DataFrame
) -> DataFrame:
    """Enrich the current league tables with each team's form and top scorer for that season."""
    table = league_table(STG_STANDINGS.apply(standings)).select(
        *SEASON_KEY, "league_position", "team", "played", "points"
    )
    form = recent_form(current_games(STG_MATCHES.apply(matches)))
    players = latest_scorers(scorers, ["team", "goals"]).filter(all_not_null("team"))
    players = players.selectExpr(
        *TEAM_SEASON_KEY,
        "player_name AS top_scorer",
        "goals AS top_scorer_goals",
        "-bigint(goals) AS behind"
    )
    top_scorers = first_per_key(players, TEAM_SEASON_KEY, ["behind", "top_scorer"])
    details = form.join(top_scorers, list(TEAM_SEASON_KEY), "full")
    return table.join(details, list(TEAM_SEASON_KEY), "left").select(
        *table.columns, "form_points", "form_string", "top_scorer", "top_scorer_goals"
    )
