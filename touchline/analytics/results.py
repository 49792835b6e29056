"""Match result analytics: streaks, head-to-head records, fixture previews, home advantage and rest days."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.models.form import FORM_GAMES, form_string
from touchline.models.games import (
    KICKOFF_ORDER,
    SEASON_KEY,
    pivot_by_venue,
    has_score,
    is_finished,
    is_result,
    is_upcoming,
    explode_team_games,
    with_pairing,
)
from touchline.operators.keyed import all_not_null
from touchline.operators.timeline import LastValue, Timeline, RunningSum, TrailingConcat

PAIR_KEY = ("team_a", "team_b")

# Maps each streak type to the results that extend it.
STREAK_OUTCOMES = {
    "winning": ("W",),
    "drawing": ("D",),
    "losing": ("L",),
    "unbeaten": ("W", "D"),
}

# Maps each bucket label to its inclusive upper bound in days.
REST_DAY_BUCKETS = {"0-2": 2, "3-5": 5, "6-8": 8}
LONG_REST, NO_EARLIER_GAME = "9+", "none"


def team_streaks(matches: DataFrame) -> DataFrame:
    """Return each team's longest winning, unbeaten and losing streaks and its current streak, per competition."""
    keys = ["competition", "team"]
    results = matches.filter(is_result() & all_not_null("competition", "match_date"))
    team_games = explode_team_games(results).select(*keys, *KICKOFF_ORDER, "result")
    game_number = F.col("number")
    result = F.col("result")
    # Streak length is the number of games since the last result that broke that type of streak.
    last_breaks = {
        streak: LastValue(F.when(~result.isin(*outcomes), game_number))
        for streak, outcomes in STREAK_OUTCOMES.items()
    }
    streak_lengths = {
        streak: F.when(
            result.isin(*outcomes), game_number - F.coalesce(streak, F.lit(0))
        ).otherwise(0)
        for streak, outcomes in STREAK_OUTCOMES.items()
    }
    return (
        Timeline.of(team_games, keys, KICKOFF_ORDER)
        .look_back(earlier=RunningSum(F.lit(1)))
        .with_columns(number=F.coalesce("earlier", F.lit(0)) + 1)
        .look_back(**last_breaks)
        .rows.withColumns(streak_lengths)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("games"),
            *(
                F.max(streak).alias(f"longest_{streak}")
                for streak in ("winning", "unbeaten", "losing")
            ),
            F.max_by(result, game_number).alias("current_result"),
            F.max_by(F.greatest("winning", "drawing", "losing"), game_number).alias(
                "current_length"
            ),
        )
    )


def head_to_head_records(matches: DataFrame) -> DataFrame:
    """Return the all-time record for each pair of teams that have played each other."""
    a_goals, b_goals = _pair_goals()
    latest_match = F.max(F.struct(*KICKOFF_ORDER))
    return (
        with_pairing(matches.filter(is_result()))
        .groupBy(*PAIR_KEY)
        .agg(
            F.count("*").alias("meetings"),
            F.count_if(a_goals > b_goals).alias("a_wins"),
            F.count_if(a_goals == b_goals).alias("draws"),
            F.count_if(a_goals < b_goals).alias("b_wins"),
            F.sum(a_goals).alias("a_goals"),
            F.sum(b_goals).alias("b_goals"),
            latest_match["match_id"].alias("last_match_id"),
            latest_match["match_date"].alias("last_match_date"),
        )
    )


def fixture_preview(matches: DataFrame) -> DataFrame:
    """Return both teams' form and head-to-head record strictly before each unplayed fixture's kickoff."""
    events = matches.filter((is_result() | is_upcoming()) & all_not_null("match_date"))
    events = events.withColumn("played", is_finished())
    # Sort fixtures before results with the same kickoff so those results are excluded from the lookback.
    order_by = ["match_date", "played", "match_id"]
    is_played = F.col("played")

    team_games = explode_team_games(events).select("team", *order_by, "venue", "result")
    team_timeline = Timeline.of(team_games, ["team"], order_by).look_back(
        form=TrailingConcat(F.when(is_played, F.col("result")), FORM_GAMES)
    )
    form = pivot_by_venue(
        team_timeline.rows.filter(~is_played).withColumn(
            "form", form_string(F.col("form"))
        ),
        ["form"],
    )

    a_goals, b_goals = _pair_goals()
    outcomes = {
        "a_wins": a_goals > b_goals,
        "draws": a_goals == b_goals,
        "b_wins": a_goals < b_goals,
    }
    pairings = with_pairing(events).select(
        *PAIR_KEY, *order_by, "a_at_home", "home_score", "away_score"
    )
    head_to_head = (
        team_timeline.finer(pairings, PAIR_KEY, order_by)
        .look_back(
            **{
                name: RunningSum(F.when(is_played & outcome, 1))
                for name, outcome in outcomes.items()
            }
        )
        .rows.filter(~is_played)
        .fillna(0, list(outcomes))
        .selectExpr(
            "match_id",
            "a_wins + draws + b_wins AS meetings",
            "if(a_at_home, a_wins, b_wins) AS home_team_wins",
            "draws",
            "if(a_at_home, b_wins, a_wins) AS away_team_wins",
        )
    )
    return form.join(head_to_head, "match_id")


def home_advantage_rollup(matches: DataFrame) -> DataFrame:
    """Aggregate home advantage and scoring metrics by competition and season, with subtotals and a grand total."""
    home_score = F.col("home_score").cast("bigint")
    away_score = F.col("away_score")
    season_totals = (
        matches.filter(is_finished() & has_score() & all_not_null(*SEASON_KEY))
        .groupBy(*SEASON_KEY)
        .agg(
            *_outcome_counts(),
            F.sum(home_score + away_score).alias("goals"),
            F.sum(home_score - away_score).alias("edge"),
        )
    )
    sum_exprs = [
        F.sum(column).alias(column)
        for column in season_totals.columns
        if column not in SEASON_KEY
    ]
    grouping_level = F.concat_ws(
        "_", *(F.when(F.grouping(key) == 0, key) for key in SEASON_KEY)
    )
    return (
        season_totals.cube(*SEASON_KEY)
        .agg(
            F.when(grouping_level == "", "all")
            .otherwise(grouping_level)
            .alias("level"),
            *sum_exprs,
        )
        .selectExpr(
            "level",
            *SEASON_KEY,
            "matches",
            "home_wins",
            "draws",
            "away_wins",
            "home_wins / matches AS home_win_share",
            "goals / matches AS goals_per_match",
            "edge / matches AS home_goal_edge",
        )
    )


def rest_day_effect(matches: DataFrame) -> DataFrame:
    """Count outcomes per season by home and away rest days, measured across both league and cup games."""
    match_columns = ["match_id", "season", "home_score", "away_score"]
    team_games = explode_team_games(
        matches.filter(is_result() & all_not_null("match_date"))
    )
    kickoff_date = F.to_date("match_date")
    rest_days = F.datediff(kickoff_date, "previous_day")
    bucket = F.when(rest_days.isNull(), NO_EARLIER_GAME)
    for label, max_days in REST_DAY_BUCKETS.items():
        bucket = bucket.when(rest_days <= max_days, label)
    games_with_rest = (
        Timeline.of(
            team_games.select("team", "venue", "match_date", *match_columns),
            ["team"],
            KICKOFF_ORDER,
        )
        .look_back(previous_day=LastValue(kickoff_date))
        .rows.withColumn("rest", bucket.otherwise(LONG_REST))
    )
    return (
        pivot_by_venue(games_with_rest, ["rest"], match_columns)
        .groupBy("season", "home_rest", "away_rest")
        .agg(*_outcome_counts())
    )


def _pair_goals() -> tuple[Column, Column]:
    return F.expr("if(a_at_home, home_score, away_score)"), F.expr(
        "if(a_at_home, away_score, home_score)"
    )


def _outcome_counts() -> list[Column]:
    home_score = F.col("home_score")
    away_score = F.col("away_score")
    return [
        F.count("*").alias("matches"),
        F.count_if(home_score > away_score).alias("home_wins"),
        F.count_if(home_score == away_score).alias("draws"),
        F.count_if(home_score < away_score).alias("away_wins"),
    ]
