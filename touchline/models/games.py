"""Match predicates and per-team game rows. A *match* has two teams; a *game* is one team's row for a match."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# All match statuses reported by the source.
MATCH_STATUSES = (
    "SCHEDULED",
    "TIMED",
    "IN_PLAY",
    "PAUSED",
    "FINISHED",
    "SUSPENDED",
    "POSTPONED",
    "CANCELLED",
    "AWARDED",
)
UPCOMING_STATUSES = ("SCHEDULED", "TIMED")
UNDECIDED_STATUSES = (*UPCOMING_STATUSES, "IN_PLAY", "PAUSED", "SUSPENDED", "POSTPONED")

POINTS_FOR_WIN, POINTS_FOR_DRAW = 3, 1

SEASON_KEY = ("competition", "season")
TEAM_SEASON_KEY = ("competition", "season", "team")
KICKOFF_ORDER = ("match_date", "match_id")


def is_finished() -> Column:
    """True if the status is exactly ``FINISHED``. Excludes awarded matches and alternative spellings."""
    return F.col("status") == "FINISHED"


def has_score() -> Column:
    """True if both scores are non-null."""
    return F.col("home_score").isNotNull() & F.col("away_score").isNotNull()


def has_two_teams() -> Column:
    """True if the home and away teams are non-null and distinct."""
    return F.col("home_team") != F.col("away_team")


def is_result() -> Column:
    """True for a finished match with two distinct teams and non-null scores."""
    return is_finished() & has_score() & has_two_teams()


def is_upcoming() -> Column:
    """True for a match between two distinct teams that has not started."""
    return F.col("status").isin(*UPCOMING_STATUSES) & has_two_teams()


def is_undecided() -> Column:
    """True if the match result is still pending, regardless of its date."""
    return F.col("status").isin(*UNDECIDED_STATUSES)


def at_home() -> Column:
    """True for the home team's game row."""
    return F.col("venue") == "HOME"


def goal_margin() -> Column:
    """Return goals scored minus goals conceded for a game."""
    return F.col("goals_scored").cast("bigint") - F.col("goals_conceded")


def count_results(result: str) -> Column:
    """Return an aggregate expression that counts games with the given ``result``: W, D or L."""
    return F.count_if(F.col("result") == result)


def with_pairing(matches: DataFrame) -> DataFrame:
    """Add ``team_a`` and ``team_b`` (the team names in ascending order) and the ``a_at_home`` flag."""
    return matches.withColumns(
        {
            "team_a": F.least("home_team", "away_team"),
            "team_b": F.greatest("home_team", "away_team"),
            "a_at_home": F.col("home_team") < F.col("away_team"),
        }
    )


def explode_team_games(matches: DataFrame) -> DataFrame:
    """Explode each match into two game rows in a single scan, preserving the match columns.

    Adds ``venue``, ``team``, ``opponent``, ``goals_scored``, ``goals_conceded``, ``result`` and
    ``points_earned``. A null score is neither a win nor a draw, so it counts as a loss for both teams.
    """
    games = matches.selectExpr(
        "*", "explode(array('HOME', 'AWAY')) AS venue"
    ).selectExpr(
        "*",
        "if(venue = 'HOME', home_team, away_team) AS team",
        "if(venue = 'HOME', away_team, home_team) AS opponent",
        "if(venue = 'HOME', home_score, away_score) AS goals_scored",
        "if(venue = 'HOME', away_score, home_score) AS goals_conceded",
    )
    is_win = F.col("goals_scored") > F.col("goals_conceded")
    is_draw = F.col("goals_scored") == F.col("goals_conceded")
    return games.withColumns(
        {
            "result": F.when(is_win, "W").when(is_draw, "D").otherwise("L"),
            "points_earned": F.when(is_win, POINTS_FOR_WIN)
            .when(is_draw, POINTS_FOR_DRAW)
            .otherwise(0),
        }
    )


def pivot_by_venue(
    games: DataFrame, columns: Sequence[str], keys: Sequence[str] = ("match_id",)
) -> DataFrame:
    """Pivot games to one row per match, with ``home_*`` and ``away_*`` versions of each of ``columns``."""
    venue_conditions = {"home": at_home(), "away": ~at_home()}
    return games.groupBy(*keys).agg(
        *(
            F.max(F.when(condition, F.col(column))).alias(f"{venue}_{column}")
            for venue, condition in venue_conditions.items()
            for column in columns
        )
    )
