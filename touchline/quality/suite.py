"""The 23 standard data quality checks for the staging views and marts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from touchline.models.games import MATCH_STATUSES, POINTS_FOR_DRAW, POINTS_FOR_WIN
from touchline.quality.checks import (
    AcceptedValuesCheck,
    Check,
    RowCheck,
    UniqueCheck,
    not_null,
    run_checks,
    unique,
)
from touchline.sources.feeds import SCORERS, STANDINGS

MATCH_RULES = (
    not_null("stg_matches", "home_team"),
    not_null("stg_matches", "away_team"),
    RowCheck(
        "stg_matches",
        "finished_scores",
        "status = 'FINISHED' AND (home_score IS NULL OR away_score IS NULL)",
    ),
    RowCheck("stg_matches", "distinct_opponents", "home_team = away_team"),
)
ACCEPTED_STATUS_CHECK = AcceptedValuesCheck(
    "stg_matches", "accepted_status", "status", MATCH_STATUSES
)

# Maps check name to (column, expected value expression). Points deductions intentionally fail the
# points formula check so that they get a manual review.
STANDINGS_IDENTITIES = {
    "games_add_up": ("played", "bigint(won) + drawn + lost"),
    "points_formula": (
        "points",
        f"bigint(won) * {POINTS_FOR_WIN} + bigint(drawn) * {POINTS_FOR_DRAW}",
    ),
    "goal_difference": ("goal_difference", "bigint(goals_for) - goals_against"),
}
STANDINGS_RULES = tuple(
    RowCheck("stg_standings", name, f"{column} != {expected}")
    for name, (column, expected) in STANDINGS_IDENTITIES.items()
)
STANDINGS_GRAIN = UniqueCheck("stg_standings", "grain", STANDINGS.keys)

PENALTIES_CHECK = RowCheck("stg_scorers", "penalties", "penalties > goals")
SCORERS_GRAIN = UniqueCheck("stg_scorers", "grain", SCORERS.keys)

POINTS_PER_GAME_CHECK = RowCheck(
    "mart_standings", "points_per_game", f"points_per_game > {POINTS_FOR_WIN}"
)
UNIQUE_TEAM_CHECK = unique("mart_standings", "team", within=["competition"])

STANDARD_CHECKS: tuple[Check, ...] = (
    not_null("stg_matches", "match_id"),
    unique("stg_matches", "match_id"),
    ACCEPTED_STATUS_CHECK,
    *MATCH_RULES,
    not_null("stg_standings", "team"),
    not_null("stg_standings", "position"),
    *STANDINGS_RULES,
    STANDINGS_GRAIN,
    not_null("stg_scorers", "player_name"),
    not_null("stg_scorers", "goals"),
    PENALTIES_CHECK,
    SCORERS_GRAIN,
    not_null("mart_standings", "team"),
    not_null("mart_standings", "league_position"),
    UNIQUE_TEAM_CHECK,
    POINTS_PER_GAME_CHECK,
    not_null("mart_team_form", "team"),
    unique("mart_team_form", "team", within=["competition"]),
)


def checks_for_relation(relation: str) -> list[Check]:
    """Return the standard checks for a view or mart."""
    return [check for check in STANDARD_CHECKS if check.relation == relation]


def quality_report(
    models: Mapping[str, DataFrame], extra_checks: Sequence[Check] = ()
) -> DataFrame:
    """Run the standard checks and any ``extra_checks`` on ``models``, which is keyed by relation name."""
    return run_checks(models, [*STANDARD_CHECKS, *extra_checks])
