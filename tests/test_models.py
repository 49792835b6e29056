from pyspark.sql import functions as F

from tests.builders import (
    MINI_MATCHES,
    MINI_STANDINGS,
    day,
    fixture,
    match,
    raw,
    standing,
)
from tests.compare import get_physical_plan
from touchline.models.form import team_form
from touchline.models.seasons import POOLED
from touchline.models.staging import STG_MATCHES, STG_STANDINGS
from touchline.models.standings import league_table
from touchline.sources.datasets import Dataset
from touchline.sources.feeds import MATCHES, STANDINGS

RATES = ("points_per_game", "win_percentage", "goals_per_game")


def collect_by_team(df, columns):
    return {row[0]: row[1:] for row in df.select("team", *columns).collect()}


def table(standings, *columns, **options):
    return collect_by_team(
        league_table(STG_STANDINGS.apply(raw(STANDINGS, standings)), **options), columns
    )


def form(matches, *columns, **options):
    return collect_by_team(
        team_form(STG_MATCHES.apply(raw(MATCHES, matches)), **options), columns
    )


def test_league_table_for_mini_season():
    assert table(MINI_STANDINGS, "league_position", *RATES) == {
        "A": (1, 3.0, 100.0, 2.67),
        "B": (2, 1.67, 33.3, 1.67),
        "C": (3, 1.0, 33.3, 1.33),
        "D": (4, 0.33, 0.0, 0.67),
    }


def test_team_form_for_mini_season():
    columns = (
        "total_points",
        "season_goal_difference",
        "points_per_game",
        "home_points",
        "away_points",
    )
    assert form(MINI_MATCHES, *columns, "form_string") == {
        "A": (9, 5, 3.0, 6, 3, "W W W"),
        "B": (4, 0, 1.33, 3, 1, "W D L"),
        "C": (3, 0, 1.0, 3, 0, "L L W"),
        "D": (1, -5, 0.33, 1, 0, "L D L"),
    }


def test_tied_teams_share_rank_regardless_of_goals_scored():
    standings = [
        standing("A", goals_for=9, goals_against=8),
        standing("B"),
        standing("C", won=0),
    ]
    assert table(standings, "league_position", "points_per_game") == {
        "A": (1, 3.0),
        "B": (1, 3.0),
        "C": (3, None),
    }


def test_latest_season_ignores_unstarted_seasons():
    assert table([standing("A"), standing("B", won=0, season="2025")], "season") == {
        "A": ("2024",)
    }
    assert form([match(1), fixture(2, "C", season="2025")], "season") == {
        "A": ("2024",),
        "B": ("2024",),
    }
    assert table([standing("B", won=0)]) == form([fixture(1)]) == {}


def test_pooled_form_uses_one_season_across_competitions():
    matches = [
        match(1),
        match(2, competition="Cup"),
        match(3, "C", "D", competition="Old", season="2020"),
    ]
    assert form(matches, "total_played", by=POOLED) == {"A": (2,), "B": (2,)}
    assert set(form(matches)) == set("ABCD")


def test_form_uses_five_most_recent_games():
    scores = {"W": (1, 0), "D": (1, 1), "L": (0, 1)}
    matches = [
        match(match_id, "A", "B", *scores[result])
        for match_id, result in enumerate("LLWDWLW")
    ]
    assert form(matches, "form_string", "form_points", "total_played", "away_points")[
        "A"
    ] == ("W D W L W", 10, 7, None)


def test_form_orders_by_date_then_match_id_with_null_dates_last():
    matches = [
        match(1, away_score=1, match_date=None),
        match(2, match_date=day(0.2)),
        match(3, away_score=2, match_date=day(0)),
    ]
    assert form(matches, "form_string")["A"] == ("W L D",)


def test_form_handles_nulls_self_matches_and_awarded_matches():
    matches = [
        match(1, home_score=None),
        match(2, None, "C"),
        match(3, "D", "D"),
        match(4, "E", status="AWARDED"),
    ]
    assert form(matches, "form_string", "total_goals_scored") == {
        "A": ("L", None),
        "B": ("L", 0),
        "C": ("L", 0),
        "D": ("W L", 1),
    }


def test_form_pushes_down_filters_and_limits_games_before_shuffle(spark, sample):
    mart_df = team_form(STG_MATCHES.apply(Dataset(spark, sample).matches)).filter(
        F.col("competition") == "Cup"
    )
    plan = get_physical_plan(mart_df)
    assert "EqualTo(status,FINISHED)" in plan and "In(season, [" in plan
    assert "inserted_at" not in plan
    assert "row_number(), 5, Partial" in plan
