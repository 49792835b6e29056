"""Boundary tests for analytics and audit queries, using small inputs and hand-computed expected results."""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from tests.builders import (
    day,
    fixture,
    match,
    payload,
    raw,
    scorer,
    standing,
    write_dataset,
)
from tests.compare import to_multiset
from tests.observe import measure_shuffle_write
from touchline.analytics.tables import table_by_matchday
from touchline.operators import skew
from touchline.registry import all_queries
from touchline.sources.feeds import MATCHES, SCORERS, STANDINGS

ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that runs a query on the given tables and compares selected columns with ``expected_rows``."""

    def run_and_compare(query_name, columns, expected_rows, **tables):
        result_df = all_queries()[query_name](spark, write_dataset(tmp_path, tables))
        assert to_multiset(result_df.select(*columns.split())) == Counter(expected_rows)

    return run_and_compare


def test_title_race_includes_team_that_can_only_tie_on_points(expect):
    expect(
        "title_race",
        "team remaining max_points best_position worst_position",
        [("A", 0, 6, 1, 2), ("B", 1, 6, 1, 3), ("C", 1, 5, 2, 3)],
        raw_standings=[standing("A", 2), standing("B", 1), standing("C", 0, 2)],
        raw_matches=[fixture(1, "B", "C"), fixture(2, "A", "C", status="CANCELLED")],
    )


def test_three_way_tie_applies_head_to_head_tiebreaker_once(expect):
    head_to_head_matches = [match(1, "A", "B"), match(2, "A", "C"), match(3, "B", "C")]
    bottom_team_matches = [
        match(4, "B", "D", 5),
        match(5, "C", "D", 9),
        match(6, "C", "D", 9),
    ]
    expect(
        "head_to_head_table",
        "team points mutual_points league_position head_to_head_position",
        [("A", 6, 6, 3, 1), ("B", 6, 3, 2, 2), ("C", 6, 0, 1, 3), ("D", 0, 0, 4, 4)],
        raw_matches=head_to_head_matches + bottom_team_matches,
    )


def test_matchday_table_includes_teams_yet_to_play_and_skips_unplayed_matchdays(expect):
    matchday_1 = [(1, "A", 1, 3, 1), (1, "C", 0, 0, 2), (1, "B", 1, 0, 3)]
    matchday_3 = [(3, "A", 1, 3, 1), (3, "C", 1, 3, 1), (3, "B", 2, 0, 3)]
    matches = [match(9), fixture(2, matchday=2), match(3, "C", "B", matchday=3)]
    expect(
        "table_by_matchday",
        "matchday team played points league_position",
        matchday_1 + matchday_3,
        raw_matches=matches,
    )


def test_season_movers_compares_with_previous_stored_season(expect):
    previous_standings = [
        standing("A", 9, season="2021"),
        standing("A", 2, season="2021"),
        standing("B", season="2021"),
    ]
    expect(
        "season_movers",
        "team previous_season movement points previous_points points_change",
        [
            ("A", "2021", "stayed", 3, 6, -3),
            ("B", "2021", "left", None, 3, None),
            ("C", "2021", "joined", 0, None, None),
        ],
        raw_standings=[*previous_standings, standing("A"), standing("C", points=None)],
    )


def test_scorer_is_stale_only_after_more_than_504_hours(expect):
    listed_at = {
        "Just too old": day(0) - ONE_MICROSECOND,
        "Exactly": day(0),
        "Current": day(21),
    }
    expect(
        "stale_scorers",
        "player_name last_listed_at latest_poll_at",
        [("Just too old", day(0) - ONE_MICROSECOND, day(21)), ("Never", None, day(21))],
        raw_scorers=[
            *map(scorer, [*listed_at, "Never"]),
            scorer("Not polled", season="2020"),
        ],
        scorer_payloads=[
            payload(SCORERS, n, [scorer(name)], ts)
            for n, (name, ts) in enumerate(listed_at.items())
        ],
    )


def test_stale_fixtures_uses_only_latest_feed_record(expect):
    older_payload = payload(MATCHES, 1, [match(3, home_score=7), match(4)])
    newer_payload = payload(
        MATCHES, 2, [match(1), match(2, home_score=2), match(3), fixture(4), match(5)]
    )
    expect(
        "stale_fixtures",
        "match_id feed_home_score problem",
        [(1, 1, "result_missing"), (2, 2, "score_changed")],
        raw_matches=[fixture(1), match(2), match(3), fixture(4)],
        match_payloads=[older_payload, newer_payload],
    )


def test_top_scorers_includes_ties_for_tenth_place(expect):
    goals_by_player = {
        **{f"P{rank}": 20 - rank for rank in range(1, 11)},
        "Level": 10,
        "Twelfth": 9,
    }
    expect(
        "top_scorers",
        "player_name scorer_rank team_goal_share",
        [
            *((f"P{rank}", rank, (20 - rank) / 200) for rank in range(1, 11)),
            ("Level", 10, 0.05),
        ],
        raw_scorers=[
            scorer(name, goals=goals) for name, goals in goals_by_player.items()
        ],
        raw_standings=[standing("A", goals_for=200)],
    )


def test_best_season_tie_resolves_to_later_season(expect):
    scorer_rows = [
        scorer("P", goals=99),
        scorer("P", goals=3),
        scorer("P", None, 2, competition="Cup"),
    ]
    expect(
        "player_careers",
        "seasons competitions teams goals best_season best_season_goals",
        [(2, 2, 2, 10, "2024", 5)],
        raw_scorers=[*scorer_rows, scorer("P", "B", 5, season="2023")],
    )


def test_streaks_span_seasons_and_unplayed_fixtures(expect):
    expect(
        "team_streaks",
        "team longest_winning longest_unbeaten longest_losing current_result current_length",
        [("A", 2, 3, 1, "L", 1), ("B", 1, 2, 2, "W", 1)],
        raw_matches=[
            match(1, season="2023"),
            fixture(2),
            match(3),
            match(4, away_score=1),
            match(5, away_score=2),
        ],
    )


def test_head_to_head_counts_undated_match_but_not_as_latest(expect):
    expect(
        "head_to_head_records",
        "team_a team_b meetings a_wins draws b_wins a_goals b_goals last_match_id",
        [("A", "B", 3, 1, 1, 1, 3, 4, 2)],
        raw_matches=[
            match(1),
            match(2, "B", "A", 3, 1, match_date=day(1)),
            match(3, away_score=1, match_date=None),
        ],
    )


def test_rest_is_counted_in_calendar_days(expect):
    expect(
        "rest_day_effect",
        "home_rest matches",
        [("none", 1), ("0-2", 1), ("3-5", 2), ("6-8", 2), ("9+", 1)],
        raw_matches=[
            match(n, match_date=day(days))
            for n, days in enumerate([0, 2.4, 4.5, 10, 16, 24, 33])
        ],
    )


def test_rollup_averages_are_weighted_by_match_count(expect):
    by_competition = [
        (level, *row)
        for level in ("competition_season", "competition")
        for row in [(3, 1.0), (1, -5.0)]
    ]
    expect(
        "home_advantage_rollup",
        "level matches home_goal_edge",
        [*by_competition, ("season", 4, -0.5), ("all", 4, -0.5)],
        raw_matches=[
            match(1),
            match(2),
            match(3, None, None),
            match(4, away_score=6, competition="Cup"),
        ],
    )


def test_fixture_preview_excludes_result_at_exact_kickoff_time(expect):
    expect(
        "fixture_preview",
        "match_id home_form away_form meetings home_team_wins draws away_team_wins",
        [(0, None, None, 0, 0, 0, 0), (5, "L", "W D", 1, 0, 0, 1)],
        raw_matches=[
            fixture(0),
            match(1),
            match(2, "A", "C", 1, 1),
            match(3, match_date=day(5)),
            fixture(5, "B", "A"),
        ],
    )


def test_league_overview_excludes_form_from_other_seasons(expect):
    expect(
        "league_overview",
        "team league_position form_string top_scorer top_scorer_goals",
        [("A", 1, None, "P", 4), ("B", 2, None, None, None)],
        raw_standings=[standing("A", 2), standing("B")],
        raw_matches=[match(1), match(2, season="2025")],
        raw_scorers=[scorer("Q", goals=9), scorer("Q", goals=4), scorer("P", goals=4)],
    )


def test_change_log_ignores_equivalent_timestamps_and_records_reverts(expect):
    versions = [
        match(0),
        match(0, match_date="2024-08-17T16:00:00+02:00"),
        match(0, home_score=2),
        match(0),
    ]
    expect(
        "match_change_log",
        "payload_id previous_home_score home_score",
        [(2, 1, 2), (3, 2, 1)],
        match_payloads=[
            payload(MATCHES, n, [version]) for n, version in enumerate(versions)
        ],
    )


def test_standings_history_creates_new_version_for_reverted_row(expect):
    expect(
        "standings_history",
        "won valid_from valid_to snapshots",
        [(1, day(0), day(2), 2), (2, day(2), day(3), 1), (1, day(3), None, 1)],
        standing_payloads=[
            payload(STANDINGS, n, [standing("A", won)])
            for n, won in enumerate([1, 1, 2, 1])
        ],
    )


def test_standings_snapshot_fetched_exactly_at_kickoff_is_excluded(expect):
    pre_kickoff_payload = payload(
        STANDINGS, 1, [standing("A", 1)], day(5) - ONE_MICROSECOND
    )
    expect(
        "standings_at_kickoff",
        "match_id home_points away_points",
        [(5, 3, None)],
        raw_matches=[fixture(4), fixture(5)],
        standing_payloads=[
            pre_kickoff_payload,
            payload(STANDINGS, 5, [standing("A", 2), standing("B")]),
        ],
    )


def test_scorer_weekly_gains_starts_weeks_on_monday(expect):
    monday = datetime(2024, 8, 19)
    polls = {monday - ONE_MICROSECOND: 5, monday: 4, monday + timedelta(weeks=3): 9}
    expect(
        "scorer_weekly_gains",
        "week_start goals_gained weeks_since",
        [
            (date(2024, 8, 12), None, None),
            (date(2024, 8, 19), -1, 1),
            (date(2024, 9, 9), 5, 3),
        ],
        scorer_payloads=[
            payload(SCORERS, goals, [scorer("P", goals=goals)], ts)
            for ts, goals in polls.items()
        ],
    )


def test_reconciliation_produces_every_verdict(expect):
    verdicts = [
        "agrees",
        "differs",
        "table_behind",
        "results_behind",
        "no_standing",
        "no_standing",
        "no_results",
    ]
    expect(
        "standings_reconciliation",
        "team verdict",
        list(zip("ABCDEFG", verdicts)),
        raw_standings=[
            standing("A"),
            standing("B"),
            standing("C", 0),
            standing("D", 2),
            standing("G"),
        ],
        raw_matches=[
            match(1, status="AWARDED"),
            match(2, "C", "D"),
            match(3, "E", "F"),
        ],
    )


def test_fixture_list_gaps_are_reported_only_for_leagues(expect):
    league_matches = [
        match(1),
        fixture(2, "B", "A"),
        match(3, "C", "A"),
        match(4, "C", "A"),
        match(5, "A", "C"),
    ]
    expect(
        "fixture_list_gaps",
        "team_a team_b a_home b_home",
        [("A", "C", 1, 2)],
        raw_matches=[*league_matches, match(6, competition="Cup")],
        raw_standings=[standing("A"), standing("A")],
    )


def test_only_second_finished_duplicate_is_flagged_as_double_counted(expect):
    matches = [fixture(1), match(2), match(3), match(4, matchday=2)]
    duplicates = [(2, 1, False), (3, 1, True)]
    expect(
        "reissued_fixtures",
        "match_id original_match_id counted_twice",
        duplicates,
        raw_matches=matches,
    )


def test_schedule_clashes_use_calendar_days_and_ignore_cancelled_matches(expect):
    midnight = datetime(2024, 8, 18)
    boundary_matches = [
        match(1, "A", "C", match_date=midnight - ONE_MICROSECOND),
        match(2, "B", "D", match_date=midnight),
    ]
    matches = [
        match(0),
        *boundary_matches,
        fixture(3, "B", "E", status="CANCELLED", match_date=day(0)),
    ]
    expect(
        "schedule_clashes",
        "team day matches",
        [("A", date(2024, 8, 17), 2)],
        raw_matches=matches,
    )


def test_freshness_is_relative_to_latest_load_across_tables(expect):
    expect(
        "warehouse_freshness",
        "relation row_count overdue_fixtures days_behind",
        [("raw_matches", 3, 1, 7), ("raw_standings", 1, 0, 0)],
        raw_matches=[match(1, inserted_at=day(3)), fixture(9), fixture(10)],
        raw_standings=[standing("A", inserted_at=day(10))],
    )


def test_standings_regressions_compare_with_stored_table_and_earlier_polls(expect):
    polls = [
        [("A", 4), ("B", 6), ("C", None)],
        [("A", 5), ("B", 3), ("C", 1)],
        [("A", 5)],
    ]
    snapshots = [
        [standing(team, played=played) for team, played in poll] for poll in polls
    ]
    expect(
        "standings_regressions",
        "payload_id teams teams_behind games_behind teams_left_stale",
        [(0, 3, 1, 1, 0), (1, 3, 1, 3, 1)],
        raw_standings=[standing("A", played=5, inserted_at=day(99))],
        standing_payloads=[
            payload(STANDINGS, n, snapshot) for n, snapshot in enumerate(snapshots)
        ]
        * 2,
    )


def test_matchday_table_shuffles_each_result_once_and_is_unchanged_by_skew_handling(
    spark, monkeypatch
):
    matches = [
        match(
            n,
            f"H{n % 7}",
            f"A{n % 11}",
            n % 3,
            n % 2,
            matchday=n % 31,
            competition=f"L{n // 80}",
        )
        for n in range(200)
    ]
    rows = Counter()
    shuffle_records, _ = measure_shuffle_write(
        spark,
        lambda: rows.update(to_multiset(table_by_matchday(raw(MATCHES, matches)))),
    )
    assert rows.total() == 3 * 18 * 31 and shuffle_records < 220
    monkeypatch.setattr(skew, "SMALL_GROUP_ROWS", 50)
    assert to_multiset(table_by_matchday(raw(MATCHES, matches))) == rows
