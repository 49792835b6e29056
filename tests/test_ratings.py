from itertools import combinations

import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.builders import match, raw
from tests.observe import measure_shuffle_write
from touchline.operators import graph
from touchline.ratings import elo, queries
from touchline.ratings.elo import elo_ratings
from touchline.ratings.networks import win_graph_rank
from touchline.ratings.schedule import schedule_adjusted_ratings
from touchline.runtime import checkpoint_measuring, temporary_settings
from touchline.sources.feeds import MATCHES


@pytest.fixture
def matches(awkward_tables):
    """Return edge-case matches, a disconnected group in their largest competition, and a chain with an all-win team."""
    group = [
        match(100 + n, f"G{n % 4}", f"G{n % 7}", n % 3, 1, competition="Big")
        for n in range(40)
    ]
    chain = [
        match(200 + n, f"C{n}", f"C{n + 1}", competition="Ladder") for n in range(25)
    ]
    return awkward_tables["raw_matches"] + group + chain


def assert_close(df, expected, tolerance):
    key_length = len(next(iter(expected)))
    actual = df.collect()
    assert sorted(row[:key_length] for row in actual) == sorted(expected)
    for row in actual:
        assert row[key_length:] == pytest.approx(
            expected[row[:key_length]], rel=tolerance
        )


@pytest.mark.parametrize(
    ("query", "expected", "tolerance"),
    [
        (queries.elo_ratings, brute_force.elo, 1e-12),
        (queries.schedule_adjusted_ratings, brute_force.schedule_ratings, 2e-4),
        (queries.win_graph_rank, brute_force.win_graph_scores, 1e-10),
    ],
)
def test_sample_ratings_match_brute_force(spark, sample, query, expected, tolerance):
    match_rows = pq.read_table(f"{sample}/raw_matches.parquet").to_pylist()
    assert_close(query(spark, sample), expected(match_rows), tolerance)


def test_single_win_between_new_teams_changes_elo_by_ten_points():
    assert sorted(elo_ratings(raw(MATCHES, [match(1)])).collect()) == [
        ("League", "A", 1, 1510.0, 1510.0),
        ("League", "B", 1, 1490.0, 1500.0),
    ]


def test_elo_matches_sequential_replay(matches, either_path):
    assert_close(elo_ratings(raw(MATCHES, matches)), brute_force.elo(matches), 1e-12)


def test_elo_preserves_state_across_arrow_batches(spark, matches):
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        assert_close(
            elo_ratings(raw(MATCHES, matches)), brute_force.elo(matches), 1e-12
        )


def test_elo_by_half_year_matches_sequential_replay(hot_keys):
    rotating_pairings = [
        match(
            200 * half + n,
            f"T{(2 * n + half) % 6}",
            f"T{(2 * n + half + 1) % 6}",
            n % 4,
            1,
        )
        for half, match_count in enumerate([12, 12, 1])
        for n in range(match_count)
    ]
    matches = [*rotating_pairings, match(999, "X", "Y")]
    assert_close(
        elo_ratings(raw(MATCHES, matches), longest_replay=10),
        brute_force.elo(matches),
        1e-12,
    )


def test_elo_splits_oversized_half_year_into_shorter_periods(hot_keys, monkeypatch):
    original_replay, network_sizes = elo._replay, []

    def spy_replay(results_df, *args):
        network_sizes.extend(
            results_df.groupBy("competition", "network").count().collect()
        )
        return original_replay(results_df, *args)

    monkeypatch.setattr(elo, "_replay", spy_replay)
    ring_matches = [
        match(n, f"T{(2 * n + n // 8) % 6}", f"T{(2 * n + n // 8 + 1) % 6}", n % 4, 1)
        for n in range(16)
    ]
    same_kickoff = {"competition": "Cup", "match_date": ring_matches[0]["match_date"]}
    hub_matches = [
        match(100 + n, "Hub", f"C{n % 3}", n % 4, 1) | same_kickoff for n in range(21)
    ]
    matches = [*ring_matches, *hub_matches]
    assert_close(
        elo_ratings(raw(MATCHES, matches), longest_replay=10),
        brute_force.elo(matches),
        1e-12,
    )
    assert max(size for _, _, size in network_sizes) <= 10
    assert sorted(
        size for competition, _, size in network_sizes if competition == "League"
    ) == [2, 2, 3, 3, 3, 3]


def test_schedule_ratings_match_brute_force(matches, either_path):
    assert_close(
        schedule_adjusted_ratings(raw(MATCHES, matches)),
        brute_force.schedule_ratings(matches),
        2e-4,
    )


def test_schedule_ratings_for_single_match():
    winner, loser = sorted(
        schedule_adjusted_ratings(raw(MATCHES, [match(1)])).collect()
    )
    assert winner[2:] == pytest.approx((1, 1, 0, 0.625, 0.375))
    assert loser[2:] == pytest.approx((1, 0, 1, 0.375, 0.625))


def test_win_graph_scores_match_dense_power_iteration(matches, either_path):
    assert_close(
        win_graph_rank(raw(MATCHES, matches)),
        brute_force.win_graph_scores(matches),
        1e-10,
    )


def test_ratings_within_league_do_not_shuffle_after_first_iteration(spark, monkeypatch):
    monkeypatch.setattr(graph, "EDGES_PER_PARTITION", 10)
    pairs = [
        (league, a, b)
        for league in range(6)
        for a, b in combinations(range(8), 2)
        for _ in range(1 + a * b % 4)
    ]
    match_rows = [
        match(
            n, f"{league}-{a}", f"{league}-{b}", n % 3, n % 2, competition=f"L{league}"
        )
        for n, (league, a, b) in enumerate(pairs)
    ]
    shuffled_rows = []

    def spy_checkpoint(df, **metrics):
        result = []
        shuffled_rows.append(
            measure_shuffle_write(
                spark, lambda: result.extend(checkpoint_measuring(df, **metrics))
            )[0]
        )
        return result

    monkeypatch.setattr(
        "touchline.ratings.schedule.checkpoint_measuring", spy_checkpoint
    )
    assert_close(
        schedule_adjusted_ratings(raw(MATCHES, match_rows)),
        brute_force.schedule_ratings(match_rows),
        2e-4,
    )
    assert set(shuffled_rows[1:]) == {0}
