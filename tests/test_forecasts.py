import math

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.builders import day, fixture, frame, match, raw, standing, write_dataset
from tests.compare import to_multiset
from tests.observe import measure_shuffle_write
from touchline.forecasts import queries
from touchline.forecasts.features import RATES, compute_team_rates
from touchline.forecasts.matches import compute_calibration
from touchline.forecasts.profiles import (
    FEATURE_COLUMNS,
    assign_profiles,
    cluster_profiles,
    build_profile_features,
)
from touchline.forecasts.seasons import build_season_examples
from touchline.forecasts.simulation import simulate_seasons
from touchline.operators import skew
from touchline.sources.datasets import Dataset
from touchline.sources.feeds import MATCHES, STANDINGS


@pytest.fixture(scope="module")
def split(sample):
    """Split the sample results into train (before FIRST_TEST_DAY) and test (on or after it) sets."""
    matches = pq.read_table(f"{sample}/raw_matches.parquet").to_pylist()
    results = pd.DataFrame(
        brute_force.filter_valid_results(matches, "match_date")
    ).set_index("match_id")
    results["outcome"] = np.sign(results.home_score - results.away_score).map(
        {1: "H", 0: "D", -1: "A"}
    )
    is_train = results.match_date < pd.Timestamp(queries.FIRST_TEST_DAY)
    return results[is_train], results[~is_train].sort_index()


def to_pandas(df):
    return df.toArrow().to_pandas()


def test_outcome_forecast_beats_base_rate_log_loss(spark, sample, split):
    train, test = split
    forecast = (
        to_pandas(queries.match_outcome_forecast(spark, sample))
        .set_index("match_id")
        .sort_index()
    )
    assert forecast.outcome.equals(test.outcome)
    probs = forecast[["p_home", "p_draw", "p_away"]].to_numpy()
    assert probs.min() > 0 and np.allclose(probs.sum(axis=1), 1, rtol=0, atol=1e-12)
    log_loss = -np.log(
        probs[np.arange(len(test)), test.outcome.map("HDA".index)]
    ).mean()
    assert (
        log_loss
        < 0.99
        * -np.log(test.outcome.map(train.outcome.value_counts(normalize=True))).mean()
    )


def test_goals_forecast_beats_mean_baseline(spark, sample, split):
    train, test = (results[["home_score", "away_score"]] for results in split)
    forecast = (
        to_pandas(queries.match_goals_forecast(spark, sample))
        .set_index("match_id")
        .sort_index()
    )
    predictions = forecast[forecast.is_result].drop(columns="is_result")
    assert predictions.index.equals(test.index) and not forecast.is_result.all()
    mse = ((test - predictions.to_numpy()) ** 2).to_numpy().mean()
    assert mse < 0.975 * ((test - train.mean()) ** 2).to_numpy().mean()


def test_season_points_forecast_beats_constant_baseline(spark, sample):
    forecast = to_pandas(queries.season_points_forecast(spark, sample))
    assert forecast.season.min() == queries.FIRST_TEST_SEASON
    mse = (
        (forecast.predicted_points_per_game - forecast.later_points_per_game) ** 2
    ).mean()
    assert mse < 0.92 * forecast.later_points_per_game.var(ddof=0)


def test_season_examples_split_after_tenth_game():
    matches = [match(i, away_score=int(i >= 10)) for i in range(15)]
    short_season = [match(20 + i, "C", "D") for i in range(14)]
    assert [
        row[2:]
        for row in sorted(
            build_season_examples(raw(MATCHES, matches + short_season)).collect()
        )
    ] == [
        ("A", 30, 10, 0, 1.0),
        ("B", 0, 0, 10, 1.0),
    ]


def test_rates_ignore_results_at_or_after_kickoff(either_path):
    def collect_rates(goals):
        simultaneous = [
            match(match_id, "A", "C", goals, match_date=day(5))
            for match_id in (2, 3, 4)
        ]
        matches = [match(1, home_score=3), *simultaneous, fixture(9)]
        return {
            row[0]: row[1:]
            for row in compute_team_rates(raw(MATCHES, matches))
            .select("match_id", *RATES)
            .collect()
        }

    low, high = collect_rates(0), collect_rates(9)
    assert low[1] == (0, 0, 0, 0)
    assert low[2] == low[3] == low[4] == high[4] != low[1]
    assert low[9][0] < high[9][0]


@pytest.mark.parametrize(
    "query", [queries.match_outcome_forecast, queries.match_goals_forecast]
)
@pytest.mark.parametrize(
    "history", [[], [match(1), match(2, home_score=2**31 - 1), match(3, away_score=-1)]]
)
def test_forecasts_are_finite_and_positive_with_empty_or_extreme_history(
    spark, tmp_path, query, history
):
    test_matches = [
        match(400),
        match(401, "New", "Newer"),
        match(402, match_date=day(2_000_000)),
    ]
    forecast = to_pandas(
        query(spark, write_dataset(tmp_path, {"raw_matches": history + test_matches}))
    )
    values = forecast.select_dtypes(float).to_numpy()
    assert len(values) == 3 and np.isfinite(values).all() and values.min() > 0


def test_profile_clusters_are_compact_and_independent_of_partitioning(
    spark, sample, tmp_path
):
    clusters_df = queries.team_profile_clusters(spark, sample)
    clusters_pdf = to_pandas(clusters_df)
    features = clusters_pdf[list(FEATURE_COLUMNS)].apply(
        lambda col: (col - col.mean()) / col.std()
    )
    residuals = features - features.groupby(clusters_pdf.cluster).transform("mean")
    assert set(clusters_pdf.cluster) == set(range(5))
    assert (residuals**2).to_numpy().sum() < 0.45 * (features**2).to_numpy().sum()

    shuffled_df = build_profile_features(Dataset(spark, sample).matches).repartition(5)
    model_path = str(tmp_path / "model")
    assert (
        to_multiset(cluster_profiles(shuffled_df, model_path))
        == to_multiset(assign_profiles(shuffled_df, model_path))
        == to_multiset(clusters_df)
    )


def test_teams_with_identical_features_share_a_cluster(tmp_path):
    matches = [match(match_id, away_score=1) for match_id in range(10)] + [
        match(99, "C", "D")
    ]
    clusters_df = cluster_profiles(
        build_profile_features(raw(MATCHES, matches)), str(tmp_path / "model")
    )
    assert [row[2:] for row in sorted(clusters_df.collect())] == [
        ("A", 1.0, 1.0, 1.0, 0),
        ("B", 1.0, 1.0, 1.0, 0),
    ]


def run_simulation(standings, matches, home_goals=2.0, away_goals=0.5):
    forecast = {
        "match_id": 1,
        "expected_home_goals": home_goals,
        "expected_away_goals": away_goals,
    }
    goals_df = frame(
        [forecast],
        "match_id bigint, expected_home_goals double, expected_away_goals double",
    )
    return sorted(
        simulate_seasons(
            raw(STANDINGS, standings), raw(MATCHES, matches), goals_df, runs=4_000
        ).collect()
    )


def goal_margin_probability(predicate, home_goals=2.0, away_goals=0.5):
    def poisson_pmf(goals, mean):
        return math.exp(-mean) * mean**goals / math.factorial(goals)

    scores = (
        (home, away)
        for home in range(30)
        for away in range(30)
        if predicate(home - away)
    )
    return sum(
        poisson_pmf(home, home_goals) * poisson_pmf(away, away_goals)
        for home, away in scores
    )


def test_simulation_approximates_exact_probabilities():
    standings = [
        standing("A", 2),
        standing("B", 2, 1),
        standing("C", 0, 0, 4, inserted_at=day(0)),
    ]
    a, b, c = run_simulation(
        standings,
        [
            fixture(-7),
            fixture(1),
            fixture(2, season="2023"),
            fixture(3, "C", None),
            match(4),
        ],
    )
    p_win = goal_margin_probability(lambda margin: margin > 0)
    p_draw = goal_margin_probability(lambda margin: margin == 0)
    assert (a.remaining, a.expected_points, a.title_chance) == pytest.approx(
        (1, 6 + 3 * p_win + p_draw, p_win), rel=0.04
    )
    assert a.title_chance + b.title_chance == pytest.approx(1)
    assert c[3:] == (0, 0, 0.0, 3.0, 0.0, 1.0)


@pytest.mark.parametrize(("lead", "home_goals"), [(1, 1.1), (4, 2.0), (15, 9.0)])
def test_final_goal_difference_breaks_ties_and_tied_teams_split_title_probability(
    lead, home_goals
):
    a, b = run_simulation(
        [standing("A", 1), standing("B", 2, goals_for=2 + lead)],
        [fixture(1)],
        home_goals,
    )
    p_outright = goal_margin_probability(lambda margin: 2 * margin > lead, home_goals)
    p_tie = goal_margin_probability(lambda margin: 2 * margin == lead, home_goals)
    assert a.title_chance == pytest.approx(p_outright + p_tie / 2, abs=0.025)
    assert a.title_chance + b.title_chance == pytest.approx(1)
    assert a.expected_position + b.expected_position == pytest.approx(3)


def test_season_examples_do_not_clip_large_scores():
    matches = [match(match_id, home_score=30) for match_id in range(15)]
    assert (
        build_season_examples(raw(MATCHES, matches))
        .where("team = 'A'")
        .first()
        .early_scored
        == 300
    )


def test_calibration_includes_empty_bands():
    columns = ("match_id", "outcome", "p_home", "p_draw", "p_away")
    forecasts = [
        dict(zip(columns, row))
        for row in [(1, "H", 0.5, 0.3, 0.2), (2, "A", 0.599998, 0.299999, 0.100003)]
    ]
    forecasts = frame(
        forecasts,
        "match_id bigint, outcome string, p_home double, p_draw double, p_away double",
    )
    matches_df = raw(
        MATCHES, [match(1, competition=None), match(2, competition=None), match(3)]
    )
    rows = compute_calibration(forecasts, matches_df).collect()
    bands = {(row.competition, row.outcome, row.band): row[3:] for row in rows}
    assert len(rows) == len(bands) == 30
    assert bands[None, "H", 5] == pytest.approx((2, 1, 2, 1, 0.549999, 0.5, -0.049999))
    assert bands[None, "D", 3] == pytest.approx((2, 0, 1, 0, 0.3, 0.0, -0.3))
    assert bands[None, "A", 9] == (2, 1, 0, 0, None, None, None)


def test_simulated_points_are_within_feasible_bounds(spark, sample):
    forecast = to_pandas(queries.season_simulation(spark, sample))
    assert (
        not forecast.duplicated(["competition", "team"]).any()
        and forecast.remaining.max() > 0
    )
    assert forecast.expected_points.between(
        forecast.points, forecast.points + 3 * forecast.remaining
    ).all()
    assert np.allclose(
        forecast.groupby("competition").title_chance.sum(), 1, rtol=0, atol=1e-9
    )


def test_small_league_simulation_avoids_shuffling_runs_and_matches_large_league_path(
    spark, monkeypatch
):
    standings = [
        standing("A"),
        standing("B"),
        standing("C"),
        standing("D", competition="Other"),
    ]
    matches = [fixture(1), fixture(2, "B", "C")]
    results = []
    shuffle_rows, _ = measure_shuffle_write(
        spark, lambda: results.extend(run_simulation(standings, matches))
    )
    assert shuffle_rows < 400
    monkeypatch.setattr(skew, "SMALL_GROUP_ROWS", 1)
    assert run_simulation(standings, matches) == results
