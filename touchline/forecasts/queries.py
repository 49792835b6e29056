"""Forecast queries that train on a dataset's earlier records and predict on its later ones."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.forecasts import matches, profiles, seasons, simulation
from touchline.forecasts.features import compute_team_rates
from touchline.models.games import has_two_teams, is_result, is_undecided, is_upcoming
from touchline.operators.keyed import all_not_null
from touchline.runtime import checkpoint, unique_run_path
from touchline.sources.datasets import Dataset

FIRST_TEST_DAY = date(2025, 7, 1)
FIRST_TEST_SEASON = "2024"


def match_outcome_forecast(
    spark: SparkSession, folder: str, test_from: date = FIRST_TEST_DAY
) -> DataFrame:
    """Train on earlier results and predict win, draw and loss probabilities for later ones."""
    train_df, test_df = _split_rates_by_date(
        test_from, Dataset(spark, folder), is_result()
    )
    model_path = unique_run_path(spark, "match_outcome_model")
    matches.fit_outcome_model(train_df, model_path)
    return matches.predict_outcomes(test_df, model_path)


def forecast_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare predicted probabilities with observed outcomes, per competition and probability bin."""
    return matches.compute_calibration(
        match_outcome_forecast(spark, folder), Dataset(spark, folder).matches
    )


def match_goals_forecast(
    spark: SparkSession, folder: str, test_from: date = FIRST_TEST_DAY
) -> DataFrame:
    """Train on earlier results and predict each side's expected goals for later results and unplayed fixtures."""
    train_df, test_df = _split_rates_by_date(
        test_from, Dataset(spark, folder), is_result() | is_upcoming()
    )
    model_path = unique_run_path(spark, "match_goals_model")
    matches.fit_goals_model(train_df.filter("is_result"), model_path)
    return matches.predict_goals(test_df, model_path)


def season_points_forecast(
    spark: SparkSession, folder: str, test_from: str = FIRST_TEST_SEASON
) -> DataFrame:
    """Predict a team's points per game for the rest of a season from its first ten games."""
    examples = checkpoint(seasons.build_season_examples(Dataset(spark, folder).matches))
    model_path = unique_run_path(spark, "season_points_model")
    seasons.fit_points_model(examples.filter(F.col("season") < test_from), model_path)
    return seasons.predict_points(
        examples.filter(F.col("season") >= test_from), model_path
    )


def season_simulation(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate expected points and title probabilities by simulating the rest of each current season."""
    dataset = Dataset(spark, folder)
    rates = _compute_rates(dataset, is_result() | (is_undecided() & has_two_teams()))
    model_path = unique_run_path(spark, "match_goals_model")
    matches.fit_goals_model(rates.filter("is_result"), model_path)
    expected_goals = matches.predict_goals(rates.filter("NOT is_result"), model_path)
    return simulation.simulate_seasons(
        dataset.standings, dataset.matches, expected_goals
    )


def team_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster team seasons into five playing profiles by goals scored, goals conceded and draw rate."""
    features = profiles.build_profile_features(Dataset(spark, folder).matches)
    return profiles.cluster_profiles(
        features, unique_run_path(spark, "team_profile_model")
    )


def _compute_rates(dataset: Dataset, predicate: Column) -> DataFrame:
    return checkpoint(
        compute_team_rates(
            dataset.matches.filter(predicate & all_not_null("match_date"))
        )
    )


def _split_rates_by_date(
    split_date: date, dataset: Dataset, predicate: Column
) -> tuple[DataFrame, DataFrame]:
    rates = _compute_rates(dataset, predicate)
    is_train = F.to_date("match_date") < split_date
    return rates.filter(is_train), rates.filter(~is_train)
