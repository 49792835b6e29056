"""Rest-of-season forecasts based on early-season results."""

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.forecasts.fitting import (
    feature_vector,
    clamp_prediction,
    add_prior_examples,
)
from touchline.models.games import (
    KICKOFF_ORDER,
    POINTS_FOR_WIN,
    SEASON_KEY,
    TEAM_SEASON_KEY,
    is_result,
    explode_team_games,
)
from touchline.operators.keyed import all_not_null

EARLY_GAMES = 10
MIN_GAMES = 15

# An average team's points, goals scored and goals conceded per game are all close to this value.
TYPICAL_RATE = 1.4

_EARLY_TOTALS = ("early_points", "early_scored", "early_conceded")


def build_season_examples(matches: DataFrame) -> DataFrame:
    """Compute early-season totals and later points per game for team seasons with at least ``MIN_GAMES`` games."""
    games = explode_team_games(
        matches.filter(is_result() & all_not_null(*SEASON_KEY, "match_date"))
    )
    # Spark also applies the window group limit before the shuffle, so each task shuffles few games per team.
    game_number = F.row_number().over(
        Window.partitionBy(*TEAM_SEASON_KEY).orderBy(*KICKOFF_ORDER)
    )
    early_totals = (
        games.withColumn("number", game_number)
        .filter(F.col("number") <= EARLY_GAMES)
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            F.sum("points_earned").alias("early_points"),
            F.sum("goals_scored").alias("early_scored"),
            F.sum("goals_conceded").alias("early_conceded"),
        )
    )
    season_totals = games.groupBy(*TEAM_SEASON_KEY).agg(
        F.count("*").alias("games"), F.sum("points_earned").alias("points")
    )
    later_points_per_game = (F.col("points") - F.col("early_points")) / (
        F.col("games") - EARLY_GAMES
    )
    return early_totals.join(
        season_totals.filter(F.col("games") >= MIN_GAMES), list(TEAM_SEASON_KEY)
    ).select(
        *early_totals.columns, later_points_per_game.alias("later_points_per_game")
    )


def fit_points_model(team_seasons: DataFrame, path: str) -> None:
    """Fit a ridge regression of later points per game on the early-season rates, and save it at ``path``."""
    examples = team_seasons.select(
        _features(), F.col("later_points_per_game").alias("label")
    )
    estimator = LinearRegression(regParam=0.01, solver="normal")
    estimator.fit(
        add_prior_examples(examples, len(_EARLY_TOTALS), [TYPICAL_RATE])
    ).save(path)


def predict_points(team_seasons: DataFrame, path: str) -> DataFrame:
    """Predict rest-of-season points per game with the saved model, including the actual value for comparison."""
    predictions = LinearRegressionModel.load(path).transform(
        team_seasons.select("*", _features())
    )
    predicted_rate = clamp_prediction(0, POINTS_FOR_WIN).alias(
        "predicted_points_per_game"
    )
    return predictions.select(
        *TEAM_SEASON_KEY, "early_points", "later_points_per_game", predicted_rate
    )


def _features() -> Column:
    return feature_vector(
        *(F.col(column) / EARLY_GAMES - TYPICAL_RATE for column in _EARLY_TOTALS)
    )
