"""Match forecasts using features from :func:`compute_team_rates`. Each result is a training example."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.forecasts.features import RATES
from touchline.forecasts.fitting import (
    DECIMALS,
    feature_vector,
    clamp_prediction,
    add_prior_examples,
)
from touchline.operators.keyed import union_all

OUTCOMES = ("H", "D", "A")
MIN_PROBABILITY = 1e-4
EXPECTED_GOALS_RANGE = (0.01, 100.0)
CALIBRATION_BINS = 10

_PROBABILITY_COLUMNS = ("p_home", "p_draw", "p_away")
_OPPOSITE = {"home": "away", "away": "home"}


def fit_outcome_model(results: DataFrame, path: str) -> None:
    """Fit a multinomial logistic regression of home win, draw and away win, and save it at ``path``."""
    examples = results.select(feature_vector(*RATES), _outcome_index().alias("label"))
    estimator = LogisticRegression(family="multinomial", regParam=1e-3, tol=1e-5)
    estimator.fit(add_prior_examples(examples, len(RATES), range(len(OUTCOMES)))).save(
        path
    )


def predict_outcomes(matches: DataFrame, path: str) -> DataFrame:
    """Predict home, draw and away probabilities with the saved model, including the actual ``outcome`` if known."""
    predictions = LogisticRegressionModel.load(path).transform(
        matches.select("*", feature_vector(*RATES))
    )
    probabilities = vector_to_array(F.col("probability"))
    p_home, p_draw = (
        F.round(
            MIN_PROBABILITY
            + (1 - len(OUTCOMES) * MIN_PROBABILITY) * probabilities[index],
            DECIMALS,
        )
        for index in (0, 1)
    )
    return predictions.select(
        "match_id",
        F.get(F.lit(list(OUTCOMES)), _outcome_index().cast("int")).alias("outcome"),
        p_home.alias("p_home"),
        p_draw.alias("p_draw"),
        F.round(1 - p_home - p_draw, DECIMALS).alias("p_away"),
    )


def fit_goals_model(results: DataFrame, path: str) -> None:
    """Fit a single-pass ridge regression of goals scored, shared by both sides, and save it at ``path``."""
    side_examples = [
        results.select(_side_features(side), F.expr(f"double({side}_score) AS label"))
        for side in _OPPOSITE
    ]
    estimator = LinearRegression(regParam=1e-3, solver="normal")
    estimator.fit(
        add_prior_examples(union_all(side_examples), len(RATES) + 2, [1.0, 2.0])
    ).save(path)


def predict_goals(matches: DataFrame, path: str) -> DataFrame:
    """Predict expected goals for both sides of each match with the saved model."""
    model = LinearRegressionModel.load(path)
    for side in _OPPOSITE:
        predictions = model.transform(matches.select("*", _side_features(side)))
        expected_goals = clamp_prediction(*EXPECTED_GOALS_RANGE)
        matches = predictions.select(
            *matches.columns, expected_goals.alias(f"expected_{side}_goals")
        )
    return matches.select(
        "match_id", "is_result", "expected_home_goals", "expected_away_goals"
    )


def compute_calibration(forecasts: DataFrame, matches: DataFrame) -> DataFrame:
    """Compare ``forecasts`` with observed frequencies per competition, outcome and probability bin.

    Each competition includes every bin for every outcome. Empty bins have null rates.
    """
    probabilities = F.array(
        *(
            F.struct(F.lit(o).alias("called"), F.col(p).alias("p"))
            for o, p in zip(OUTCOMES, _PROBABILITY_COLUMNS)
        )
    )
    predictions = forecasts.join(
        matches.select("match_id", "competition"), "match_id"
    ).select("*", F.inline(probabilities))
    # Probabilities have a fixed scale, so summing them as decimals is exact and independent of row order.
    bin_stats = predictions.groupBy(
        "competition",
        "called",
        F.floor(CALIBRATION_BINS * F.col("p")).cast("int").alias("band"),
    ).agg(
        F.count("*").alias("forecasts"),
        F.count_if(F.col("called") == F.col("outcome")).alias("observed"),
        (
            F.sum(F.col("p").cast(f"decimal(18, {DECIMALS})")).cast("double")
            / F.count("*")
        ).alias("mean"),
    )
    outcome_stats = bin_stats.groupBy(
        "competition", F.col("called").alias("outcome")
    ).agg(
        F.sum("forecasts").alias("matches"),
        F.sum("observed").alias("outcome_matches"),
        F.map_from_entries(
            F.collect_list(F.struct("band", F.struct("forecasts", "observed", "mean")))
        ).alias("bands"),
    )
    return outcome_stats.selectExpr(
        "*", f"explode(sequence(0, {CALIBRATION_BINS - 1})) AS band"
    ).selectExpr(
        "competition",
        "outcome",
        "band",
        "matches",
        "outcome_matches",
        "coalesce(bands[band].forecasts, 0) AS forecasts",
        "coalesce(bands[band].observed, 0) AS observed",
        "bands[band].mean AS mean_probability",
        "bands[band].observed / bands[band].forecasts AS observed_share",
        "bands[band].observed / bands[band].forecasts - bands[band].mean AS gap",
    )


def _outcome_index() -> Column:
    return F.expr("1 - sign(bigint(home_score) - away_score)")


def _side_features(side: str) -> Column:
    rate_columns = (
        f"{prefix}_{rate}"
        for prefix in (side, _OPPOSITE[side])
        for rate in ("attack", "defence")
    )
    # Attack and opposing defence interact multiplicatively, which a linear model of log rates cannot express.
    interaction = F.expm1(F.col(f"{side}_attack") + F.col(f"{_OPPOSITE[side]}_defence"))
    return feature_vector(*rate_columns, interaction, F.lit(float(side == "home")))
