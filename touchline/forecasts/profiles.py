"""Playing profiles: clusters of team seasons with similar scoring, conceding and draw rates."""

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.forecasts.fitting import feature_vector
from touchline.models.games import (
    SEASON_KEY,
    TEAM_SEASON_KEY,
    count_results,
    is_result,
    explode_team_games,
)
from touchline.operators.keyed import all_not_null
from touchline.runtime import checkpoint, checkpoint_measuring

NUM_CLUSTERS = 5
MIN_GAMES = 10
FEATURE_COLUMNS = ("scored_per_game", "conceded_per_game", "draw_share")


def build_profile_features(matches: DataFrame) -> DataFrame:
    """Compute per-game scoring, conceding and draw rates for team seasons with at least ``MIN_GAMES`` games."""
    game_count = F.count("*")
    return (
        explode_team_games(matches.filter(is_result() & all_not_null(*SEASON_KEY)))
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            game_count.alias("games"),
            (F.sum("goals_scored") / game_count).alias("scored_per_game"),
            (F.sum("goals_conceded") / game_count).alias("conceded_per_game"),
            (count_results("D") / game_count).alias("draw_share"),
        )
        .filter(F.col("games") >= MIN_GAMES)
        .drop("games")
    )


def cluster_profiles(features: DataFrame, path: str, seed: int = 1) -> DataFrame:
    """Label each team season with a k-means ``cluster``, saving the fitted scaler and centroids at ``path``.

    If all feature vectors are identical, no model is fitted or saved and every row is assigned to cluster 0.
    """
    feature_struct = F.struct(*FEATURE_COLUMNS)
    features, metrics = checkpoint_measuring(
        features,
        rows=F.count("*"),
        varied=F.min(feature_struct) != F.max(feature_struct),
    )
    if not metrics["varied"]:
        return features.withColumn("cluster", F.lit(0))
    # K-means initialization samples by row position, so partitioning and sort order must be deterministic.
    repartitioned = features.repartition(
        2 + math.isqrt(metrics["rows"]) // 50, *TEAM_SEASON_KEY
    )
    vectors = checkpoint(
        repartitioned.sortWithinPartitions(*TEAM_SEASON_KEY).select(
            feature_vector(*FEATURE_COLUMNS)
        )
    )
    scaler = StandardScaler(
        inputCol="features", outputCol="standardized", withMean=True
    )
    kmeans = KMeans(
        featuresCol="standardized",
        predictionCol="cluster",
        k=NUM_CLUSTERS,
        seed=seed,
        tol=0.01,
    )
    Pipeline(stages=[scaler, kmeans]).fit(vectors).save(path)
    return assign_profiles(features, path)


def assign_profiles(features: DataFrame, path: str) -> DataFrame:
    """Assign each team season to the nearest centroid of the model saved at ``path``."""
    predictions = PipelineModel.load(path).transform(
        features.select("*", feature_vector(*FEATURE_COLUMNS))
    )
    return predictions.select(*features.columns, "cluster")
