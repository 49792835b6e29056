"""Helpers shared by the models."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Distributed floating-point sums vary slightly between runs, so predictions are rounded for reproducibility.
DECIMALS = 6


def feature_vector(*features: Column | str) -> Column:
    """Assemble numeric columns into a Spark ML vector named ``features``."""
    return array_to_vector(F.array(*features).cast("array<double>")).alias("features")


def add_prior_examples(
    examples: DataFrame, num_features: int, labels: Sequence[float]
) -> DataFrame:
    """Smooth ``examples`` with one synthetic, all-zero example per label.

    Large training sets outweigh them. On small ones, they keep every label represented and the fit well defined.
    """
    zero_vector = feature_vector(*[F.lit(0.0)] * num_features)
    prior = examples.sparkSession.range(0, 1, 1, 1).select(
        zero_vector, F.explode(F.lit(list(labels))).alias("label")
    )
    return examples.union(prior)


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp ``value`` to the range ``[lower, upper]``."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def clamp_prediction(lower: float, upper: float) -> Column:
    """Clamp the ``prediction`` column to ``[lower, upper]`` and round it."""
    return F.round(clamp(F.col("prediction"), lower, upper), DECIMALS)
