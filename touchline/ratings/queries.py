"""Queries that compute team ratings from a dataset folder."""

from pyspark.sql import DataFrame, SparkSession

from touchline.ratings import elo, networks, schedule
from touchline.sources.datasets import Dataset


def elo_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Elo ratings by replaying each competition's full result history in kickoff order."""
    return elo.elo_ratings(Dataset(spark, folder).matches)


def schedule_adjusted_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Rate teams per season, adjusting for strength of schedule. Cup games link the leagues."""
    return schedule.schedule_adjusted_ratings(Dataset(spark, folder).matches)


def win_graph_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Score teams by PageRank on the win graph, so that wins over strong teams carry more weight."""
    return networks.win_graph_rank(Dataset(spark, folder).matches)


def team_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Group teams into connected components of the fixture graph, within which ratings are comparable."""
    return networks.team_networks(Dataset(spark, folder).matches)
