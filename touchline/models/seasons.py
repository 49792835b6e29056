"""Current-season selection. Seasons are strings, compared lexicographically by code point."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.models.games import is_finished
from touchline.operators.keyed import all_not_null
from touchline.operators.skew import broadcast_if_small, lookup, total_bytes
from touchline.runtime import checkpoint_measuring
from touchline.warehouse.table import PARTITION, partition_filter, partition_label

PER_COMPETITION = ("competition",)
POOLED = ()


def has_season_started() -> Column:
    """True if a standings row has at least one game played."""
    return F.col("played") > 0


def latest_season(df: DataFrame, is_active: Column, by: Sequence[str]) -> DataFrame:
    """Return the maximum ``season`` per ``by`` group among rows that satisfy ``is_active``."""
    return df.filter(is_active).groupBy(*by).agg(F.max("season").alias("season"))


def latest_started_season(
    standings: DataFrame, by: Sequence[str] = PER_COMPETITION
) -> DataFrame:
    """Return all standings for the latest season in which any team has played, ignoring pre-season tables."""
    return _filter_latest_season(standings, has_season_started(), by)


def latest_finished_season(
    matches: DataFrame, by: Sequence[str] = PER_COMPETITION
) -> DataFrame:
    """Return the finished matches from the latest season that has at least one."""
    return _filter_latest_season(matches.filter(is_finished()), F.lit(True), by)


def _filter_latest_season(
    df: DataFrame, is_active: Column, by: Sequence[str]
) -> DataFrame:
    """Filter to each group's latest active season. A column-pruned first pass avoids a full scan of the others."""
    df = df.filter(all_not_null(*by, "season"))
    season_keys = [*by, "season"]
    latest, metrics = checkpoint_measuring(
        latest_season(df, is_active, by),
        size=total_bytes(season_keys),
        seasons=F.collect_set("season"),
        labels=F.collect_set(partition_label(F.col("season"))),
    )
    if PARTITION in df.columns:
        df = df.filter(partition_filter(metrics["labels"]))
    df = df.filter(F.col("season").isin(sorted(metrics["seasons"])))
    return (
        lookup(
            df,
            broadcast_if_small(latest.toDF(*season_keys), metrics["size"]),
            season_keys,
            "left_semi",
        )
        if by
        else df
    )


def current_seasons(matches: DataFrame, standings: DataFrame) -> DataFrame:
    """Return each mart's current season per competition and whether the two marts agree."""
    season = F.col("season")
    seasons = matches.select(
        "competition", "season", is_finished().alias("finished")
    ).unionByName(
        standings.select(
            "competition", "season", has_season_started().alias("started")
        ),
        allowMissingColumns=True,
    )
    return (
        seasons.filter(all_not_null("competition"))
        .distinct()
        .groupBy("competition")
        .agg(
            F.max(F.when(F.col("started"), season)).alias("table_season"),
            F.max(F.when(F.col("finished"), season)).alias("form_season"),
            F.max(season).alias("newest_season"),
        )
        .withColumn("marts_agree", F.col("table_season") == F.col("form_season"))
    )
