"""Reports of the rows that fail checks, with the details needed to fix them. The inputs are raw tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.models.seasons import latest_started_season
from touchline.models.staging import STG_MATCHES, STG_SCORERS, STG_STANDINGS
from touchline.models.standings import with_rates
from touchline.operators.keyed import union_all
from touchline.operators.skew import lookup
from touchline.quality import suite
from touchline.quality.checks import find_row_violations


def match_rule_violations(matches: DataFrame) -> DataFrame:
    """Return matches with a missing team, a finished status but no score, or the same home and away team."""
    return find_row_violations(STG_MATCHES.apply(matches), suite.MATCH_RULES).select(
        "match_id",
        "check_name",
        "competition",
        "season",
        "home_team",
        "away_team",
        "home_score",
        "away_score",
    )


def unknown_statuses(matches: DataFrame) -> DataFrame:
    """Return each unknown status with its match count and distinct competition count."""
    return (
        matches.filter(suite.ACCEPTED_STATUS_CHECK.offends)
        .groupBy("status")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("competition").alias("competitions"),
        )
    )


def standings_rule_violations(standings: DataFrame) -> DataFrame:
    """Return stored and expected values for rows with inconsistent games played, points or goal difference."""
    values = F.coalesce(
        *(
            F.when(
                F.col("check_name") == name,
                F.expr(
                    f"struct(bigint({column}) AS stored_value, {expected} AS expected_value)"
                ),
            )
            for name, (column, expected) in suite.STANDINGS_IDENTITIES.items()
        )
    )
    return (
        find_row_violations(
            STG_STANDINGS.apply(standings, keep=["id"]), suite.STANDINGS_RULES
        )
        .withColumn("values", values)
        .select("id", "check_name", "competition", "season", "team", "values.*")
    )


def penalty_violations(scorers: DataFrame) -> DataFrame:
    """Return scorers with more penalty goals than total goals."""
    return suite.PENALTIES_CHECK.violations(
        STG_SCORERS.apply(scorers, keep=["id"])
    ).select("id", "competition", "season", "player_name", "team", "goals", "penalties")


def grain_violations(standings: DataFrame, scorers: DataFrame) -> DataFrame:
    """Return duplicate keys, which indicate that a load appended instead of upserting."""
    return union_all(
        [
            check.violations(df).select(
                F.lit(check.relation).alias("relation"),
                "competition",
                "season",
                F.col(check.keys[-1]).alias("key_name"),
                "row_count",
            )
            for check, df in (
                (suite.STANDINGS_GRAIN, standings),
                (suite.SCORERS_GRAIN, scorers),
            )
        ]
    )


def league_table_violations(standings: DataFrame) -> DataFrame:
    """Return current league table rows with too many points per game or a duplicate team."""
    current_standings = with_rates(
        latest_started_season(STG_STANDINGS.apply(standings))
    )
    unique_check = suite.UNIQUE_TEAM_CHECK
    duplicates = lookup(
        current_standings,
        unique_check.violations(current_standings),
        unique_check.keys,
        "left_semi",
    )
    return (
        find_row_violations(current_standings, [suite.POINTS_PER_GAME_CHECK])
        .unionByName(duplicates.withColumn("check_name", F.lit(unique_check.name)))
        .select(
            "check_name",
            "competition",
            "season",
            "team",
            "points",
            "played",
            "points_per_game",
        )
    )
