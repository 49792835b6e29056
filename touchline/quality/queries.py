"""Queries that run data quality checks, violation reports and audits on a dataset folder."""

from pyspark.sql import DataFrame, SparkSession

from touchline.models.build import derive_models
from touchline.quality import audits, suite, violations
from touchline.sources.datasets import Dataset
from touchline.sources.feeds import MATCHES, SCORERS, STANDINGS


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run all 23 checks on the staging views and marts, and report the violation count for each."""
    dataset = Dataset(spark, folder)
    return suite.quality_report(
        derive_models(dataset.matches, dataset.standings, dataset.scorers)
    )


def match_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """List matches with a missing team, a finished status but no score, or the same home and away team."""
    return violations.match_rule_violations(Dataset(spark, folder).matches)


def unknown_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """List match statuses outside the nine accepted values, which indicate an upstream change."""
    return violations.unknown_statuses(Dataset(spark, folder).matches)


def standings_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """List standings rows with inconsistent games played, points or goal difference."""
    return violations.standings_rule_violations(Dataset(spark, folder).standings)


def penalty_violations(spark: SparkSession, folder: str) -> DataFrame:
    """List scorers with more penalty goals than total goals."""
    return violations.penalty_violations(Dataset(spark, folder).scorers)


def grain_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys in the standings and scorers tables."""
    dataset = Dataset(spark, folder)
    return violations.grain_violations(dataset.standings, dataset.scorers)


def league_table_violations(spark: SparkSession, folder: str) -> DataFrame:
    """List current league table rows with more than three points per game or a duplicate team."""
    return violations.league_table_violations(Dataset(spark, folder).standings)


def standings_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the source's league tables with tables recomputed from stored results."""
    dataset = Dataset(spark, folder)
    return audits.standings_reconciliation(dataset.standings, dataset.matches)


def fixture_list_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find league pairings without a matching return fixture."""
    dataset = Dataset(spark, folder)
    return audits.fixture_list_gaps(dataset.matches, dataset.standings)


def reissued_fixtures(spark: SparkSession, folder: str) -> DataFrame:
    """Find fixtures that the source reissued under a new id, and flag those that are double-counted."""
    return audits.reissued_fixtures(Dataset(spark, folder).matches)


def schedule_clashes(spark: SparkSession, folder: str) -> DataFrame:
    """Find days on which a team is scheduled for more than one match."""
    return audits.schedule_clashes(Dataset(spark, folder).matches)


def warehouse_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Report each competition's lag behind the latest load and its overdue fixture count."""
    dataset = Dataset(spark, folder)
    return audits.warehouse_freshness(
        dataset.matches, dataset.standings, dataset.scorers
    )


def stale_fixtures(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored matches whose result was never loaded or has since been corrected."""
    dataset = Dataset(spark, folder)
    return audits.stale_fixtures(dataset.matches, dataset.payloads(MATCHES))


def stale_scorers(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored scorers who no longer appear in the source feed and will never be refreshed."""
    dataset = Dataset(spark, folder)
    return audits.stale_scorers(dataset.scorers, dataset.payloads(SCORERS))


def standings_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Find standings polls that return older data than was previously received."""
    dataset = Dataset(spark, folder)
    return audits.standings_regressions(dataset.standings, dataset.payloads(STANDINGS))
