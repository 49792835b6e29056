"""Entry points for running analytics queries on a dataset folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.analytics import history, identity, players, results, sketches, tables
from touchline.operators.bloom import build_filter
from touchline.sources.datasets import Dataset
from touchline.sources.feeds import MATCHES, SCORERS, STANDINGS
from touchline.warehouse.catalog import Warehouse


def match_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Derive a change feed of status updates, rescheduled kickoffs and score corrections from fixture snapshots."""
    return history.match_change_log(Dataset(spark, folder).payloads(MATCHES))


def standings_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each team's standings."""
    table = Warehouse.scratch(spark, "standings_history").table(
        history.STANDINGS_HISTORY
    )
    table.replace_all(
        history.standings_history(Dataset(spark, folder).payloads(STANDINGS))
    )
    return table.read()


def standings_at_kickoff(spark: SparkSession, folder: str) -> DataFrame:
    """Return both teams' position and points from the latest snapshot before each fixture's kickoff."""
    dataset = Dataset(spark, folder)
    return history.standings_at_kickoff(dataset.matches, dataset.payloads(STANDINGS))


def scorer_weekly_gains(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly goal and assist deltas from cumulative scorer snapshots."""
    return history.scorer_weekly_gains(Dataset(spark, folder).payloads(SCORERS))


def table_by_matchday(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct league standings after each matchday using only match results."""
    return tables.table_by_matchday(Dataset(spark, folder).matches)


def head_to_head_table(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each season's teams using head-to-head tiebreakers, alongside the standard rank."""
    return tables.head_to_head_table(Dataset(spark, folder).matches)


def title_race(spark: SparkSession, folder: str) -> DataFrame:
    """Compute bounds on each team's final position from the current standings and remaining fixtures."""
    dataset = Dataset(spark, folder)
    return tables.title_race(dataset.standings, dataset.matches)


def season_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each league's consecutive seasons to find teams that joined or left and changes in points."""
    return tables.season_movers(Dataset(spark, folder).standings)


def league_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Build an overview of each league: current standings with each team's form and top scorer."""
    dataset = Dataset(spark, folder)
    return tables.league_overview(dataset.standings, dataset.matches, dataset.scorers)


def top_scorers(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the top ten scorers of each season, with their share of team goals."""
    dataset = Dataset(spark, folder)
    return players.top_scorers(dataset.scorers, dataset.standings)


def player_careers(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each player's statistics across seasons, clubs and competitions, and find their best season."""
    return players.player_careers(Dataset(spark, folder).scorers)


def team_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find each team's longest winning, unbeaten and losing streaks and its current streak."""
    return results.team_streaks(Dataset(spark, folder).matches)


def head_to_head_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the all-time record for each pair of teams that have played each other."""
    return results.head_to_head_records(Dataset(spark, folder).matches)


def fixture_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return both teams' recent form and head-to-head record for each unplayed fixture."""
    return results.fixture_preview(Dataset(spark, folder).matches)


def home_advantage_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Measure home advantage and scoring by competition and season, with subtotals."""
    return results.home_advantage_rollup(Dataset(spark, folder).matches)


def rest_day_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Count match outcomes by the home and away teams' rest days."""
    return results.rest_day_effect(Dataset(spark, folder).matches)


def team_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find team names that differ only in case, spacing or accents and so create duplicate clubs."""
    dataset = Dataset(spark, folder)
    return identity.find_name_variants(
        dataset.matches, dataset.standings, dataset.scorers
    )


def club_identity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve team names to clubs, accounting for sponsors, renames and misspellings."""
    dataset = Dataset(spark, folder)
    return identity.resolve_clubs(dataset.matches, dataset.standings, dataset.scorers)


def approx_season_participants(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct teams and pairings per season and across all seasons."""
    return sketches.estimate_season_participants(Dataset(spark, folder).matches)


def approx_feed_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert one sketch per fetch date and use the sketches to estimate cumulative distinct matches."""
    feed_days_table = Warehouse.scratch(spark, "approx_feed_growth").table(
        sketches.FEED_DAYS
    )
    daily_summaries = sketches.summarize_feed_days(
        Dataset(spark, folder).payloads(MATCHES)
    )
    feed_days_table.merge(daily_summaries, ["fetch_date"], replace_when=F.lit(True))
    return sketches.estimate_feed_growth(feed_days_table.read())


def approx_rate_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of points and goals per game in each season."""
    return sketches.estimate_rate_quantiles(Dataset(spark, folder).standings)


def unseen_match_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Store a Bloom filter of all match IDs and check incoming IDs using only the filter."""
    dataset = Dataset(spark, folder)
    filter_table = Warehouse.scratch(spark, "unseen_match_screen").table(
        sketches.STORED_MATCH_FILTER
    )
    filter_table.replace_all(build_filter(dataset.matches, "match_id"))
    return sketches.probe_stored_match_filter(
        dataset.payloads(MATCHES), filter_table.read()
    )
