"""Cross-table audits that detect stale or incomplete data missed by row-level checks."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.ingest.records import (
    PAYLOAD_ORDER,
    RECORD_ORDER,
    get_accepted_records,
    flatten,
)
from touchline.models.games import (
    SEASON_KEY,
    TEAM_SEASON_KEY,
    goal_margin,
    has_score,
    has_two_teams,
    is_finished,
    is_undecided,
    explode_team_games,
    with_pairing,
)
from touchline.models.staging import STG_SCORERS, latest_standings
from touchline.operators.keyed import all_not_null, last_per_key, union_all
from touchline.operators.skew import apply_by_group_size, lookup
from touchline.operators.timeline import RunningMax, Timeline
from touchline.runtime import checkpoint
from touchline.sources.feeds import MATCHES, SCORERS, STANDINGS

# The source's league tables count awarded matches too.
COUNTED_STATUSES = ("FINISHED", "AWARDED")

# Matches with these statuses are not played on their scheduled date.
CALLED_OFF_STATUSES = ("POSTPONED", "CANCELLED", "AWARDED")


def standings_reconciliation(standings: DataFrame, matches: DataFrame) -> DataFrame:
    """Reconcile reported standings with totals recomputed from stored results, adding a ``verdict`` per row."""
    metrics = ("played", "points", "goal_difference")
    reported = latest_standings(standings, metrics).select(
        *TEAM_SEASON_KEY,
        *(F.col(name).cast("bigint").alias(f"reported_{name}") for name in metrics),
    )
    is_counted = F.col("status").isin(*COUNTED_STATUSES) & has_score() & has_two_teams()
    computed = (
        explode_team_games(matches.filter(is_counted & all_not_null(*SEASON_KEY)))
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            F.count("*").alias("computed_played"),
            F.sum("points_earned").alias("computed_points"),
            F.sum(goal_margin()).alias("computed_goal_difference"),
        )
    )
    played_delta, points_delta, goal_diff_delta = (
        F.col(f"reported_{name}") - F.col(f"computed_{name}") for name in metrics
    )
    verdict = (
        F.when(F.col("reported_played").isNull(), "no_standing")
        .when(F.col("computed_played").isNull(), "no_results")
        .when(played_delta < 0, "table_behind")
        .when(played_delta > 0, "results_behind")
        .when((points_delta != 0) | (goal_diff_delta != 0), "differs")
        .otherwise("agrees")
    )
    return reported.join(computed, list(TEAM_SEASON_KEY), "full").withColumn(
        "verdict", verdict
    )


def fixture_list_gaps(matches: DataFrame, standings: DataFrame) -> DataFrame:
    """Find league pairings with unequal home and away counts. Cups have no standings and are excluded."""
    unbalanced = (
        with_pairing(matches.filter(has_two_teams() & all_not_null(*SEASON_KEY)))
        .groupBy(*SEASON_KEY, "team_a", "team_b")
        .agg(
            F.count_if("a_at_home").alias("a_home"),
            F.count_if(~F.col("a_at_home")).alias("b_home"),
        )
        .filter(F.col("a_home") != F.col("b_home"))
    )
    return lookup(unbalanced, standings.select(*SEASON_KEY).distinct(), SEASON_KEY)


def reissued_fixtures(matches: DataFrame) -> DataFrame:
    """Find duplicate fixtures reissued under a new match id, which the append-only load treats as new matches.

    A fixture is keyed by competition, season, home team, away team and matchday, or date if matchday is null.
    ``counted_twice`` flags duplicates that the marts count in addition to an earlier finished copy.
    """
    keys = [*SEASON_KEY, "home_team", "away_team", "occasion"]
    matchday_or_date = F.coalesce(
        F.col("matchday").cast("string"), F.to_date("match_date").cast("string")
    )
    fixtures = matches.withColumn("occasion", matchday_or_date).filter(
        has_two_teams() & all_not_null(*keys)
    )
    fixture_stats = fixtures.groupBy(*keys).agg(
        F.count("*").alias("copies"),
        F.min("match_id").alias("original_match_id"),
        F.min(F.when(is_finished(), F.col("match_id"))).alias("first_finished"),
    )
    counted_twice = (
        is_finished() & (F.col("match_id") > F.col("first_finished"))
    ).eqNullSafe(True)
    return (
        lookup(fixtures, fixture_stats.filter(F.col("copies") > 1), keys)
        .filter(F.col("match_id") != F.col("original_match_id"))
        .select(
            "match_id",
            "original_match_id",
            *keys[:-1],
            "status",
            counted_twice.alias("counted_twice"),
        )
    )


def schedule_clashes(matches: DataFrame) -> DataFrame:
    """Find days on which a team is scheduled for more than one match, across all competitions."""
    is_called_off = F.col("status").isin(*CALLED_OFF_STATUSES).eqNullSafe(True)
    games = explode_team_games(
        matches.filter(has_two_teams() & all_not_null("match_date") & ~is_called_off)
    )
    # The grouping key is nearly unique, so map-side aggregation would hold an entire scan in memory.
    return apply_by_group_size(
        games.select("team", "match_id", "match_date"),
        ["team"],
        _find_same_day_matches,
        _find_same_day_matches,
    )


def _find_same_day_matches(games: DataFrame) -> DataFrame:
    return (
        games.groupBy("team", F.to_date("match_date").alias("day"))
        .agg(
            F.count("*").alias("matches"),
            F.min("match_id").alias("first_match_id"),
            F.max("match_id").alias("last_match_id"),
            F.min("match_date").alias("earliest_kickoff"),
            F.max("match_date").alias("latest_kickoff"),
        )
        .filter(F.col("matches") > 1)
    )


def warehouse_freshness(
    matches: DataFrame, standings: DataFrame, scorers: DataFrame
) -> DataFrame:
    """Report the lag behind the warehouse's latest load for each raw table and competition.

    ``overdue_fixtures`` counts matches that had kicked off by that load and are still undecided. This
    count can grow even when every daily load succeeds, because stored matches are never updated.
    """
    tables = {
        "raw_matches": matches,
        "raw_standings": standings,
        "raw_scorers": scorers,
    }
    latest_load = union_all([df.select("inserted_at") for df in tables.values()]).agg(
        F.max("inserted_at")
    )
    is_overdue = is_undecided() & (F.col("match_date") < latest_load.scalar())
    loads = [
        df.select(
            F.lit(name).alias("relation"),
            "competition",
            "inserted_at",
            (is_overdue if df is matches else F.lit(False)).alias("overdue"),
        )
        for name, df in tables.items()
    ]
    return (
        union_all(loads)
        .groupBy("relation", "competition")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("overdue").alias("overdue_fixtures"),
            F.max("inserted_at").alias("last_loaded_at"),
        )
        .withColumn(
            "days_behind",
            F.datediff(F.to_date(latest_load.scalar()), F.to_date("last_loaded_at")),
        )
    )


def stale_fixtures(matches: DataFrame, match_payloads: DataFrame) -> DataFrame:
    """Find stored matches whose result is missing or differs from the result in the latest source record."""
    records = flatten(
        match_payloads, MATCHES, only=["status", "home_score", "away_score"]
    ).select(
        "match_id",
        *RECORD_ORDER,
        (is_finished() & has_score()).alias("has_result"),
        F.col("home_score").alias("feed_home_score"),
        F.col("away_score").alias("feed_away_score"),
    )
    latest_records = last_per_key(
        records.filter(all_not_null("match_id")), ["match_id"], RECORD_ORDER
    )
    has_stored_result = (is_finished() & has_score()).eqNullSafe(True)
    has_same_score = F.expr(
        "home_score = feed_home_score AND away_score = feed_away_score"
    )
    return (
        matches.join(latest_records.filter("has_result"), "match_id")
        .filter(~(has_stored_result & has_same_score))
        .select(
            "match_id",
            *SEASON_KEY,
            F.col("status").alias("stored_status"),
            "feed_home_score",
            "feed_away_score",
            "fetched_at",
            F.when(has_stored_result, "score_changed")
            .otherwise("result_missing")
            .alias("problem"),
        )
    )


def stale_scorers(
    scorers: DataFrame,
    scorer_payloads: DataFrame,
    grace_period: timedelta = timedelta(days=21),
) -> DataFrame:
    """Find stored scorers not seen in the feed within ``grace_period`` of their season's latest poll."""
    listings = flatten(scorer_payloads, SCORERS, only=SCORERS.keys).filter(
        all_not_null(*SEASON_KEY)
    )
    last_listed = listings.groupBy(*SCORERS.keys).agg(
        F.max("fetched_at").alias("last_listed_at")
    )
    latest_polls = last_listed.groupBy(*SEASON_KEY).agg(
        F.max("last_listed_at").alias("latest_poll_at")
    )
    scorers_with_poll = lookup(
        STG_SCORERS.apply(scorers, keep=["id"]), latest_polls, SEASON_KEY
    )
    time_since_listed = F.col("latest_poll_at") - F.col("last_listed_at")
    return (
        lookup(scorers_with_poll, last_listed, SCORERS.keys, "left")
        .filter(time_since_listed.isNull() | (time_since_listed > grace_period))
        .select("id", *SCORERS.keys, "goals", "last_listed_at", "latest_poll_at")
    )


def standings_regressions(
    standings: DataFrame, standing_payloads: DataFrame
) -> DataFrame:
    """Find polls that report fewer games played for a team than the stored standings or an earlier poll.

    ``games_behind`` sums the shortfalls. ``teams_left_stale`` counts affected teams absent from all later polls.
    """
    records = get_accepted_records(standing_payloads, STANDINGS, only=["played"]).drop(
        "record_index"
    )
    records = checkpoint(records.distinct())
    poll_key = F.struct(*PAYLOAD_ORDER)
    stored = standings.select(*TEAM_SEASON_KEY, "played")
    team_stats = (
        stored.unionByName(
            records.select(*TEAM_SEASON_KEY, poll_key.alias("poll")),
            allowMissingColumns=True,
        )
        .groupBy(*TEAM_SEASON_KEY)
        .agg(F.max("played").alias("most_stored"), F.max("poll").alias("last_poll"))
    )
    history = Timeline.of(records, TEAM_SEASON_KEY, PAYLOAD_ORDER).look_back(
        most_polled=RunningMax(F.col("played"))
    )
    shortfall = F.greatest("most_stored", "most_polled").cast("bigint") - F.col(
        "played"
    )
    return (
        lookup(
            history.rows, team_stats.filter(F.isnotnull("last_poll")), TEAM_SEASON_KEY
        )
        .groupBy("payload_id", *SEASON_KEY, "fetched_at")
        .agg(
            F.count("*").alias("teams"),
            F.count_if(shortfall > 0).alias("teams_behind"),
            F.sum(F.when(shortfall > 0, shortfall)).alias("games_behind"),
            F.count_if((shortfall > 0) & (poll_key == F.col("last_poll"))).alias(
                "teams_left_stale"
            ),
        )
        .filter(F.col("teams_behind") > 0)
    )
