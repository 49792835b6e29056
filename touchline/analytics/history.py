"""Reconstruct change history from successive payloads, since upserts overwrite earlier versions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.ingest.records import PAYLOAD_ORDER, get_accepted_records, flatten
from touchline.models.games import (
    SEASON_KEY,
    TEAM_SEASON_KEY,
    pivot_by_venue,
    explode_team_games,
)
from touchline.models.staging import STANDING_COUNTERS
from touchline.operators.keyed import all_not_null, last_per_key
from touchline.operators.timeline import LastValue, Timeline
from touchline.runtime import checkpoint
from touchline.sources.feeds import MATCHES, SCORERS, STANDINGS
from touchline.warehouse.layout import TableSpec

STANDINGS_HISTORY = TableSpec(
    "standings_history",
    "competition string, season string, team string, "
    + "".join(f"{counter} int, " for counter in STANDING_COUNTERS)
    + "valid_from timestamp_ntz, valid_to timestamp_ntz, snapshots bigint",
    split_by="season",
)


def match_change_log(match_payloads: DataFrame) -> DataFrame:
    """Return a row for each poll where a match's status, kickoff or score changed since the previous poll."""
    tracked_columns = ("status", "match_date", "home_score", "away_score")
    records = flatten(match_payloads, MATCHES, only=tracked_columns).filter(
        all_not_null("match_id")
    )
    state = F.struct(*tracked_columns).alias("state")
    versions = last_per_key(
        records.select("match_id", *PAYLOAD_ORDER, "record_index", state),
        ["match_id", "payload_id"],
        ["record_index"],
    )
    timeline = Timeline.of(checkpoint(versions), ["match_id"], PAYLOAD_ORDER)
    return (
        timeline.look_back(previous=LastValue(F.col("state")))
        .rows.filter(
            F.col("previous").isNotNull()
            & ~F.col("state").eqNullSafe(F.col("previous"))
        )
        .selectExpr(
            "match_id",
            "payload_id",
            "fetched_at",
            "previous.status AS previous_status",
            "state.status",
            "previous.match_date AS previous_match_date",
            "state.match_date",
            "previous.home_score AS previous_home_score",
            "previous.away_score AS previous_away_score",
            "state.home_score",
            "state.away_score",
        )
    )


def standings_history(standing_payloads: DataFrame) -> DataFrame:
    """Build SCD Type 2 standings history, with each version valid from its first snapshot until the next version."""
    records = get_accepted_records(standing_payloads, STANDINGS).select(
        *TEAM_SEASON_KEY, *PAYLOAD_ORDER, F.struct(*STANDING_COUNTERS).alias("line")
    )
    snapshots = checkpoint(
        last_per_key(records, [*TEAM_SEASON_KEY, "fetched_at"], ["payload_id"])
    )
    # Sort newest first so each version's end timestamp propagates to all of its snapshots.
    superseded_at = F.when(
        ~F.col("line").eqNullSafe(F.col("next.line")), F.col("next.fetched_at")
    )
    return (
        Timeline.of(snapshots, TEAM_SEASON_KEY, [F.desc("fetched_at")])
        .look_back(next=LastValue(F.struct("line", "fetched_at")))
        .look_back(later_end=LastValue(superseded_at))
        .rows.groupBy(
            *TEAM_SEASON_KEY,
            "line",
            F.coalesce(superseded_at, "later_end").alias("valid_to"),
        )
        .agg(F.min("fetched_at").alias("valid_from"), F.count("*").alias("snapshots"))
        .select(*TEAM_SEASON_KEY, "line.*", "valid_from", "valid_to", "snapshots")
    )


def standings_at_kickoff(matches: DataFrame, standing_payloads: DataFrame) -> DataFrame:
    """Return both teams' position and points from the latest snapshot fetched strictly before each kickoff.

    This as-of lookup unions fixtures and snapshots into one sorted timeline per team to avoid a range join.
    """
    snapshots = get_accepted_records(
        standing_payloads, STANDINGS, only=["position", "points"]
    ).select(
        *TEAM_SEASON_KEY,
        F.col("fetched_at").alias("time"),
        F.lit(True).alias("is_snapshot"),
        F.col("payload_id").alias("id"),
        F.struct("position", "points", F.col("fetched_at").alias("as_of")).alias(
            "line"
        ),
    )
    first_fetched_at = standing_payloads.agg(F.min("fetched_at")).scalar()
    fixtures = matches.filter(
        all_not_null(*SEASON_KEY) & (F.col("match_date") > first_fetched_at)
    )
    team_games = explode_team_games(fixtures).select(
        *TEAM_SEASON_KEY,
        F.col("match_date").alias("time"),
        F.lit(False).alias("is_snapshot"),
        F.col("match_id").alias("id"),
        "venue",
    )
    events = team_games.filter(all_not_null("team")).unionByName(
        snapshots, allowMissingColumns=True
    )
    timeline = Timeline.of(events, TEAM_SEASON_KEY, ["time", "is_snapshot", "id"])
    as_of_standings = timeline.look_back(known=LastValue(F.col("line"))).rows.filter(
        "NOT is_snapshot AND known IS NOT NULL"
    )
    return pivot_by_venue(
        as_of_standings.selectExpr("id AS match_id", "venue", "known.*"),
        ["position", "points", "as_of"],
    )


def scorer_weekly_gains(scorer_payloads: DataFrame) -> DataFrame:
    """Return each player's latest totals for every week they were listed, with deltas from the previous listed week."""
    records = get_accepted_records(
        scorer_payloads, SCORERS, only=["team", "goals", "assists"]
    ).select(
        *SCORERS.keys,
        F.trunc(F.to_date("fetched_at"), "week").alias("week_start"),
        *PAYLOAD_ORDER,
        "team",
        *(
            F.coalesce(counter, F.lit(0)).alias(counter)
            for counter in ("goals", "assists")
        ),
    )
    weekly_totals = last_per_key(
        records, [*SCORERS.keys, "week_start"], PAYLOAD_ORDER
    ).drop(*PAYLOAD_ORDER)
    # Window partitions stay small: one row per week, regardless of how often a player is listed.
    player_window = Window.partitionBy(*SCORERS.keys).orderBy("week_start")
    return weekly_totals.withColumns(
        {
            "goals_gained": F.col("goals").cast("bigint")
            - F.lag("goals").over(player_window),
            "assists_gained": F.col("assists").cast("bigint")
            - F.lag("assists").over(player_window),
            "weeks_since": (
                F.datediff("week_start", F.lag("week_start").over(player_window)) / 7
            ).cast("int"),
        }
    )
