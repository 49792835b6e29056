"""Stream-stream join that checks standings and scorers for consistency."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.times import to_epoch_micros
from touchline.models.games import SEASON_KEY, TEAM_SEASON_KEY
from touchline.operators.keyed import all_not_null
from touchline.sources.feeds import SCORERS, STANDINGS, Feed, envelope_columns
from touchline.streaming.runner import CatchUpRun, deduplicate_payloads
from touchline.warehouse.catalog import Warehouse

MAX_DISTANCE = timedelta(hours=24)


def snapshot_crosscheck(
    warehouse: Warehouse,
    standings: DataFrame,
    scorers: DataFrame,
    state_partitions: int | None = None,
) -> DataFrame:
    """Join standings and scorers fetched within ``MAX_DISTANCE``; flag teams whose scorer goals exceed their total.

    The join key includes a time bucket twice as wide as ``MAX_DISTANCE``. Each standings row is replicated to
    the two buckets that can contain matching rows, which avoids comparing it with every poll of the season.
    """
    fetched_at = F.col("fetched_at")
    tolerance = F.lit(MAX_DISTANCE)
    standings_goals = _team_goals(standings, STANDINGS, "goalsFor", F.array_max).select(
        *TEAM_SEASON_KEY,
        F.explode(
            F.array(
                _time_bucket(fetched_at - tolerance),
                _time_bucket(fetched_at + tolerance),
            )
        ).alias("period"),
        F.col("payload_id").alias("standings_payload_id"),
        fetched_at.alias("table_at"),
        F.col("goals").alias("goals_for"),
    )
    scorer_goals = _team_goals(scorers, SCORERS, "goals", _array_sum).select(
        *TEAM_SEASON_KEY,
        _time_bucket(fetched_at).alias("period"),
        F.col("payload_id").alias("scorers_payload_id"),
        fetched_at.alias("listed_at"),
        F.col("goals").alias("scorer_goals"),
    )
    joined = standings_goals.join(scorer_goals, [*TEAM_SEASON_KEY, "period"])
    checks = joined.filter(
        F.abs(F.col("table_at") - F.col("listed_at")) <= tolerance
    ).select(
        "standings_payload_id",
        "scorers_payload_id",
        "team",
        *SEASON_KEY,
        "goals_for",
        "scorer_goals",
        (F.col("scorer_goals") > F.col("goals_for")).alias("exceeds"),
    )
    return CatchUpRun(warehouse, "snapshot_crosscheck", state_partitions).into_files(
        checks
    )


def _team_goals(
    payloads: DataFrame,
    feed: Feed,
    goals_field: str,
    aggregate: Callable[[Column], Column],
) -> DataFrame:
    """Return one row per payload and team, with ``goals_field`` aggregated into ``goals``.

    A streaming aggregation cannot precede the join, so each payload is aggregated with array functions:
    its records are sorted by team, and each team's contiguous slice is aggregated.
    """
    entries = F.col("entries")
    group_starts = F.col("starts")

    def to_entry(record: Column) -> Column:
        goals = F.coalesce(record[goals_field].cast("bigint"), F.lit(0))
        return F.struct(record["team"]["name"].alias("team"), goals.alias("goals"))

    def mark_group_start(entry: Column, index: Column) -> Column:
        return F.when(
            ~entry["team"].eqNullSafe(F.get(entries, index - 1)["team"]), index
        )

    def aggregate_group(start: Column, group_index: Column) -> Column:
        end = F.coalesce(F.get(group_starts, group_index + 1), F.size(entries))
        goals = aggregate(F.slice(entries, start + 1, end - start)["goals"])
        return F.struct(
            F.get(entries, start)["team"].alias("team"), goals.alias("goals")
        )

    documents = (
        payloads.select(
            "payload_id",
            "fetched_at",
            *envelope_columns(),
            F.sort_array(F.transform(feed.records(), to_entry)).alias("entries"),
        )
        .filter(all_not_null(*SEASON_KEY))
        .withColumn("starts", F.array_compact(F.transform(entries, mark_group_start)))
        .select(
            "payload_id",
            "fetched_at",
            *SEASON_KEY,
            F.transform(group_starts, aggregate_group).alias("teams"),
        )
    )
    return deduplicate_payloads(documents).select("*", F.inline("teams")).drop("teams")


def _array_sum(values: Column) -> Column:
    return F.aggregate(
        values, F.lit(0).cast("bigint"), lambda total, value: total + value
    )


def _time_bucket(timestamp: Column) -> Column:
    return F.floor(
        to_epoch_micros(timestamp) / (2 * MAX_DISTANCE // timedelta(microseconds=1))
    )
