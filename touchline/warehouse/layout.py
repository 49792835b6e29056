"""Schemas and partitioning for the raw, quarantine and mart tables."""

from dataclasses import dataclass, replace

from touchline.sources.feeds import MATCHES, SCORERS, STANDINGS


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and storage layout.

    ``split_by`` is the partition column and must have low cardinality; timestamps are first truncated
    to ``period``, such as a month. Each partition is subdivided by the hash of ``bucket_by``.
    ``bookkeeping`` defines metadata columns that are stored for writers but hidden from readers.
    A ``published`` table is replaced atomically.
    """

    name: str
    schema: str
    split_by: str | None = None
    period: str | None = None
    bucket_by: str | None = None
    bookkeeping: str = ""
    published: bool = False


# The source payload of a raw row, and whether the row represents the first version of its key rather
# than the latest. Both are null for imported history.
_LINEAGE_COLUMNS = "payload_id bigint, first_version boolean"

RAW_MATCHES = TableSpec(
    "raw_matches",
    "match_id bigint, competition string, season string, matchday int, status string, home_team string, "
    "away_team string, home_score int, away_score int, match_date timestamp_ntz, inserted_at timestamp_ntz",
    split_by="season",
    bucket_by="competition",
    bookkeeping=_LINEAGE_COLUMNS,
)
RAW_STANDINGS = TableSpec(
    "raw_standings",
    "id bigint, competition string, season string, team string, position int, played int, won int, "
    "drawn int, lost int, goals_for int, goals_against int, goal_difference int, points int, "
    "inserted_at timestamp_ntz",
    split_by="season",
    bucket_by="competition",
    bookkeeping=_LINEAGE_COLUMNS,
)
RAW_SCORERS = TableSpec(
    "raw_scorers",
    "id bigint, competition string, season string, player_name string, team string, goals int, "
    "assists int, penalties int, inserted_at timestamp_ntz",
    split_by="season",
    bucket_by="competition",
    bookkeeping=_LINEAGE_COLUMNS,
)
RAW_TABLES = {MATCHES: RAW_MATCHES, STANDINGS: RAW_STANDINGS, SCORERS: RAW_SCORERS}

# Rows removed from a snapshot table by a repair.
ARCHIVE_TABLES = {
    feed: replace(spec, name=f"archived_{feed.entity}", bucket_by=None)
    for feed, spec in RAW_TABLES.items()
    if feed.snapshot
}

# The latest poll that included each match, whether or not it changed the match.
MATCH_POLLS = TableSpec(
    "match_polls",
    "match_id bigint, competition string, season string, inserted_at timestamp_ntz, payload_id bigint",
    split_by="season",
    bucket_by="competition",
)

# One table per feed, so that concurrent feed loads never write to the same folder.
QUARANTINE_TABLES = {
    feed: TableSpec(
        f"quarantined_{feed.entity}",
        "payload_id bigint, fetched_at timestamp_ntz, reason string, body string",
        split_by="fetched_at",
        period="month",
        bookkeeping="status_code int",
    )
    for feed in RAW_TABLES
}

_STANDINGS_COLUMNS = (
    "league_position bigint, team string, played int, won int, drawn int, lost int, goals_for int, "
    "goals_against int, goal_difference int, points int, points_per_game double, win_percentage double, "
    "goals_per_game double"
)
_FORM_COLUMNS = (
    "team string, total_points bigint, total_played bigint, total_goals_scored bigint, "
    "total_goals_conceded bigint, season_goal_difference bigint, points_per_game double, "
    "home_points bigint, away_points bigint, form_points bigint, form_wins bigint, form_draws bigint, "
    "form_losses bigint, form_goals_scored bigint, form_goals_conceded bigint, form_string string"
)
_SCOPE_COLUMNS = "competition string, season string"

MART_STANDINGS = TableSpec(
    "mart_standings",
    f"{_SCOPE_COLUMNS}, {_STANDINGS_COLUMNS}",
    split_by="season",
    published=True,
)
MART_TEAM_FORM = TableSpec(
    "mart_team_form",
    f"{_SCOPE_COLUMNS}, {_FORM_COLUMNS}",
    split_by="season",
    published=True,
)
MART_STANDINGS_POOLED = TableSpec(
    "mart_standings_pooled", _STANDINGS_COLUMNS, published=True
)
MART_TEAM_FORM_POOLED = TableSpec(
    "mart_team_form_pooled", _FORM_COLUMNS, published=True
)
