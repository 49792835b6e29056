"""Definitions of the three source feeds, from which schemas, validation and flattening are derived."""

from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Field:
    """A mapping from a dotted ``path`` in a document to an output ``column``."""

    column: str
    path: str
    type: str
    optional: bool = False
    may_be_integer: bool = False
    is_instant: bool = False

    def of(self, parent: Column) -> Column:
        """Extract this field from ``parent``. Evaluates to null if any enclosing struct is null."""
        for key in self.path.split("."):
            parent = parent[key]
        return parent


def nest_fields(fields: Iterable[Field]) -> dict:
    """Build a nested dictionary of ``fields`` from their dotted paths."""
    tree: dict = {}
    for field in fields:
        *parents, key = field.path.split(".")
        node = tree
        for parent in parents:
            node = node.setdefault(parent, {})
        node[key] = field
    return tree


def struct_type(fields: Iterable[Field], leaf: str | None = None) -> str:
    """Build the nested struct DDL for ``fields``. If given, ``leaf`` overrides every field's type."""

    def to_ddl(node: dict | Field) -> str:
        if isinstance(node, Field):
            return leaf or node.type
        return (
            "struct<"
            + ", ".join(f"{key}: {to_ddl(child)}" for key, child in node.items())
            + ">"
        )

    return to_ddl(nest_fields(fields))


@dataclass(frozen=True)
class Feed:
    """A document type, consisting of an envelope and an array of records under the key ``entity``.

    The first field is the record key. A ``snapshot`` feed republishes running totals, so its records are
    keyed within a competition and season. A ``grouped`` feed nests its records in groups, the first of
    which is the overall standings.
    """

    entity: str
    fields: tuple[Field, ...]
    snapshot: bool = False
    grouped: bool = False

    @property
    def record_key(self) -> Field:
        """The field that identifies a record within its document."""
        return self.fields[0]

    @property
    def keys(self) -> list[str]:
        """The key columns that identify a record across documents."""
        return [
            *(["competition", "season"] if self.snapshot else []),
            self.record_key.column,
        ]

    @property
    def document_parts(self) -> dict[str, str]:
        """The top-level keys of a document, mapped to their DDL types."""
        array_type = f"array<{struct_type(self.fields)}>"
        if self.grouped:
            array_type = f"array<struct<table: {array_type}>>"
        return {
            "competition": "struct<name: string>",
            "filters": "struct<season: string>",
            self.entity: array_type,
        }

    @property
    def document_schema(self) -> str:
        """The DDL schema of a decoded document."""
        return ", ".join(
            f"{key} {data_type}" for key, data_type in self.document_parts.items()
        )

    @property
    def payload_schema(self) -> str:
        """The DDL schema of a payload: poll metadata plus the decoded document."""
        return f"payload_id bigint, fetched_at timestamp_ntz, {self.document_schema}"

    @property
    def records_path(self) -> str:
        """The JSON path from the document root to its records."""
        return f"{self.entity}[0].table" if self.grouped else self.entity

    def records(self) -> Column:
        """Return a payload's array of records, which may be null."""
        return F.get(self.entity, 0)["table"] if self.grouped else F.col(self.entity)

    def values(self, field: Field) -> Column:
        """Return an array of one field's values in a payload, allowing the other fields to be pruned on read."""
        return field.of(self.records())

    def record_count(self) -> Column:
        """Return the number of records in a payload."""
        return F.coalesce(F.array_size(self.values(self.record_key)), F.lit(0)).cast(
            "bigint"
        )


# Mappings from source JSON paths to output columns.
ENVELOPE = (
    Field("competition", "competition.name", "string"),
    Field("season", "filters.season", "string", may_be_integer=True),
)
MATCHES = Feed(
    "matches",
    (
        Field("match_id", "id", "bigint"),
        Field("matchday", "matchday", "int"),
        Field("status", "status", "string"),
        Field("home_team", "homeTeam.name", "string"),
        Field("away_team", "awayTeam.name", "string"),
        Field("home_score", "score.fullTime.home", "int"),
        Field("away_score", "score.fullTime.away", "int"),
        Field("match_date", "utcDate", "string", is_instant=True),
    ),
)
STANDINGS = Feed(
    "standings",
    (
        Field("team", "team.name", "string"),
        Field("position", "position", "int"),
        Field("played", "playedGames", "int"),
        Field("won", "won", "int"),
        Field("drawn", "draw", "int"),
        Field("lost", "lost", "int"),
        Field("goals_for", "goalsFor", "int"),
        Field("goals_against", "goalsAgainst", "int"),
        Field("goal_difference", "goalDifference", "int"),
        Field("points", "points", "int"),
    ),
    snapshot=True,
    grouped=True,
)
SCORERS = Feed(
    "scorers",
    (
        Field("player_name", "player.name", "string"),
        Field("team", "team.name", "string"),
        Field("goals", "goals", "int"),
        Field("assists", "assists", "int", optional=True),
        Field("penalties", "penalties", "int", optional=True),
    ),
    snapshot=True,
)

FEEDS = (MATCHES, STANDINGS, SCORERS)
FEEDS_BY_ENTITY = {feed.entity: feed for feed in FEEDS}

RESPONSE_SCHEMA = (
    "payload_id bigint, entity string, competition_code string, fetched_at timestamp_ntz, "
    "status_code int, body string"
)
CORRECTION_SCHEMA = "correction_id bigint, payload_id bigint, corrected_at timestamp_ntz, status_code int, body string"
SUCCESS_STATUSES = (200,)


def envelope_columns() -> list[Column]:
    """Return a payload's competition and season as flat columns."""
    return [F.col(field.path).alias(field.column) for field in ENVELOPE]


def has_success_status(success_statuses: Collection[int] = SUCCESS_STATUSES) -> Column:
    """Check whether the status is in ``success_statuses``. Any other status, or null after a timeout, is a failure."""
    return F.col("status_code").isNotNull() & F.col("status_code").isin(
        *success_statuses
    )


def per_feed(feeds: Sequence[Feed], build_expr: Callable[[Feed], Column]) -> Column:
    """Select ``build_expr(feed)`` for each row's feed. The ``entity`` column is required only for multiple feeds."""
    if len(feeds) == 1:
        return build_expr(feeds[0])
    return F.coalesce(
        *(F.when(F.col("entity") == feed.entity, build_expr(feed)) for feed in feeds)
    )
