"""Staging models: cleaned, unfiltered views of the raw tables, with one row per raw row."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from touchline.operators.keyed import all_not_null, last_per_key
from touchline.sources.feeds import SCORERS, STANDINGS
from touchline.warehouse.catalog import Warehouse
from touchline.warehouse.table import PARTITION

STANDING_COUNTERS = tuple(
    field.column for field in STANDINGS.fields if field.type == "int"
)
SCORER_COUNTERS = tuple(field.column for field in SCORERS.fields if field.type == "int")


@dataclass(frozen=True)
class StagingModel:
    """A projection of one raw table, defined in SQL for use as both a DataFrame transformation and a view."""

    name: str
    source: str
    columns: Sequence[str]

    def apply(self, raw_df: DataFrame, *, keep: Sequence[str] = ()) -> DataFrame:
        """Apply the projection to ``raw_df``, prepending the raw columns listed in ``keep``.

        The partition column is preserved, if present, to allow downstream partition pruning.
        """
        return raw_df.selectExpr(
            *keep, *self.columns, *({PARTITION} & set(raw_df.columns))
        )

    def scan(self, warehouse: Warehouse) -> DataFrame:
        """Read and stage the warehouse's raw table, preserving its partition column if it has one."""
        return self.apply(warehouse.spark.table(warehouse.qualified(self.source)))

    def publish(self, warehouse: Warehouse) -> DataFrame:
        """Publish the model as a view over the warehouse's raw table."""
        query = (
            f"SELECT {', '.join(self.columns)} FROM {warehouse.qualified(self.source)}"
        )
        return warehouse.publish_view(self.name, query)

    def publish_for_session(self, raw_df: DataFrame) -> DataFrame:
        """Publish the model as a session-scoped temporary view over ``raw_df``."""
        self.apply(raw_df).createOrReplaceTempView(self.name)
        return raw_df.sparkSession.table(self.name)


def _coalesce_to_zero(columns: Sequence[str]) -> list[str]:
    return [f"coalesce({column}, 0) AS {column}" for column in columns]


STG_MATCHES = StagingModel(
    "stg_matches",
    "raw_matches",
    (
        "match_id",
        "competition",
        "season",
        "matchday AS match_day",
        "status",
        "home_team",
        "away_team",
        "home_score",
        "away_score",
        "CAST(match_date AS date) AS match_date",
        "inserted_at",
    ),
)
STG_STANDINGS = StagingModel(
    "stg_standings",
    "raw_standings",
    (*STANDINGS.keys, *_coalesce_to_zero(STANDING_COUNTERS), "inserted_at"),
)
STG_SCORERS = StagingModel(
    "stg_scorers",
    "raw_scorers",
    (*SCORERS.keys, "team", *_coalesce_to_zero(SCORER_COUNTERS), "inserted_at"),
)
STAGING_MODELS = (STG_MATCHES, STG_STANDINGS, STG_SCORERS)


def latest_standings(raw_standings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the staged ``columns`` of the last inserted row per competition, season and team."""
    return _latest_staged_rows(STG_STANDINGS, raw_standings, STANDINGS.keys, columns)


def latest_scorers(
    raw_scorers: DataFrame, columns: Sequence[str] = ("team", *SCORER_COUNTERS)
) -> DataFrame:
    """Return the staged ``columns`` of the last inserted row per competition, season and player."""
    return _latest_staged_rows(STG_SCORERS, raw_scorers, SCORERS.keys, columns)


def _latest_staged_rows(
    model: StagingModel, df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    staged = model.apply(df.filter(all_not_null(*keys)), keep=["id"]).select(
        "id", *keys, *columns
    )
    return last_per_key(staged, keys, ["id"]).drop("id")
