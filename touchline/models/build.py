"""Build and publish the five models: three staging views and two marts."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.models.form import team_form
from touchline.models.staging import (
    STAGING_MODELS,
    STG_MATCHES,
    STG_STANDINGS,
    StagingModel,
)
from touchline.models.standings import league_table
from touchline.operators.merge import replace_keys
from touchline.operators.skew import lookup
from touchline.runtime import run_concurrently
from touchline.warehouse.catalog import Warehouse
from touchline.warehouse.layout import MART_STANDINGS, MART_TEAM_FORM, TableSpec


@dataclass(frozen=True)
class Mart:
    """A materialised model derived per competition from one staging view.

    ``points`` and ``position`` are SQL expressions for a row's two key metrics.
    """

    spec: TableSpec
    source: StagingModel
    derive: Callable[[DataFrame], DataFrame]
    points: str
    position: str = "NULL"

    def rebuild(self, warehouse: Warehouse, staging_df: DataFrame) -> None:
        """Atomically overwrite the whole mart. If the build fails, the previous version is preserved."""
        warehouse.table(self.spec).replace_all(self.derive(staging_df))

    def refresh(
        self, warehouse: Warehouse, staging_df: DataFrame, competitions_df: DataFrame
    ) -> None:
        """Recompute only the competitions in the single-column ``competitions_df``, leaving other rows unchanged."""
        warehouse.table(self.spec).replace_groups(
            competitions_df, self._rows_of(staging_df, competitions_df)
        )

    def republish(
        self, warehouse: Warehouse, staging_df: DataFrame, competitions_df: DataFrame
    ) -> None:
        """Like ``refresh``, but atomic. Rows for all other competitions are copied into the new build."""
        table = warehouse.table(self.spec)
        published_df = table.read()
        updates_df = self._rows_of(staging_df, competitions_df).select(
            *published_df.columns
        )
        table.replace_all(replace_keys(published_df, competitions_df, updates_df))

    def changes(self, warehouse: Warehouse) -> DataFrame:
        """Return the teams whose rows the last rebuild added, removed or changed, with their old and new metrics."""
        table = warehouse.existing_table(self.spec)
        old_df = table.standby().read()
        new_df = table.read()
        combined_df = old_df.selectExpr("*", "1 AS old", "0 AS new").union(
            new_df.selectExpr("*", "0 AS old", "1 AS new")
        )
        row_counts_df = combined_df.groupBy(*new_df.columns).agg(
            F.sum("old").alias("old"), F.sum("new").alias("new")
        )
        agg_exprs = {
            "season": "max(season)",
            "points": f"max(bigint({self.points}))",
            "position": f"min(bigint({self.position}))",
        }
        team_diff_df = row_counts_df.groupBy(
            F.lit(self.spec.name).alias("model"), "competition", "team"
        ).agg(
            F.expr(
                "CASE WHEN sum(old) = 0 THEN 'added' WHEN sum(new) = 0 THEN 'removed' ELSE 'changed' END AS change"
            ),
            *(
                F.expr(f"{agg_expr} FILTER (WHERE {version} > 0) AS {version}_{name}")
                for name, agg_expr in agg_exprs.items()
                for version in ("old", "new")
            ),
            F.expr("any(old != new) AS differs"),
        )
        return team_diff_df.filter("differs").drop("differs")

    def _rows_of(self, staging_df: DataFrame, competitions_df: DataFrame) -> DataFrame:
        return self.derive(
            lookup(staging_df, competitions_df, ["competition"], "left_semi")
        )


STANDINGS_MART = Mart(
    MART_STANDINGS, STG_STANDINGS, league_table, "points", "league_position"
)
FORM_MART = Mart(MART_TEAM_FORM, STG_MATCHES, team_form, "total_points")
MARTS = (STANDINGS_MART, FORM_MART)


def derive_models(
    matches_df: DataFrame, standings_df: DataFrame, scorers_df: DataFrame
) -> dict[str, DataFrame]:
    """Return all five models by name as lazy DataFrames over the given raw inputs."""
    sources = zip(STAGING_MODELS, (matches_df, standings_df, scorers_df), strict=True)
    models = {model.name: model.apply(raw_df) for model, raw_df in sources}
    return models | {
        mart.spec.name: mart.derive(models[mart.source.name]) for mart in MARTS
    }


def published_models(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Recreate the staging views, read the stored marts, and return all five models by name."""
    return _publish_views(warehouse) | _read_marts(warehouse)


def rebuild_models(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Publish the staging views, fully rebuild both marts, and return all five models by name."""
    views = _publish_views(warehouse)
    run_concurrently(
        warehouse.spark,
        [
            partial(mart.rebuild, warehouse, mart.source.scan(warehouse))
            for mart in MARTS
        ],
    )
    return views | _read_marts(warehouse)


def _publish_views(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {model.name: model.publish(warehouse) for model in STAGING_MODELS}


def _read_marts(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {
        mart.spec.name: warehouse.existing_table(mart.spec).read() for mart in MARTS
    }
