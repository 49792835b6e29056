"""End-to-end jobs over a dataset folder, each run in a new warehouse under the session's shared folder."""

from collections.abc import Collection
from contextlib import suppress
from datetime import timedelta
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.ingest.loader import CORRECTIONS_WIN, Loader, MergeRule
from touchline.models import build
from touchline.models.staging import STAGING_MODELS
from touchline.operators.keyed import union_all
from touchline.operators.merge import UNCHANGED
from touchline.plans import compaction, gated, incremental, refresh, repair, replay
from touchline.plans.backlog import Backlog, Task
from touchline.plans.lock import run_lock
from touchline.runtime import checkpoint, run_concurrently
from touchline.sources.datasets import Dataset
from touchline.sources.feeds import MATCHES, SCORERS, STANDINGS, Feed
from touchline.sources.jdbc import Database, read_jdbc, write_jdbc
from touchline.warehouse.catalog import Warehouse
from touchline.warehouse.layout import RAW_STANDINGS, RAW_TABLES

_GOAL_COLUMNS = {
    "raw_matches": ("home_score", "away_score"),
    "raw_standings": ("goals_for",),
    "raw_scorers": ("goals",),
    "mart_standings": ("goals_for",),
    "mart_team_form": ("total_goals_scored",),
}


def create_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create the raw tables, import the historical data by season, and summarise each season."""
    warehouse = _warehouse_with_history(Dataset(spark, folder), "create_raw_tables")
    summaries = []
    for spec in RAW_TABLES.values():
        # warehouse.table() creates a table only if it does not exist, so the imported rows are preserved.
        by_season = (
            warehouse.table(spec)
            .read()
            .groupBy(F.lit(spec.name).alias("relation"), "season")
        )
        summaries.append(
            by_season.agg(
                F.count("*").alias("row_count"),
                F.count_distinct("competition").alias("competitions"),
                _total_goals(spec.name),
            )
        )
    return union_all(summaries)


def initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the decoded payloads of all three feeds into an empty warehouse, and summarise the stored rows."""
    warehouse = Warehouse.scratch(spark, "initial_load")
    refresh.load_payloads(warehouse, Dataset(spark, folder))
    return union_all(
        [
            warehouse.table(spec)
            .read()
            .groupBy(F.lit(spec.name).alias("relation"), "competition", "season")
            .agg(
                F.count("*").alias("row_count"),
                F.min("inserted_at").alias("first_inserted_at"),
                F.max("inserted_at").alias("last_inserted_at"),
            )
            for spec in RAW_TABLES.values()
        ]
    )


def compact_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Append landed matches to the historical data, compact the small files, and report on each partition."""
    dataset = Dataset(spark, folder)
    warehouse = _warehouse_with_history(dataset, "compact_raw_tables")
    Loader(warehouse, MATCHES).load_responses(dataset.responses)
    return compaction.compact_raw_tables(warehouse)


def sync_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Append new fixtures from landed responses to the match table, keeping the first version of each."""
    return _sync_feed(Dataset(spark, folder), MATCHES)


def sync_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert landed league tables by competition, season and team, preserving all other rows."""
    return _sync_feed(Dataset(spark, folder), STANDINGS).drop("id")


def sync_scorers(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert landed scorer lists by competition, season and player, keeping players who are no longer listed."""
    return _sync_feed(Dataset(spark, folder), SCORERS).drop("id")


def sync_match_results(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest version of every fixture into the match table, and return each row with its merge action."""
    dataset = Dataset(spark, folder)
    loader = _loader_with_history(
        dataset, "sync_match_results", MATCHES, CORRECTIONS_WIN
    )
    changes = loader.load(dataset.payloads(MATCHES)).changes
    matches_df = loader.table.read()
    actions_df = changes.rows.select("match_id", "action")
    joined_df = changes.keys.candidates(matches_df).join(actions_df, "match_id", "left")
    return joined_df.unionByName(
        changes.keys.others(matches_df), allowMissingColumns=True
    ).fillna({"action": UNCHANGED})


def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily job end to end: load three feeds, rebuild views and marts, and run all checks."""
    dataset = Dataset(spark, folder)
    return refresh.daily_refresh(
        _warehouse_with_history(dataset, "daily_refresh"), dataset.responses
    )


def competition_refresh(
    spark: SparkSession, folder: str, codes: Collection[str] = ("VOAC",)
) -> DataFrame:
    """Refresh the selected competitions end to end, and summarise each raw table and mart by competition."""
    dataset = Dataset(spark, folder)
    warehouse = _warehouse_with_history(dataset, "competition_refresh")
    build.rebuild_models(warehouse)
    refreshed_df = refresh.refresh_competitions(
        warehouse, dataset.responses, codes
    ).competitions
    summaries = []
    for spec in (*RAW_TABLES.values(), *(mart.spec for mart in build.MARTS)):
        df = warehouse.table(spec).read()
        last_inserted_at = (
            F.max("inserted_at")
            if "inserted_at" in df.columns
            else F.lit(None).cast("timestamp_ntz")
        )
        summaries.append(
            df.groupBy(F.lit(spec.name).alias("relation"), "competition").agg(
                F.count("*").alias("row_count"),
                _total_goals(spec.name),
                last_inserted_at.alias("last_inserted_at"),
            )
        )
    flagged_df = union_all(summaries).join(
        refreshed_df.withColumn("refreshed", F.lit(True)), "competition", "left"
    )
    return flagged_df.fillna({"refreshed": False}).select(
        "relation", "competition", "refreshed", "row_count", "goals", "last_inserted_at"
    )


def quarantine_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Load the responses, then replay quarantined ones with the source's corrections, also accepting status 203."""
    dataset = Dataset(spark, folder)
    warehouse = _warehouse_with_history(dataset, "quarantine_replay")
    refresh.load_responses(warehouse, dataset.responses)
    return replay.replay_quarantine(warehouse, dataset.corrections, passing=(200, 203))


def swap_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Load responses, simulate a failed publish, atomically swap both marts, and list every team that changed."""
    dataset = Dataset(spark, folder)
    warehouse = _warehouse_with_history(dataset, "swap_marts")
    with run_lock(warehouse):
        build.rebuild_models(warehouse)
        refresh.load_responses(
            warehouse, dataset.responses.filter(F.col("entity") != SCORERS.entity)
        )
        mart = build.STANDINGS_MART
        table = warehouse.table(mart.spec)
        before_df = checkpoint(spark.table(table.name))
        # Simulate a publish that fails after staging all its rows but before the swap.
        table.stage(mart.derive(mart.source.scan(warehouse)))
        after_df = spark.table(table.name)
        if (
            not after_df.exceptAll(before_df)
            .union(before_df.exceptAll(after_df))
            .isEmpty()
        ):
            raise RuntimeError(
                f"A build that was never published has changed {table.name}."
            )
        build.rebuild_models(warehouse)
    return union_all([mart.changes(warehouse) for mart in build.MARTS])


def repair_snapshot_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the standings and scorers tables by key, and return both the kept and the archived rows."""
    dataset = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark, "repair_snapshot_grain")
    jobs = [
        partial(Loader(warehouse, feed).import_history, dataset.history(feed))
        for feed in (STANDINGS, SCORERS)
    ]
    run_concurrently(spark, jobs)
    return repair.repair_grain(warehouse)


def resume_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate failure recovery: interrupt a backlog run between a write and its log entry, then resume it."""
    dataset = Dataset(spark, folder)
    location = _warehouse_with_history(dataset, "resume_refresh").location
    write_counter = count()

    def fail_after_first_write(task: Task) -> None:
        if next(write_counter) == 0:
            raise InterruptedError(f"Stopped before logging {task}.")

    def create_backlog() -> Backlog:
        return Backlog(
            Warehouse(spark, location),
            dataset.responses,
            retry_delay=timedelta(seconds=1),
        )

    with suppress(InterruptedError):
        create_backlog().run(after_write=fail_after_first_write)
    return create_backlog().run()


def rebuild_models(spark: SparkSession, folder: str) -> DataFrame:
    """Run only the transform phase, and summarise each of the five models by competition."""
    view_names = {model.name for model in STAGING_MODELS}
    models = build.rebuild_models(
        _warehouse_over_raw_tables(Dataset(spark, folder), "rebuild_models")
    )
    return union_all(
        [
            df.groupBy(F.lit(name).alias("model"), "competition").agg(
                F.lit("view" if name in view_names else "table").alias("materialized"),
                F.count("*").alias("row_count"),
                F.max("season").alias("latest_season"),
            )
            for name, df in models.items()
        ]
    )


def gated_build(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the staged data, then publish each mart only for the competitions that pass."""
    return gated.gated_build(
        _warehouse_over_raw_tables(Dataset(spark, folder), "gated_build")
    )


def incremental_league_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the league table, then update it with new snapshots, recomputing only the affected competitions."""
    dataset = Dataset(spark, folder)
    warehouse = _warehouse_with_mart(
        dataset, "incremental_league_table", STANDINGS, build.STANDINGS_MART
    )
    return incremental.update_league_table(warehouse, dataset.payloads(STANDINGS))


def incremental_team_form(spark: SparkSession, folder: str) -> DataFrame:
    """Build the form table, then update it with new results, recomputing only the changed competitions."""
    dataset = Dataset(spark, folder)
    warehouse = _warehouse_with_mart(
        dataset, "incremental_team_form", MATCHES, build.FORM_MART
    )
    return incremental.update_team_form(warehouse, dataset.payloads(MATCHES))


def warehouse_database_exchange(
    spark: SparkSession, folder: str, database: Database | None = None
) -> DataFrame:
    """Write the standings to a relational database and read them back in parallel."""
    database = database or Database.from_settings(spark) or Database.embedded(spark)
    write_jdbc(Dataset(spark, folder).standings, database, RAW_STANDINGS.name)
    return read_jdbc(spark, database, RAW_STANDINGS.name, split_by="id")


def _total_goals(relation: str) -> Column:
    goals = sum(
        F.coalesce(F.col(column).cast("bigint"), F.lit(0))
        for column in _GOAL_COLUMNS[relation]
    )
    return F.sum(goals).alias("goals")


def _sync_feed(dataset: Dataset, feed: Feed) -> DataFrame:
    loader = _loader_with_history(dataset, f"sync_{feed.entity}", feed)
    loader.load_responses(dataset.responses)
    return loader.table.read()


def _loader_with_history(
    dataset: Dataset, job_name: str, feed: Feed, rule: MergeRule | None = None
) -> Loader:
    loader = Loader(Warehouse.scratch(dataset.spark, job_name), feed, rule)
    loader.import_history(dataset.history(feed))
    return loader


def _warehouse_with_mart(
    dataset: Dataset, job_name: str, feed: Feed, mart: build.Mart
) -> Warehouse:
    loader = _loader_with_history(dataset, job_name, feed)
    mart.rebuild(loader.warehouse, mart.source.apply(loader.table.read()))
    return loader.warehouse


def _warehouse_with_history(dataset: Dataset, job_name: str) -> Warehouse:
    warehouse = Warehouse.scratch(dataset.spark, job_name)
    refresh.import_history(warehouse, dataset)
    return warehouse


def _warehouse_over_raw_tables(dataset: Dataset, job_name: str) -> Warehouse:
    """Create a warehouse that reads the dataset's raw tables in place, for transform-only jobs."""
    warehouse = Warehouse.scratch(dataset.spark, job_name)
    for spec in RAW_TABLES.values():
        warehouse.attach_parquet(spec.name, dataset.path(spec.name))
    return warehouse
