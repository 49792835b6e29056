"""Load, build, check and query a football warehouse.

Exit status: 0 done, 1 error, 2 bad usage, 3 checks failed or models skipped, 4 warehouse busy.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.models.build import published_models, rebuild_models
from touchline.plans import compaction, gated, incremental, refresh, repair, replay
from touchline.plans.backlog import Backlog
from touchline.plans.lock import RunInProgress, run_lock
from touchline.quality.suite import quality_report
from touchline.registry import all_queries
from touchline.runtime import build_session, checkpoint_measuring
from touchline.sources.datasets import Dataset
from touchline.sources.feeds import (
    CORRECTION_SCHEMA,
    MATCHES,
    SUCCESS_STATUSES,
    RESPONSE_SCHEMA,
    STANDINGS,
)
from touchline.sources.jdbc import Database, write_jdbc
from touchline.sources.landing import read_document_files, read_landed_responses
from touchline.streaming.jobs import STREAMING_JOBS
from touchline.streaming.runner import read_arrivals, read_response_stream
from touchline.warehouse.catalog import MissingTable, Warehouse
from touchline.warehouse.layout import MART_STANDINGS, MART_TEAM_FORM, RAW_TABLES

log = logging.getLogger(__name__)

DONE, BAD_USAGE, CHECKS_FAILED, BUSY = 0, 2, 3, 4
MAX_DISPLAY_ROWS = 50

RESPONSE_READERS = {
    "parquet": lambda spark, path: spark.read.schema(RESPONSE_SCHEMA).parquet(path),
    "json-lines": read_landed_responses,
    "documents": read_document_files,
}
EXPORTABLE_TABLES = {
    spec.name: spec for spec in (*RAW_TABLES.values(), MART_STANDINGS, MART_TEAM_FORM)
}


class UsageError(ValueError):
    """Raised when the arguments or settings are invalid for the command."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("touchline").setLevel(logging.INFO)
    try:
        return options.command(options)
    except (RunInProgress, MissingTable, UsageError) as error:
        log.error("%s", error)
        return BUSY if isinstance(error, RunInProgress) else BAD_USAGE


def _import_history(options: argparse.Namespace) -> int:
    """Create the raw tables and populate any empty ones from a dataset's export."""
    refresh.import_history(
        _get_warehouse(options), Dataset(_get_session(), options.data)
    )
    return DONE


def _load(options: argparse.Namespace) -> int:
    """Load a dataset's decoded payloads for all three feeds."""
    refresh.load_payloads(
        _get_warehouse(options),
        Dataset(_get_session(), options.data),
        options.update_matches,
    )
    return DONE


def _refresh(options: argparse.Namespace) -> int:
    """Run the daily job: load responses, rebuild views and marts, and run data quality checks."""
    warehouse = _get_warehouse(options)
    responses = _load_responses(options)
    if options.competitions:
        report = refresh.refresh_competitions(
            warehouse, responses, options.competitions, options.update_matches
        ).report
    else:
        report = refresh.daily_refresh(warehouse, responses, (), options.update_matches)
    return _report_check_results(report, failed=~F.col("passed"))


def _replay(options: argparse.Namespace) -> int:
    """Replay quarantined responses that are now valid, given source corrections or additional accepted statuses."""
    corrections = (
        _get_session().read.schema(CORRECTION_SCHEMA).parquet(*options.corrections)
    )
    report = replay.replay_quarantine(
        _get_warehouse_with_raw_tables(options), corrections, options.passing
    )
    report.groupBy("entity", "outcome").agg(
        F.count("*").alias("responses"), F.sum("rows_loaded").alias("rows")
    ).show()
    return DONE


def _repair(options: argparse.Namespace) -> int:
    """Deduplicate the standings and scorers tables by key and archive the removed rows."""
    repair.repair_grain(_get_warehouse(options)).groupBy(
        "relation", "action", "conflicting"
    ).count().show()
    return DONE


def _compact(options: argparse.Namespace) -> int:
    """Compact the small files left in the raw tables by appends and streaming writes."""
    report = compaction.compact_raw_tables(_get_warehouse(options))
    report.groupBy("relation").agg(
        *(F.sum(column).alias(column) for column in ("files_before", "files_after"))
    ).show()
    return DONE


def _backlog(options: argparse.Namespace) -> int:
    """Backfill responses one date at a time, skipping tasks completed by earlier runs."""
    delay = timedelta(seconds=options.retry_delay)
    run_log = Backlog(
        _get_warehouse(options), _load_responses(options), retry_delay=delay
    ).run()
    run_log.orderBy(F.desc("run_date"), "entity").show(MAX_DISPLAY_ROWS)
    return DONE


def _build(options: argparse.Namespace) -> int:
    """Publish the staging views and replace both marts."""
    warehouse = _get_warehouse_with_raw_tables(options)
    if options.gated:
        return _report_check_results(
            gated.gated_build(warehouse), failed=F.col("outcome") == gated.SKIPPED
        )
    with run_lock(warehouse):
        rebuild_models(warehouse)
    return DONE


def _update(options: argparse.Namespace) -> int:
    """Merge a dataset's match and standings payloads, recomputing only the affected competitions."""
    warehouse = _get_warehouse(options)
    dataset = Dataset(_get_session(), options.data)
    incremental.update_league_table(warehouse, dataset.payloads(STANDINGS))
    incremental.update_team_form(warehouse, dataset.payloads(MATCHES))
    return DONE


def _check(options: argparse.Namespace) -> int:
    """Run data quality checks against the current warehouse state."""
    report = quality_report(published_models(_get_warehouse_with_raw_tables(options)))
    return _report_check_results(report, failed=~F.col("passed"))


def _stream(options: argparse.Namespace) -> int:
    """Run a streaming job over the files that have landed since its last run."""
    job = STREAMING_JOBS[options.job]
    is_json = options.format == "json-lines"
    if len(options.landing) != len(job.schemas):
        raise UsageError(f"{options.job} reads {len(job.schemas)} landing folder(s).")
    if is_json and job.schemas != (RESPONSE_SCHEMA,):
        raise UsageError(
            f"{options.job} reads Parquet; only responses land as JSON lines."
        )
    warehouse = _get_warehouse(options)
    files_per_batch = options.files_per_batch
    streams = [
        (
            read_response_stream(warehouse.spark, folder, files_per_batch)
            if is_json
            else read_arrivals(warehouse.spark, folder, schema, files_per_batch)
        )
        for folder, schema in zip(options.landing, job.schemas, strict=True)
    ]
    with run_lock(warehouse):
        job.run(
            warehouse,
            *streams,
            **{name: getattr(options, name) for name in job.options},
        )
    return DONE


def _export(options: argparse.Namespace) -> int:
    """Copy a table to the database that the spark.touchline.jdbc.* settings name."""
    df = _get_warehouse(options).existing_table(EXPORTABLE_TABLES[options.table]).read()
    database = Database.from_settings(_get_session())
    if database is None:
        raise UsageError("Set spark.touchline.jdbc.url to the database to export to.")
    write_jdbc(df, database, options.table)
    return DONE


def _query(options: argparse.Namespace) -> int:
    """Run a named query over a dataset folder."""
    df = all_queries()[options.name](_get_session(), options.data)
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(MAX_DISPLAY_ROWS)
    return DONE


def _list_queries(options: argparse.Namespace) -> int:
    """List the named queries."""
    for name, query in all_queries().items():
        print(f"{name:<28} {inspect.getdoc(query)}")
    return DONE


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _get_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(_get_session(), options.warehouse, options.database)


def _get_warehouse_with_raw_tables(options: argparse.Namespace) -> Warehouse:
    warehouse = _get_warehouse(options)
    for spec in RAW_TABLES.values():
        warehouse.existing_table(spec)
    return warehouse


def _load_responses(options: argparse.Namespace) -> DataFrame:
    return RESPONSE_READERS[options.format](_get_session(), options.responses)


def _report_check_results(report: DataFrame, failed: Column) -> int:
    report, counts = checkpoint_measuring(
        report, failed=F.count_if(failed), all=F.count("*")
    )
    report.orderBy(failed.desc(), *report.columns).show(
        MAX_DISPLAY_ROWS, truncate=False
    )
    log.info("%d of %d passed.", counts["all"] - counts["failed"], counts["all"])
    return CHECKS_FAILED if counts["failed"] else DONE


def _build_parser() -> argparse.ArgumentParser:
    warehouse_args, data_args, response_args, update_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    warehouse_args.add_argument(
        "--warehouse", required=True, help="folder that holds the tables"
    )
    warehouse_args.add_argument(
        "--database", help="catalog database to register the tables in"
    )
    data_args.add_argument("--data", required=True, help="dataset folder")
    response_args.add_argument(
        "--responses", required=True, help="where the source's answers have landed"
    )
    response_args.add_argument("--format", choices=RESPONSE_READERS, default="parquet")
    update_args.add_argument(
        "--update-matches",
        action="store_true",
        help="let results replace stored fixtures",
    )

    parser = argparse.ArgumentParser(prog="touchline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("import", _import_history, warehouse_args, data_args)
    add_command("load", _load, warehouse_args, data_args, update_args)
    refresh_parser = add_command(
        "refresh", _refresh, warehouse_args, response_args, update_args
    )
    refresh_parser.add_argument(
        "--competitions", nargs="+", metavar="CODE", help="refresh only these"
    )
    replay_parser = add_command("replay", _replay, warehouse_args)
    replay_parser.add_argument(
        "--corrections",
        nargs="+",
        default=[],
        help="Parquet files of answers given again",
    )
    replay_parser.add_argument(
        "--passing", nargs="+", type=int, default=SUCCESS_STATUSES, metavar="STATUS"
    )
    add_command("repair", _repair, warehouse_args)
    add_command("compact", _compact, warehouse_args)
    backlog_parser = add_command("backlog", _backlog, warehouse_args, response_args)
    backlog_parser.add_argument(
        "--retry-delay",
        type=float,
        default=300,
        help="seconds before a task is retried",
    )
    build_parser = add_command("build", _build, warehouse_args)
    build_parser.add_argument(
        "--gated",
        action="store_true",
        help="publish only competitions that pass their checks",
    )
    add_command("update", _update, warehouse_args, data_args)
    add_command("check", _check, warehouse_args)
    stream_parser = add_command("stream", _stream, warehouse_args, update_args)
    stream_parser.add_argument("job", choices=STREAMING_JOBS)
    stream_parser.add_argument(
        "landing",
        nargs="+",
        help="folder to read; for crosscheck, standings then scorers",
    )
    stream_parser.add_argument(
        "--format", choices=("parquet", "json-lines"), default="parquet"
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.add_argument(
        "--state-partitions",
        type=int,
        help="for a stateful job; fixed by its first run",
    )
    add_command("export", _export, warehouse_args).add_argument(
        "table", choices=EXPORTABLE_TABLES
    )
    query_parser = add_command("query", _query, data_args)
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; otherwise it is previewed",
    )
    add_command("queries", _list_queries)
    return parser
